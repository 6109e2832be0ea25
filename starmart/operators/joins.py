"""Joins on nullable or skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    octet_length,
    pmod,
    raise_error,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from starmart.functions.values import all_of, quoted
from starmart.operators.reshape import literal_frame
from starmart.storage import checkpoint_frame

BROADCAST_SETTING = "spark.starmart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

SALT_SETTING = "spark.starmart.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 50_000

# Counting keys in a fixed number of hash buckets bounds the size of the salt table for any input.
_BUCKETS = 32_768


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    right_keys = {name: f"_right_{name}" for name in on}
    conditions = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in right_keys.items()
    ]
    if condition is not None:
        conditions.append(condition)
    joined = left.join(right.withColumnsRenamed(right_keys), all_of(conditions), how)
    return joined.drop(*right_keys.values())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, using null-safe equality.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. The lookup is scanned first to estimate
    its size, so it should be materialized or checkpointed. If it fits within
    ``spark.starmart.broadcastBytes``, it is broadcast to avoid shuffling ``rows``. Otherwise both
    sides are shuffled, and hot keys are salted to spread them across tasks.
    """
    if fits_broadcast(lookup):
        return null_safe_join(rows, broadcast(lookup), on, how, condition)
    rows, lookup = _salt_hot_keys(rows, lookup, on)
    # With the bucket as the first join key, a sort-merge join rarely compares the original keys.
    joined = null_safe_join(rows, lookup, ["_bucket", "_salt", *on], how, condition)
    return joined.drop("_bucket", "_salt")


def join_literal_lookup(
    rows: DataFrame, lookup_rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Join to an in-memory lookup with one tuple per key, using its first column as the join key.

    The lookup's size is estimated on the driver, and it is broadcast if it fits. A key missing
    from the lookup fails the job.
    """
    lookup = literal_frame(rows.sparkSession, lookup_rows, schema_ddl).withColumn(
        "_listed", lit(True)
    )
    key, *value_cols, _ = lookup.columns
    estimated_bytes = sum(
        len(str(value).encode()) + 16 for row in lookup_rows for value in row
    )
    if estimated_bytes <= _broadcast_limit(rows):
        joined = null_safe_join(rows, broadcast(lookup), [key])
    else:
        joined = lookup_join(rows, lookup, [key])
    missing_key_error = raise_error(format_string("Nothing is listed for %s", key))
    validated_cols = {
        name: when(col("_listed"), col(name)).otherwise(missing_key_error)
        for name in value_cols
    }
    return joined.withColumns(validated_cols).drop("_listed")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame and return whether its estimated size is within the broadcast limit."""
    return df.agg(within_broadcast_limit(df)).first()[0]


def within_broadcast_limit(df: DataFrame) -> Column:
    """Build an aggregate expression that checks whether ``df`` is within the broadcast limit.

    The size estimate supports scalar, struct and array columns.
    """
    row_bytes = sum(
        _estimate_bytes(col(quoted(field.name)), field.dataType) for field in df.schema
    )
    return coalesce(F.sum(row_bytes), lit(0)) <= _broadcast_limit(df)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            lit(16),
        )
    if isinstance(dtype, ArrayType):
        header_bytes = lit(16).cast("long")
        total_bytes = aggregate(
            value,
            header_bytes,
            lambda acc, item: acc + _estimate_bytes(item, dtype.elementType),
        )
        return coalesce(total_bytes, header_bytes)
    if isinstance(dtype, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + 16
    return lit(8)


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_bucket`` and ``_salt``, giving each row one salt and replicating lookup rows per salt.

    Rows are counted by hash bucket rather than by key, so the count shuffles very little data. A
    bucket with k times the average row count gets k salts. The total number of salts is therefore
    at most twice the number of buckets, and the lookup grows by at most roughly that factor.
    """
    key_types = {name: rows.schema[name].dataType for name in on}
    rows, lookup = _with_bucket(rows, key_types), _with_bucket(lookup, key_types)
    bucket_counts = checkpoint_frame(rows.groupBy("_bucket").count())
    min_rows_per_salt = int(
        rows.sparkSession.conf.get(SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    rows_per_salt = bucket_counts.select(
        greatest(F.sum("count") / _BUCKETS, lit(min_rows_per_salt))
    ).first()[0]
    salts_per_bucket = bucket_counts.select(
        "_bucket", floor(col("count") / rows_per_salt).alias("_salts")
    )
    hot_buckets = broadcast(salts_per_bucket.where(col("_salts") > 1))

    salt_count = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*map(quoted, rows.columns)), salt_count)
    exploded_salts = explode(sequence(lit(0), salt_count - 1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = null_safe_join(df, hot_buckets, ["_bucket"])
        return joined.withColumn("_salt", salt).drop("_salts")

    return with_salt(rows, row_salt), with_salt(lookup, exploded_salts)


def _with_bucket(df: DataFrame, key_types: Mapping[str, DataType]) -> DataFrame:
    """Add ``_bucket``, casting numeric keys to ``key_types`` so equal keys get the same hash."""
    keys = (
        col(name).try_cast(dtype) if isinstance(dtype, NumericType) else col(name)
        for name, dtype in key_types.items()
    )
    return df.withColumn("_bucket", pmod(xxhash64(*keys), lit(_BUCKETS)))
