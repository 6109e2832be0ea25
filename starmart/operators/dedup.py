"""Removal of exact duplicates."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct, xxhash64

from starmart.functions.values import nan_to_null, quoted
from starmart.operators.joins import DEFAULT_ROWS_PER_SALT, SALT_SETTING, fits_broadcast
from starmart.session import (
    repartition_if_needed,
    estimate_shuffle_partitions,
    limit_scan_partition_size,
)
from starmart.storage import materialize

Deduplication = Callable[[DataFrame, str], DataFrame]

# At the default sampling rate, a key sampled this many times has about two million rows.
_HOT_KEY_SAMPLE_HITS = 40


def keep_first(rows: DataFrame, position: str, copies: str | None = None) -> DataFrame:
    """Deduplicate on all columns except ``position``, keeping the lowest ``position``.

    NaN is converted to null, and nulls compare equal. If ``copies`` is given, add a column with
    that name holding the row count of each duplicate group.
    """
    aggregations = {position: F.min(position)}
    if copies:
        aggregations[copies] = count("*")
    return merge_copies(
        rows, [name for name in rows.columns if name != position], aggregations
    )


def keep_first_sifted(rows: DataFrame, position: str) -> DataFrame:
    """Deduplicate like ``keep_first``, but shuffle only a hash for unique rows.

    Rows with the same hash are compared in full. This takes several scans, so the source files
    must not change in between. Falls back to ``keep_first`` if the input is small or there are too
    many duplicate hashes to broadcast, since prefiltering would then save nothing.
    """
    if estimate_shuffle_partitions(rows) == 1:
        return keep_first(rows, position)
    content = [name for name in rows.columns if name != position]
    hashed = nan_to_null(rows).withColumn("_hash", _content_hash(rows, content))
    hash_counts = _aggregate(
        hashed.select("_hash"), ["_hash"], col("_hash"), {"count": count("*")}
    )
    duplicate_hashes = materialize(hash_counts.where("count > 1").select("_hash"))
    if not fits_broadcast(duplicate_hashes):
        return keep_first(rows, position)
    unique_rows, duplicate_candidates = (
        hashed.join(broadcast(duplicate_hashes), "_hash", how).drop("_hash")
        for how in ("anti", "semi")
    )
    # Grouping normalizes -0.0 to 0.0; adding zero does the same for rows that bypass it.
    float_types = {
        name: dtype for name, dtype in rows.dtypes if dtype in ("double", "float")
    }
    normalized_floats = {
        name: col(quoted(name)) + lit(0).cast(dtype)
        for name, dtype in float_types.items()
    }
    return keep_first(duplicate_candidates, position).unionByName(
        unique_rows.withColumns(normalized_floats)
    )


def merge_copies(
    rows: DataFrame, content: Sequence[str], figures: Mapping[str, Column]
) -> DataFrame:
    """Group duplicates by the ``content`` columns and compute the named aggregates in ``figures``.

    Because this is an aggregation, a task holds only one copy of a record, however often it is
    duplicated (for example by a stuck meter).
    """
    # A struct key is copied and compared as raw bytes, which is faster than twenty separate keys.
    # However, a spilling task sorts by its first key, so lead with a timestamp, which rarely ties.
    dtypes = dict(rows.dtypes)
    leading_keys = [name for name in content if dtypes[name].startswith("timestamp")][
        :1
    ]
    struct_key = struct(*(quoted(name) for name in content if name not in leading_keys))
    keyed = nan_to_null(rows).withColumn("_rest", struct_key)
    deduplicated = _aggregate(
        keyed,
        [*map(quoted, leading_keys), "_rest"],
        _content_hash(rows, content),
        figures,
    )
    return deduplicated.select("*", "_rest.*").select(*map(quoted, content), *figures)


def _content_hash(rows: DataFrame, content: Sequence[str]) -> Column:
    """Return a hash that is equal for duplicates, excluding nested types and collated strings."""
    hashable_cols = {
        name
        for name, dtype in rows.dtypes
        if "<" not in dtype and "collate" not in dtype
    }
    return xxhash64(
        lit(0), *(quoted(name) for name in content if name in hashable_cols)
    )


def _aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    key_hash: Column,
    figures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by high-cardinality keys while keeping hash tables bounded in size.

    Map-side partial aggregation would buffer all rows of each scan task and combine almost none.
    Inputs needing more than one size-bounded partition per core are therefore repartitioned first.
    Hot keys are identified by ``key_hash`` and aggregated in a separate scan to avoid skew.
    """
    agg_exprs = [expr.alias(name) for name, expr in figures.items()]

    def aggregate_by_keys(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*agg_exprs)

    num_partitions = estimate_shuffle_partitions(rows)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return aggregate_by_keys(rows)
    limit_scan_partition_size(rows.sparkSession)
    if not (hot_hashes := _estimate_hot_hashes(rows, key_hash)):
        return aggregate_by_keys(repartition_if_needed(rows, num_partitions, keys))
    is_hot = key_hash.isin(hot_hashes)
    return aggregate_by_keys(
        repartition_if_needed(rows.where(~is_hot), num_partitions, keys)
    ).union(aggregate_by_keys(rows.where(is_hot)))


def _estimate_hot_hashes(rows: DataFrame, key_hash: Column) -> list[int]:
    """Estimate hot key hashes from a small sample. This affects the plan but never the results."""
    rows_per_salt = int(
        rows.sparkSession.conf.get(SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    sample_counts = (
        rows.sample(1 / max(rows_per_salt, 1), seed=0)
        .groupBy(key_hash.alias("_hash"))
        .count()
    )
    return [
        hash_value
        for hash_value, _ in sample_counts.where(
            col("count") >= _HOT_KEY_SAMPLE_HITS
        ).collect()
    ]
