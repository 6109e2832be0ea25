"""Read and validate the zone lookup, a quoted CSV file with a header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    when,
)

from starmart.errors import BadSourceError
from starmart.functions.values import tokens_to_null
from starmart.schema import NULL_TOKENS, ZONE_SCHEMA, ZONE_ATTRIBUTES

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf'\A("\d{{1,18}}"|\d{{1,18}}),{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}\z'


def replace_null_tokens(
    zones: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace null tokens in zone attributes with null; case- and whitespace-sensitive."""
    return zones.withColumns(
        {c: tokens_to_null(col(c), null_tokens) for c in ZONE_ATTRIBUTES}
    )


def with_zone_attributes(
    summary: DataFrame, zones: DataFrame, key: str, **texts: str
) -> DataFrame:
    """Left join zone attributes, given as ``new_name="Borough"``, to rows aggregated by zone id.

    Rows with a null or unmatched join key are kept, with null attributes.
    """
    attribute_cols = (col(attribute).alias(alias) for alias, attribute in texts.items())
    lookup = zones.select(col("LocationID").alias(key), *attribute_cols)
    return summary.join(lookup, key, "left").select(*summary.columns, *texts)


def read_zone_lookup(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Read the lookup for loading, failing fast on a header mismatch or a malformed record."""
    zones = spark.read.csv(
        path,
        schema=ZONE_SCHEMA,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )
    return replace_null_tokens(zones, null_tokens)


def require_unique_ids(zones: DataFrame) -> DataFrame:
    """Return the lookup, or raise if it has a null or duplicate id.

    A duplicate id would fan out every fact row that joins to it.
    """
    invalid = (
        zones.groupBy("LocationID")
        .count()
        .where((col("count") > 1) | col("LocationID").isNull())
        .first()
    )
    if invalid:
        raise BadSourceError(
            f"The zone lookup has {invalid['count']} row(s) with LocationID {invalid.LocationID}"
        )
    return zones


def audit_zone_lookup(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Validate a hand-edited lookup and report whether each line can be loaded.

    ``status`` is ``ok``, ``repeated_id`` or ``malformed``; a malformed line has null fields and
    its raw text in ``bad_line``. Spark's CSV parser silently repairs stray and unclosed quotes, so
    lines are validated against a strict regex instead.
    """
    line = col("line")
    is_well_formed = line.rlike(_VALID_LINE_PATTERN)

    def extract(group_index: int):
        raw_value = regexp_extract(line, _VALID_LINE_PATTERN, group_index)
        unquoted = replace(
            regexp_replace(raw_value, r'\A"|"\z', ""), lit('""'), lit('"')
        )
        return when(is_well_formed, unquoted)

    parsed = _read_data_lines(spark, path).select(
        *(
            extract(i).cast(f.dataType).alias(f.name)
            for i, f in enumerate(ZONE_SCHEMA, start=1)
        ),
        when(~is_well_formed, line).alias("bad_line"),
    )
    status = (
        when(col("bad_line").isNotNull(), "malformed")
        .when(col("count") > 1, "repeated_id")
        .otherwise("ok")
    )
    with_id_counts = parsed.join(
        parsed.groupBy("LocationID").count(), "LocationID", "left"
    )
    audited = with_id_counts.select(
        *ZONE_SCHEMA.names, status.alias("status"), "bad_line"
    )
    return replace_null_tokens(audited, null_tokens)


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines of UTF-8 files, skipping each file's header line."""
    lines = (
        spark.read.schema("value STRING")
        .text(path, lineSep="\n")
        .select(
            regexp_replace("value", r"\r\z", "").alias("line"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("read_order"),
        )
    )
    split_window = Window.partitionBy("file_path", "file_block_start").orderBy(
        "read_order"
    )
    is_header = (col("file_block_start") == 0) & (row_number().over(split_window) == 1)
    return (
        lines.withColumn("is_header", is_header)
        .where(~col("is_header") & (col("line") != ""))
        .select("line")
    )
