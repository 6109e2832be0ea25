"""Trace exact duplicate records within and across months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, first, struct, when, xxhash64

from starmart.functions.values import nan_to_null, quoted
from starmart.operators.dedup import keep_first
from starmart.operators.joins import fits_broadcast, lookup_join
from starmart.operators.running import number_rows
from starmart.schema import PERIOD, PICKUP, POSITION
from starmart.session import estimate_shuffle_partitions
from starmart.storage import materialize


def trace_record_lineage(records: DataFrame) -> DataFrame:
    """Return each raw record's ``trip_id``, whether it was kept, and its occurrence count.

    Only records with duplicates retain their content after deduplication. The dropped duplicates
    are then recovered by joining the raw records to that small subset.
    """
    content = struct(*_content_columns(records))
    deduplicated = keep_first(records, POSITION, copies="copies").select(
        PERIOD,
        col(POSITION).alias("first_pos"),
        "copies",
        when(col("copies") > 1, content).alias("content"),
    )
    # Size the shuffle from the raw records: positions compress so well that their file size
    # underestimates the data to sort.
    num_partitions = estimate_shuffle_partitions(records)
    trips = materialize(
        number_rows(
            materialize(deduplicated),
            [PERIOD],
            ["first_pos"],
            "trip_id",
            num_partitions,
        )
    )
    candidates = nan_to_null(records).select(PERIOD, POSITION, content.alias("content"))
    is_duplicate = col(POSITION) != col("first_pos")
    duplicated_trips = trips.where(col("copies") > 1)
    candidates = _prefilter_by_hash(candidates, duplicated_trips)
    dropped = lookup_join(
        candidates, duplicated_trips, [PERIOD, "content"], "inner", is_duplicate
    )
    return (
        trips.withColumn(POSITION, col("first_pos"))
        .unionByName(dropped)
        .select(PERIOD, POSITION, "trip_id", (~is_duplicate).alias("kept"), "copies")
    )


def find_republished_records(records: DataFrame) -> DataFrame:
    """Return records that already appeared in an earlier month.

    Each month is deduplicated first, so a record has at most one row per month.
    """
    # Put the pickup time first because it alone resolves nearly every sort comparison.
    content_cols = dict.fromkeys([quoted(PICKUP), *_content_columns(records)])
    record_window = Window.partitionBy(*content_cols).orderBy(PERIOD)
    return (
        keep_first(records, POSITION, copies="copies")
        .select(
            PERIOD,
            POSITION,
            "copies",
            first(PERIOD).over(record_window).alias("first_period"),
            first(POSITION).over(record_window).alias("first_pos"),
        )
        .where(col(PERIOD) != col("first_period"))
    )


def _prefilter_by_hash(candidates: DataFrame, duplicated_trips: DataFrame) -> DataFrame:
    """Keep only candidates whose hash matches a duplicated trip, if the hashes can be broadcast."""
    record_hash = xxhash64(PERIOD, "content")
    hashes = duplicated_trips.select(record_hash.alias("_hash"))
    if not fits_broadcast(hashes):
        return candidates
    return candidates.join(broadcast(hashes), record_hash == col("_hash"), "semi")


def _content_columns(records: DataFrame) -> list[str]:
    return [quoted(name) for name in records.columns if name not in (PERIOD, POSITION)]
