"""Streaming deduplication that stores each record exactly once, however late duplicates arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, lit, nullif, struct, to_json
from pyspark.sql.types import StructType

from starmart.functions.values import quoted
from starmart.functions.wallclock import hour_start
from starmart.operators.dedup import merge_copies
from starmart.operators.joins import lookup_join
from starmart.schema import PERIOD, PICKUP, POSITION, RAW_SCHEMA
from starmart.sinks.compaction import (
    compact_partitions,
    file_counts,
    recover_compaction,
)
from starmart.sinks.partitioned import PartitionedTable, partition_values
from starmart.sources.conform import added_columns
from starmart.sources.trip_files import ORIGIN
from starmart.storage import checkpoint_frame
from starmart.streaming.arrivals import process_available_batches

EXTRA_COLUMNS = "added_columns"
_BATCH, _DAY = "batch_id", "pickup_day"


def day_partition(timestamp: Column) -> Column:
    """Return a timestamp's date as a partition value, or ``undated`` if it is null."""
    return coalesce(timestamp.cast("date").cast("string"), lit("undated"))


class DeduplicatedTable:
    """A table of distinct records, partitioned by pickup day.

    The table itself serves as the deduplication state. Spark's ``dropDuplicates`` would keep a
    second copy of every record in the state store indefinitely; here a batch reads only its own
    days. Partitions with more than ``most_files`` files are compacted.
    """

    def __init__(self, spark: SparkSession, folder: str, most_files: int = 32):
        content_schema = StructType([f for f in RAW_SCHEMA if f.name != POSITION]).add(
            EXTRA_COLUMNS, "string"
        )
        self._content = list(content_schema.names)
        self._most_files = most_files
        schema = content_schema.add(_BATCH, "long").add(_DAY, "string")
        self._table = PartitionedTable(spark, folder, schema, [_DAY])

    def read(self) -> DataFrame:
        """Return each month's distinct records, without positions and with extra columns as JSON."""
        return self._table.read().drop(_BATCH, _DAY)

    def take_in(self, arrivals_df: DataFrame) -> None:
        """Ingest all pending files, appending only new records."""
        process_available_batches(arrivals_df, self._table.path, self.add_batch)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the records not seen in any earlier batch.

        Duplicates share a month and pickup time, so only the batch's day partitions are read, and
        only existing records in its pickup hours are shuffled. A replay appends only missing rows.
        """
        table, pickup = self._table, col(PICKUP)
        recover_compaction(table)
        hour = hour_start(pickup).alias("hour")
        hours_df = checkpoint_frame(batch_df.select(PERIOD, hour).distinct())
        days = partition_values(
            hours_df.select(day_partition(col("hour")).alias(_DAY)), _DAY
        )

        existing_df = table.read_partitions(days).select(*self._content, hour)
        candidates_df = lookup_join(
            existing_df, hours_df, hours_df.columns, "semi"
        ).drop("hour")
        incoming_df = batch_df.withColumn(
            EXTRA_COLUMNS, _extra_columns_as_json(batch_df)
        ).select(*self._content)
        combined_df = candidates_df.selectExpr("*", "true AS seen").union(
            incoming_df.selectExpr("*", "false")
        )
        new_df = merge_copies(
            combined_df, self._content, {"seen": bool_or("seen")}
        ).where("NOT seen")
        output_df = new_df.withColumns(
            {_BATCH: lit(batch_id).cast("long"), _DAY: day_partition(pickup)}
        )
        table.append(output_df.hint("rebalance", _DAY))

        counts = file_counts(table, days)
        if days_to_compact := [day for day in counts if counts[day] > self._most_files]:
            compact_partitions(table, days_to_compact)
        return (
            table.read_partitions(days)
            .where(col(_BATCH) == batch_id)
            .drop(_BATCH, _DAY)
        )


def _extra_columns_as_json(df: DataFrame) -> Column:
    """Serialize non-null extra columns to JSON as strings, so column order and types are ignored."""
    names = sorted(added_columns(df.drop(ORIGIN)), key=str.lower)
    string_columns = (
        col(quoted(name)).cast("string").alias(name.lower()) for name in names
    )
    return nullif(to_json(struct(*string_columns)), lit("{}"))
