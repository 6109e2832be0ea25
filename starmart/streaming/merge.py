"""Merge micro-batches into a Parquet table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.files import read_text, write_text
from starmart.sinks.partitioned import PartitionedTable, partition_values
from starmart.storage import checkpoint_frame

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def merge_batch(
    table: PartitionedTable,
    merge_fn: MergeFunction,
    updates_df: DataFrame,
    batch_id: int,
) -> None:
    """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

    Merged rows are written to a write-ahead journal and then copied into the table. Replaying a
    batch never applies it twice, wherever the last attempt stopped: once it is journaled, only the
    copy is repeated. Batches older than the journaled one are ignored.
    """
    spark = table.spark
    journal_path = f"{table.path}/_stream/journal"
    last_batch_id = int(read_text(spark, f"{journal_path}/_batch_id") or -1)
    if batch_id < last_batch_id:
        return
    if batch_id > last_batch_id:
        (partition_column,), updates_df = table.partition_by, checkpoint_frame(
            updates_df
        )
        existing_df = table.read_partitions(
            partition_values(updates_df, partition_column)
        )
        merge_fn(existing_df, updates_df).write.parquet(journal_path, mode="overwrite")
        write_text(spark, f"{journal_path}/_batch_id", str(batch_id))
    merged_df = spark.read.schema(table.schema).parquet(journal_path)
    # Repartition, or Spark would write the many small table partitions in a single task.
    num_tasks = spark.sparkContext.defaultParallelism
    table.replace_partitions(merged_df.repartition(num_tasks, *table.partition_by))


def make_sum_merge(*measures: str) -> MergeFunction:
    """Return a merge function that sums ``measures``, grouping by all other columns."""

    def sum_measures(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(updates_df).groupBy(
            *existing_df.drop(*measures).columns
        )
        return grouped.agg(*(F.sum(name).alias(name) for name in measures))

    return sum_measures
