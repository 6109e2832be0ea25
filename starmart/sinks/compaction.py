"""Compaction of the small files created by repeated appends to a partitioned table."""

import logging
from collections.abc import Iterable
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, struct, xxhash64

from starmart.files import exists, list_data_files, write_text
from starmart.operators.joins import join_literal_lookup
from starmart.operators.reshape import empty_frame
from starmart.sinks.lease import sole_writer
from starmart.sinks.partitioned import PartitionedTable, aggregate_by_partition
from starmart.storage import materialize

log = logging.getLogger(__name__)

ROWS_PER_FILE = 5_000_000

# Cap on the target rows per file, since a single task fetches, sorts and writes each file.
ROWS_PER_TASK = 2_500_000


class CompactionResult(NamedTuple):
    """A partition's data file count before and after compaction."""

    partition: str
    files_before: int
    files_after: int


def compact(
    table: PartitionedTable, rows_per_file: int = ROWS_PER_FILE
) -> list[CompactionResult]:
    """Rewrite partitions whose files are oversized or, on average, less than half full.

    Afterwards no file exceeds ``rows_per_file`` rows and a partition of n rows has at most
    ceil(2n / rows_per_file) files, so a rerun is a no-op. Acquires the table's lease, which any
    writer appending to the table must also hold.
    """
    with sole_writer(table.spark, table.path):
        recover_compaction(table)
        return compact_partitions(table, table.partitions(), rows_per_file)


def compact_partitions(
    table: PartitionedTable,
    partition_values: Iterable[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> list[CompactionResult]:
    """Compact the given partitions; see ``compact``.

    The caller must hold the lease and have run ``recover_compaction``.
    """
    (column,) = table.partition_by
    before = file_counts(table, partition_values)
    plan = _plan_compaction(table, before, rows_per_file) if before else {}
    if plan:
        # Back up the rows first: Spark deletes a partition just before moving the new files in.
        backup = materialize(table.read_partitions(plan), _backup_path(table))
        write_text(table.spark, f"{_backup_path(table)}/_complete", "")
        row_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
        plan_rows = [*zip(plan, plan.values(), accumulate(plan.values(), initial=0))]
        with_plan = join_literal_lookup(
            backup.withColumn("_place", row_hash),
            plan_rows,
            f"{column} STRING, _files INT, _first INT",
        )
        partition_id = (col("_first") + pmod("_place", "_files")).cast("int")
        repartitioned = with_plan.repartitionById(sum(plan.values()), partition_id)
        table.replace_partitions(repartitioned, maxRecordsPerFile=rows_per_file)
        _clear_backup(table)
    after = before | file_counts(table, plan)
    results = [CompactionResult(value, before[value], after[value]) for value in before]
    for result in results:
        log.info("%s: %d files, now %d", *result)
    return results


def recover_compaction(table: PartitionedTable) -> None:
    """Restore rows removed by an interrupted compaction, preserving rows appended since."""
    if exists(table.spark, f"{_backup_path(table)}/_complete"):
        (column,) = table.partition_by
        backup = table.spark.read.schema(table.schema).parquet(_backup_path(table))
        existing = table.read_partitions(
            aggregate_by_partition(backup, column, count("*"))
        )
        table.append(backup.exceptAll(existing))
        _clear_backup(table)


def file_counts(
    table: PartitionedTable, partition_values: Iterable[str]
) -> dict[str, int]:
    """Return the data file count for each of the given partitions that exists."""
    paths = table.partitions()
    existing_values = (value for value in partition_values if value in paths)
    return {
        value: len(list_data_files(table.spark, paths[value]))
        for value in existing_values
    }


def _plan_compaction(
    table: PartitionedTable, num_files: dict[str, int], max_rows: int
) -> dict[str, int]:
    """Return the target file count for each partition that needs compaction."""
    (column,) = table.partition_by
    by_file = (
        table.read_partitions(num_files).groupBy(column, "_metadata.file_path").count()
    )
    stats = aggregate_by_partition(
        by_file, column, struct(F.sum("count"), F.max("count"))
    )
    return {
        value: _target_file_count(row_count, max_rows)
        for value, (row_count, largest_file_rows) in stats.items()
        if largest_file_rows > max_rows
        or num_files[value] > ceil(2 * row_count / max_rows)
    }


def _target_file_count(row_count: int, max_rows: int) -> int:
    """Return the minimum file count, increased within the allowed bound to keep tasks small.

    Hash partitioning is uneven, so a full file may overflow into a second one. At the minimum file
    count, the partition stays within its bound even if all but one of the files overflow.
    """
    return min(
        ceil(row_count / min(max_rows, ROWS_PER_TASK)), ceil(2 * row_count / max_rows)
    )


def _backup_path(table: PartitionedTable) -> str:
    return f"{table.path}/_starmart/compacting"


def _clear_backup(table: PartitionedTable) -> None:
    materialize(empty_frame(table.spark, table.schema), _backup_path(table))
