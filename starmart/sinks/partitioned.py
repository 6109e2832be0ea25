"""Partitioned Parquet tables with partition-level overwrites."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count, first, regexp_replace
from pyspark.sql.types import StructType

from starmart.errors import BadSourceError
from starmart.files import exists, list_folder
from starmart.functions.values import quoted
from starmart.operators.reshape import empty_frame

# Covers every month of the years 1 to 9999. Higher-cardinality columns are unfit for partitioning.
_MAX_PARTITIONS = 120_000


def aggregate_by_partition(df: DataFrame, column: str, agg_expr: Column) -> dict:
    """Map each value of a non-null partition column to its aggregate, in ascending key order."""
    rows = df.groupBy(column).agg(agg_expr).orderBy(column).take(_MAX_PARTITIONS + 1)
    if len(rows) > _MAX_PARTITIONS:
        raise BadSourceError(f"{column} has more than {_MAX_PARTITIONS} values")
    return dict(rows)


def partition_values(df: DataFrame, column: str) -> list:
    """Return the distinct values of a non-null partition column, in ascending order."""
    return list(aggregate_by_partition(df, column, count("*")))


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with an explicit schema, partitioned by ``partition_by``."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return self._read_folders([self.path] if exists(self.spark, self.path) else [])

    def read_partitions(self, values: Iterable[str]) -> DataFrame:
        """Read the given top-level partitions without listing the files of any other partition."""
        folders = self.partitions()
        return self._read_folders(
            [folders[value] for value in values if value in folders]
        )

    def partitions(self) -> dict[str, str]:
        """Map each stored value of the first partition column, as a string, to its folder."""
        prefix = f"{self.partition_by[0]}="
        return {
            unquote(entry.name.removeprefix(prefix)): entry.path
            for entry in list_folder(self.spark, self.path)
            if entry.name.startswith(prefix)
        }

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._writer(df).parquet(self.path, mode="append")

    def replace_partitions(self, df: DataFrame, **options: object) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark commits the new files only after every task has succeeded, so a failed task
        changes nothing and ``df`` may be derived from this table.
        """
        writer = self._writer(df).options(partitionOverwriteMode="dynamic", **options)
        writer.parquet(self.path, mode="overwrite")

    def replace_where(self, cond: Column, df: DataFrame) -> None:
        """Overwrite all partitions matching ``cond``, truncating those absent from ``df``."""
        old_file_by_folder = {}
        if self.partitions():
            files = (
                self.read().where(cond).select(col("_metadata.file_path").alias("file"))
            )
            folders = files.distinct().withColumn(
                "folder", regexp_replace("file", "/[^/]*$", "")
            )
            old_file_by_folder = aggregate_by_partition(
                folders, "folder", first("file")
            )
        self.replace_partitions(df)
        empty_df = empty_frame(self.spark, self.schema).drop(*self.partition_by)
        for folder, old_file in old_file_by_folder.items():
            if exists(self.spark, unquote(old_file)):
                empty_df.write.parquet(unquote(folder), mode="overwrite")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.select(*map(quoted, self.schema.names)).write
        return writer.options(**self.write_options).partitionBy(*self.partition_by)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*map(quoted, self.schema.names))
