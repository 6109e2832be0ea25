"""A small table that can be atomically overwritten with data derived from its current contents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.files import list_folder, write_text
from starmart.operators.reshape import empty_frame

_MARKER = "_version="


@dataclass(frozen=True)
class DoubleBufferedTable:
    """A Parquet table that alternates writes between ``<path>/0`` and ``<path>/1``.

    Each new version overwrites the older copy and is committed by writing a marker file, so the
    last committed version stays readable if a run fails at any point.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        version = self._version()
        if not version:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._copy(version))

    def replace(self, df: DataFrame) -> None:
        """Write and commit ``df`` as the next version."""
        version = self._version() + 1
        df.select(*self.schema.names).write.parquet(
            self._copy(version), mode="overwrite"
        )
        write_text(self.spark, f"{self._copy(version)}/{_MARKER}{version}", "")

    def _copy(self, version: int) -> str:
        return f"{self.path}/{version % 2}"

    def _version(self) -> int:
        names = (
            entry.name
            for n in (0, 1)
            for entry in list_folder(self.spark, self._copy(n))
        )
        versions = (
            name.removeprefix(_MARKER) for name in names if name.startswith(_MARKER)
        )
        return max(map(int, versions), default=0)
