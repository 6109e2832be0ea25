"""A versioned warehouse that retains every published version so a bad load can be rolled back."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import StarmartError
from starmart.files import list_folder, write_text
from starmart.sinks.lease import sole_writer
from starmart.sinks.manifest import read_manifest
from starmart.sinks.warehouse import (
    FolderWarehouse,
    LoadedTable,
    LoadListener,
    Warehouse,
)


class Version(NamedTuple):
    """A committed version, numbered from 1, and the month it contains."""

    number: int
    period: str | None
    is_current: bool


class VersionedWarehouse(Warehouse):
    """Stores each version as a folder of Parquet tables, ``<folder>/version-<number>/<name>``.

    A version is committed by creating one empty marker file with the version number in its name,
    so readers only ever see complete versions. Use ``snapshot`` for a consistent read of several
    tables while a load may be running.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/_starmart")
        self.folder = folder

    def versions(self) -> list[Version]:
        """List all committed versions, oldest first."""
        current = self.current_number()
        versions = sorted(set(self._switches()))
        manifests = {
            version: read_manifest(self._tables_of(version)) for version in versions
        }
        return [Version(v, m and m.period, v == current) for v, m in manifests.items()]

    def current_number(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        return [0, *self._switches()][-1]

    def snapshot(self) -> FolderWarehouse:
        """Return a snapshot of the current version, unaffected by later loads."""
        return self._tables_of(self.current_number())

    def roll_back(self, version: int | None = None) -> int:
        """Roll back to ``version`` (default: current - 1) without reading or writing any table."""
        with sole_writer(self.spark, self.work_folder):
            version = self.current_number() - 1 if version is None else version
            if version not in self._switches():
                raise StarmartError(f"{self.folder} has no version {version}")
            self._switch_to(version)
        return version

    @contextmanager
    def next_publication(self) -> Iterator[Warehouse]:
        next_version = max(self._switches(), default=0) + 1
        yield self._tables_of(next_version)
        self._switch_to(next_version)

    def publish(
        self, tables: Mapping[str, DataFrame], on_loaded: LoadListener | None = None
    ) -> list[LoadedTable]:
        with self.next_publication() as target:
            return target.publish(tables, on_loaded)

    def replace(self, name: str, df: DataFrame) -> None:
        raise StarmartError(
            "A version never changes; publish a whole set of tables instead"
        )

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def holds(self, name: str) -> bool:
        return self.snapshot().holds(name)

    def manifest_path(self) -> str:
        return self.snapshot().manifest_path()

    def _tables_of(self, version: int) -> FolderWarehouse:
        return FolderWarehouse(self.spark, f"{self.folder}/version-{version}")

    def _switches(self) -> list[int]:
        """Return the version numbers in the order in which they were made current."""
        markers = list_folder(self.spark, f"{self.work_folder}/switches")
        return [int(marker.name.rpartition("-")[2]) for marker in markers]

    def _switch_to(self, version: int) -> None:
        marker_name = f"{len(self._switches()):010}-to-{version}"
        write_text(self.spark, f"{self.work_folder}/switches/{marker_name}", "")
