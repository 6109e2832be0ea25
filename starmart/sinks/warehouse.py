"""Sinks for a set of named tables: a folder, a catalog namespace or an external system."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starmart.errors import StarmartError
from starmart.files import exists
from starmart.functions.values import quoted
from starmart.storage import replace_table

log = logging.getLogger(__name__)


class LoadedTable(NamedTuple):
    """The result of loading one table; ``order`` starts at 1."""

    order: int
    name: str
    rows: int


LoadListener = Callable[[LoadedTable], None]


class Warehouse(ABC):
    """Base class for table sinks.

    ``work_folder`` stores the state that jobs persist between runs: leases, staged records and
    streaming checkpoints. All runs that write to the same target must use the same folder.
    """

    def __init__(self, spark: SparkSession, work_folder: str):
        self.spark = spark
        self.work_folder = work_folder

    @abstractmethod
    def replace(self, name: str, df: DataFrame) -> None:
        """Create a table, or overwrite its data and schema."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table by name."""

    def holds(self, name: str) -> bool:
        """Return whether a star schema table exists. By default, check for a manifest file."""
        return exists(self.spark, self.manifest_path())

    def manifest_path(self) -> str:
        """Return the path of the manifest that records the current tables' input."""
        return f"{self.work_folder}/manifest"

    @contextmanager
    def next_publication(self) -> Iterator["Warehouse"]:
        """Yield the warehouse to write the next full set of tables to; by default, this one."""
        yield self

    def publish(
        self, tables: Mapping[str, DataFrame], on_loaded: LoadListener | None = None
    ) -> list[LoadedTable]:
        """Overwrite the given tables sequentially and report each load; others are unchanged.

        This is not atomic across tables. If a run fails midway, publish again to recover.
        """
        loaded = []
        for order, (name, df) in enumerate(tables.items(), start=1):
            loaded.append(LoadedTable(order, name, self._replace_and_count(name, df)))
            log.info(
                "Loaded %s (%d of %d): %d rows",
                name,
                order,
                len(tables),
                loaded[-1].rows,
            )
            if on_loaded:
                on_loaded(loaded[-1])
        return loaded

    def _replace_and_count(self, name: str, df: DataFrame) -> int:
        observation = Observation()
        self.replace(name, df.observe(observation, count("*").alias("rows")))
        return observation.get["rows"]


class FolderWarehouse(Warehouse):
    """Stores each table as Parquet at ``<folder>/<name>``. A failed write leaves it unchanged."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/_starmart")
        self.folder = folder

    def replace(self, name: str, df: DataFrame) -> None:
        replace_table(df, f"{self.folder}/{name}")

    def holds(self, name: str) -> bool:
        return exists(self.spark, f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


class CatalogWarehouse(Warehouse):
    """Stores each table as ``<namespace>.<name>``. A missing namespace is created at ``location``.

    ``work_folder`` defaults to a folder under the namespace's location.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        work_folder: str | None = None,
    ):
        self.namespace = ".".join(map(quoted, namespace.split(".")))
        create_sql = f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}"
        if location:
            spark.sql(f"{create_sql} LOCATION :location", args={"location": location})
        else:
            spark.sql(create_sql)
        if not work_folder:
            location = spark.catalog.getDatabase(self.namespace).locationUri
            if not location:
                raise StarmartError(
                    f"{namespace} has no location, so it needs a work folder"
                )
            work_folder = f"{location}/_starmart"
        super().__init__(spark, work_folder)

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(self._table(name), mode="overwrite", overwriteSchema=True)

    def holds(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._table(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._table(name))

    def _table(self, name: str) -> str:
        return f"{self.namespace}.{quoted(name)}"


class ConnectorWarehouse(Warehouse):
    """Stores tables in an external system through any Spark data source.

    ``table_template``, such as ``"trips.{}"``, maps a table name to the value of the connector's
    ``table_option``. ``options`` contains the connection settings and credentials; they are passed
    to the connector on each read and write, and are never persisted or logged. The external system
    cannot store files, so the caller must provide a durable ``work_folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        connector: str,
        table_template: str,
        options: Mapping[str, str],
        work_folder: str,
        table_option: str = "dbtable",
    ):
        if "{}" not in table_template:
            raise StarmartError(
                f"{table_template!r} has no {{}} for the name of the table"
            )
        super().__init__(spark, work_folder)
        self.connector = connector
        self.table_template = table_template
        self.table_option = table_option
        self._options = dict(options)

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.format(self.connector).options(**self._options_for(name)).save(
            mode="overwrite"
        )

    def read(self, name: str) -> DataFrame:
        return (
            self.spark.read.format(self.connector)
            .options(**self._options_for(name))
            .load()
        )

    def _replace_and_count(self, name: str, df: DataFrame) -> int:
        # Reading back is the only way to confirm how many rows the external system accepted.
        self.replace(name, df)
        return self.read(name).count()

    def _options_for(self, name: str) -> dict[str, str]:
        return {**self._options, self.table_option: self.table_template.format(name)}
