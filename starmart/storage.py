"""Persist intermediate results to the cluster's shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import StarmartError
from starmart.files import exists, rename, temporary_child

_run_folder: ContextVar[str | None] = ContextVar("run_folder", default=None)
_run_checkpoints: ContextVar[list[int] | None] = ContextVar("run_pins", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise StarmartError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, for output with no caller-specified location.

    It must exist as long as a DataFrame reads from it, so only ``temporary_outputs`` deletes it.
    """
    parent = _run_folder.get() or f"{shared_root(spark)}/starmart"
    return f"{parent}/{prefix}-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that provides a temporary directory in shared storage."""
    return temporary_child(spark, f"{shared_root(spark)}/starmart")


@contextmanager
def temporary_outputs(spark: SparkSession) -> Iterator[None]:
    """Clean up all ``new_folder`` and ``checkpoint_frame`` outputs of a ``with`` block on exit."""
    checkpoint_ids = []
    with scratch_folder(spark) as folder:
        folder_token = _run_folder.set(folder)
        checkpoints_token = _run_checkpoints.set(checkpoint_ids)
        try:
            yield
        finally:
            _run_folder.reset(folder_token)
            _run_checkpoints.reset(checkpoints_token)
            cleaner = spark.sparkContext._jsc.sc().cleaner()
            for checkpoint_id in checkpoint_ids if cleaner.isDefined() else ():
                cleaner.get().doCleanCheckpoint(checkpoint_id)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Compute an aggregate or lookup once and truncate its lineage with a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(df.sparkSession))
    checkpointed_df = df.checkpoint()
    if (checkpoint_ids := _run_checkpoints.get()) is not None:
        checkpoint_ids.append(checkpointed_df._jdf.logicalPlan().rdd().id())
    return checkpointed_df


def compression_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options for trip-level tables: Zstandard, unless a codec is configured."""
    return {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    }


def materialize(
    df: DataFrame,
    folder: str | None = None,
    partition_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Write an intermediate Parquet table to ``folder`` (a new one by default) and read it back.

    Prefer this to ``checkpoint_frame`` for trip-level data: the output is smaller and supports
    column pruning.
    """
    folder = folder or new_folder(df.sparkSession, "stored")
    _write_parquet(df, folder, partition_by, **options)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replace_table(
    df: DataFrame, folder: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Replace a persistent Parquet table, keeping the old version until the new one is complete.

    Rows are staged under a sibling ``_starmart`` directory and then swapped into place, so a failed
    write leaves the table unchanged. The old version is kept there until the next replacement.
    """
    spark = df.sparkSession
    parent, _, name = folder.rstrip("/").rpartition("/")
    staging_path, backup_path = (
        f"{parent or '.'}/_starmart/copies/{name}-{suffix}" for suffix in "ab"
    )
    if exists(spark, backup_path):
        staging_path, backup_path = backup_path, staging_path
    _write_parquet(df, staging_path, partition_by, **options)
    if exists(spark, folder):
        rename(spark, folder, backup_path)
    rename(spark, staging_path, folder)
    spark.catalog.refreshByPath(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _write_parquet(
    df: DataFrame, folder: str, partition_by: str | None, **options: str
) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**options).parquet(folder, partitionBy=partition_by)
