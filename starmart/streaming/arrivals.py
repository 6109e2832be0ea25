"""Streaming sources for the inbox, the landing directory for Parquet files of trip records.

These streams carry file paths rather than rows, so each file can be validated and read with its own
schema. Spark's checkpoint ensures that each file is processed exactly once.
"""

import json
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from starmart.files import (
    compute_digest,
    list_data_files,
    list_folder,
    rename,
    write_text,
)
from starmart.functions.periods import FILE_SUFFIX
from starmart.sinks.lease import sole_writer
from starmart.sources.landing import month_of_name
from starmart.storage import temporary_outputs
from starmart.streaming.screening import DeliveryLog, DeliveryValidator

BatchHandler = Callable[[DataFrame, int], object]

# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_arrivals(
    spark: SparkSession, inbox: str, bytes_per_batch: int = 2**40
) -> DataFrame:
    """Stream the Parquet file paths under ``inbox``. Each is emitted once, even if overwritten."""
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
        )
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=bytes_per_batch,
            maxFileAge=_MAX_FILE_AGE,
        )
        .load(inbox, pathGlobFilter=f"*{FILE_SUFFIX}")
    )
    return files_df.select("path", unix_millis("modificationTime").alias("modified"))


def read_deliveries(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    """Like ``read_arrivals``, but emit a monthly directory as one path and re-emit modified paths.

    Spark's file source tracks files by path only. To detect changes, this writes a marker file
    under ``folder`` for each new delivery version found at call time, and streams the markers.
    """
    markers_folder = f"{folder}/_stream/notices"
    files_by_delivery = defaultdict(list)
    for file in list_data_files(spark, inbox):
        if file.path.endswith(FILE_SUFFIX):
            parent = file.path.rpartition("/")[0]
            parent_month = month_of_name(parent.rpartition("/")[2])
            files_by_delivery[parent if parent_month else file.path].append(file)
    existing_markers = {entry.name for entry in list_folder(spark, markers_folder)}
    temp_path = f"{markers_folder}/_draft"
    write_text(spark, temp_path, "")
    for path, files in files_by_delivery.items():
        if (marker_name := f"{compute_digest(files)}.json") not in existing_markers:
            modified = max(file.modified for file in files)
            write_text(
                spark, temp_path, json.dumps({"path": path, "modified": modified})
            )
            rename(spark, temp_path, f"{markers_folder}/{marker_name}")
    reader = spark.readStream.schema("path STRING, modified BIGINT").option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return reader.json(markers_folder)


def process_available_batches(
    arrivals_df: DataFrame, folder: str, handler: BatchHandler
) -> None:
    """Call ``handler`` with the records of each available batch, checkpointing under ``folder``.

    Invalid files are skipped and recorded in the folder's ``DeliveryLog`` without blocking other
    files. After an interruption, or if a file turns out to be corrupt, ``handler`` is called again
    with the same batch ID.
    """

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        spark = arrivals_df.sparkSession
        sorted_files = sorted(
            files_df.collect(), key=lambda file: (file.modified, file.path)
        )
        validator = DeliveryValidator(
            spark, [file.path for file in sorted_files], batch_id
        )
        with temporary_outputs(spark):
            validator.despite_damage(lambda: handler(validator.records(), batch_id))
        DeliveryLog(spark, folder).record(batch_id, validator.deliveries())

    writer = arrivals_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    with sole_writer(arrivals_df.sparkSession, folder):
        writer.start(
            checkpointLocation=f"{folder}/_stream/checkpoint"
        ).awaitTermination()
