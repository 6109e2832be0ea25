"""Spark session configuration for the CLI. Library functions accept any session."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.files import estimate_file_bytes, get_total_bytes

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    # Iterative jobs checkpoint on every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Daily runs launch many short jobs on few files, so planning and codegen overhead is high.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# During a sort or aggregation, records take about ten times their Parquet size in memory.
SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
INPUT_BYTES_PER_TASK = 32 * 1024 * 1024

# Deduplication holds records twice, in the partial and final aggregation hash tables.
GROUPED_BYTES_SETTING = "spark.starmart.groupedBytesPerTask"
GROUPED_BYTES_PER_TASK = 8 * 1024 * 1024

# A shuffle creates one block per map/reduce task pair. Above this task count, spilling is cheaper.
MAX_TASKS_SETTING = "spark.starmart.mostTasks"
MAX_TASKS = 50_000

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 16

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def get_session(input_dir: str | None = None) -> SparkSession:
    """Get or create a session, with partitioning tuned for the files under ``input_dir``.

    Master and memory settings come from spark-submit.
    """
    spark = SparkSession.builder.appName("starmart").config(map=SETTINGS).getOrCreate()
    if input_dir:
        size_tasks(spark, [input_dir])
    return spark


def size_tasks(spark: SparkSession, input_paths: Iterable[str]) -> None:
    """Set scan and shuffle partitioning from the total input size, unless already configured."""
    input_bytes = sum(get_total_bytes(spark, path) for path in input_paths)
    max_tasks = int(spark.conf.get(MAX_TASKS_SETTING, str(MAX_TASKS)))
    settings = partition_settings(
        input_bytes, spark.sparkContext.defaultParallelism, max_tasks
    )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task keep an output file open per month partition, unless already configured.

    Otherwise a task sorts, and may spill, all of its rows before a partitioned write. The setting
    is not restored, because that would break a write planned concurrently by another thread.
    """
    if spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless already configured.

    Each batch is copied several times off-heap, and reused workers retain much of that memory.
    The setting is not restored, because Spark reads it only at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Limit the input bytes per scan partition, unless already configured.

    A task that shuffles to more than 200 partitions first buffers all of its rows in memory. The
    setting is not restored, because Spark reads it only at execution time.
    """
    if spark.conf.get(SCAN_BYTES_SETTING, None) is None:
        spark.conf.set(SCAN_BYTES_SETTING, INPUT_BYTES_PER_TASK)


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Estimate the partition count needed to bound the input file bytes per task for ``df``."""
    spark = df.sparkSession
    bytes_per_task = int(
        spark.conf.get(GROUPED_BYTES_SETTING, str(GROUPED_BYTES_PER_TASK))
    )
    max_tasks = int(spark.conf.get(MAX_TASKS_SETTING, str(MAX_TASKS)))
    return min(
        estimate_file_bytes(spark, df.inputFiles()) // bytes_per_task + 1, max_tasks
    )


def repartition_if_needed(
    df: DataFrame, num_partitions: int, keys: Iterable[str]
) -> DataFrame:
    """Repartition before a sort or join if ``num_partitions`` exceeds the default parallelism.

    Otherwise Spark would use its configured shuffle partitions, coalescing them by compressed size.
    """
    if num_partitions > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(num_partitions, *keys)
    return df


def partition_settings(
    input_bytes: int, cores: int, max_tasks: int = MAX_TASKS
) -> dict[str, int]:
    """Return scan and shuffle settings for a Parquet input size. AQE coalesces smaller shuffles."""
    num_partitions = min(max(cores, input_bytes // INPUT_BYTES_PER_TASK), max_tasks)
    return {
        SCAN_BYTES_SETTING: INPUT_BYTES_PER_TASK,
        "spark.sql.files.maxPartitionNum": max_tasks,
        "spark.sql.shuffle.partitions": num_partitions,
    }
