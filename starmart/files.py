"""Helpers for listings, marker files and Parquet footers on any file system Spark can read."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Parquet reader error messages that indicate a corrupt file rather than an access failure.
_CORRUPT_FOOTER_PATTERN = re.compile(
    "not a Parquet file|corrupted file|can not read class|Checksum"
)

_MAX_SAMPLED_FILES = 256


class DirectoryEntry(NamedTuple):
    """A file or folder; ``modified`` is in seconds, according to the file system's clock."""

    name: str
    path: str
    modified: float


class DataFile(NamedTuple):
    """A file that Spark would read, with size in bytes and modification time in milliseconds."""

    path: str
    size: int
    modified: int


class ParquetFooter(NamedTuple):
    """A Parquet file's row count, schema and URI as reported by Spark's ``_metadata.file_path``."""

    uri: str
    rows: int
    layout: str


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects, which PySpark does not wrap."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[DirectoryEntry]:
    """List a folder's direct children sorted by name; return an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = []
    for status in fs.listStatus(hadoop_path):
        path = status.getPath().toString()
        entries.append(
            DirectoryEntry(
                path.rsplit("/", 1)[-1], path, status.getModificationTime() / 1000
            )
        )
    return sorted(entries)


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Recursively list files at ``path``, sorted by path, skipping names that start with _ or ."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    files = []
    pending = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending:
        for status in fs.listStatus(pending.pop()):
            child = status.getPath()
            child_path = child.toString()
            if child_path.rsplit("/", 1)[-1].startswith(("_", ".")):
                continue
            if status.isDirectory():
                pending.append(child)
            else:
                files.append(
                    DataFile(child_path, status.getLen(), status.getModificationTime())
                )
    return sorted(files)


def estimate_file_bytes(spark: SparkSession, files: Iterable[str]) -> int:
    """Estimate the total size of a DataFrame's ``inputFiles``, sampling long lists evenly."""
    files = sorted(files)
    sample = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    resolved_paths = (_get_fs_and_path(spark, unquote(file)) for file in sample)
    sample_bytes = sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )
    return sample_bytes * len(files) // max(len(sample), 1)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or of all files under a folder, or 0 if the path is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def compute_digest(records: Iterable[tuple]) -> str:
    """Return a truncated SHA-256 digest of tuples of primitive values."""
    return sha256(repr([tuple(record) for record in records]).encode()).hexdigest()[:32]


def compute_listing_digest(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a digest that changes when a data file at ``paths`` is added, removed or rewritten.

    Only paths, sizes and modification times are hashed; no file is opened.
    """
    return compute_digest(
        file for path in paths for file in list_data_files(spark, path)
    )


def read_footer(spark: SparkSession, path: str) -> ParquetFooter | None:
    """Read a Parquet footer without scanning any data; return None if it is missing or corrupt."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    input_file_class = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader_class = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    try:
        reader = reader_class.open(
            input_file_class.fromPath(hadoop_path, _get_hadoop_conf(spark))
        )
    except (Py4JJavaError, PySparkException) as error:
        if _CORRUPT_FOOTER_PATTERN.search(str(error)):
            return None
        raise
    try:
        schema = reader.getFileMetaData().getSchema().toString()
        return ParquetFooter(
            hadoop_path.toUri().toString(), reader.getRecordCount(), schema
        )
    finally:
        reader.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the content of a small UTF-8 file, or None if there is no such file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Could not rename {path} to {new_path}")


@contextmanager
def temporary_child(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary path under ``parent`` and delete it recursively on exit."""
    temp_path = f"{parent}/{uuid4().hex}"
    try:
        yield temp_path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, temp_path)
        fs.delete(hadoop_path, True)
