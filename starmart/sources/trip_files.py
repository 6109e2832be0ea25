"""Schema validation and reading of trip files, shared by all ingestion paths.

Each file is validated using the schema in its own footer. It must have all trip columns, ignoring
case. Columns with mismatched types are converted and validated, and extra columns are kept because
they are part of the deduplication key.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampType

from starmart.errors import BadSourceError, MissingColumnError, UnreadableFileError
from starmart.files import ParquetFooter, list_data_files, read_footer
from starmart.functions.values import quoted
from starmart.operators.joins import join_literal_lookup
from starmart.operators.reshape import union_by_name
from starmart.schema import PERIOD, POSITION, RAW_SCHEMA, TRIP_SCHEMA
from starmart.sources.conform import (
    added_columns,
    can_convert,
    missing_trip_columns,
    stored_trip_fields,
)

# The file or folder that a record was delivered in.
ORIGIN = "_origin"

_FOOTER_THREADS = 16


class TripFile(NamedTuple):
    """A Parquet file. ``footer`` and ``schema`` are None if its footer is missing or unreadable."""

    path: str
    footer: ParquetFooter | None
    schema: StructType | None


class FileSet(NamedTuple):
    """Files that form one sequence of records, ordered by path and then by row index.

    If ``period`` is None, the records already have ``source_period`` and ``source_pos`` columns.
    """

    origin: str
    period: str | None
    files: list[TripFile]


def inspect_files(
    spark: SparkSession, paths: Iterable[str]
) -> dict[str, list[TripFile]]:
    """Return metadata for the files at or under each path, reading only footers, in parallel."""
    listings = {
        path: [file.path for file in list_data_files(spark, path)] for path in paths
    }
    all_files = [file for files in listings.values() for file in files]
    with ThreadPoolExecutor(_FOOTER_THREADS) as pool:
        footers = dict(zip(all_files, pool.map(partial(read_footer, spark), all_files)))
    sample_files = {footer.layout: file for file, footer in footers.items() if footer}
    schemas = {
        layout: spark.read.parquet(file).schema for layout, file in sample_files.items()
    }

    def to_trip_file(file: str) -> TripFile:
        return TripFile(
            file, footers[file], footers[file] and schemas[footers[file].layout]
        )

    return {path: list(map(to_trip_file, files)) for path, files in listings.items()}


def require_trip_columns(files: Iterable[TripFile]) -> None:
    """Raise on the first file that is unreadable or has a missing or incompatible trip column."""
    for file in files:
        if not file.footer:
            raise UnreadableFileError(f"{file.path} is no Parquet file, or is cut off")
        if missing := missing_trip_columns(file.schema):
            raise MissingColumnError(
                f"Missing trip columns in {file.path}: {', '.join(missing)}"
            )
        for name, field in stored_trip_fields(file.schema).items():
            if not can_convert(field.dataType, TRIP_SCHEMA[name].dataType):
                raise BadSourceError(
                    f"{file.path} holds {name} as {field.dataType.simpleString()}"
                )


def read_layouts(spark: SparkSession, file_sets: Iterable[FileSet]) -> list[DataFrame]:
    """Read raw, unconverted records with their ``_origin`` into one DataFrame per file schema.

    Positions need no shuffle: each is the row index plus the row count of the preceding files.
    """
    layouts = defaultdict(dict)
    for origin, period, files in file_sets:
        row_offset = 0
        for file in files:
            layouts[file.footer.layout, period is None][file] = (
                origin,
                period,
                row_offset,
            )
            row_offset += file.footer.rows
    return [
        _read_layout(spark, metadata, has_keys)
        for (_, has_keys), metadata in layouts.items()
    ]


def union_layouts(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union converted DataFrames, casting extra columns with conflicting types to string."""
    types = defaultdict(set)
    for df in dfs:
        for name in added_columns(df):
            types[name.lower()].add(df.schema[name].dataType.simpleString())

    def align_schema(df: DataFrame) -> DataFrame:
        extra = {name: col(quoted(name)) for name in added_columns(df)}
        casts = {
            name: extra[name].cast("string")
            for name in extra
            if len(types[name.lower()]) > 1
        }
        return df.select(*RAW_SCHEMA.names, *extra.values()).withColumns(casts)

    return union_by_name(map(align_schema, dfs))


def read_schema(source_schema: StructType) -> StructType:
    """Return ``TRIP_SCHEMA`` adjusted to the source's names and types, followed by other columns.

    A column with a mismatched type is read as stored, then converted and validated afterwards. The
    exception is a time zone-aware timestamp, which is read directly as the declared TIMESTAMP_NTZ
    so that the session time zone never shifts it.
    """
    trip_fields = stored_trip_fields(source_schema)
    schema = StructType()
    for target_field in TRIP_SCHEMA:
        field = trip_fields[target_field.name]
        use_target_type = field.dataType in (target_field.dataType, TimestampType())
        schema.add(
            field.name, target_field.dataType if use_target_type else field.dataType
        )
    for field in source_schema:
        if field.name not in schema.names:
            schema.add(field.name, field.dataType)
    return schema


def content_columns(schema: StructType) -> list[str]:
    """Return the quoted names of all columns except ``source_period`` and ``source_pos``."""
    return [
        quoted(name) for name in schema.names if name.lower() not in (PERIOD, POSITION)
    ]


def _read_layout(
    spark: SparkSession, metadata_by_file: Mapping[TripFile, tuple], has_keys: bool
) -> DataFrame:
    schema = read_schema(next(iter(metadata_by_file)).schema)
    df = join_literal_lookup(
        spark.read.schema(schema)
        .parquet(*(file.path for file in metadata_by_file))
        .withColumns(
            {"_file": col("_metadata.file_path"), "_row": col("_metadata.row_index")}
        ),
        [(file.footer.uri, *metadata) for file, metadata in metadata_by_file.items()],
        f"_file STRING, {ORIGIN} STRING, _period STRING, _rows_before BIGINT",
    )
    period = col("_period")
    position = col("_rows_before") + col("_row")
    if has_keys:
        period = col(PERIOD).cast("string")
        position = col(POSITION).try_cast("long")
    content_cols = content_columns(schema)
    return df.select(
        period.alias(PERIOD), position.alias(POSITION), *content_cols, ORIGIN
    )
