"""Conform trip records from any source schema to the current column names and types.

Older files store timestamps as strings and codes as floats, and use different casing for some
column names. Columns other than the nineteen trip columns pass through unchanged.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnan,
    lit,
    min_by,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from starmart.errors import BadSourceError, MissingColumnError
from starmart.functions.values import (
    concat_true_condition_names,
    nan_to_null,
    parse_wall_time,
    to_exact_bigint,
)
from starmart.schema import PERIOD, POSITION, RAW_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA

BAD_COLUMNS = "bad_columns"
ORIGINAL = "original"


class _Conversion(NamedTuple):
    """A source column, its converted value, and whether a source value was present."""

    source: Column
    value: Column
    given: Column


def missing_trip_columns(schema: StructType) -> list[str]:
    """Return the trip columns missing from a schema, ignoring case."""
    names = {name.lower() for name in schema.names}
    return [name for name in TRIP_COLUMNS if name.lower() not in names]


def stored_trip_fields(schema: StructType) -> dict[str, StructField]:
    """Map each trip column to its field in a schema, ignoring case; raise if any is missing."""
    if missing := missing_trip_columns(schema):
        raise MissingColumnError(f"Missing trip columns: {', '.join(missing)}")
    fields = {field.name.lower(): field for field in schema}
    return {name: fields[name.lower()] for name in TRIP_COLUMNS}


def can_convert(source_type: DataType, target_type: DataType) -> bool:
    """Return whether a source type is compatible with a trip column's target type."""
    compatible_types = (DateType, TimestampType, TimestampNTZType)
    if not isinstance(target_type, TimestampNTZType):
        compatible_types = (NumericType, BooleanType)
    return isinstance(source_type, (StringType, NullType, *compatible_types))


def added_columns(df: DataFrame) -> list[str]:
    """Return the columns of a converted DataFrame that are not in ``RAW_SCHEMA``."""
    return [name for name in df.columns if name not in RAW_SCHEMA.names]


def convert_records(df: DataFrame) -> DataFrame:
    """Rename and cast columns to the current schema. NaN and inconvertible values become null."""
    fields = stored_trip_fields(df.schema)
    converted_cols = {
        fields[name].name: conv.value for name, conv in _conversions(df).items()
    }
    canonical_names = {field.name: name for name, field in fields.items()}
    return nan_to_null(
        df.withColumns(converted_cols).withColumnsRenamed(canonical_names)
    )


def convert_and_flag(df: DataFrame) -> DataFrame:
    """Convert records and flag those with values that failed conversion.

    For a flagged record, ``bad_columns`` lists the failed columns and the ``original`` struct
    preserves all of its raw values. Both are null for valid records.
    """
    present = {name: conv.given.alias(name) for name, conv in _conversions(df).items()}
    raw_df = df.withColumns(
        {ORIGINAL: struct("*"), "_given": struct(*present.values())}
    )
    failure_flags = {name: col("_given")[name] & col(name).isNull() for name in present}
    return (
        convert_records(raw_df)
        .withColumn(BAD_COLUMNS, concat_true_condition_names(failure_flags))
        .withColumn(ORIGINAL, when(col(BAD_COLUMNS).isNotNull(), col(ORIGINAL)))
        .drop("_given")
    )


def first_conversion_error(df: DataFrame) -> Column:
    """Return the name and value of each record's first inconvertible column, or null if none."""
    errors = [
        when(
            conv.given & conv.value.isNull(),
            array(lit(name), conv.source.cast("string")),
        )
        for name, conv in _conversions(df).items()
    ]
    return coalesce(*errors, lit(None).cast("array<string>"))


def find_bad_months(df: DataFrame) -> DataFrame:
    """Return the bad record count and first error for each month with conversion errors."""
    first_error = min_by("offence", POSITION)
    return (
        df.select(PERIOD, POSITION, first_conversion_error(df).alias("offence"))
        .where(col("offence").isNotNull())
        .groupBy(PERIOD)
        .agg(
            count("*").alias("bad_records"),
            F.min(POSITION).alias(POSITION),
            first_error[0].alias("column_name"),
            first_error[1].alias("bad_value"),
        )
    )


def require_convertible(df: DataFrame) -> DataFrame:
    """Return the converted records, or raise on the first value that cannot be converted."""
    error = find_bad_months(df).first() if _conversions(df) else None
    if error:
        raise BadSourceError(
            f"{error[PERIOD]} has {error.bad_records} record(s) that cannot be converted; "
            f"record {error[POSITION]} has {error.column_name} = {error.bad_value!r}"
        )
    return convert_records(df)


def _conversions(df: DataFrame) -> dict[str, _Conversion]:
    """Build a conversion for each trip column with a type mismatch, keyed by canonical name."""
    return {
        name: _convert(field, TRIP_SCHEMA[name].dataType)
        for name, field in stored_trip_fields(df.schema).items()
        if field.dataType != TRIP_SCHEMA[name].dataType
    }


def _convert(source_field: StructField, target_type: DataType) -> _Conversion:
    source = col(source_field.name)
    value = source.try_cast(target_type)
    is_present = source.isNotNull()
    if isinstance(source_field.dataType, StringType):
        is_present &= trim(source) != ""
        if isinstance(target_type, TimestampNTZType):
            value = parse_wall_time(source)
    elif isinstance(source_field.dataType, FractionalType):
        is_present &= ~isnan(source)
        if isinstance(target_type, LongType):
            value = to_exact_bigint(source)
    return _Conversion(source, value, is_present)
