"""Helpers for null handling, code labels and strict casts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    isnull,
    lit,
    nullif,
    trim,
    when,
    xxhash64,
)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)


def quoted(name: str) -> str:
    """Backtick-quote a source column name so that dots are not parsed as field access."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def all_not_null(*names: str) -> Column:
    """Return true where all the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in names)


def positive_up_to(name: str, limit: float) -> Column:
    """Return true where a column is above 0 and at most ``limit``, which excludes NaN."""
    return (col(name) > 0) & (col(name) <= limit)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, since Spark groups them separately."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns}
    )


def fingerprint(*names: str) -> Column:
    """Hash columns to 64 bits. Unlike plain xxhash64, distinguishes (null, 1) from (1, null)."""
    return xxhash64(*(part for name in names for part in (isnull(name), name)))


def tokens_to_null(text: Column, tokens: Sequence[str]) -> Column:
    """Replace strings that exactly match one of the tokens with null."""
    return when(~text.isin(*tokens), text) if tokens else text


def code_to_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, returning null for null or unmapped codes."""
    return coalesce(*(when(code == key, label) for key, label in labels.items()))


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or null if none is true."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))


def parse_wall_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, returning null for other formats and invalid dates.

    Accepts a T separator, up to six fractional digits, and leading or trailing spaces.
    A plain cast would also accept a year alone, a truncated time or a time zone suffix.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def to_exact_bigint(number: Column) -> Column:
    """Cast to BIGINT if integral and in range, else return null. A plain cast would truncate."""
    return when((number < 2.0**63) & (floor(number) == number), number.try_cast("long"))
