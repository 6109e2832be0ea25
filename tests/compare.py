"""Helpers for comparing Spark results with DuckDB query results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import Query
from starmart.equivalent_sql import load_equivalent_sql, with_shared_views


def assert_matches_sql(spark: SparkSession, query: Query, data_dir: str) -> None:
    """Assert that a query returns the same non-empty result as its equivalent SQL."""
    expected = run_sql(data_dir, load_equivalent_sql(query))
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL that may reference the shared views and return the rows as tuples."""
    table = run_sql(data_dir, with_shared_views(sql))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), field.name


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
