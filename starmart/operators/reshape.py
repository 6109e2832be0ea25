"""Helpers for creating, combining and reshaping DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def explode_variants(*variants: Mapping[str, Column]) -> Column:
    """Build a ``select`` expression that emits one row per mapping of column names to values.

    Unlike a union of several selects, this scans the input only once.
    """
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in variants
    )
    return inline(array(*structs))


def literal_frame(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from string and numeric literals.

    Unlike ``createDataFrame``, this does not need a Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    parsed_rows = from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(inline(parsed_rows))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).where(lit(False))
