"""Approximate statistics on raw records, computed in a single scan with bounded-size summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starmart.functions.values import fingerprint, nan_to_null, all_not_null
from starmart.operators.reshape import explode_variants
from starmart.schema import PERIOD, ROUTE, TRIP_COLUMNS
from starmart.sinks.partitioned import PartitionedTable
from starmart.storage import checkpoint_frame

QUANTILE_COLUMNS = ("fare_amount", "tip_amount", "total_amount", "trip_distance")
PERCENTILES = (1, 25, 50, 75, 99)

# A KLL sketch of this size takes 200 kB and has a rank error below 0.04% at 99% confidence.
_KLL_SIZE = 8_192
_KLL_MERGE_GROUPS = 256

# A HyperLogLog sketch of 2**16 registers takes 64 kB and has a standard error of 0.4%.
_HLL_BITS = 16

_SKETCH_SCHEMA = (
    StructType()
    .add(PERIOD, "string")
    .add("row_count", "long")
    .add("records", "binary")
    .add("routes", "binary")
)


def estimate_quantiles(
    records: DataFrame,
    columns: Sequence[str] = QUANTILE_COLUMNS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each column's finite values, by month and overall (null month).

    Each value is added to one sketch. Partial sketches are merged in groups and then by month, so
    no single task has to merge a sketch from every task of a large scan.
    """

    def build_sketch(column: str) -> Column:
        finite_value = when(F.abs(column) < float("inf"), col(column))
        return struct(
            lit(column).alias("column_name"),
            kll_sketch_agg_double(finite_value, _KLL_SIZE).alias("sketch"),
        )

    merged_sketch = kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch")
    value_count = kll_sketch_get_n_double("sketch")
    estimates = (
        {
            "pct": lit(percentile),
            "value_count": value_count,
            "estimate": kll_sketch_get_quantile_double("sketch", lit(percentile / 100)),
        }
        for percentile in percentiles
    )
    return (
        records.withColumn(
            "merge_group", pmod(spark_partition_id(), lit(_KLL_MERGE_GROUPS))
        )
        .groupBy(PERIOD, "merge_group")
        .agg(array(*map(build_sketch, columns)).alias("sketches"))
        .select(PERIOD, inline("sketches"))
        .groupBy("column_name", PERIOD)
        .agg(merged_sketch)
        .groupingSets([["column_name", PERIOD], ["column_name"]], "column_name", PERIOD)
        .agg(merged_sketch)
        .where(value_count > 0)
        .select(PERIOD, "column_name", explode_variants(*estimates))
    )


class DistinctSketches:
    """Persisted monthly HyperLogLog sketches of distinct records and distinct routes."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _SKETCH_SCHEMA, [PERIOD])

    def update(self, records: DataFrame) -> None:
        """Overwrite the sketches for the months in ``records`` without rereading other months."""
        route_hash = when(all_not_null(*ROUTE), xxhash64(*ROUTE))
        self._table.replace_partitions(
            nan_to_null(records)
            .groupBy(PERIOD)
            .agg(
                count("*").alias("row_count"),
                hll_sketch_agg(fingerprint(*TRIP_COLUMNS), _HLL_BITS).alias("records"),
                hll_sketch_agg(route_hash, _HLL_BITS).alias("routes"),
            )
        )

    def estimates(self) -> DataFrame:
        """Estimate monthly and cumulative distinct records and routes from the sketches alone."""
        window = Window.orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, 0)
        sketch_columns = ("records", "routes")
        return self._table.read().select(
            PERIOD,
            "row_count",
            *(
                hll_sketch_estimate(name).alias(f"month_{name}")
                for name in sketch_columns
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name).over(window)).alias(
                    f"{name}_to_date"
                )
                for name in sketch_columns
            ),
        )


def find_frequent_routes(
    records: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return routes with at least ``1 / support_denominator`` of records with both location ids.

    Counts are exact: a task's partial route counts are no larger than a sufficiently accurate
    sketch, and they do not depend on input order or partitioning.
    """
    counts = checkpoint_frame(
        records.where(all_not_null(*ROUTE))
        .groupBy(*ROUTE)
        .agg(count("*").alias("estimated_rows"))
    )
    return counts.withColumn(
        "counted_rows", counts.agg(F.sum("estimated_rows")).scalar()
    ).where(col("estimated_rows") * support_denominator >= col("counted_rows"))
