"""Exact quantiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, shiftright, when

# Durations in seconds and amounts in cents stay below 2**39, which limits both the distinct values
# per block and the blocks per group to about a million.
_BLOCK_BITS = 19


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    count: str,
) -> DataFrame:
    """Return each group's size n as ``count`` and its value at rank ceil(q * n) per quantile q.

    ``value_col`` must be a non-null integer column. Values are first aggregated into a histogram,
    which is split into blocks by value range. Each block is prefixed with an offset row holding
    the number of values in preceding blocks and the group's total count.
    """
    histogram = (
        rows.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_block", shiftright(value_col, _BLOCK_BITS))
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        histogram.groupBy(*group_cols, "_block")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "_rows": F.sum("_rows").over(preceding_blocks),
                count: F.sum("_rows").over(all_blocks),
            }
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(asc_nulls_first(value_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = histogram.unionByName(block_offsets, allowMissingColumns=True).withColumns(
        {
            "_rank": F.sum("_rows").over(running_window),
            count: F.max(count).over(running_window),
        }
    )

    def build_quantile_expr(quantile: Fraction):
        reaches_target_rank = (
            col("_rank") * quantile.denominator >= col(count) * quantile.numerator
        )
        return F.min(when(reaches_target_rank, col(value_col)))

    return ranked.groupBy(*group_cols).agg(
        F.max(count).alias(count),
        *(
            build_quantile_expr(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
