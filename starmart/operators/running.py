"""Running aggregates and consecutive row numbers over groups of any size.

A plain window function sends an entire group to one task. This module instead splits each group
into blocks by the high bits of an integer sort key. Each block is aggregated to one row, those rows
are accumulated recursively, and the result is prepended to each block as its offset. The size of a
window partition is bounded by its block's key range, and no sampling is involved, so task retries
are deterministic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from starmart.session import repartition_if_needed, estimate_shuffle_partitions

# Bits of a 64-bit key spanned by each block level; the top level takes the remaining 25.
BLOCK_BITS = (15, 24)

# Sparse keys each get their own block, so an upper level can have as many rows as the input.
# An extra level limits every level to at most 17 bits.
NARROW_BLOCK_BITS = (15, 16, 16)


def running(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Sequence[str],
    value: str,
    aggregate: Callable[[str], Column] = F.sum,
    block_bits: Sequence[int] = BLOCK_BITS,
    inclusive: bool = True,
    tasks: int = 1,
) -> DataFrame:
    """Replace column ``value`` with its running aggregate, grouped by the ``within`` columns.

    The first ``order_by`` column must be a non-null integer with few ties per group; the remaining
    columns break those ties. ``aggregate`` must be able to merge its own partial results, as sum,
    min and max can. If ``inclusive`` is false, the current row is excluded. Each block level is
    repartitioned into ``tasks`` partitions if that exceeds the number of cores.
    """
    sort_key = order_by[0]
    input_cols = rows.columns
    if block_bits:
        block_col = f"_block_{len(block_bits)}"
        rows = rows.withColumn(
            block_col, shiftright(col(sort_key).cast("long"), block_bits[0])
        )
        repartitioned = repartition_if_needed(rows, tasks, [block_col, *within])
        block_totals = repartitioned.groupBy(*within, block_col).agg(
            aggregate(value).alias(value)
        )
        block_offsets = running(
            block_totals,
            within,
            [block_col],
            value,
            aggregate,
            block_bits[1:],
            False,
            tasks,
        )
        # An offset row has a null sort key, so it sorts first in its block.
        rows = rows.unionByName(block_offsets, allowMissingColumns=True)
        within = [block_col, *within]
        rows = repartition_if_needed(rows, tasks, within)
    running_window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        rows.withColumn(value, aggregate(value).over(running_window))
        .where(col(sort_key).isNotNull())
        .drop(*(name for name in rows.columns if name not in input_cols))
    )


def number_rows(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Sequence[str],
    name: str,
    tasks: int | None = None,
) -> DataFrame:
    """Add a BIGINT column of consecutive, zero-based row numbers within each group.

    ``order_by`` has the same requirements as in ``running``; the sort key may have gaps and use
    all 64 bits. By default, the number of sort ``tasks`` is estimated from the source file sizes.
    """
    with_ones = rows.withColumn(name, lit(1).cast("long"))
    tasks = tasks or estimate_shuffle_partitions(rows)
    block_bits = NARROW_BLOCK_BITS if tasks > 1 else BLOCK_BITS
    numbered = running(
        with_ones, within, order_by, name, block_bits=block_bits, tasks=tasks
    )
    return numbered.withColumn(name, col(name) - 1)


def rank_keys_nulls_last(
    rows: DataFrame, within: Sequence[str], key: str, name: str
) -> DataFrame:
    """Rank each group's distinct integer keys from 0 in ascending order, with nulls last."""
    sortable = rows.withColumns(
        {"_sort_key": coalesce(key, lit(2**63 - 1)), "_is_null": col(key).isNull()}
    )
    sort_cols = ["_sort_key", "_is_null"]
    return number_rows(sortable, within, sort_cols, name).drop(*sort_cols)
