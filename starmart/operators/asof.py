"""As-of join: match each row to the change in effect at its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead

from starmart.functions.values import all_not_null
from starmart.functions.wallclock import epoch_micros
from starmart.operators.joins import lookup_join
from starmart.operators.running import running
from starmart.storage import checkpoint_frame

# Microsecond timestamps are grouped into blocks of about a minute, then of about 50 days.
_TIME_BLOCK_BITS = (26, 16)


def as_of_join(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    effective_col: str,
    range_join_threshold: int = 256,
) -> DataFrame:
    """Join each row to the latest change for its key at or before ``time_col``.

    ``changes`` must be unique and non-null on ``key`` and ``effective_col``. Unmatched rows get
    nulls. If no key has more than ``range_join_threshold`` changes, rows are range-joined to their
    key's validity intervals. Longer histories are instead merged with the row timestamps in sorted
    order, which avoids O(rows * changes) work.
    """
    changes = checkpoint_frame(changes)
    max_changes_per_key = (
        changes.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    )
    if max_changes_per_key <= range_join_threshold:
        valid_until = lead(effective_col).over(
            Window.partitionBy(key).orderBy(effective_col)
        )
        is_in_effect = (col(effective_col) <= col(time_col)) & (
            col("_until").isNull() | (col(time_col) < col("_until"))
        )
        intervals = changes.withColumn("_until", valid_until)
        return lookup_join(rows, intervals, [key], "left", is_in_effect).drop("_until")

    event_times = (
        rows.where(all_not_null(key, time_col)).select(key, time_col).distinct()
    )
    timeline = event_times.unionByName(
        changes.select(key, effective_col), allowMissingColumns=True
    )
    timeline = timeline.withColumn(
        "_micros", epoch_micros(coalesce(time_col, effective_col))
    )
    # Changes have a null time_col, so they sort before rows with the same timestamp.
    forward_filled = running(
        timeline, [key], ["_micros", time_col], effective_col, F.max, _TIME_BLOCK_BITS
    )
    with_effective = lookup_join(
        rows,
        checkpoint_frame(forward_filled.where(all_not_null(time_col))),
        [key, time_col],
    )
    return lookup_join(with_effective, changes, [key, effective_col])
