"""Reconcile a published star schema's row counts and amounts against the raw records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from starmart.errors import ReconciliationError
from starmart.functions.money import to_cents
from starmart.functions.values import all_not_null
from starmart.operators.dedup import keep_first
from starmart.operators.joins import null_safe_join
from starmart.operators.reshape import union_by_name
from starmart.plans.dimensions import DIMENSIONS
from starmart.plans.star import (
    DATETIME_DIM,
    FACT_TABLE,
    TABLE_KEYS,
    StarSchema,
    join_datetimes,
)
from starmart.schema import PERIOD, POSITION
from starmart.storage import checkpoint_frame

RECONCILIATION_METRICS = (
    "raw_rows",
    "fact_rows",
    "dropped_rows",
    "raw_cents",
    "fact_cents",
    "dropped_cents",
    "orphan_facts",
    "repeated_keys",
)


def reconcile(records: DataFrame, star: StarSchema) -> DataFrame:
    """Compute ``RECONCILIATION_METRICS`` for each month in the raw records or the star schema.

    Raw and dropped metrics come from the records and the rest from the stored tables, so no
    metric is derived from those it is checked against.
    """
    total_cents = to_cents("total_amount")
    duplicate_count = col("copies") - 1
    raw_metrics = records.groupBy(PERIOD).agg(
        count("*").alias("raw_rows"), F.sum(total_cents).alias("raw_cents")
    )
    dropped_metrics = (
        keep_first(records, POSITION, copies="copies")
        .groupBy(PERIOD)
        .agg(
            F.sum(duplicate_count).alias("dropped_rows"),
            F.sum(duplicate_count * total_cents).alias("dropped_cents"),
        )
    )
    key_counts = {
        name: star[name].groupBy(key, PERIOD).agg(count("*").alias(name))
        for name, key in TABLE_KEYS.items()
        if name != FACT_TABLE
    }
    duplicate_keys = (
        counts.where(col(name) > 1).select(PERIOD, lit(1).alias("repeated_keys"))
        for name, counts in key_counts.items()
    )
    return (
        union_by_name(
            [
                raw_metrics,
                dropped_metrics,
                _fact_metrics(star[FACT_TABLE], key_counts),
                *duplicate_keys,
            ]
        )
        .groupBy(PERIOD)
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in RECONCILIATION_METRICS
            )
        )
    )


def require_reconciled(metrics: DataFrame) -> DataFrame:
    """Return the metrics from ``reconcile``, or raise for the first month that does not balance."""
    metrics = checkpoint_frame(metrics)
    first_failure = (
        metrics.where(
            (col("raw_rows") != col("fact_rows") + col("dropped_rows"))
            | (col("raw_cents") != col("fact_cents") + col("dropped_cents"))
            | (col("orphan_facts") > 0)
            | (col("repeated_keys") > 0)
        )
        .orderBy(PERIOD)
        .first()
    )
    if first_failure:
        raise ReconciliationError(
            f"{first_failure[PERIOD]} does not balance: {first_failure.asDict()}"
        )
    return metrics


def _fact_metrics(facts: DataFrame, key_counts: dict[str, DataFrame]) -> DataFrame:
    """Compute the row count, total cents and orphan count for each combination of keys.

    Facts are pre-aggregated before joining the small dimensions, to avoid skew from hot keys.
    """
    aggregated = (
        join_datetimes(facts, key_counts[DATETIME_DIM])
        .groupBy(PERIOD, DATETIME_DIM, *(dimension.key for dimension in DIMENSIONS))
        .agg(
            count("*").alias("fact_rows"),
            F.sum(to_cents("total_amount")).alias("fact_cents"),
        )
    )
    for dimension in DIMENSIONS:
        join_keys = [PERIOD, dimension.key]
        aggregated = null_safe_join(aggregated, key_counts[dimension.table], join_keys)
    orphan_count = when(~all_not_null(*key_counts), col("fact_rows"))
    return aggregated.select(
        PERIOD, "fact_rows", "fact_cents", orphan_count.alias("orphan_facts")
    )
