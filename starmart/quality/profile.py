"""Monthly data profiling: column statistics, unknown keys and key distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lead, lit, when
from pyspark.sql.types import DataType, NumericType, TimestampNTZType

from starmart.functions.values import nan_to_null
from starmart.operators.reshape import explode_variants, union_by_name
from starmart.plans.dimensions import DIMENSIONS
from starmart.schema import PERIOD, ROUTE, TRIP_SCHEMA
from starmart.storage import checkpoint_frame

DRIFT_COLUMNS = ("VendorID", "RatecodeID", "payment_type", *ROUTE)


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute row, missing and exact distinct counts, plus min and max, per month and trip column.

    Columns are profiled in groups of the same data type, so no lossy cast can merge two large
    integers. Each column is read once, and each task shuffles a given value only once.
    """
    data_types = dict.fromkeys(field.dataType for field in TRIP_SCHEMA)
    return union_by_name(
        _profile_type(nan_to_null(records), data_type) for data_type in data_types
    )


def _profile_type(records: DataFrame, data_type: DataType) -> DataFrame:
    columns = [field.name for field in TRIP_SCHEMA if field.dataType == data_type]
    value, null = col("value"), lit(None)
    number = (value if isinstance(data_type, NumericType) else null).cast("double")
    timestamp = (value if isinstance(data_type, TimestampNTZType) else null).cast(
        "timestamp_ntz"
    )
    return (
        records.unpivot(PERIOD, columns, "column_name", "value")
        .groupBy(PERIOD, "column_name", value)
        .count()
        .groupBy(PERIOD, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(value.isNull(), col("count")).otherwise(0)).alias(
                "missing_count"
            ),
            count(value).alias("distinct_count"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.min(timestamp).alias("min_time"),
            F.max(timestamp).alias("max_time"),
        )
    )


def count_keys(trips: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count trips per month and value for each of the given integer columns, including null."""
    return (
        trips.unpivot(PERIOD, list(columns), "column_name", "key_value")
        .groupBy(PERIOD, "column_name", "key_value")
        .agg(count("*").alias("trip_count"))
    )


def find_unlabelled_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return unlabelled codes and ids missing from the zone lookup, with their share of trips."""
    counts = checkpoint_frame(
        count_keys(trips, [dimension.source for dimension in DIMENSIONS])
    )
    column = col("column_name")
    value = col("key_value")
    has_label = coalesce(
        *(
            when(column == d.source, value.isin(*d.labels))
            for d in DIMENSIONS
            if d.labels
        ),
        lit(False),
    )
    return (
        counts.where(~has_label)
        .join(zones, column.isin(*ROUTE) & (value == col("LocationID")), "anti")
        .join(_month_totals(counts), [PERIOD, "column_name"])
        .select(
            *counts.columns,
            (col("trip_count") / col("month_trips")).alias("month_share"),
        )
    )


def measure_key_drift(
    trips: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Measure each month's distribution drift relative to the previous available month.

    ``share_shift`` is the total variation distance: 0 for identical distributions and 1 for
    disjoint ones.
    """
    counts = checkpoint_frame(count_keys(trips, columns))
    period_window = Window.partitionBy("column_name").orderBy(PERIOD)
    month_totals = _month_totals(counts).withColumns(
        {
            "before": lag(PERIOD).over(period_window),
            "after": lead(PERIOD).over(period_window),
        }
    )
    share = col("trip_count") / col("month_trips")
    # Add each share to its own month and subtract it from the next, so the sum is the change.
    signed_shares = explode_variants(
        {PERIOD: col(PERIOD), "previous_period": col("before"), "share": share},
        {PERIOD: col("after"), "previous_period": col(PERIOD), "share": -share},
    )
    group_cols = [PERIOD, "column_name", "previous_period"]
    in_one_month = col("months") == 1
    return (
        counts.join(month_totals, [PERIOD, "column_name"])
        .select("column_name", "key_value", signed_shares)
        .dropna(subset=group_cols)
        .groupBy(*group_cols, "key_value")
        .agg(F.sum("share").alias("change"), count("*").alias("months"))
        .groupBy(*group_cols)
        .agg(
            (F.sum(F.abs("change")) / 2).alias("share_shift"),
            count_if(in_one_month & (col("change") > 0)).alias("new_values"),
            count_if(in_one_month & (col("change") < 0)).alias("lost_values"),
        )
    )


def _month_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy(PERIOD, "column_name").agg(
        F.sum("trip_count").alias("month_trips")
    )
