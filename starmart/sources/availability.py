"""Availability of monthly files at the publisher, and coverage of the months received."""

import re
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    regexp_extract,
    sequence,
    struct,
    when,
)

from starmart.functions.periods import (
    FILE_PREFIX,
    FILE_SUFFIX,
    PERIOD_PATTERN,
    file_name,
    months_apart,
    period_of,
    period_start,
    previous_period,
)
from starmart.schema import PERIOD

_HTTP_OK = 200


def filter_month_checks(checks: DataFrame, base_url: str) -> DataFrame:
    """Filter to checks of exact monthly file URLs, and derive their month and ``found`` flag."""
    pattern = rf"\A{re.escape(base_url + FILE_PREFIX)}({PERIOD_PATTERN}){re.escape(FILE_SUFFIX)}\z"
    return checks.where(col("url").rlike(pattern)).select(
        regexp_extract("url", pattern, 1).alias(PERIOD),
        "checked_at",
        col("status_code").eqNullSafe(_HTTP_OK).alias("found"),
    )


def latest_month_by_day(
    checks: DataFrame, base_url: str, start: date, end: date
) -> DataFrame:
    """Return the month that a refresh would fetch on each day from ``start`` to ``end``.

    A month is available if its latest check succeeded; on a timestamp tie, one success is enough.
    Each day gets the latest available month not after its own, or nulls if there is none.
    Checks are first aggregated to one state per month and day, so the size of all later steps
    does not depend on the number of checks.
    """
    daily_states = (
        filter_month_checks(checks, base_url)
        .withColumn("day", greatest(col("checked_at").cast("date"), lit(start)))
        .where(col("day") <= end)
        .groupBy(PERIOD, "day")
        .agg(F.max(struct("checked_at", "found"))["found"].alias("found"))
    )
    next_check_day = lead("day").over(Window.partitionBy(PERIOD).orderBy("day"))
    latest_available = (
        daily_states.withColumn(
            "until", coalesce(date_sub(next_check_day, 1), lit(end))
        )
        .where("found")
        .select(PERIOD, explode(sequence("day", "until")).alias("as_of"))
        .where(col(PERIOD) <= period_of(col("as_of")))
        .groupBy("as_of")
        .agg(F.max(PERIOD).alias(PERIOD))
    )
    date_spine = checks.sparkSession.range((end - start).days + 1).select(
        date_add(lit(start), col("id").cast("int")).alias("as_of")
    )
    return date_spine.join(latest_available, "as_of", "left").select(
        "as_of",
        PERIOD,
        concat(lit(base_url), file_name(col(PERIOD))).alias("url"),
        months_apart(period_start(col(PERIOD)), col("as_of")).alias("months_back"),
    )


def month_coverage(current_df: DataFrame, drifted_df: DataFrame) -> DataFrame:
    """Return one row per calendar month from the first to the last received, including gaps.

    Each row has the record counts for the current and drifted schemas, and the month that would be
    served for it. Records whose month is not a valid YYYY-MM from the year 1000 on are ignored.
    """
    is_current = col("is_current")
    monthly_counts = (
        current_df.select(PERIOD, lit(True).alias("is_current"))
        .union(drifted_df.select(PERIOD, lit(False)))
        .groupBy(col(PERIOD).alias("served_period"))
        .agg(
            count_if(is_current).alias("current"),
            count_if(~is_current).alias("drifted"),
        )
        .where(col("served_period").rlike(rf"\A(?!0){PERIOD_PATTERN}\z"))
        .withColumn("start", period_start(col("served_period")))
    )
    # An unpartitioned window is safe here because there is only one row per month.
    next_start = lead("start").over(Window.orderBy("start"))
    spans = monthly_counts.withColumn(
        "end", coalesce(add_months(next_start, -1), "start")
    )
    month_offsets = sequence(lit(0), months_apart(col("start"), col("end")))
    month_spine = spans.withColumn("age", explode(month_offsets))
    period = period_of(add_months("start", "age"))

    def zero_if_gap(count_col: str):
        return when(col("age") == 0, col(count_col)).otherwise(0)

    return month_spine.select(
        period.alias(PERIOD),
        previous_period(period).alias("previous_period"),
        file_name(period).alias("file_name"),
        zero_if_gap("current").alias("current_rows"),
        zero_if_gap("drifted").alias("drifted_rows"),
        "served_period",
    )
