"""Tests that compare approximate aggregates with exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from starmart.reports import queries
from starmart.reports.estimates import (
    PERCENTILES,
    QUANTILE_COLUMNS,
    DistinctSketches,
    estimate_quantiles,
)
from starmart.schema import PERIOD, ROUTE, TRIP_COLUMNS
from tests.compare import fetch_sql_rows
from tests.rows import (
    make_month_records,
    make_trips_with_totals,
    make_records_df,
    collect_sorted_rows,
)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, data):
    groups = defaultdict(list)
    for column in QUANTILE_COLUMNS:
        for period, value in fetch_sql_rows(
            data, f"SELECT {PERIOD}, {column} FROM trips ORDER BY 2"
        ):
            if value is not None and math.isfinite(value):
                groups[period, column].append(value)
                groups[None, column].append(value)
    actual = collect_sorted_rows(queries.approx_measure_quantiles(spark, data))
    assert len(actual) == len(groups) * len(PERCENTILES)
    for period, column, percentile, count, estimate in actual:
        values = groups[period, column]
        assert count == len(values)
        ranks = (
            rank for rank, value in enumerate(values, start=1) if value == estimate
        )
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 1000 + 1
        )


def test_rank_error_bound_holds_when_full_sketches_are_merged(spark):
    row_count = 2_000_000
    records_df = spark.range(1, row_count + 1, numPartitions=40).select(
        lit("2024-01").alias(PERIOD),
        col("id").cast("double").alias("rank"),
        lit(math.nan).alias("never_given"),
    )
    actual = collect_sorted_rows(
        estimate_quantiles(records_df, ["rank", "never_given"]), "pct", "estimate"
    )
    assert len(actual) == 2 * len(PERCENTILES)
    assert all(
        abs(rank - row_count * percentile / 100) <= row_count / 1000
        for percentile, rank in actual
    )


def test_distinct_counts_are_within_five_percent(spark, data):
    records_by_month = defaultdict(list)
    for period, *record in fetch_sql_rows(
        data, "SELECT * EXCLUDE (source_pos) FROM records"
    ):
        records_by_month[period].append(tuple(record))

    def count_distinct(records):
        routes = {
            tuple(record[TRIP_COLUMNS.index(column)] for column in ROUTE)
            for record in records
        }
        return len(set(records)), sum(None not in route for route in routes)

    actual = collect_sorted_rows(queries.approx_distinct_records(spark, data))
    assert [row[:2] for row in actual] == [
        (month, len(records_by_month[month])) for month in sorted(records_by_month)
    ]
    cumulative_records = []
    for period, _, *estimates in actual:
        cumulative_records += records_by_month[period]
        exact_counts = [
            *count_distinct(records_by_month[period]),
            *count_distinct(cumulative_records),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_cumulative_estimates_use_only_stored_sketches(spark, tmp_path):
    sketches = DistinctSketches(spark, str(tmp_path))
    trips_by_month = {
        "2024-02": make_trips_with_totals(2, 3),
        "2024-01": make_trips_with_totals(1, 2),
        "2023-12": make_trips_with_totals(1, PULocationID=None),
    }
    for period, trips in trips_by_month.items():
        sketches.update(make_records_df(spark, make_month_records(period, trips)))
    assert collect_sorted_rows(sketches.estimates()) == [
        ("2023-12", 1, 1, 0, 1, 0),
        ("2024-01", 2, 2, 1, 3, 1),
        ("2024-02", 2, 2, 1, 4, 1),
    ]


def test_frequent_routes_match_exact_counts_at_or_above_threshold(spark, data):
    routes = fetch_sql_rows(data, "SELECT PULocationID, DOLocationID FROM trips")
    counts = Counter(route for route in routes if None not in route)
    total = counts.total()
    expected = [
        (*route, count, total)
        for route, count in counts.items()
        if count >= total / 500
    ]
    assert collect_sorted_rows(queries.approx_frequent_routes(spark, data)) == sorted(
        expected
    )
