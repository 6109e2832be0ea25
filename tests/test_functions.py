"""Test column expressions against equivalent Python computations."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starmart.functions import periods, wallclock
from starmart.functions.money import to_cents
from starmart.functions.values import fingerprint, parse_wall_time, to_exact_bigint
from tests.rows import parse_timestamp, settings

VALUE_COLUMN = "value"
TIMES = [
    parse_timestamp("2024-03-10 02:30:00.25"),
    parse_timestamp("2023-11-05 01:30"),
    parse_timestamp("2011-12-30 12:00"),
    parse_timestamp("1969-12-31 23:59:59.999999"),
    parse_timestamp("1582-10-10 05:00"),
    parse_timestamp("0001-01-01 00:00"),
    parse_timestamp("9999-12-31 23:59:59.999999"),
]


def evaluate(spark, expression, values):
    df = spark.createDataFrame(pa.table({VALUE_COLUMN: values}), _infer_schema(values))
    return df.select(expression).toArrow().column(0).to_pylist()


def _infer_schema(values):
    return f"{VALUE_COLUMN} timestamp_ntz" if isinstance(values[0], datetime) else None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, zone):
    time_col = col(VALUE_COLUMN)
    cases = [
        (
            wallclock.hour_start(time_col),
            lambda t: t.replace(minute=0, second=0, microsecond=0),
        ),
        (wallclock.hour_id(time_col), lambda t: int(f"{t.year}{t:%m%d%H}")),
        (
            wallclock.epoch_micros(time_col),
            lambda t: (t - parse_timestamp("1970-01-01")) // timedelta.resolution,
        ),
        (
            wallclock.timestamp_from_day_micros(
                time_col.cast("date"), wallclock.micros_of_day(time_col)
            ),
            lambda t: t,
        ),
        (periods.period_of(time_col), lambda t: t.isoformat()[:7]),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        for expression, reference_fn in cases:
            assert evaluate(spark, expression, TIMES) == [
                reference_fn(t) for t in TIMES
            ]


def test_time_bucket_floors_negative_values(spark):
    values = [-31, -30, -1, 0, 29, 30, 2**62 + 1]
    buckets = evaluate(spark, wallclock.time_bucket(col(VALUE_COLUMN), 30), values)
    assert buckets == [value // 30 for value in values]


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts = [n / 1000 for n in range(-3000, 3000, 5)] + [
        0.0049999999999999994,
        1e9,
        -1e9,
    ]
    expected = [
        int(Decimal(amount * 100).quantize(1, ROUND_HALF_UP)) for amount in amounts
    ]
    assert evaluate(spark, to_cents(VALUE_COLUMN), amounts) == expected


def test_to_cents_returns_zero_for_invalid_amounts(spark):
    invalid_amounts = [math.nan, None, math.inf, -1e300, 1e9 + 1]
    assert evaluate(spark, to_cents(VALUE_COLUMN), invalid_amounts) == [0] * len(
        invalid_amounts
    )


def test_parse_wall_time_accepts_only_complete_valid_timestamps(spark):
    # The malformed strings are synthetic test data.
    cases = {
        " 2024-02-29T02:30:00.5 ": parse_timestamp("2024-02-29 02:30:00.5"),
        "2024-03-10 02:30:00": parse_timestamp("2024-03-10 02:30"),
        "2023-02-29 00:00:00": None,
        "2024-03-10": None,
        "2024-03-10 02:30": None,
        "2024-03-10 23:59:60": None,
        "2024-03-10 02:30:00+01:00": None,
        "0000-01-01 00:00:00": None,
        "": None,
    }
    assert evaluate(spark, parse_wall_time(col(VALUE_COLUMN)), list(cases)) == list(
        cases.values()
    )


def test_to_exact_bigint_accepts_only_whole_numbers_in_range(spark):
    cases = {
        2.0: 2,
        -(2.0**63): -(2**63),
        2.0**63: None,
        1.5: None,
        math.inf: None,
        math.nan: None,
    }
    assert evaluate(spark, to_exact_bigint(col(VALUE_COLUMN)), list(cases)) == list(
        cases.values()
    )


def test_previous_period_crosses_year_boundary(spark):
    previous = periods.previous_period(col(VALUE_COLUMN))
    assert evaluate(spark, previous, ["2024-01", "2024-10"]) == ["2023-12", "2024-09"]


def test_fingerprint_distinguishes_null_positions(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (NULL, 1), (NULL, NULL) AS t (a, b)"
    )
    assert df.select(fingerprint("a", "b")).distinct().count() == 3
