"""Test the scans, shuffles and broadcasts in physical query plans."""

import re

import pytest

from starmart.catalog import QUERIES
from starmart.plans.star import assign_trip_ids
from starmart.schema import PERIOD
from starmart.sources.tables import read_records

TRIP_SCALE_QUERIES = [
    "fact_table",
    "join_star",
    "cross_month_duplicates",
    "route_travel_times",
    "peak_trips_in_progress",
    "next_pickup_wait",
    "shareable_trips",
    "trips_zone_as_of",
]


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def explain(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("name", TRIP_SCALE_QUERIES)
def test_trip_queries_avoid_single_partition_nested_loop_joins_and_python_udfs(
    spark, small_data, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, small_data))
    assert "isFinalPlan=true" in plan
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|InPandas", plan
    )


def test_assign_trip_ids_scans_once_and_pushes_down_period_filter(
    spark, small_data, final_plan
):
    month_df = read_records(spark, small_data).where(f"{PERIOD} = '2024-03'")
    plan = final_plan(assign_trip_ids(month_df))
    assert plan.count("FileScan") == 1
    assert f"EqualTo({PERIOD},2024-03)" in plan


def test_rate_code_dim_scans_once_and_prunes_columns(spark, small_data, final_plan):
    plan = final_plan(QUERIES["rate_code_dim"](spark, small_data))
    assert f"ReadSchema: struct<{PERIOD}:string,RatecodeID:bigint>" in plan
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Window [")) == (
        1,
        2,
        1,
    )


def test_trip_filter_is_pushed_down_through_deduplication(
    spark, small_data, final_plan
):
    plan = final_plan(
        QUERIES["dedup_keep_first"](spark, small_data).where("passenger_count = 1")
    )
    assert "EqualTo(passenger_count,1)" in plan
