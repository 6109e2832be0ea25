"""Property-based tests for star schema invariants, using generated monthly data."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.plans.dimensions import DIMENSIONS
from starmart.plans.star import DATETIME_DIM, FACT_TABLE, prepare_star
from starmart.schema import PICKUP, POSITION
from tests.rows import (
    parse_timestamp,
    make_month_records,
    make_records_df,
    collect_sorted_rows,
    trip,
    make_zones_df,
)

KEYS = st.sampled_from([None, 1, 20, 31, 999])
TRIPS = st.builds(
    trip,
    pickup=st.sampled_from([None, parse_timestamp("2024-03-10 02:30")]),
    extra=st.sampled_from([None, math.nan, 0.0, -0.0]),
    **{dimension.source: KEYS for dimension in DIMENSIONS},
)


def deduplicate_keep_first(trips):
    def get_dedup_key(row):
        return tuple(None if value != value else value for value in row.values())

    first_row_by_key = {}
    for row in trips:
        first_row_by_key.setdefault(get_dedup_key(row), row)
    return list(first_row_by_key.values())


@pytest.mark.parametrize("deliveries", [1, 2])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    trips=st.lists(TRIPS, min_size=20, max_size=60),
    spacing=st.sampled_from([1, 2**14, 2**50]),
    partitions=st.integers(1, 5),
)
def test_star_is_invariant_to_duplicates_position_gaps_and_partitioning(
    spark, deliveries, trips, spacing, partitions
):
    records = make_month_records("2024-03", trips + trips[::-1]) * deliveries
    spaced_records = [{**row, POSITION: row[POSITION] * spacing} for row in records]
    star = prepare_star(
        make_records_df(spark, spaced_records).repartition(partitions),
        make_zones_df(spark),
    )

    expected = list(enumerate(deduplicate_keep_first(trips)))
    facts = collect_sorted_rows(
        star[FACT_TABLE], "trip_id", *(dim.key for dim in DIMENSIONS)
    )
    assert facts == [
        (n, *(row[dim.source] for dim in DIMENSIONS)) for n, row in expected
    ]
    datetime_rows = collect_sorted_rows(star[DATETIME_DIM], "datetime_id", PICKUP)
    assert datetime_rows == [(n, row[PICKUP]) for n, row in expected]
    for dimension in DIMENSIONS:
        observed_keys = {row[dimension.source] for row in trips}
        dimension_keys = [row[dimension.key] for row in star[dimension.table].collect()]
        assert dimension_keys == sorted(
            observed_keys, key=lambda key: (key is None, key)
        )
