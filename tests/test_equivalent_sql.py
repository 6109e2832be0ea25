"""Tests that each query with equivalent DuckDB SQL returns exactly the same rows as that SQL."""

import pytest

from starmart.catalog import QUERIES
from starmart.equivalent_sql import load_equivalent_sql
from tests.ahead import run_checks_concurrently
from tests.compare import assert_matches_sql
from tests.rows import NO_BROADCAST_CONFIG, settings

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_equivalent_sql(query)
]

LOOKUP_JOIN_QUERIES = [
    "airport_traffic",
    "dedup_lineage",
    "join_star",
    "near_duplicate_clusters",
    "reissue_changes",
    "reversal_pairs",
    "route_fare_outliers",
    "trip_quarantine",
    "trips_zone_as_of",
]


@pytest.fixture(scope="module", params=["small_data", "awkward_data"])
def comparisons(request, spark):
    data_dir = request.getfixturevalue(request.param)
    yield from run_checks_concurrently(
        request, lambda name: assert_matches_sql(spark, QUERIES[name], data_dir)
    )


@pytest.fixture(scope="module")
def shuffled_comparisons(request, spark, awkward_data):
    isolated_session = spark.newSession()

    def check_query(name):
        assert_matches_sql(isolated_session, QUERIES[name], awkward_data)

    with settings(isolated_session, NO_BROADCAST_CONFIG):
        yield from run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", LOOKUP_JOIN_QUERIES)
def test_query_matches_equivalent_sql_without_broadcast_joins(
    shuffled_comparisons, name
):
    shuffled_comparisons[name].result()
