"""Test that incrementally loaded tables tolerate out-of-order loads, replays and restarts."""

from datetime import date
from itertools import permutations

import pytest

from starmart.history.appended import FactHistory
from starmart.history.by_time import TripsByDay, write_hourly_star
from starmart.history.locations import LocationDimension, update_versions
from starmart.history.reissues import IssueHistory, as_first_issue
from starmart.history.restatement import RestatedSummary
from starmart.reports.revenue import summarize_zone_days
from starmart.schema import PERIOD
from starmart.sinks.ledger import MonthLedger
from starmart.sinks.partitioned import PartitionedTable
from tests.rows import (
    parse_timestamp,
    list_data_files,
    make_df,
    make_month_records,
    make_trips_with_totals,
    make_records_df,
    collect_sorted_rows,
    trip,
    make_zones_df,
)

MARKET_ZONES = [(20, "South", "Market", "Outer")]


def make_month_df(spark, period, *totals):
    return make_records_df(
        spark, make_month_records(period, make_trips_with_totals(*totals))
    )


def make_zone_rename_df(spark, revision_id, zone_name, effective_date, zone=20):
    base_schema = "revision_id long, LocationID long, Borough string, Zone string, service_zone string"
    row = (
        revision_id,
        zone,
        "South",
        zone_name,
        "Outer",
        parse_timestamp(effective_date),
    )
    return make_df(spark, [row], f"{base_schema}, effective_at timestamp_ntz")


def test_append_keeps_keys_contiguous_and_ignores_uncommitted_load(
    spark, tmp_path, monkeypatch
):
    history = FactHistory(spark, str(tmp_path))
    history.append(make_month_df(spark, "2024-01", 1, 2, 1))
    january_files = list_data_files(tmp_path)

    def fail_commit(*_):
        raise ConnectionError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(MonthLedger, "record", fail_commit)
        history.append(make_month_df(spark, "2024-02", 3, 4))
    assert history.read().count() == 2

    assert history.append(make_month_df(spark, "2024-03", 5)) == ["2024-03"]
    retry_df = make_month_df(spark, "2024-02", 3, 4).union(
        make_month_df(spark, "2024-01", 9)
    )
    assert history.append(retry_df) == ["2024-02"]
    assert collect_sorted_rows(history.read(), "trip_key", "total_amount") == list(
        enumerate([1, 2, 5, 3, 4])
    )
    assert set(january_files) <= set(list_data_files(tmp_path))


def test_merge_replaces_month_only_for_higher_issue_number(spark, tmp_path):
    def make_issue_df(issue_no, period, *totals):
        return as_first_issue(make_month_df(spark, period, *totals)).replace(
            1, issue_no, "issue_no"
        )

    history = IssueHistory(spark, str(tmp_path))
    history.merge(
        make_issue_df(1, "2024-01", 1).union(make_issue_df(1, "2024-02", 2, 3, 4))
    )
    january_files = list_data_files(tmp_path / f"{PERIOD}=2024-01")
    assert history.merge(make_issue_df(3, "2024-02", 5)) == ["2024-02"]
    assert history.merge(make_issue_df(2, "2024-02", 6)) == []
    assert history.merge(
        make_issue_df(3, "2024-02", 7).union(make_issue_df(2, "2024-03", 8))
    ) == ["2024-03"]
    assert collect_sorted_rows(history.read(), "total_amount", "issue_no") == [
        (1, 1),
        (5, 3),
        (8, 2),
    ]
    assert list_data_files(tmp_path / f"{PERIOD}=2024-01") == january_files


def test_location_dimension_ignores_older_and_replayed_revisions(spark, tmp_path):
    dimension = LocationDimension(spark, str(tmp_path))
    dimension.add_observed(make_month_df(spark, "2024-01", 1))
    dimension.add_listed(make_zones_df(spark, MARKET_ZONES))
    outcomes = collect_sorted_rows(dimension.read(), "LocationID", "outcome")
    assert outcomes == [(20, "unchanged"), (21, "inferred")]

    newer_df = make_zone_rename_df(spark, 1, "Newer", "2024-02-01")
    backdated_df = make_zone_rename_df(spark, 2, "Older", "2024-01-01")
    for batch_df in (
        newer_df,
        backdated_df,
        newer_df,
        make_zone_rename_df(spark, 3, "Quay", "2024-01-01", zone=21),
    ):
        dimension.apply_revisions(batch_df)
    assert collect_sorted_rows(dimension.read(), "Zone", "revision_id", "outcome") == [
        ("Newer", 1, "updated"),
        ("Quay", 3, "inserted"),
    ]


def test_backdated_revision_turns_noop_revision_into_new_version(spark, tmp_path):
    zones_df = make_zones_df(spark, MARKET_ZONES)
    output_dir = str(tmp_path)
    assert (
        update_versions(
            zones_df, make_zone_rename_df(spark, 1, "Market", "2024-03-01"), output_dir
        ).count()
        == 1
    )
    versions_df = update_versions(
        zones_df, make_zone_rename_df(spark, 2, "Bazaar", "2024-02-01"), output_dir
    )
    assert collect_sorted_rows(
        versions_df, "version_no", "Zone", "valid_from", "valid_to"
    ) == [
        (1, "Market", None, parse_timestamp("2024-02-01")),
        (2, "Bazaar", parse_timestamp("2024-02-01"), parse_timestamp("2024-03-01")),
        (3, "Market", parse_timestamp("2024-03-01"), None),
    ]


@pytest.mark.parametrize("order", list(permutations(["2024-01", "2024-02"])))
def test_daily_load_merges_late_records_and_is_idempotent(spark, tmp_path, order):
    trips = [trip(parse_timestamp("2024-01-31 23:50")), trip(None)]
    daily_table = TripsByDay(spark, str(tmp_path))
    for period in (*order, order[0]):
        daily_table.load(make_records_df(spark, make_month_records(period, trips)))
    assert collect_sorted_rows(daily_table.summary()) == [
        (date(2024, 1, 31), 2, 2, 1, 0, 2000),
        (None, 2, 2, 0, 0, 2000),
    ]


def test_month_reload_moves_trip_to_corrected_date(spark, tmp_path):
    daily_table = TripsByDay(spark, str(tmp_path))
    daily_table.load(
        make_records_df(
            spark, make_month_records("2024-02", [trip(parse_timestamp("2024-01-05"))])
        )
    )
    for pickups in (
        [parse_timestamp("2024-01-05"), None],
        [parse_timestamp("2024-01-06")],
    ):
        daily_table.load(
            make_records_df(spark, make_month_records("2024-01", map(trip, pickups)))
        )
    stored_rows = collect_sorted_rows(daily_table.read(), PERIOD, "pickup_date")
    assert stored_rows == [("2024-01", date(2024, 1, 6)), ("2024-02", date(2024, 1, 5))]


def test_restated_summary_matches_full_rebuild_after_retry(
    spark, tmp_path, monkeypatch
):
    def make_trips_on(*days):
        return [
            trip(day and parse_timestamp(f"2024-01-0{day}"), tip_amount=n)
            for n, day in enumerate(days)
        ]

    zones_df = make_zones_df(spark)
    late_records = make_month_records("2024-02", make_trips_on(2, 9))
    summary = RestatedSummary(spark, str(tmp_path), zones_df)
    summary.apply(
        as_first_issue(
            make_records_df(
                spark,
                make_month_records("2024-01", make_trips_on(1, 2, None)),
                late_records,
            )
        )
    )
    unaffected_files = list_data_files(
        tmp_path / "daily_zone_summary" / "pickup_date=2024-01-09"
    )
    january_records = make_month_records("2024-01", make_trips_on(2, 2, 3))
    reissue_df = make_records_df(spark, january_records).selectExpr(
        "*", "2 AS issue_no"
    )
    original_replace_where = PartitionedTable.replace_where

    def write_then_fail(*args):
        original_replace_where(*args)
        raise ConnectionError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "replace_where", write_then_fail)
        summary.apply(reissue_df)
    changes = collect_sorted_rows(
        summary.apply(reissue_df), "pickup_date", "change_kind", "new_trips"
    )
    assert [row[1:] for row in changes] == [
        ("deleted", 0),
        ("updated", 3),
        ("inserted", 1),
        ("deleted", 0),
    ]
    rebuilt_df = summarize_zone_days(
        make_records_df(spark, january_records, late_records), zones_df
    )
    assert collect_sorted_rows(summary.read()) == collect_sorted_rows(rebuilt_df)
    files = list_data_files(tmp_path)
    assert unaffected_files and set(unaffected_files) < set(files)
    assert summary.apply(reissue_df).isEmpty() and list_data_files(tmp_path) == files


def test_hourly_facts_reference_hour_dimension(spark, tmp_path):
    trips = [
        trip(parse_timestamp("2024-03-10 02:30"), parse_timestamp("2024-03-10 03:05")),
        trip(None, parse_timestamp("2024-03-10 02:00")),
    ]
    hours_df = write_hourly_star(
        make_records_df(spark, make_month_records("2024-03", trips)), str(tmp_path)
    )
    facts_df = spark.read.parquet(str(tmp_path / "fact_table"))
    two_am_id, three_am_id = 2024031002, 2024031003
    assert collect_sorted_rows(facts_df, "pickup_hour_id", "dropoff_hour_id") == [
        (two_am_id, three_am_id),
        (None, two_am_id),
    ]
    assert collect_sorted_rows(hours_df, "hour_id", "pickups", "dropoffs") == [
        (two_am_id, 1, 1),
        (three_am_id, 0, 1),
    ]
