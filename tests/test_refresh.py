"""Tests for the full refresh, from monthly source files to the six published tables."""

import math
from datetime import date
from uuid import uuid4

import pyarrow as pa
import pytest

from starmart.errors import BadSourceError, StarmartError, TargetBusyError
from starmart.jobs.daily import run_daily_refresh, read_run_log
from starmart.jobs.preview import preview_refresh
from starmart.jobs.refresh import refresh
from starmart.plans.star import TABLE_KEYS, join_dimensions, prepare_star, drop_period
from starmart.schema import DROPOFF, PERIOD, PICKUP
from starmart.sinks.manifest import read_manifest
from starmart.sinks.versions import VersionedWarehouse
from starmart.sinks.warehouse import CatalogWarehouse, FolderWarehouse
from starmart.sources.landing import read_landing
from tests.rows import (
    TRIP_ARROW_SCHEMA,
    ZONES,
    parse_timestamp,
    list_data_files,
    make_trips_with_totals,
    with_column_types,
    collect_sorted_rows,
    trip,
    write_lookup,
    write_month,
    make_zones_df,
)

LATER = date(2025, 1, 1)

# Pickup, dropoff, rate code, pickup id, dropoff id, payment code and fare.
EXAMPLE_ROWS = [
    ("2023-03-06 08:15", "2023-03-06 08:40", 2, 10, 20, 1, 70.0),
    ("2023-03-05 23:50", "2023-03-06 00:10", 1, 20, 21, 2, 12.5),
    ("2023-03-06 08:15", "2023-03-06 08:40", 2, 10, 20, 1, 70.0),
    ("2023-03-12 02:30", "2023-03-12 03:05", None, 30, 31, 0, 20.0),
    ("2023-03-12 02:30", "2023-03-12 03:05", None, 30, 31, 0, 20.0),
    ("2022-12-31 23:55", "2023-01-01 00:20", 99, 31, 10, 5, 30.0),
    ("2023-03-06 08:15", "2023-03-06 08:40", 2, 10, 20, 1, -70.0),
    ("2023-03-31 10:00", "2023-03-31 09:00", 7, 999, None, 9, 5.0),
    (None, "2023-03-15 12:00", 1, 21, 20, None, 8.0),
]
EXAMPLE_COLUMNS = (
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
)
EXAMPLE_TRIPS = [
    trip(
        pickup and parse_timestamp(pickup),
        parse_timestamp(dropoff),
        **dict(zip(EXAMPLE_COLUMNS, rest)),
    )
    for pickup, dropoff, *rest in EXAMPLE_ROWS
]
STRING_TIMESTAMP_ARROW_SCHEMA = with_column_types(
    TRIP_ARROW_SCHEMA, **{PICKUP: pa.string(), DROPOFF: pa.string()}
)


class RefreshEnvironment:
    """Test environment with a landing directory, a zone lookup and a target warehouse."""

    def __init__(self, spark, base_dir):
        self.source = str(base_dir / "source")
        self.lookup = write_lookup(base_dir / "zones.csv")
        self.target = FolderWarehouse(spark, str(base_dir / "target"))

    def refresh(self, as_of=LATER, **options):
        return refresh(self.source, self.lookup, self.target, as_of, **options)

    def tables(self):
        return {name: self.target.read(name) for name in TABLE_KEYS}

    def contents(self):
        return {name: collect_sorted_rows(df) for name, df in self.tables().items()}


@pytest.fixture
def site(spark, tmp_path):
    return RefreshEnvironment(spark, tmp_path)


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    """Return an environment with the example trips already published."""
    env = RefreshEnvironment(spark, tmp_path_factory.mktemp("worked"))
    write_month(env.source, "2023-03", EXAMPLE_TRIPS)
    env.refresh()
    return env


def make_failing_listener(times):
    failures = [ConnectionError("stopped by the test")] * times

    def listener(table):
        if table.order == 3 and failures:
            raise failures.pop()

    return listener


def test_fact_table_keeps_first_occurrences_in_file_order(worked):
    keys = (
        "rate_code_id",
        "pickup_location_id",
        "dropoff_location_id",
        "payment_type_id",
    )
    facts = collect_sorted_rows(
        worked.tables()["fact_table"], "trip_id", "datetime_id", *keys, "fare_amount"
    )
    assert facts == [
        (n, n, *EXAMPLE_ROWS[index][2:])
        for n, index in enumerate((0, 1, 3, 5, 6, 7, 8))
    ]


def test_datetime_dim_has_date_parts_for_each_trip(worked):
    assert collect_sorted_rows(
        worked.target.read("datetime_dim").drop(PICKUP, DROPOFF)
    ) == [
        (0, 8, 6, 3, 2023, 0, 8, 6, 3, 2023, 0),
        (1, 23, 5, 3, 2023, 6, 0, 6, 3, 2023, 0),
        (2, 2, 12, 3, 2023, 6, 3, 12, 3, 2023, 6),
        (3, 23, 31, 12, 2022, 5, 0, 1, 1, 2023, 6),
        (4, 8, 6, 3, 2023, 0, 8, 6, 3, 2023, 0),
        (5, 10, 31, 3, 2023, 4, 9, 31, 3, 2023, 4),
        (6, None, None, None, None, None, 12, 15, 3, 2023, 2),
    ]


def test_small_dimensions_contain_observed_keys_in_sorted_order(worked):
    def read_rows(name):
        return [tuple(row) for row in worked.target.read(name).collect()]

    known_zones = [
        (10, "North", "Airfield"),
        (20, "South", "Market"),
        (21, "South", "Market"),
    ]
    unnamed_zone = (31, "Unknown", None)
    rates = [(1, "Standard rate"), (2, "JFK"), (7, None), (99, "Unknown")]
    payments = [
        (0, "Unknown"),
        (1, "Credit card"),
        (2, "Cash"),
        (5, "Unknown"),
        (9, None),
    ]
    assert read_rows("rate_code_dim") == [*rates, (None, None)]
    assert read_rows("payment_type_dim") == [*payments, (None, None)]
    assert read_rows("dropoff_location_dim") == [
        *known_zones,
        unnamed_zone,
        (None, None, None),
    ]
    pickup_zones = [
        *known_zones,
        (30, "Unknown", "NV"),
        unnamed_zone,
        (999, None, None),
    ]
    assert read_rows("pickup_location_dim") == pickup_zones


def test_dimension_joins_preserve_fact_rows(worked):
    joined_df = join_dimensions(worked.tables())
    fact_df = worked.target.read("fact_table").drop("datetime_id")
    assert collect_sorted_rows(joined_df, *fact_df.columns) == collect_sorted_rows(
        fact_df
    )
    assert set(collect_sorted_rows(joined_df, "dimensions_matched")) == {(5,)}


def test_string_timestamps_float_codes_and_duplicates_do_not_affect_output(
    site, worked
):
    legacy_trips = [dict(row) for row in EXAMPLE_TRIPS * 2]
    for n, row in enumerate(legacy_trips):
        for column in (PICKUP, DROPOFF):
            row[column] = row[column] and row[column].isoformat(" T"[n % 2])
    legacy_trips[4]["RatecodeID"] = math.nan
    write_month(
        site.source,
        "2023-03",
        legacy_trips,
        with_column_types(STRING_TIMESTAMP_ARROW_SCHEMA, RatecodeID=pa.float64()),
    )
    site.refresh()
    assert site.contents() == worked.contents()


def test_deduplication_compares_extra_columns(site):
    note_field = pa.field("meter.note", pa.string())
    trips = [
        {**row, note_field.name: "reset" if n == 2 else None}
        for n, row in enumerate(EXAMPLE_TRIPS)
    ]
    write_month(site.source, "2023-03", trips, TRIP_ARROW_SCHEMA.append(note_field))
    assert site.refresh().tables[-1] == (6, "fact_table", 8)


def test_overwriting_source_with_empty_file_truncates_all_tables(site, worked):
    write_month(site.source, "2023-03", EXAMPLE_TRIPS)
    site.refresh()
    write_month(site.source, "2023-03", [])
    assert [table.rows for table in site.refresh().tables] == [0] * 6
    for name, table in site.tables().items():
        assert table.isEmpty()
        assert table.schema == worked.target.read(name).schema


@pytest.mark.parametrize("fault", ["missing column", "bad timestamp", "repeated id"])
def test_invalid_input_fails_before_any_table_is_written(site, worked, fault):
    site.target = worked.target
    files_before = list_data_files(site.target.folder)
    if fault == "missing column":
        write_month(site.source, "2023-04", [trip()], TRIP_ARROW_SCHEMA.remove(3))
    elif fault == "bad timestamp":
        write_month(
            site.source,
            "2023-04",
            [trip("2023-04-31 10:00:00", "")],
            STRING_TIMESTAMP_ARROW_SCHEMA,
        )
    else:
        write_month(site.source, "2023-04", [trip()])
        write_lookup(site.lookup, [*ZONES, ZONES[0]])
    with pytest.raises(BadSourceError):
        site.refresh()
    assert list_data_files(site.target.folder) == files_before
    assert read_manifest(site.target).period == "2023-03"


def test_refresh_retries_once_then_raises(site, worked):
    write_month(
        site.source,
        "2023-02",
        make_trips_with_totals(1, 2, PULocationID=40, DOLocationID=40),
    )
    site.refresh()
    write_month(site.source, "2023-03", EXAMPLE_TRIPS)
    with pytest.raises(ConnectionError):
        site.refresh(on_loaded=make_failing_listener(times=2))
    assert read_manifest(site.target) is None
    site.refresh(on_loaded=make_failing_listener(times=1))
    assert read_manifest(site.target).period == "2023-03"
    assert site.contents() == worked.contents()


def test_skip_unchanged_reloads_only_after_input_change_or_failed_load(site):
    def refresh_and_count_tables(**options):
        return len(site.refresh(skip_unchanged=True, **options).tables)

    write_month(site.source, "2023-03", make_trips_with_totals(1))
    assert refresh_and_count_tables() == 6
    published_files = list_data_files(site.target.folder)
    write_month(site.source, "2023-02", make_trips_with_totals(9))
    assert refresh_and_count_tables() == 0
    assert list_data_files(site.target.folder) == published_files

    write_lookup(site.lookup, [(20, "South", "Renamed", "Outer")])
    assert refresh_and_count_tables() == 6
    write_month(site.source, "2023-03", make_trips_with_totals(2))
    with pytest.raises(ConnectionError):
        refresh_and_count_tables(retries=0, on_loaded=make_failing_listener(times=1))
    assert refresh_and_count_tables() == 6
    joined_df = join_dimensions(site.tables())
    assert collect_sorted_rows(joined_df, "pickup_location_zone", "total_amount") == [
        ("Renamed", 2)
    ]


def test_concurrent_refresh_is_rejected(site):
    write_month(site.source, "2023-03", [trip()])
    checked_tables = []

    def attempt_concurrent_refresh(table):
        with pytest.raises(TargetBusyError):
            site.refresh()
        checked_tables.append(table.name)

    site.refresh(on_loaded=attempt_concurrent_refresh)
    assert checked_tables == list(TABLE_KEYS)


def test_catalog_target_creates_namespace_and_replaces_only_star_tables(
    spark, site, worked
):
    site.target = CatalogWarehouse(spark, f"trips_{uuid4().hex}")
    for name in ("fact_table", "bystander"):
        site.target.replace(name, spark.range(2))
    write_month(site.source, "2023-03", EXAMPLE_TRIPS)
    site.refresh()
    assert site.contents() == worked.contents()
    assert site.target.read("bystander").count() == 2


def test_daily_refresh_logs_each_run_outcome(site):
    write_month(site.source, "2023-03", EXAMPLE_TRIPS)
    assert not run_daily_refresh(
        site.source, site.lookup, site.target, date(2023, 2, 28)
    )
    assert list_data_files(site.target.folder) == []
    assert run_daily_refresh(site.source, site.lookup, site.target, date(2023, 3, 1))
    write_lookup(site.lookup, [*ZONES, ZONES[0]])
    with pytest.raises(BadSourceError):
        run_daily_refresh(site.source, site.lookup, site.target, date(2023, 3, 2))
    fact_log_df = read_run_log(site.target).where("table_name = 'fact_table'")
    assert collect_sorted_rows(
        fact_log_df, "as_of", PERIOD, "row_count", "succeeded", "failure"
    ) == [
        (date(2023, 2, 28), None, 0, False, "NoMonthError"),
        (date(2023, 3, 1), "2023-03", 7, True, None),
        (date(2023, 3, 2), None, 0, False, "BadSourceError"),
    ]


def test_prepared_star_is_isolated_from_source_changes(spark, site, worked):
    write_month(site.source, "2023-03", EXAMPLE_TRIPS)
    star = prepare_star(read_landing(spark, site.source), make_zones_df(spark))
    write_month(
        site.source, "2023-03", make_trips_with_totals(*range(9), PULocationID=40)
    )
    assert {
        name: collect_sorted_rows(df) for name, df in drop_period(star).items()
    } == worked.contents()


def test_preview_reports_changes_without_modifying_target(site, tmp_path):
    def collect_changes():
        changes_df = preview_refresh(site.source, site.lookup, site.target, LATER)
        return collect_sorted_rows(
            changes_df, "table_name", "change_kind", "row_key", "total_amount"
        )

    def get_target_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in (tmp_path / "target").rglob("*")
        }

    write_month(site.source, "2023-03", make_trips_with_totals(1, 2, 3))
    assert [row[1] for row in collect_changes()] == ["added"] * 7
    assert get_target_mtimes() == {}
    site.refresh()
    published_mtimes = get_target_mtimes()

    write_month(
        site.source,
        "2023-03",
        make_trips_with_totals(3, 1, 1) + make_trips_with_totals(2, payment_type=None),
    )
    assert collect_changes() == [
        ("fact_table", "added", 2, 2.0),
        ("fact_table", "removed", 1, 2.0),
        ("payment_type_dim", "added", None, None),
    ]
    write_lookup(site.lookup, [*ZONES, ZONES[0]])
    with pytest.raises(BadSourceError):
        collect_changes()
    assert get_target_mtimes() == published_mtimes


def test_versions_publish_atomically_and_roll_back_without_source_data(
    spark, site, worked
):
    site.target = VersionedWarehouse(spark, site.target.folder)
    write_month(site.source, "2023-03", EXAMPLE_TRIPS)
    site.refresh()
    write_month(site.source, "2023-03", [])
    write_month(site.source, "2023-04", make_trips_with_totals(7))
    with pytest.raises(ConnectionError):
        site.refresh(retries=0, on_loaded=make_failing_listener(times=1))
    assert site.contents() == worked.contents()
    with pytest.raises(StarmartError, match="no version 2"):
        site.target.roll_back(2)
    site.refresh()
    assert collect_sorted_rows(site.target.read("fact_table"), "total_amount") == [(7,)]

    other_session_target = VersionedWarehouse(spark.newSession(), site.target.folder)
    assert other_session_target.roll_back() == 1
    assert site.target.versions() == [(1, "2023-03", True), (2, "2023-04", False)]
    assert (site.contents(), read_manifest(site.target).period) == (
        worked.contents(),
        "2023-03",
    )
