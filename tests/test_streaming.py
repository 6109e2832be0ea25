"""Tests that streaming output is unaffected by late files, batching, replays and restarts."""

import math
import os
from datetime import date

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from starmart.schema import PERIOD
from starmart.sinks.manifest import read_manifest
from starmart.sinks.partitioned import PartitionedTable
from starmart.sinks.warehouse import FolderWarehouse
from starmart.streaming.arrivals import read_arrivals
from starmart.streaming.dedup import DeduplicatedTable
from starmart.streaming.intake import ScreenedTrips
from starmart.streaming.refresh import get_raw_records_table, refresh_from_arrivals
from starmart.streaming.screening import DeliveryLog
from starmart.streaming.summaries import (
    BoroughRevenue,
    PickupSessions,
    DimensionMembers,
    HourlyDemand,
)
from tests.rows import (
    TRIP_WITH_NOTE_ARROW_SCHEMA,
    RAW_ARROW_SCHEMA,
    TRIP_ARROW_SCHEMA,
    parse_timestamp,
    corrupt_column,
    list_data_files,
    make_month_records,
    make_trips_with_totals,
    make_records_df,
    with_column_types,
    collect_sorted_rows,
    trip,
    drop_field,
    write_file,
    write_month,
    make_zones_df,
)

TWO, QUARTER_PAST, HALF_PAST = (
    parse_timestamp("2024-03-10 02:00", minutes=n) for n in (0, 15, 30)
)
OUT_OF_RANGE_PICKUP = parse_timestamp("2041-06-15 12:00")

# The late file contains a duplicate of a stored record and a pickup that merges two sessions.
EARLY_RECORDS = make_month_records(
    "2024-03", [trip(TWO, extra=None), trip(HALF_PAST), trip(OUT_OF_RANGE_PICKUP)]
)
LATE_RECORDS = [
    *make_month_records(
        "2024-03", [trip(TWO, extra=math.nan), trip(None, PULocationID=None)], start=3
    ),
    *make_month_records("2024-02", [trip(QUARTER_PAST)]),
]

TABLE_CASES = {
    "unique": (
        DeduplicatedTable,
        lambda df: df.groupBy(PERIOD).count(),
        [("2024-02", 1), ("2024-03", 4)],
    ),
    "demand": (
        HourlyDemand,
        lambda df: df,
        [(TWO, 20, 4, 4), (OUT_OF_RANGE_PICKUP, 20, 1, 1)],
    ),
    "members": (
        DimensionMembers,
        lambda df: df.where("table_name = 'pickup_location_dim'").drop("table_name"),
        [(20, "2024-02", "2024-03", 5), (None, "2024-03", "2024-03", 1)],
    ),
    "revenue": (
        lambda spark, folder: BoroughRevenue(spark, folder, make_zones_df(spark)),
        lambda df: df,
        [
            (date(2024, 3, 10), "South", 3, 3000),
            (OUT_OF_RANGE_PICKUP.date(), "South", 1, 1000),
            (None, None, 1, 1000),
        ],
    ),
    "spells": (
        PickupSessions,
        lambda df: df,
        [(20, TWO, HALF_PAST, 4), (20, OUT_OF_RANGE_PICKUP, OUT_OF_RANGE_PICKUP, 1)],
    ),
}


@pytest.mark.parametrize("kind", TABLE_CASES)
def test_batch_failing_after_write_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, kind
):
    make_table, transform, expected = TABLE_CASES[kind]
    input_dir = tmp_path / "inbox"
    method_name = "append" if kind == "unique" else "replace_partitions"
    original_write = getattr(PartitionedTable, method_name)

    def run_stream():
        table = make_table(spark, str(tmp_path / "table"))
        table.take_in(read_arrivals(spark, str(input_dir)))
        return collect_sorted_rows(transform(table.read()))

    def write_then_fail(table, df):
        original_write(table, df)
        if table.path.endswith("table"):
            raise ConnectionError("stopped by the test")

    write_file(input_dir / "early.parquet", EARLY_RECORDS, RAW_ARROW_SCHEMA)
    assert run_stream() != expected
    os.utime(
        write_file(input_dir / "late.parquet", LATE_RECORDS, RAW_ARROW_SCHEMA),
        (1e9, 1e9),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, method_name, write_then_fail)
        run_stream()
    assert run_stream() == expected
    assert run_stream() == expected


@pytest.mark.parametrize("kind", TABLE_CASES)
def test_result_is_independent_of_arrival_order_and_batching(spark, tmp_path, kind):
    make_table, transform, expected = TABLE_CASES[kind]
    for index, rows in enumerate([LATE_RECORDS, [], EARLY_RECORDS]):
        path = write_file(
            tmp_path / "inbox" / f"{index}.parquet", rows, RAW_ARROW_SCHEMA
        )
        os.utime(path, (1e9 + index, 1e9 + index))
    table = make_table(spark, str(tmp_path / "table"))
    table.take_in(read_arrivals(spark, str(tmp_path / "inbox"), bytes_per_batch=1))
    assert collect_sorted_rows(transform(table.read())) == expected


def test_replaying_older_batch_is_idempotent(spark, tmp_path):
    make_table, transform, expected = TABLE_CASES["members"]
    table = make_table(spark, str(tmp_path))
    for batch_id, rows in [(0, EARLY_RECORDS), (1, LATE_RECORDS), (0, EARLY_RECORDS)]:
        table.add_batch(make_records_df(spark, rows), batch_id)
    assert collect_sorted_rows(transform(table.read())) == expected


def test_streaming_refresh_publishes_latest_month(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = FolderWarehouse(spark, str(tmp_path / "target"))

    def run_refresh(**options):
        return refresh_from_arrivals(
            str(input_dir), make_zones_df(spark), target, **options
        )

    def inject_failure(_):
        raise ConnectionError("stopped by the test")

    def read_totals():
        return [
            total
            for _, total in collect_sorted_rows(
                target.read("fact_table"), "trip_id", "total_amount"
            )
        ]

    input_dir.mkdir()
    assert run_refresh() is None
    write_month(input_dir, "2024-01", make_trips_with_totals(3, 1, 3, 2))
    assert run_refresh().period == "2024-01"
    assert read_totals() == [3, 1, 2]

    published_files = list_data_files(target.folder)
    write_month(input_dir, "2023-12", make_trips_with_totals(9))
    assert run_refresh() is None
    assert list_data_files(target.folder) == published_files

    write_file(
        input_dir / "tail.parquet",
        make_month_records("2024-02", make_trips_with_totals(5, 4), start=10),
        RAW_ARROW_SCHEMA,
    )
    run_refresh()
    write_file(
        input_dir / "head.parquet",
        make_month_records("2024-02", make_trips_with_totals(4, 6)),
        RAW_ARROW_SCHEMA,
    )
    with pytest.raises(ConnectionError):
        run_refresh(on_loaded=inject_failure)
    run_refresh()
    assert (read_manifest(target).period, read_totals()) == ("2024-02", [4, 6, 5])


def test_streaming_refresh_logs_invalid_files_and_publishes_new_or_overwritten_parts(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    target = FolderWarehouse(spark, str(tmp_path / "target"))

    def refresh_and_read_totals():
        refresh_from_arrivals(str(input_dir), make_zones_df(spark), target)
        return [
            total
            for _, total in collect_sorted_rows(
                target.read("fact_table"), "trip_id", "total_amount"
            )
        ]

    write_month(input_dir, "2024-02_002", make_trips_with_totals(3, 4))
    write_month(
        input_dir,
        "2024-03",
        make_trips_with_totals(1, 2),
        drop_field(TRIP_ARROW_SCHEMA, "total_amount"),
    )
    corrupt_column(
        write_month(
            input_dir,
            "2024-04",
            make_trips_with_totals(1, note="x"),
            TRIP_WITH_NOTE_ARROW_SCHEMA,
        ),
        "note",
    )
    (input_dir / "yellow_tripdata_2024-05.parquet").write_text(
        "Not found, and made up for the test"
    )
    write_file(input_dir / "nameless.parquet", [trip()])
    write_month(input_dir, "2024-13", make_trips_with_totals(9))
    assert refresh_and_read_totals() == [3, 4]
    statuses = {entry.status for entry in get_raw_records_table(target).log.entries()}
    assert statuses == {"accepted", "missing_column", "unreadable", "unknown_month"}

    write_month(input_dir, "2024-02_001", make_trips_with_totals(4, 5))
    assert refresh_and_read_totals() == [4, 5, 3]
    write_month(input_dir, "2024-02_001", make_trips_with_totals(6))
    assert refresh_and_read_totals() == [6, 3, 4]


def test_streaming_dedup_skips_invalid_files_and_compares_extra_columns(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    table_dir = str(tmp_path / "table")
    write_file(input_dir / "nameless.parquet", [trip()])
    write_file(
        input_dir / "unplaced.parquet",
        make_month_records(None, [trip()]),
        RAW_ARROW_SCHEMA,
    )
    write_month(input_dir, "2024-02", [trip()], drop_field(TRIP_ARROW_SCHEMA, "extra"))
    write_month(
        input_dir,
        "2024-03_a",
        [trip(note="a"), trip(note=None)],
        TRIP_WITH_NOTE_ARROW_SCHEMA,
    )
    write_month(input_dir, "2024-03_b", [trip()])
    table = DeduplicatedTable(spark, table_dir)
    table.take_in(read_arrivals(spark, str(input_dir)))
    assert collect_sorted_rows(table.read(), "added_columns") == [
        ('{"note":"a"}',),
        (None,),
    ]
    statuses = [
        entry.status for entry in sorted(DeliveryLog(spark, table_dir).entries())
    ]
    assert statuses == [
        "unknown_month",
        "bad_value",
        "missing_column",
        "accepted",
        "accepted",
    ]


def test_ingestion_preserves_data_after_failure_and_rejected_overwrite(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    table = ScreenedTrips(spark, str(tmp_path / "screened"))
    legacy_schema = with_column_types(
        TRIP_WITH_NOTE_ARROW_SCHEMA, passenger_count=pa.float64()
    )

    def inject_failure(*_):
        raise ConnectionError("stopped by the test")

    write_month(
        input_dir, "2023-05", [trip(note=note) for note in "aab"], legacy_schema
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DeliveryLog, "record", inject_failure)
        table.take_in(input_dir)
    table.take_in(input_dir)
    write_month(input_dir, "2023-05", [trip(passenger_count=1.5)], legacy_schema)
    table.take_in(input_dir)
    stored_df = table.read_month("2023-05")
    assert collect_sorted_rows(stored_df, "passenger_count", "note") == [
        (1, "a"),
        (1, "b"),
    ]
    assert collect_sorted_rows(table.report().drop("path")) == [
        (1, "2023-05", "current", 3, 2, None),
        (2, "2023-05", "bad_value", 1, 0, "passenger_count = 1.5"),
    ]


@pytest.mark.parametrize("kind", ["unique", "demand", "revenue", "spells"])
def test_small_batch_does_not_read_or_rewrite_unaffected_date_partitions(
    spark, tmp_path, kind
):
    table = TABLE_CASES[kind][0](spark, str(tmp_path))
    daily_trips = [trip(parse_timestamp("2024-03-01 12:00", days=n)) for n in range(7)]
    table.add_batch(
        make_records_df(spark, make_month_records("2024-03", daily_trips)), 0
    )
    unaffected_files = list(tmp_path.rglob("*=2024-03-0[1-6]/*.parquet"))
    assert len(unaffected_files) >= 6
    for path in unaffected_files:
        path.write_text("Damaged on purpose, so that any read fails")
    late_records = make_month_records(
        "2024-03", [daily_trips[-1], trip(parse_timestamp("2024-03-07 12:10"))], start=7
    )
    table.add_batch(make_records_df(spark, late_records), 1)
    assert all(path.read_text().startswith("Damaged") for path in unaffected_files)


def test_sessions_merge_across_midnight_with_out_of_order_events(spark, tmp_path):
    table = PickupSessions(spark, str(tmp_path))
    for batch_id, minute_offsets in enumerate(
        [(-20, 10, 1441), (-5,), range(25, 1440, 15)]
    ):
        pickup_times = [
            parse_timestamp("2024-03-01", minutes=n) for n in minute_offsets
        ]
        table.add_batch(
            make_records_df(
                spark, make_month_records("2024-03", map(trip, pickup_times))
            ),
            batch_id,
        )
        assert table.read().count() == 3 - batch_id
    assert collect_sorted_rows(table.read()) == [
        (
            20,
            parse_timestamp("2024-02-29 23:40"),
            parse_timestamp("2024-03-02 00:01"),
            99,
        )
    ]


def test_file_count_per_date_partition_stays_within_limit(spark, tmp_path):
    table = DeduplicatedTable(spark, str(tmp_path), most_files=2)
    for batch_id in range(4):
        batch_df = make_records_df(
            spark, make_month_records("2024-03", make_trips_with_totals(0, batch_id))
        )
        assert collect_sorted_rows(
            table.add_batch(batch_df, batch_id), "total_amount"
        ) == [(batch_id,)]
        assert len(list_data_files(tmp_path)) <= 2
    assert table.read().count() == 4
