"""Tests for monthly backfills, schema drift handling and archive reconciliation."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starmart.errors import BadSourceError, ReconciliationError
from starmart.jobs.backfill import StarArchive, backfill
from starmart.jobs.drifted import load_convertible_months, split_convertible_records
from starmart.plans.star import FACT_TABLE, TABLE_KEYS, prepare_star
from starmart.quality.reconciliation import reconcile, require_reconciled
from starmart.schema import PERIOD, PICKUP, POSITION, RAW_SCHEMA
from starmart.sinks.partitioned import PartitionedTable
from tests.rows import (
    RAW_ARROW_SCHEMA,
    list_data_files,
    make_month_records,
    make_trips_with_totals,
    make_records_df,
    with_column_types,
    collect_sorted_rows,
    trip,
    write_month,
    make_zones_df,
)

TRIPS_BY_MONTH = {
    "2023-12": make_trips_with_totals(1, 2, 1),
    "2024-01": make_trips_with_totals(3, RatecodeID=None),
    "2024-02": make_trips_with_totals(4, 5, PULocationID=999),
}


@pytest.fixture(scope="module")
def records(spark):
    return make_records_df(
        spark,
        *(
            make_month_records(period, trips)
            for period, trips in TRIPS_BY_MONTH.items()
        ),
    )


@pytest.fixture(scope="module")
def unbroken(spark, records, tmp_path_factory):
    archive = StarArchive(spark, str(tmp_path_factory.mktemp("unbroken")))
    backfill(records, make_zones_df(spark), archive)
    return archive.read()


@pytest.fixture
def drifted(spark):
    # The invalid date and fractional passenger count are synthetic.
    valid_trip = trip("2023-05-01T08:00:00", passenger_count=2.0, meter_note="fine")
    invalid_trip = trip("2023-06-31 08:00:00", passenger_count=1.5)
    schema = with_column_types(
        RAW_ARROW_SCHEMA, passenger_count=pa.float64(), **{PICKUP: pa.string()}
    )
    rows = make_month_records("2023-05", [valid_trip]) + make_month_records(
        "2023-06", [valid_trip, invalid_trip]
    )
    table = pa.Table.from_pylist(
        rows, schema.append(pa.field("meter_note", pa.string()))
    )
    return spark.createDataFrame(table)


def test_restart_skips_completed_months_and_retries_failed_month(
    spark, records, unbroken, tmp_path, monkeypatch
):
    archive = StarArchive(spark, str(tmp_path))
    zones_df = make_zones_df(spark)
    original_write = PartitionedTable.replace_partitions
    allowed_writes = iter(range(6 + 3))

    def fail_in_second_month(table, df):
        if next(allowed_writes, None) is None:
            raise ConnectionError("stopped by the test")
        original_write(table, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "replace_partitions", fail_in_second_month)
        backfill(records, zones_df, archive, months_per_step=1)
    assert set(collect_sorted_rows(archive.read()["datetime_dim"], PERIOD)) == {
        ("2023-12",)
    }
    december_files = [
        path
        for path in list_data_files(tmp_path)
        if path.parent.name.endswith("2023-12")
    ]

    assert backfill(records, zones_df, archive) == ["2024-01", "2024-02"]
    assert len(december_files) >= 6 and all(path.exists() for path in december_files)
    for name, table_df in archive.read().items():
        assert collect_sorted_rows(table_df) == collect_sorted_rows(unbroken[name])
    assert backfill(records, zones_df, archive) == []


def test_backfill_reprocesses_only_rewritten_months(spark, tmp_path, monkeypatch):
    source_dir = str(tmp_path / "files")
    archive = StarArchive(spark, str(tmp_path / "archive"))

    def run_backfill(**options):
        return backfill(source_dir, make_zones_df(spark), archive, **options)

    for period, trips in TRIPS_BY_MONTH.items():
        write_month(source_dir, period, trips)
    run_backfill()
    december_files = [
        path for path in list_data_files(archive.folder) if "2023-12" in str(path)
    ]
    assert run_backfill() == []
    write_month(source_dir, "2024-01", [])
    write_month(source_dir, "2024-02", make_trips_with_totals(6))
    assert run_backfill() == ["2024-01", "2024-02"]
    assert all(path.exists() for path in december_files)
    facts_df = spark.read.parquet(f"{archive.folder}/{FACT_TABLE}")
    assert collect_sorted_rows(facts_df, "total_amount") == [(1,), (2,), (6,)]

    def prepare_star_and_rewrite_source(*args):
        star = prepare_star(*args)
        write_month(source_dir, "2024-02", make_trips_with_totals(7, 8))
        return star

    monkeypatch.setattr(
        "starmart.jobs.backfill.prepare_star", prepare_star_and_rewrite_source
    )
    with pytest.raises(BadSourceError, match="rewritten"):
        run_backfill(first="2024-02", redo=True)
    assert archive.finished_months() == list(TRIPS_BY_MONTH)


def test_rejects_and_reports_month_with_invalid_value(spark, drifted, tmp_path):
    archive = StarArchive(spark, str(tmp_path))
    report_df = load_convertible_months(drifted, make_zones_df(spark), archive)
    assert collect_sorted_rows(report_df) == [
        ("2023-06", 1, 1, PICKUP, "2023-06-31 08:00:00")
    ]
    assert archive.finished_months() == ["2023-05"]
    assert not list(tmp_path.glob("*/*2023-06"))


def test_quarantines_invalid_record_with_original_values(drifted, tmp_path):
    valid_df, quarantined_df, converted_df = split_convertible_records(
        drifted, str(tmp_path)
    )
    assert collect_sorted_rows(converted_df, "passenger_count") == [(2,), (2,), (None,)]
    assert (
        valid_df.drop("meter_note").schema.simpleString() == RAW_SCHEMA.simpleString()
    )
    assert (
        collect_sorted_rows(valid_df, "passenger_count", "meter_note")
        == [(2, "fine")] * 2
    )
    assert collect_sorted_rows(
        quarantined_df, POSITION, PICKUP, "passenger_count", "bad_columns"
    ) == [(1, "2023-06-31 08:00:00", 1.5, f"{PICKUP},passenger_count")]


def test_intact_archive_passes_reconciliation(records, unbroken):
    report_rows = collect_sorted_rows(require_reconciled(reconcile(records, unbroken)))
    assert report_rows[0] == ("2023-12", 3, 2, 1, 400, 300, 100, 0, 0)


@pytest.mark.parametrize("name", TABLE_KEYS)
@pytest.mark.parametrize("copies", [0, 2])
def test_missing_or_duplicated_month_fails_reconciliation(
    records, unbroken, name, copies
):
    table_df = unbroken[name]
    is_january = col(PERIOD) == "2024-01"
    corrupted_df = (
        table_df.union(table_df.where(is_january))
        if copies
        else table_df.where(~is_january)
    )
    with pytest.raises(ReconciliationError, match="2024-01"):
        require_reconciled(reconcile(records, {**unbroken, name: corrupted_df}))


def test_changed_amount_fails_reconciliation(records, unbroken):
    facts_df = unbroken[FACT_TABLE].replace(5.0, 5.01, "total_amount")
    with pytest.raises(ReconciliationError, match="2024-02"):
        require_reconciled(reconcile(records, {**unbroken, FACT_TABLE: facts_df}))
