"""Tests for discovering, reading and staging monthly files, and for reading the zone lookup."""

from datetime import UTC, date

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starmart.errors import BadSourceError, NoMonthError
from starmart.jobs.refresh import stage_month
from starmart.plans import queries, steps
from starmart.schema import DROPOFF, PERIOD, PICKUP, POSITION, RAW_SCHEMA
from starmart.sources.landing import (
    find_latest_month,
    latest_month,
    list_months,
    read_landing,
)
from starmart.sources.lookup import audit_zone_lookup, read_zone_lookup
from tests.rows import (
    TRIP_WITH_NOTE_ARROW_SCHEMA,
    RAW_ARROW_SCHEMA,
    TRIP_ARROW_SCHEMA,
    parse_timestamp,
    corrupt_column,
    make_month_records,
    make_trips_with_totals,
    with_column_types,
    collect_sorted_rows,
    settings,
    trip,
    drop_field,
    write_file,
    write_lookup,
    write_month,
)

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        ("2024-01-15", "2024-01"),
        ("2025-02-01", "2024-01"),
        ("2023-12-31", "2023-12"),
        ("2023-11-30", "2023-10"),
    ],
)
def test_latest_month_skips_missing_and_future_months(as_of, expected):
    assert (
        latest_month(["2023-12", "2024-01", "2023-10"], date.fromisoformat(as_of))
        == expected
    )


def test_latest_month_raises_when_none_is_available():
    with pytest.raises(NoMonthError):
        latest_month(["2023-10"], date(2023, 9, 1))


def test_list_months_ignores_non_matching_file_names(spark, tmp_path):
    names = ["2024-01.parquet", "2024-02_b.parquet", "2024-02_a.parquet"]
    names += ["2024-03.parquet.tmp", "2024-04.csv", "2024-13.parquet", "2024-5.parquet"]
    for name in names:
        (tmp_path / f"yellow_tripdata_{name}").touch()
    (tmp_path / "shuttle_tripdata_2024-06.parquet").touch()
    months = list_months(spark, str(tmp_path))
    assert {month: len(paths) for month, paths in months.values()} == {
        "2024-01": 1,
        "2024-02": 2,
    }
    assert list_months(spark, str(tmp_path / "absent")) == {}


def test_positions_follow_file_name_order_across_input_splits(spark, tmp_path):
    write_month(
        tmp_path,
        "2024-03_b",
        make_trips_with_totals(*range(300, 900)),
        row_group_size=50,
    )
    write_month(
        tmp_path, "2024-03_a", make_trips_with_totals(*range(300)), row_group_size=50
    )
    write_month(tmp_path, "2024-03_ab", [])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8_000}):
        actual = collect_sorted_rows(
            read_landing(spark, str(tmp_path)), POSITION, "total_amount"
        )
    assert actual == [(n, float(n)) for n in range(900)]


def test_schema_drift_across_months_is_normalized(spark, tmp_path):
    utc_timestamp_type = pa.timestamp("ms", tz="UTC")
    narrow_types_schema = with_column_types(
        TRIP_ARROW_SCHEMA,
        VendorID=pa.int32(),
        extra=pa.float32(),
        **{PICKUP: utc_timestamp_type},
    )
    dst_gap_time = parse_timestamp("2024-03-10 02:30")
    write_month(
        tmp_path,
        "2024-01",
        [trip(pickup=dst_gap_time.replace(tzinfo=UTC))],
        narrow_types_schema,
    )
    uppercase_schema = pa.schema(
        [field.with_name(field.name.upper()) for field in TRIP_ARROW_SCHEMA]
    )
    write_month(
        tmp_path,
        "2024-02",
        [{k.upper(): v for k, v in trip(dst_gap_time).items()}],
        uppercase_schema,
    )
    records_df = read_landing(spark, str(tmp_path))
    assert records_df.schema.simpleString() == RAW_SCHEMA.simpleString()
    january, february = collect_sorted_rows(records_df.drop(PERIOD))
    assert january == february
    assert dst_gap_time in january


@pytest.mark.parametrize(
    "column", ["tip_amount", DROPOFF, "store_and_fwd_flag", "VendorID"]
)
def test_detects_column_missing_from_one_of_multiple_files(spark, tmp_path, column):
    write_month(tmp_path, "2024-03_a", [trip(**{column: None})])
    assert read_landing(spark, str(tmp_path)).count() == 1
    write_month(
        tmp_path,
        "2024-03_b",
        [trip()],
        TRIP_ARROW_SCHEMA.remove(TRIP_ARROW_SCHEMA.names.index(column)),
    )
    with pytest.raises(BadSourceError, match=f"2024-03_b.parquet: {column}"):
        read_landing(spark, str(tmp_path))


def test_data_values_are_not_mistaken_for_missing_columns(spark, tmp_path):
    write_month(tmp_path, "2024-03_a", make_trips_with_totals(5))
    write_month(tmp_path, "2024-03_b", make_trips_with_totals(-123))
    assert collect_sorted_rows(read_landing(spark, str(tmp_path)), "total_amount") == [
        (-123,),
        (5,),
    ]


def test_type_drift_within_month_is_allowed_only_for_safe_casts(spark, tmp_path):
    write_month(tmp_path, "2024-03_a", [trip(note="7")], TRIP_WITH_NOTE_ARROW_SCHEMA)
    drifted_schema = with_column_types(
        TRIP_WITH_NOTE_ARROW_SCHEMA, passenger_count=pa.float64(), note=pa.int32()
    )
    write_month(
        tmp_path, "2024-03_b", [trip(passenger_count=2.0, note=7)], drifted_schema
    )
    actual = collect_sorted_rows(
        read_landing(spark, str(tmp_path)), POSITION, "passenger_count", "note"
    )
    assert actual == [(0, 1, "7"), (1, 2, "7")]
    write_month(tmp_path, "2024-03_b", [trip(passenger_count=2.5)], drifted_schema)
    with pytest.raises(BadSourceError, match="passenger_count"):
        read_landing(spark, str(tmp_path))
    write_month(
        tmp_path,
        "2024-03_b",
        [trip(pickup=5)],
        with_column_types(TRIP_ARROW_SCHEMA, **{PICKUP: pa.int64()}),
    )
    with pytest.raises(BadSourceError, match=PICKUP):
        read_landing(spark, str(tmp_path))


def test_validating_current_schema_does_not_decode_column_data(spark, tmp_path):
    folder = str(tmp_path / "odd name, 100%+é")
    path = write_month(folder, "2024-03", make_trips_with_totals(1, 2))
    for column in TRIP_ARROW_SCHEMA.names:
        corrupt_column(path, column)
    assert collect_sorted_rows(read_landing(spark, folder), POSITION) == [(0,), (1,)]


@pytest.mark.parametrize(
    "query", [steps.scan_parquet, steps.project_columns, queries.fact_table]
)
def test_dataset_missing_trip_column_is_rejected(spark, tmp_path, query):
    rows = make_month_records("2024-03", [trip()])
    write_file(
        tmp_path / "trips.parquet", rows, drop_field(RAW_ARROW_SCHEMA, "tip_amount")
    )
    with pytest.raises(BadSourceError, match="tip_amount"):
        query(spark, str(tmp_path))


def test_non_blank_invalid_timestamps_are_flagged_and_fail_in_strict_mode(
    spark, tmp_path
):
    # The date is intentionally invalid.
    rows = make_month_records("2023-05", [trip(" "), trip("2023-05-32 08:00:00")])
    write_file(
        tmp_path / "drifted_trips.parquet",
        rows,
        with_column_types(RAW_ARROW_SCHEMA, **{PICKUP: pa.string()}),
    )
    parsed_df = steps.to_timestamp(spark, str(tmp_path))
    assert collect_sorted_rows(parsed_df, POSITION, PICKUP, "bad_columns") == [
        (0, None, None),
        (1, None, PICKUP),
    ]
    with pytest.raises(BadSourceError, match=PICKUP):
        steps.to_timestamp(spark, str(tmp_path), strict=True)


@pytest.mark.parametrize("column", ["VendorID", "note"])
def test_staging_overwrites_previous_data_unless_source_is_corrupt(
    spark, tmp_path, column
):
    source_dir = tmp_path / "source"
    staging_dir = str(tmp_path / "staged")

    def stage(as_of):
        stage_month(
            spark, find_latest_month(spark, str(source_dir), as_of), staging_dir
        )

    write_month(source_dir, "2024-01", make_trips_with_totals(1, 2, 3))
    write_file(
        source_dir / "yellow_tripdata_2024-02" / "part-0.parquet",
        make_trips_with_totals(4, 4),
    )
    stage(date(2024, 1, 31))
    stage(date(2024, 2, 1))
    corrupt_column(
        write_month(
            source_dir,
            "2024-03",
            make_trips_with_totals(5, note="reset"),
            TRIP_WITH_NOTE_ARROW_SCHEMA,
        ),
        column,
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        stage(date(2024, 3, 1))
    staged_rows = collect_sorted_rows(
        spark.read.parquet(staging_dir), PERIOD, POSITION, "total_amount"
    )
    assert staged_rows == [("2024-02", 0, 4.0), ("2024-02", 1, 4.0)]


def test_lookup_preserves_special_characters_and_nullifies_only_null_tokens(
    spark, tmp_path
):
    zones = [
        (1, ' a, "b" ', "back\\", "two\nlines"),
        (2, "NA", "N/A", ""),
        (3, "Na", "NV", None),
    ]
    path = write_lookup(tmp_path / "zones.csv", zones)
    assert collect_sorted_rows(read_zone_lookup(spark, path)) == [
        zones[0],
        (2, None, None, None),
        zones[2],
    ]
    custom_token_df = read_zone_lookup(spark, path, ["NV"])
    assert collect_sorted_rows(custom_token_df, "Zone") == [
        ("N/A",),
        ("back\\",),
        (None,),
    ]


def test_lookup_handles_utf8_bom_and_crlf(spark, tmp_path):
    text = "LocationID,Borough,Zone,service_zone\r\n1,Süd,b,c\r\n"
    (tmp_path / "zones.csv").write_bytes(text.encode("utf-8-sig"))
    assert collect_sorted_rows(
        read_zone_lookup(spark, str(tmp_path / "zones.csv"))
    ) == [(1, "Süd", "b", "c")]


@pytest.mark.parametrize(
    "text",
    [
        "LocationID,Zone,Borough,service_zone\n1,a,b,c",
        "LocationID,Borough,Zone,service_zone\nx,a,b,c",
        "LocationID,Borough,Zone,service_zone\n1,a,b,c,d",
    ],
)
def test_malformed_lookup_fails_even_when_only_ids_are_selected(spark, tmp_path, text):
    (tmp_path / "zones.csv").write_text(text)
    with pytest.raises(SPARK_EXCEPTIONS):
        read_zone_lookup(spark, str(tmp_path / "zones.csv")).select(
            "LocationID"
        ).collect()


def test_lookup_audit_drops_only_header_across_input_splits(spark, tmp_path):
    lines = [
        "id,b,z,s",
        *(f"{n},a,?,c" for n in range(200)),
        '7,"",x,"y ""z"""',
        "",
        '8,"a,b,c',
    ]
    (tmp_path / "zones.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        audit_df = audit_zone_lookup(
            spark, str(tmp_path / "zones.csv"), null_tokens=["?"]
        )
        assert audit_df.where("status = 'ok'").count() == 199
        assert collect_sorted_rows(audit_df.where("status <> 'ok'")) == [
            (7, "", "x", 'y "z"', "repeated_id", None),
            (7, "a", None, "c", "repeated_id", None),
            (None, None, None, None, "malformed", '8,"a,b,c'),
        ]
