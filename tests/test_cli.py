"""Tests for the CLI commands, invoked as a scheduler would run them."""

import pytest

from starmart.catalog import QUERIES
from starmart.cli import main
from starmart.jobs.backfill import StarArchive
from starmart.session import (
    INPUT_BYTES_PER_TASK,
    MAX_TASKS,
    MAX_TASKS_SETTING,
    get_session,
    partition_settings,
    size_tasks,
)
from tests.rows import (
    TRIP_WITH_NOTE_ARROW_SCHEMA,
    ZONES,
    list_data_files,
    make_trips_with_totals,
    collect_sorted_rows,
    settings,
    trip,
    write_lookup,
    write_month,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a directory with trip files and a zone lookup."""
    for period, totals in {
        "2024-01": (1, 1, 2),
        "2024-02": (3,),
        "2024-03": (4,),
    }.items():
        write_month(tmp_path / "files", period, make_trips_with_totals(*totals))
    write_lookup(tmp_path / "zones.csv")
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_refresh_publishes_only_when_source_month_is_available(spark, tmp_path, run):
    command = "refresh --source @/files --lookup @/zones.csv --target @/star --as-of"
    assert run(f"{command} 2023-12-31") == 1
    assert run(f"{command} 2024-01-31") == 0
    facts_df = spark.read.parquet(f"{tmp_path}/star/fact_table")
    assert collect_sorted_rows(facts_df, "total_amount") == [(1,), (2,)]


def test_watch_publishes_through_connector(spark, tmp_path, run, monkeypatch):
    monkeypatch.setenv("CODEC", "zlib")
    connector_args = "--connector orc --table-option path --secret compression=CODEC"
    command = f"watch --inbox @/files --lookup @/zones.csv --target @/orc/{{}} {connector_args}"
    assert run(command) == 1
    assert run(f"{command} --work-folder @/work") == 0
    assert list(tmp_path.glob("orc/fact_table/*.zlib.orc"))
    assert collect_sorted_rows(
        spark.read.orc(f"{tmp_path}/orc/fact_table"), "total_amount"
    ) == [(4,)]


def test_refresh_watch_and_import_handle_extra_column_consistently(
    spark, tmp_path, run
):
    write_month(
        tmp_path / "files",
        "2024-03",
        [trip(note=note) for note in "aba"],
        TRIP_WITH_NOTE_ARROW_SCHEMA,
    )
    assert (
        run("refresh --source @/files --lookup @/zones.csv --target @/refreshed") == 0
    )
    assert run("watch --inbox @/files --lookup @/zones.csv --target @/watched") == 0
    assert run("import --source @/files --lookup @/zones.csv --data @/data") == 0
    imported_df = QUERIES["fact_table"](spark, f"{tmp_path}/data").where(
        "source_period = '2024-03'"
    )
    fact_rows = collect_sorted_rows(imported_df.drop("source_period"))
    assert len(fact_rows) == 2
    for target in ("refreshed", "watched"):
        assert (
            collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{target}/fact_table"))
            == fact_rows
        )


def test_versioned_refresh_supports_preview_and_rollback(spark, tmp_path, run, capsys):
    write_lookup(tmp_path / "zones.csv", [(20, "#N/A", "?", "Outer")])
    path_args = "--source @/files --lookup @/zones.csv --target @/star"
    null_token_args = "--wide-null-tokens --null-token ?"
    assert (
        run(f"refresh {path_args} --as-of 2024-02-01 --keep-versions {null_token_args}")
        == 0
    )
    locations_df = spark.read.parquet(f"{tmp_path}/star/version-1/pickup_location_dim")
    assert collect_sorted_rows(locations_df) == [(20, None, None)]
    assert run(f"preview {path_args} --output @/changes") == 0
    changes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/changes"), "change_kind", "total_amount"
    )
    assert changes == [("added", 4), ("removed", 3)]
    for command in (
        f"refresh {path_args}",
        "roll-back --target @/star",
        "versions --target @/star",
    ):
        assert run(command) == 0
    assert capsys.readouterr().out == "1 2024-02 current\n2 2024-03\n"


def test_screen_reports_every_file_and_compact_splits_large_files(spark, tmp_path, run):
    assert run("screen --inbox @/files --target @/screened --output @/report") == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report"), "trip_count"
    ) == [(1,), (1,), (2,)]
    assert run("import --source @/files --lookup @/zones.csv --data @/data") == 0
    assert run("compact --target @/data/trips.parquet --rows-per-file 1") == 0
    assert len(list_data_files(tmp_path / "data" / "trips.parquet")) == 5


def test_backfill_accepts_month_range(spark, tmp_path, run):
    command = "backfill --source @/files --lookup @/zones.csv --target @/archive"
    assert run(f"{command} --first 2024-02 --last 2024-02") == 0
    assert StarArchive(spark, f"{tmp_path}/archive").finished_months() == ["2024-02"]


def test_reconcile_fails_until_archive_is_up_to_date(tmp_path, run):
    path_args = "--source @/files --target @/archive"
    assert run(f"reconcile {path_args}") == 1
    assert run(f"backfill {path_args} --lookup @/zones.csv") == 0
    assert run(f"reconcile {path_args}") == 0

    write_month(tmp_path / "files", "2024-02", [])
    write_month(
        tmp_path / "files", "2024-03", make_trips_with_totals(5, 6, PULocationID=10)
    )
    assert run(f"reconcile {path_args}") == 1
    assert run(f"backfill {path_args} --lookup @/zones.csv") == 0
    assert run(f"reconcile {path_args}") == 0


def test_stream_writes_plain_parquet(spark, tmp_path, run):
    command = "stream borough-revenue --inbox @/files --target @/revenue"
    assert run(command) == 1
    assert run(f"{command} --lookup @/zones.csv") == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/revenue"), "total_cents"
    ) == [(1_000,)]


def test_check_lookup_fails_on_duplicate_id(tmp_path, run):
    assert run("check-lookup --lookup @/zones.csv") == 0
    write_lookup(tmp_path / "zones.csv", ZONES + ZONES[:1])
    assert run("check-lookup --lookup @/zones.csv") == 1


def test_queries_can_be_listed_and_saved(spark, small_data, tmp_path, run, capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert run(f"query period_coverage --data {small_data} --output @/coverage") == 0
    assert not spark.read.parquet(f"{tmp_path}/coverage").isEmpty()


def test_queries_run_on_imported_landing_directory(spark, tmp_path, run):
    assert run("import --source @/files --lookup @/zones.csv --data @/data") == 0
    assert run("query fact_table --data @/data --target @/nowhere") == 1
    assert run("query daily_zone_summary --data @/data --target @/kept") == 0
    summary_df = spark.read.parquet(f"{tmp_path}/kept/daily_zone_summary")
    assert collect_sorted_rows(summary_df, "pickup_location_zone", "total_cents") == [
        ("Market", 1_000)
    ]


@pytest.mark.parametrize(
    ("input_bytes", "tasks"),
    [(0, 16), (900 * INPUT_BYTES_PER_TASK, 900), (10**14, MAX_TASKS)],
)
def test_shuffle_partitions_scale_with_input_size(input_bytes, tasks):
    assert (
        partition_settings(input_bytes, cores=16)["spark.sql.shuffle.partitions"]
        == tasks
    )


def test_preserves_user_configured_shuffle_partitions(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            get_session(str(tmp_path)).conf.get("spark.sql.shuffle.partitions") == "3"
        )


def test_max_tasks_is_configurable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_TASKS_SETTING, 2)
    size_tasks(session, [str(tmp_path)])
    assert session.conf.get("spark.sql.files.maxPartitionNum") == "2"


def test_preview_sizes_tasks_from_selected_month_only(run, monkeypatch):
    sized_paths = []
    monkeypatch.setattr(
        "starmart.cli.size_tasks", lambda _, inputs: sized_paths.extend(inputs)
    )
    assert (
        run(
            "preview --source @/files --lookup @/zones.csv --target @/a --as-of 2024-02-09"
        )
        == 0
    )
    assert [path.rpartition("_")[2] for path in sized_paths] == ["2024-02.parquet"]
