"""Tests for external warehouses, table overwrites, compaction, leases and temporary storage."""

import os
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from starmart.errors import StarmartError, TargetBusyError
from starmart.files import exists, write_text
from starmart.jobs.queries import publish_external_warehouse
from starmart.schema import PERIOD, RAW_SCHEMA
from starmart.sinks import alternating
from starmart.sinks.compaction import compact
from starmart.sinks.lease import sole_writer
from starmart.sinks.manifest import Manifest, read_manifest, replacing_with
from starmart.sinks.partitioned import PartitionedTable
from starmart.sinks.warehouse import (
    CatalogWarehouse,
    ConnectorWarehouse,
    FolderWarehouse,
)
from starmart.storage import (
    new_folder,
    checkpoint_frame,
    scratch_folder,
    shared_root,
    temporary_outputs,
)
from tests.compare import fetch_sql_rows
from tests.guarded_store import make_authenticated_source
from tests.rows import (
    list_data_files,
    make_month_records,
    make_trips_with_totals,
    make_records_df,
    collect_sorted_rows,
    settings,
)

# Dummy password used only in tests.
PASSWORD = "made-up-password"


def test_external_publish_uses_caller_credentials_without_leaking_them(
    spark, small_data, tmp_path, caplog
):
    spark.dataSource.register(make_authenticated_source(PASSWORD))

    def make_warehouse(password):
        options = {"url": str(tmp_path), "password": password}
        work_dir = f"{tmp_path}/work"
        return ConnectorWarehouse(
            spark, "guarded", "trips.{}", options, work_dir, "table"
        )

    make_warehouse(PASSWORD).replace("fact_table", spark.range(0, 2, numPartitions=1))
    with pytest.raises(PySparkException, match="Access denied"):
        publish_external_warehouse(spark, small_data, make_warehouse("wrong"))
    assert make_warehouse(PASSWORD).read("fact_table").columns == ["id"]

    with caplog.at_level("INFO", "starmart"):
        summary_df = publish_external_warehouse(
            spark, small_data, make_warehouse(PASSWORD)
        )
    expected_sql = """SELECT table_name, column_count, row_count, max_key
        FROM star_sizes JOIN star_tables USING (table_name) WHERE source_period = '2024-03'"""
    actual = collect_sorted_rows(
        summary_df, "table_name", "column_count", "row_count", "max_key"
    )
    assert actual == sorted(fetch_sql_rows(small_data, expected_sql))
    assert f"Loaded fact_table (6 of 6): {actual[2][2]} rows" in caplog.text
    written_bytes = b"".join(
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    )
    assert PASSWORD not in caplog.text and PASSWORD.encode() not in written_bytes


@pytest.mark.parametrize("kind", ["catalog", "connector"])
def test_sessions_with_different_checkpoint_dirs_share_lease_and_manifest(
    spark, tmp_path, kind
):
    namespace = f"trips_{uuid4().hex}"

    def make_target(checkpoint_dir):
        session = spark.newSession()
        conf_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        with settings(session, conf_overrides):
            session.conf.set("spark.checkpoint.dir", str(tmp_path / checkpoint_dir))
        if kind == "catalog":
            return CatalogWarehouse(session, namespace)
        return ConnectorWarehouse(
            session, "jdbc", "trips.{}", {}, str(tmp_path / "work")
        )

    first = make_target("one")
    second = make_target("two")
    with sole_writer(spark, first.work_folder), replacing_with(
        first, Manifest("2024-03")
    ):
        with pytest.raises(TargetBusyError), sole_writer(spark, second.work_folder):
            pass
    assert read_manifest(second) == Manifest("2024-03")


def test_task_failure_during_overwrite_preserves_previous_table(spark, tmp_path):
    warehouse = FolderWarehouse(spark, str(tmp_path))
    for row_count in (1, 2, 3):
        warehouse.replace("fact_table", spark.range(row_count))
        with pytest.raises(PySparkException):
            warehouse.replace(
                "fact_table", spark.range(9).select(expr("1 / (id - 8) AS other"))
            )
        assert warehouse.read("fact_table").count() == row_count


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return a table with three partitions: many small files, one oversized file, and compact."""
    table = PartitionedTable(spark, str(tmp_path), RAW_SCHEMA, [PERIOD])
    small_batches = [
        make_month_records("2024-01", make_trips_with_totals(1, 1, 2), start)
        for start in range(0, 24, 3)
    ]
    for batch in (
        *small_batches,
        make_month_records("2024-02", make_trips_with_totals(*range(11))),
        make_month_records("2024-03", make_trips_with_totals(1)),
    ):
        table.append(make_records_df(spark, batch).coalesce(1))
    return table


def test_compaction_skips_compact_partitions_and_preserves_rows(fragmented, tmp_path):
    rows = collect_sorted_rows(fragmented.read())
    march_files = list_data_files(tmp_path / f"{PERIOD}=2024-03")
    january, february, march = compact(fragmented, rows_per_file=10)
    assert january.files_before == 8 and 3 <= january.files_after <= 5
    assert february.files_before == 1 and 2 <= february.files_after <= 3
    assert march == ("2024-03", 1, 1)
    files = list_data_files(tmp_path)
    assert (
        set(march_files) < set(files)
        and max(pq.read_metadata(path).num_rows for path in files) <= 10
    )
    compact(fragmented, rows_per_file=10)
    assert (list_data_files(tmp_path), collect_sorted_rows(fragmented.read())) == (
        files,
        rows,
    )


def test_each_compaction_task_writes_one_small_file(spark, tmp_path, monkeypatch):
    months = (
        make_month_records(period, make_trips_with_totals(*range(100)))
        for period in ("2024-01", "2024-02")
    )
    records_df = make_records_df(spark, *months)
    table = PartitionedTable(spark, str(tmp_path), records_df.schema, [PERIOD])
    table.append(records_df.repartition(4))
    monkeypatch.setattr("starmart.sinks.compaction.ROWS_PER_TASK", 10)
    assert [month.files_after for month in compact(table, rows_per_file=100)] == [2, 2]
    assert len({path.name.split("-")[1] for path in list_data_files(tmp_path)}) == 4
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(records_df)


@pytest.mark.parametrize("swapped", ["false", "source_pos < 5", "true"])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, fragmented, monkeypatch, swapped
):
    late_df = make_records_df(
        spark, make_month_records("2024-01", make_trips_with_totals(9), start=100)
    )
    expected = collect_sorted_rows(fragmented.read().union(late_df))
    original_write = PartitionedTable.replace_partitions

    def write_then_fail(table, df, **options):
        original_write(table, df.where(swapped), **options)
        raise ConnectionError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "replace_partitions", write_then_fail)
        compact(fragmented, rows_per_file=10)
    fragmented.append(late_df)
    compact(fragmented, rows_per_file=10)
    assert collect_sorted_rows(fragmented.read()) == expected


def test_table_pattern_requires_name_placeholder(spark):
    with pytest.raises(StarmartError):
        ConnectorWarehouse(spark, "jdbc", "trips", {}, "work")


def test_double_buffered_table_keeps_previous_version_until_commit(
    spark, tmp_path, monkeypatch
):
    table = alternating.DoubleBufferedTable(spark, str(tmp_path), spark.range(0).schema)

    def add_row():
        table.replace(table.read().union(spark.range(1)))

    def inject_failure(*_):
        raise ConnectionError("stopped by the test")

    for _ in range(3):
        add_row()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(alternating, "write_text", inject_failure)
        add_row()
    assert table.read().count() == 3
    add_row()
    assert table.read().count() == 4


def test_lease_is_renewed_while_held_and_released_on_failure(spark, tmp_path):
    def acquire_lease():
        return sole_writer(spark, str(tmp_path), lease_seconds=1)

    with pytest.raises(TargetBusyError), acquire_lease():
        time.sleep(1.5)
        with acquire_lease():
            pass
    with acquire_lease():
        pass


def test_orphaned_lease_expires_without_being_deleted(spark, tmp_path):
    orphaned_lease = tmp_path / "_leases" / "crashed"
    write_text(spark, str(orphaned_lease), "")
    with pytest.raises(TargetBusyError), sole_writer(spark, str(tmp_path)):
        pass
    an_hour_ago = time.time() - 3_600
    os.utime(orphaned_lease, (an_hour_ago, an_hour_ago))
    with sole_writer(spark, str(tmp_path)):
        pass
    assert orphaned_lease.exists()


def test_scratch_folder_deletes_only_its_own_directory(spark):
    with scratch_folder(spark) as outer:
        write_text(spark, f"{outer}/note", "")
        with scratch_folder(spark) as inner:
            write_text(spark, f"{inner}/note", "")
        assert outer.startswith(shared_root(spark))
        assert exists(spark, f"{outer}/note")
        assert not exists(spark, inner)


def test_temporary_outputs_deletes_only_outputs_created_in_context(spark):
    def write_marker_file():
        path = f"{new_folder(spark, 'notes')}/note"
        write_text(spark, path, "")
        return path

    before = write_marker_file()
    with temporary_outputs(spark):
        inside = write_marker_file()
    after = write_marker_file()
    assert [exists(spark, path) for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_temporary_outputs_deletes_only_checkpoints_created_in_context(spark):
    retained_df = checkpoint_frame(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    with temporary_outputs(spark):
        checkpoint_frame(spark.range(3))
        assert set(checkpoint_dir.glob("rdd-*")) > checkpoints_before
    assert set(checkpoint_dir.glob("rdd-*")) == checkpoints_before
    assert retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StarmartError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert shared_root(configured_session) == "hdfs:///work"
