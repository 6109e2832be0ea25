"""Tests for deduplication, row numbering and joins on inputs needing multiple tasks per core."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import collate, shiftleft, spark_partition_id

from starmart.catalog import QUERIES
from starmart.operators import dedup, running
from starmart.operators.joins import BROADCAST_SETTING, SALT_SETTING, lookup_join
from starmart.operators.running import number_rows
from starmart.plans import star
from starmart.quality import duplicates
from starmart.schema import POSITION
from starmart.session import (
    GROUPED_BYTES_SETTING,
    MAX_TASKS_SETTING,
    estimate_shuffle_partitions,
)
from starmart.sources.tables import write_data_folder
from starmart.storage import materialize
from tests.rows import (
    make_df,
    make_month_records,
    make_trips_with_totals,
    make_records_df,
    collect_sorted_rows,
    settings,
    make_zones_df,
)

DEDUP_QUERIES = [
    "cross_month_duplicates",
    "dedup_lineage",
    "dedup_keep_first",
    "datetime_dim",
    "dense_row_id",
    "fact_table",
    "shared_hour_dim",
    "sink_replace_table",
    "sink_table_set",
    "star_schema",
    "join_surrogate_key",
    "backfill_all_months",
]

ROW_NUMBERING_QUERIES = [
    "dedup_lineage",
    "datetime_dim",
    "dense_row_id",
    "fact_table",
    "shared_hour_dim",
    "sink_replace_table",
    "sink_table_set",
    "star_schema",
    "join_surrogate_key",
    "backfill_all_months",
]

SKEW_TEST_QUERIES = [
    "datetime_dim",
    "dense_row_id",
    "sink_table_set",
    "star_schema",
    "backfill_all_months",
    "shared_hour_dim",
    "sink_replace_table",
    "fact_table",
]

SPARSE_DATA_QUERIES = [
    "fact_table",
    "shared_hour_dim",
    "sink_replace_table",
    "sink_table_set",
    "star_schema",
    "backfill_all_months",
]


class StopAfterPlanning(Exception):
    """Stops a query once the step under test has been planned."""


@pytest.fixture
def tasks(spark):
    """Treat every file-backed input as large and yield the resulting shuffle partition count."""
    num_partitions = spark.sparkContext.defaultParallelism + 3
    with settings(spark, {GROUPED_BYTES_SETTING: 1, MAX_TASKS_SETTING: num_partitions}):
        yield num_partitions


@pytest.fixture(scope="module")
def flooded(spark, tmp_path_factory):
    """Create a skewed synthetic data folder in which a stuck meter repeats one record."""
    data_dir = str(tmp_path_factory.mktemp("flooded"))
    records_df = make_records_df(
        spark, make_month_records("2024-03", make_trips_with_totals(1, *[2] * 50, 3))
    )
    write_data_folder(records_df, make_zones_df(spark), data_dir)
    return data_dir


@pytest.fixture(scope="module")
def spaced(spark, tmp_path_factory):
    """Create a synthetic data folder of 400 records with sparse source positions."""
    data_dir = str(tmp_path_factory.mktemp("spaced"))
    records_df = make_records_df(
        spark, make_month_records("2024-03", make_trips_with_totals(*range(400)))
    )
    sparse_df = records_df.withColumn(POSITION, shiftleft(POSITION, 29))
    write_data_folder(sparse_df, make_zones_df(spark), data_dir)
    return data_dir


def test_shuffle_partitions_scale_with_file_size(spark, tmp_path):
    df = materialize(spark.range(20_000), str(tmp_path / "50% off"))
    total_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    with settings(spark, {GROUPED_BYTES_SETTING: 1000}):
        assert estimate_shuffle_partitions(df) == total_bytes // 1000 + 1
        assert estimate_shuffle_partitions(spark.range(5)) == 1


def test_removes_duplicates_after_repartitioning(spark, tmp_path, tasks):
    amounts = [None, math.nan, 0.0, -0.0]
    rows = [(n, amounts[n % 4], f"note {n // 4}") for n in range(80)]
    input_df = materialize(
        make_df(spark, rows, "pos long, amount double, `a.b` string"), str(tmp_path)
    )
    deduped_df = dedup.keep_first(input_df, "pos", "copies")
    assert collect_sorted_rows(deduped_df, "pos", "copies") == [
        (n, 2) for n in range(0, 80, 2)
    ]


def test_hot_key_is_aggregated_before_shuffle(spark, tmp_path, tasks, capsys):
    df = materialize(
        spark.range(150).selectExpr("id", "greatest(id, 49) AS note"), str(tmp_path)
    )
    with settings(spark, {SALT_SETTING: 1}):
        deduped_df = dedup.keep_first(df, "id")
    deduped_df.explain()
    assert "Aggregate" in capsys.readouterr().out.split("Exchange")[-1]
    assert deduped_df.count() == 101


def test_partition_sizes_stay_bounded_with_hot_key(spark, tmp_path, tasks):
    df = materialize(
        spark.range(3000).selectExpr("id", "least(id, 2000) AS note"), str(tmp_path)
    )
    with settings(spark, {SALT_SETTING: 1}):
        deduped_df = dedup.keep_first(df, "id", "copies")
    assert collect_sorted_rows(deduped_df, "id", "copies") == [
        *((n, 1) for n in range(2000)),
        (2000, 1000),
    ]
    partition_sizes = collect_sorted_rows(
        deduped_df.groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in partition_sizes) < 2 * 2000 / tasks


@pytest.mark.parametrize("deduplicate", [dedup.keep_first, dedup.keep_first_sifted])
def test_deduplicates_equivalent_hot_key_values(spark, tmp_path, tasks, deduplicate):
    variants = [(math.nan, "a"), (-0.0, "a"), (1.0, "A"), (2.0, "a")]
    variants += [(None, "a"), (0.0, "a"), (1.0, "a")] * 50
    df = make_df(
        spark,
        list(enumerate(variants)),
        "pos long, f struct<amount:double,note:string>",
    )
    case_insensitive_df = df.select(
        "pos", "f.amount", collate("f.note", "UTF8_LCASE").alias("note")
    )
    with settings(spark, {SALT_SETTING: 1}):
        deduped_df = deduplicate(materialize(case_insensitive_df, str(tmp_path)), "pos")
    assert collect_sorted_rows(deduped_df, "pos", "amount") == [
        (0, None),
        (1, 0.0),
        (2, 1.0),
        (3, 2.0),
    ]


def test_hash_collision_with_hot_key_preserves_distinct_records(spark, tmp_path, tasks):
    df = spark.range(100).selectExpr(
        "id", "'a' AS note", "array(least(id, 2)) AS stops"
    )
    with settings(spark, {SALT_SETTING: 1}):
        deduped_df = dedup.keep_first(materialize(df, str(tmp_path)), "id", "copies")
    assert collect_sorted_rows(deduped_df, "id", "copies") == [(0, 1), (1, 1), (2, 98)]


@pytest.mark.parametrize("name", SKEW_TEST_QUERIES)
def test_non_skewed_records_are_repartitioned(
    spark, flooded, tasks, monkeypatch, capsys, name
):
    merge_copies = dedup.merge_copies

    def explain_and_stop(*args):
        merge_copies(*args).explain()
        raise StopAfterPlanning

    monkeypatch.setattr(dedup, "merge_copies", explain_and_stop)
    with settings(spark, {SALT_SETTING: 1}), pytest.raises(StopAfterPlanning):
        QUERIES[name](spark, flooded)
    non_skewed_plan, skewed_plan = re.findall(
        "Exchange(.*?)FileScan", capsys.readouterr().out, re.DOTALL
    )
    assert re.match(
        rf" hashpartitioning\(.*, {tasks}\), REPARTITION_BY_NUM", non_skewed_plan
    )
    assert ("Aggregate" in non_skewed_plan, "Aggregate" in skewed_plan) == (False, True)


@pytest.mark.parametrize("name", DEDUP_QUERIES)
def test_dedup_skips_map_side_aggregation(
    spark, small_data, tasks, monkeypatch, capsys, name
):
    merge_copies = dedup.merge_copies

    def explain_and_stop(*args):
        merge_copies(*args).explain()
        raise StopAfterPlanning

    monkeypatch.setattr(dedup, "merge_copies", explain_and_stop)
    with pytest.raises(StopAfterPlanning):
        QUERIES[name](spark, small_data)
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert re.match(rf" hashpartitioning\(.*, {tasks}\)", pre_shuffle_plan)


@pytest.mark.parametrize("chosen, scan_tasks", [(None, 4), ("1g", 1)])
def test_large_inputs_default_to_small_scan_partitions(
    spark, tmp_path, chosen, scan_tasks
):
    session = spark.newSession()
    # Count each of the four files as 32 MiB, and prevent Spark from splitting to fill idle cores.
    conf = {
        "spark.sql.files.openCostInBytes": "32m",
        "spark.sql.files.minPartitionNum": 1,
    }
    conf[GROUPED_BYTES_SETTING] = 1
    conf[MAX_TASKS_SETTING] = spark.sparkContext.defaultParallelism + 1
    if chosen:
        conf["spark.sql.files.maxPartitionBytes"] = chosen
    with settings(session, conf):
        df = materialize(session.range(4, numPartitions=4), str(tmp_path))
        scanned_df = df.withColumn("task", spark_partition_id())
        assert dedup.keep_first(scanned_df, "id").count() == scan_tasks


def test_row_numbers_are_contiguous_after_repartitioning(spark, tmp_path, tasks):
    keys = [n * 9001 for n in range(-20, 20)]
    rows = [(key, month) for key in keys for month in (None, "2024-03")]
    input_df = materialize(
        make_df(spark, rows, "pos long, month string"), str(tmp_path)
    )
    numbered_df = number_rows(input_df, ["month"], ["pos"], "id")
    assert numbered_df.rdd.getNumPartitions() == tasks
    assert collect_sorted_rows(numbered_df, "id", "pos") == sorted(
        [*enumerate(keys)] * 2
    )


def test_row_numbers_are_contiguous_across_all_block_levels(spark, tmp_path, tasks):
    boundaries = {
        sign * 2**bit + offset
        for sign in (-1, 1)
        for bit in range(63)
        for offset in (-1, 0)
    }
    keys = sorted({-(2**63), *boundaries, 2**63 - 1})
    rows = [(key, month) for key in keys for month in (None, "2024-03")]
    input_df = materialize(
        make_df(spark, rows, "pos long, month string"), str(tmp_path)
    )
    numbered_df = number_rows(input_df, ["month"], ["pos"], "id")
    assert collect_sorted_rows(numbered_df, "id", "pos") == sorted(
        [*enumerate(keys)] * 2
    )


@pytest.mark.parametrize("name", SPARSE_DATA_QUERIES)
def test_row_numbering_distributes_sparse_positions(
    spark, spaced, tasks, monkeypatch, name
):
    original_running = running.running
    max_partition_sizes = []

    def running_spy(*args, **kwargs):
        level_df = original_running(*args, **kwargs)
        rows = level_df.withColumn("task", spark_partition_id()).collect()
        max_partition_sizes.append(max(Counter(row.task for row in rows).values()))
        return level_df

    def check_numbering_and_stop(*args):
        numbered_df = number_rows(*args)
        assert collect_sorted_rows(numbered_df, "trip_id", "total_amount") == [
            (n, n) for n in range(400)
        ]
        raise StopAfterPlanning

    monkeypatch.setattr(running, "running", running_spy)
    monkeypatch.setattr(star, "number_rows", check_numbering_and_stop)
    with pytest.raises(StopAfterPlanning):
        QUERIES[name](spark, spaced)
    assert max(max_partition_sizes) < 200


@pytest.mark.parametrize("name", ROW_NUMBERING_QUERIES)
def test_row_numbering_partitions_scale_with_input_size(
    spark, awkward_data, tasks, monkeypatch, capsys, name
):
    def explain_and_stop(*args):
        number_rows(*args).explain()
        raise StopAfterPlanning

    for module in (star, duplicates):
        monkeypatch.setattr(module, "number_rows", explain_and_stop)
    with pytest.raises(StopAfterPlanning):
        QUERIES[name](spark, awkward_data)
    pre_window_plan = capsys.readouterr().out.split("Exchange")[1]
    assert re.match(
        rf" hashpartitioning\(_block.*, {tasks}\), REPARTITION_BY_NUM", pre_window_plan
    )


@pytest.mark.parametrize("broadcast_bytes, looked_up", [(16, 4), (15, 100)])
def test_only_duplicate_candidates_are_looked_up(
    spark, monkeypatch, broadcast_bytes, looked_up
):
    def lookup_join_spy(candidates_df, *args):
        assert candidates_df.count() == looked_up
        return lookup_join(candidates_df, *args)

    monkeypatch.setattr(duplicates, "lookup_join", lookup_join_spy)
    amounts = [None, math.nan, 0.0, -0.0, *map(float, range(1, 97))]
    rows = [("2024-03", n, amount) for n, amount in enumerate(amounts)]
    records_df = make_df(
        spark, rows, "source_period string, source_pos long, amount double"
    )
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        dropped_df = duplicates.trace_record_lineage(records_df).where("NOT kept")
        assert collect_sorted_rows(dropped_df, "source_pos", "trip_id", "copies") == [
            (1, 0, 2),
            (3, 1, 2),
        ]


def test_datetime_join_partitions_scale_with_input_size(spark, tmp_path, tasks):
    fact_df = materialize(spark.range(50).toDF("datetime_id"), str(tmp_path))
    datetime_df = spark.range(1, 50).selectExpr("id AS datetime_id", "id % 24 AS hour")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = star.join_datetimes(fact_df, datetime_df)
        assert joined_df.rdd.getNumPartitions() == tasks
        assert collect_sorted_rows(joined_df) == [
            (0, None),
            *((n, n % 24) for n in range(1, 50)),
        ]
