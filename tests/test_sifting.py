"""Tests for deduplication with a hash prefilter, which shuffles only the hashes of unique rows."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starmart.jobs.backfill import StarArchive, backfill
from starmart.operators import dedup
from starmart.operators.joins import BROADCAST_SETTING
from starmart.plans.star import FACT_TABLE
from starmart.session import GROUPED_BYTES_SETTING, MAX_TASKS_SETTING
from starmart.storage import materialize
from starmart.streaming.intake import ScreenedTrips
from tests.rows import (
    list_data_files,
    make_df,
    make_trips_with_totals,
    collect_sorted_rows,
    settings,
    write_month,
    make_zones_df,
)


@pytest.fixture
def compared(spark, monkeypatch):
    """Force hash prefiltering on small inputs and record how many rows are compared in full."""
    row_counts, keep_first = [], dedup.keep_first

    def keep_first_spy(df, position):
        row_counts.append(df.count())
        return keep_first(df, position)

    monkeypatch.setattr(dedup, "keep_first", keep_first_spy)
    with settings(spark, {GROUPED_BYTES_SETTING: 1, MAX_TASKS_SETTING: 2}):
        yield row_counts


def get_compression_codecs(folder):
    footers = filter(
        lambda footer: footer.num_rows, map(pq.read_metadata, list_data_files(folder))
    )
    return {footer.row_group(0).column(0).compression for footer in footers}


@pytest.mark.parametrize(
    ("case", "count"), [("usual", 4), ("colliding", 6), ("too many", 6)]
)
def test_prefiltered_dedup_keeps_first_occurrence(
    spark, tmp_path, compared, monkeypatch, case, count
):
    rows = [(5, None, "a"), (2, math.nan, "a"), (3, math.nan, "A"), (7, -0.0, "b")]
    rows += [(4, 0.0, None), (9, -0.0, None)]
    input_df = materialize(
        make_df(spark, rows, "pos long, `a.b` double, note string"), str(tmp_path)
    )
    if case == "colliding":
        monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(0).cast("long"))
    with settings(spark, {BROADCAST_SETTING: 0} if case == "too many" else {}):
        actual = collect_sorted_rows(
            dedup.keep_first_sifted(input_df, "pos"), "pos", "`a.b`", "note"
        )
    assert repr(actual) == repr(
        [(2, None, "a"), (3, None, "A"), (4, 0.0, None), (7, 0.0, "b")]
    )
    assert compared == [count]


def test_backfill_compares_only_duplicate_candidates(spark, tmp_path, compared):
    write_month(tmp_path / "files", "2024-01", make_trips_with_totals(3, 1, 3, 2, 4))
    archive = StarArchive(spark, str(tmp_path / "archive"))
    backfill(str(tmp_path / "files"), make_zones_df(spark), archive)
    facts = collect_sorted_rows(archive.read()[FACT_TABLE], "trip_id", "total_amount")
    assert facts == [(0, 3.0), (1, 1.0), (2, 2.0), (3, 4.0)]
    assert (compared, get_compression_codecs(tmp_path / "archive")) == ([2], {"ZSTD"})


def test_ingestion_compares_only_duplicate_candidates(spark, tmp_path, compared):
    write_month(tmp_path / "inbox", "2024-01", make_trips_with_totals(3, 1, 3, 2, 4))
    table = ScreenedTrips(spark, str(tmp_path / "screened"))
    table.take_in(str(tmp_path / "inbox"))
    trips = collect_sorted_rows(
        table.read_month("2024-01"), "source_pos", "total_amount"
    )
    assert trips == [(0, 3.0), (1, 1.0), (3, 2.0), (4, 4.0)]
    assert (compared, get_compression_codecs(tmp_path / "screened" / "trips")) == (
        [2],
        {"ZSTD"},
    )
