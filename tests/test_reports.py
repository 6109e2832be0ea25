"""Tests for publishing all reports in a single run."""

from starmart.catalog import QUERIES
from starmart.equivalent_sql import load_equivalent_sql
from starmart.reports.queries import publish_reports
from tests.compare import assert_same_rows, run_sql
from tests.rows import collect_sorted_rows


def test_published_reports_match_equivalent_sql(spark, awkward_data, tmp_path):
    row_counts = dict(
        collect_sorted_rows(publish_reports(spark, awkward_data, str(tmp_path)))
    )
    assert len(row_counts) == 15
    for name, row_count in row_counts.items():
        expected = run_sql(awkward_data, load_equivalent_sql(QUERIES[name]))
        assert row_count == expected.num_rows
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), expected)
