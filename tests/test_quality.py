"""Test the data quality checks on synthetic edge cases."""

import random
from itertools import combinations

import pytest

from starmart.operators.dedup import keep_first
from starmart.quality.charges import match_reversals
from starmart.quality.near_duplicates import cluster_near_duplicates
from starmart.quality.quarantine import screen_trips
from starmart.schema import POSITION, RAW_SCHEMA
from tests.rows import (
    parse_timestamp,
    make_month_records,
    make_trips_with_totals,
    make_records_df,
    collect_sorted_rows,
    settings,
    trip,
    make_zones_df,
)


def brute_force_clusters(points):
    cluster_by_index = {n: {n} for n in range(len(points))}
    for (a, (ax, ay)), (b, (bx, by)) in combinations(enumerate(points), 2):
        if abs(ax - bx) <= 30 and abs(ay - by) <= 30:
            merged = cluster_by_index[a] | cluster_by_index[b]
            cluster_by_index.update(dict.fromkeys(merged, merged))
    return [
        (n, min(cluster), len(cluster))
        for n, cluster in cluster_by_index.items()
        if len(cluster) > 1
    ]


@pytest.mark.parametrize(
    ("origin", "step"), [("1970-01-01 00:00", 0.25), ("2024-03-10 02:30", 10)]
)
def test_near_duplicate_clusters_match_brute_force_components(spark, origin, step):
    rng, max_steps = random.Random(4), int(450 / step)
    points = [
        tuple(rng.randint(-max_steps, max_steps) * step for _ in "xy")
        for _ in range(500)
    ]
    trips = [
        trip(parse_timestamp(origin, seconds=x), parse_timestamp(origin, seconds=y))
        for x, y in points
    ]
    clusters_df = cluster_near_duplicates(
        make_records_df(spark, make_month_records("2024-03", trips))
    )
    assert collect_sorted_rows(
        clusters_df, POSITION, "cluster_pos", "cluster_size"
    ) == brute_force_clusters(points)


def test_long_chain_of_near_duplicates_forms_one_cluster(spark):
    trips = [
        trip(*(parse_timestamp(f"2024-03-01 0{h}:00", seconds=30 * n) for h in "12"))
        for n in range(1_500)
    ]
    clusters_df = cluster_near_duplicates(
        make_records_df(spark, make_month_records("2024-03", trips))
    )
    assert collect_sorted_rows(
        clusters_df.groupBy("cluster_pos", "cluster_size").count()
    ) == [(0, 1_500, 1_500)]


def test_reversals_with_same_key_match_charges_in_order(spark):
    totals = (-5, 5, -5, -5, 5, 6)
    trips = [
        trip(total_amount=total, tip_amount=n, VendorID=None)
        for n, total in enumerate(totals)
    ]
    matches_df = match_reversals(
        make_records_df(spark, make_month_records("2024-03", trips + trips))
    )
    assert collect_sorted_rows(matches_df, "reversal_pos", "charge_pos") == [
        (0, 1),
        (2, 4),
        (3, None),
    ]


def test_screening_writes_each_trip_once_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    def deduplicate_and_screen(trips):
        deduplicated_df = keep_first(
            make_records_df(spark, make_month_records("2024-03", trips)), POSITION
        )
        return screen_trips(deduplicated_df, make_zones_df(spark), str(tmp_path))

    clean_df, quarantined_df = deduplicate_and_screen(
        [trip(), trip(), trip(None, total_amount=-1, DOLocationID=7)]
    )
    assert sorted(clean_df.columns) == sorted(RAW_SCHEMA.names)
    assert collect_sorted_rows(clean_df, POSITION) == [(0,)]
    reasons = "missing_time,negative_total,unlisted_zone"
    assert collect_sorted_rows(quarantined_df, POSITION, "DOLocationID", "reasons") == [
        (2, 7, reasons)
    ]

    (tmp_path / "bystander").touch()
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        clean_df, quarantined_df = deduplicate_and_screen(make_trips_with_totals(1, 2))
    assert (clean_df.count(), quarantined_df.count()) == (2, 0)
    assert (tmp_path / "bystander").exists()
