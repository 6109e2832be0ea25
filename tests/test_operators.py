"""Test the generic DataFrame operators against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from starmart.operators.asof import as_of_join
from starmart.operators.components import connected_components
from starmart.operators.dedup import keep_first
from starmart.operators.joins import BROADCAST_SETTING, fits_broadcast, lookup_join
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.running import rank_keys_nulls_last, number_rows, running
from tests.rows import parse_timestamp, make_df, collect_sorted_rows, settings


def generate_sparse_keys(rng, count):
    bounds = rng.choices((50, 2**16, 2**40, 2**63), k=count)
    return sorted(
        {rng.randrange(-bound, bound) for bound in bounds} | {-(2**63), 2**63 - 1}
    )


def test_keep_first_treats_nan_as_null_and_is_case_sensitive(spark):
    rows = [
        (5, None, "a"),
        (2, math.nan, "a"),
        (3, None, "A"),
        (4, 0.0, None),
        (9, -0.0, None),
    ]
    df = make_df(spark, rows, "pos long, amount double, `odd.name` string")
    assert collect_sorted_rows(keep_first(df, "pos", "copies"), "pos", "copies") == [
        (2, 2),
        (3, 1),
        (4, 2),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_contiguous_regardless_of_key_gaps_and_partitioning(
    spark, partitions
):
    rng = random.Random(partitions)
    groups = {group: generate_sparse_keys(rng, 300) for group in ("a", "b", None)}
    expected = [(g, key, n) for g, keys in groups.items() for n, key in enumerate(keys)]
    df = make_df(spark, [row[:2] for row in expected], "grp string, key long")
    numbered_df = number_rows(df.repartition(partitions), ["grp"], ["key"], "id")
    assert collect_sorted_rows(numbered_df) == expected


def test_number_rows_distributes_large_group_across_partitions(spark):
    df = spark.range(2_000_000).withColumn("grp", lit("only"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = number_rows(df, ["grp"], ["id"], "n")
        by_partition = numbered_df.withColumn("task", spark_partition_id()).groupBy(
            "task"
        )
        partition_counts = collect_sorted_rows(
            by_partition.agg(count_if(col("n") == col("id")))
        )
    assert sum(count for _, count in partition_counts) == 2_000_000
    assert max(count for _, count in partition_counts) < 2_000_000 / 3


@pytest.mark.parametrize(("aggregate", "combine"), [(F.sum, int.__add__), (F.max, max)])
def test_running_aggregates_carry_across_blocks(spark, aggregate, combine):
    rng = random.Random(1)
    keys = generate_sparse_keys(rng, 300)
    values = [rng.randrange(-9, 9) + n // 10 for n in range(len(keys))]
    df = make_df(spark, list(zip(keys, values)), "key long, value long")
    cumulative_df = running(df, [], ["key"], "value", aggregate)
    assert collect_sorted_rows(cumulative_df) == list(
        zip(keys, accumulate(values, combine))
    )


def test_null_key_ranks_after_max_bigint(spark):
    df = make_df(spark, [(None,), (2**63 - 1,), (-1,)], "key long")
    assert collect_sorted_rows(rank_keys_nulls_last(df, [], "key", "n")) == [
        (-1, 0),
        (2**63 - 1, 1),
        (None, 2),
    ]


def test_exact_quantiles_match_nearest_rank_values(spark):
    rng = random.Random(2)
    pool = [
        rng.randrange(-(2**bits), 2**bits)
        for bits in (2, 2, 19, 20, 38)
        for _ in range(6)
    ]
    groups = {
        size or None: sorted(rng.choices(pool, k=size or 200)) for size in range(12)
    }
    quantiles = {"low": Fraction(1, 4), "mid": Fraction(1, 2), "top": Fraction(1)}
    rows = [(group, value) for group, values in groups.items() for value in values]
    result_df = exact_quantiles(
        make_df(spark, rows, "grp long, v long"), ["grp"], "v", quantiles, "n"
    )
    assert set(collect_sorted_rows(result_df)) == {
        (
            group,
            len(values),
            *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
        )
        for group, values in groups.items()
    }


def test_fits_broadcast_accounts_for_string_length(spark):
    def make_lookup_df(length):
        text_col = repeat(lit("x"), length).alias("text")
        return spark.range(3).select(struct(text_col).alias("nested"))

    with settings(spark, {BROADCAST_SETTING: 1_000}):
        assert fits_broadcast(make_lookup_df(10))
        assert not fits_broadcast(make_lookup_df(1_000))


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_lookup_join_distributes_skewed_null_key_without_dropping_rows(spark, key_type):
    df = spark.range(3_000).withColumn("key", when(col("id") >= 2_000, col("id")))
    lookup_df = make_df(
        spark, [(None, "hot"), (2_500, "cold")], f"key {key_type}, label string"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(df, lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        label_counts = collect_sorted_rows(joined_df.groupBy("label").count())
        assert label_counts == [("cold", 1), ("hot", 2_000), (None, 999)]
        assert (
            max(
                count
                for _, count in collect_sorted_rows(joined_df.groupBy("task").count())
            )
            < 600
        )


@pytest.mark.parametrize("short_history", [0, 256])
def test_as_of_join_matches_latest_change_with_both_strategies(spark, short_history):
    rng = random.Random(3)
    times = [
        parse_timestamp("1969-12-31 23:58", seconds=s)
        for s in (0, 0.000001, 70, 500, 1e7, 1e9, 2e9)
    ]
    changes = [
        (key, time, f"{key} {time}") for key in (1, 2) for time in rng.sample(times, 3)
    ]
    rows = [(key, time) for key in (1, 1, 2, 3, None) for time in (*times, None)]

    def get_label_as_of(key, time):
        candidates = [
            change
            for change in changes
            if time and change[0] == key and change[1] <= time
        ]
        return max(candidates)[2] if candidates else None

    joined_df = as_of_join(
        make_df(spark, rows, "key long, time timestamp_ntz"),
        make_df(spark, changes, "key long, since timestamp_ntz, label string"),
        "key",
        "time",
        "since",
        short_history,
    )
    expected = [(*row, get_label_as_of(*row)) for row in rows]
    assert sorted(
        collect_sorted_rows(joined_df, "key", "time", "label"), key=str
    ) == sorted(expected, key=str)


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = range(120)
    star = range(200, 240)
    cycle = range(300, 305)
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, edges, "a long, b long"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [list(chain), list(star), list(cycle)]


def test_connected_components_handles_high_degree_node_without_broadcast(
    spark, without_broadcasts
):
    edges = [*((leaf, 0) for leaf in range(1, 300)), (0, 300), (300, 301), (400, 401)]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, edges, "a long, b long"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [list(range(302)), [400, 401]]


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, [], "a long, b long")).isEmpty()
