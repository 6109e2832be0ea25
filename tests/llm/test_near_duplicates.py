"""Tests for SetSketch and near-duplicate clustering."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starmart.llm.arrays import mix64, sizes_to_offsets
from starmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starmart.llm.queries import near_duplicate_components
from starmart.llm.setsketch import SetSketch
from starmart.llm.shingles import ShingleSimilarity
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_document_texts,
    words,
)
from tests.rows import collect_sorted_rows


def brute_force_clusters(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    )


def compute_sketches(sketch, *ranges):
    hash_sets = [mix64(np.arange(*bounds, dtype=np.uint64)) for bounds in ranges]
    return sketch.registers(
        np.concatenate(hash_sets),
        sizes_to_offsets([len(hashes) for hashes in hash_sets]),
    )


@pytest.mark.parametrize("size", [3, 90_000])
def test_union_sketch_equals_elementwise_max_of_sketches(size):
    ranges = (0, size), (2, 2 * size), (0, 2 * size), (0, 0)
    left, right, union, empty = compute_sketches(SetSketch(64), *ranges)
    assert (np.maximum(left, right) == union).all()
    assert union.all() and not empty.any()


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1000), (100, 1100), (500, 3000), (1000, 2000)]
)
def test_jaccard_estimate_is_within_tolerance(start, stop):
    sketch = SetSketch(1024)
    registers = compute_sketches(sketch, (0, 1000), (start, stop))
    (estimate,) = sketch.jaccard(
        registers[0], registers[1:], 1000, np.array([stop - start])
    )
    assert estimate == pytest.approx((1000 - start) / stop, abs=0.04)


def test_near_duplicate_components_matches_brute_force(spark, small_data):
    expected = brute_force_clusters(read_document_texts(small_data), 2)
    assert not all(is_kept for *_, is_kept in expected)
    assert collect_sorted_rows(near_duplicate_components(spark, small_data)) == expected


def test_near_duplicate_components_matches_equivalent_sql(spark, medium_data):
    assert_matches_sql(spark, near_duplicate_components, medium_data)


def test_small_tiles_handle_dense_clusters_chains_and_borderline_pairs(
    spark, without_broadcasts
):
    rng = Random(3)
    base_words = words(1, 60)
    chain_words = words(2, 260)
    dense_cluster = [
        base_words + words(seed, rng.randint(0, 22)) for seed in range(100, 190)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 160, 8)]
    borderline_docs = [words(3, 101), words(3, 81), words(4, 101), words(4, 80)]
    contents = [" ".join(tokens) for tokens in dense_cluster + chain + borderline_docs]
    texts = dict(zip(rng.sample(range(-500, 500), len(contents)), contents))
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, list(texts.items())), ShingleSimilarity(2), 40_000
    )
    assert collect_sorted_rows(groups_df) == brute_force_clusters(texts, 2)


def test_finds_near_duplicates_among_thousands_of_templated_pages(spark):
    template = generate_text(0, 100)
    texts = [f"{template} {generate_text(seed, 28)}" for seed in range(1, 8001)]
    docs_df = make_documents_df(spark, [*texts, f"{texts[7]} and more"])
    groups_df = find_near_duplicate_groups(docs_df, tile_load=200_000)
    assert collect_sorted_rows(
        groups_df.where("NOT kept"), "doc_id", "component_id"
    ) == [(8000, 7)]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        *enumerate(
            [None, None, "", " \n", "One two", "one\tTWO", "one two three", "É", "é"]
        ),
        (9, long_text),
        (10, f"{long_text} more"),
        (11, "twice"),
        (11, "twice"),
        (None, "no id"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"kept": lit("x"), "row": lit(1)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (i, "x") for i in range(12) if i not in (5, 10)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
