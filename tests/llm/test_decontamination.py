"""Tests for the suffix automaton and benchmark decontamination."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnull, lit

from starmart.llm.decontamination import decontaminate
from starmart.llm.queries import benchmark_overlap
from starmart.llm.suffix_automaton import SearchPattern, SuffixAutomaton
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_table_rows,
    read_document_texts,
)
from tests.rows import make_df, collect_sorted_rows


def benchmark(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def tokenize_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=1, max_size=9), max_size=5),
    st.text("abcd", max_size=30),
)
def test_automaton_finds_all_ngrams_and_longest_matches(items, text):
    automaton = SuffixAutomaton(
        [SearchPattern(i, item, min(4, len(item))) for i, item in enumerate(items)]
    )
    expected_lengths = [
        max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.matching_lengths(text)
    ] == expected_lengths
    expected = {
        (start, start + size, i)
        for i, item in enumerate(items)
        for size in [min(4, len(item))]
        for start in range(len(text) - size + 1)
        if text[start : start + size] in item
    }
    assert {
        (match.start, match.end, i)
        for match in automaton.find(text)
        for i in match.names
    } == expected


def test_benchmark_overlap_matches_naive_ngram_lookup(spark, medium_data):
    ngram_index = defaultdict(set)
    for item in read_table_rows(medium_data, "benchmark"):
        tokens = tokenize_words(item["text"])
        for start in range(max(len(tokens) - 9, 1)):
            ngram_index[tokens[start : start + 10]].add(str(item["item_id"]))
    ngram_sizes = set(map(len, ngram_index)) - {0}
    expected = []
    for doc_id, text in sorted(read_document_texts(medium_data).items()):
        tokens = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[tokens[start : start + size]]
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(benchmark_overlap(spark, medium_data).drop("longest_match"))
        == expected
    )


@pytest.mark.parametrize("shard_bytes", [60, 1 << 20])
def test_removes_same_passages_regardless_of_shard_size(spark, shard_bytes):
    items = [
        (2, "a b c d e"),
        (10, "C d e f"),
        *[(7, "solo")] * 2,
        (None, "no id"),
        (8, None),
    ]
    texts = [
        "x y z w v u: A, b; c d e f. é",
        "a b x c d",
        "One SOLO here",
        "no id",
        "a b",
        "c",
    ]
    result_df = decontaminate(
        make_documents_df(spark, texts),
        benchmark(spark, items),
        window=3,
        shard_bytes=shard_bytes,
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_hit", "longest_match", "items", "clean_text", "keep"
    ) == [
        (0, 6, 5, ["10", "2"], "x y z w v u: \n. é", True),
        (1, 0, 0, [], "a b x c d", True),
        (2, 1, 1, ["7"], "One \n here", True),
        (3, 2, 2, [], "\n", False),
        (4, 0, 0, [], "a b", True),
        (5, 0, 0, [], "c", True),
    ]


def test_item_coverage_flags_matches_shorter_than_window(spark):
    docs_df = make_documents_df(spark, ["x b c d x", "x b c x"])
    benchmark_df = benchmark(spark, [(1, "a b c d e")])
    result_df = decontaminate(docs_df, benchmark_df, item_coverage=0.6)
    assert collect_sorted_rows(result_df, "doc_id", "spans") == [
        (0, [{"start": 1, "end": 4}]),
        (1, []),
    ]


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 12)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(2, 200_000)} {item}"),
        *[(4, item)] * 2,
        (None, "a"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"report": lit("x"), "n_hit": lit(-1)}
    )
    result_df = decontaminate(docs_df, benchmark(spark, [(1, item)]))
    assert collect_sorted_rows(
        result_df, "doc_id", "report", "n_words", "n_hit", isnull("clean_text")
    ) == [
        (1, "x", 0, 0, True),
        (2, "x", 0, 0, False),
        (3, "x", 200_012, 12, False),
        (4, "x", 12, 12, False),
        (4, "x", 12, 12, False),
        (None, "x", 1, 0, False),
    ]


def test_handles_empty_tables(spark):
    assert decontaminate(
        make_documents_df(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    result_df = decontaminate(
        make_documents_df(spark, ["a b", None]), benchmark(spark, [])
    )
    assert collect_sorted_rows(result_df, "n_words", "keep") == [(0, True), (2, True)]
