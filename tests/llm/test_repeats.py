"""Tests for the hash-based suffix sort and the substring deduplication built on it."""

import os
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starmart.llm import repeats
from starmart.llm.queries import repeated_passages
from starmart.llm.repeats import remove_repeats
from starmart.llm.suffix_sort import HashedText, HashPowers, mark_duplicate_suffixes
from tests.llm.corpus import (
    collect_by_key,
    make_documents_df,
    generate_text,
    read_table_rows,
    read_document_texts,
)
from tests.rows import collect_sorted_rows, settings


def remove_repeats_naively(texts, length):
    """Return the kept bytes and removed span count per document, using a set of all windows."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result[doc_id] = (
            kept_bytes,
            sum(is_removed for is_removed, _ in groupby(removed_mask)),
        )
    return result


def assert_matches_reference(spark, texts, length, **options):
    rows_by_id = collect_by_key(
        remove_repeats(make_documents_df(spark, list(texts.items())), length, **options)
    )
    actual = {
        doc_id: (row["kept_bytes"], len(row["removed_spans"]))
        for doc_id, row in rows_by_id.items()
    }
    assert actual == remove_repeats_naively(texts, length)


@examples(deadline=None, max_examples=200)
@given(
    st.text("ab\0", min_size=8, max_size=120),
    st.integers(1, 8),
    st.sampled_from([1, 3**39]),
)
def test_suffix_sort_marks_later_duplicates_despite_hash_collisions(text, depth, base):
    data = text.encode()
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 2, data[start : start + depth]) for start in starts]
    hashed_text = HashedText(data, HashPowers(base))
    is_duplicate = mark_duplicate_suffixes(
        hashed_text, starts, np.full(len(starts), depth), starts % 2
    )
    assert is_duplicate.tolist() == [key in keys[:i] for i, key in enumerate(keys)]


def test_hash_and_byte_comparison_agree_on_longest_common_extensions():
    rng = np.random.default_rng(1)
    text = HashedText(
        rng.choice([97, 98], 5000, p=[0.98, 0.02]).astype(np.uint8), HashPowers()
    )
    a, b, limits = (rng.integers(0, high, 2000) for high in (4800, 4800, 200))
    assert (
        text.extensions_by_hash(a, b, limits) == text.extensions_by_bytes(a, b, limits)
    ).all()


def test_repeated_passages_matches_naive_reference(spark, small_data):
    texts = read_document_texts(small_data)
    expected = []
    for doc_id, (kept_bytes, num_spans) in remove_repeats_naively(texts, 100).items():
        size = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                num_spans,
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert any(row[2] for row in expected)
    assert collect_sorted_rows(repeated_passages(spark, small_data)) == expected


@pytest.mark.parametrize("crowded_from", [3, 512])
def test_result_is_independent_of_block_size_batch_size_and_bucket_splitting(
    spark, crowded_from
):
    rng = Random(5)
    boilerplate = "licensed under a free licence"
    texts = {
        3 * i
        - 50: "".join(
            rng.choices(["a", "b", "é", boilerplate], [30, 30, 5, 1], k=i * 7 % 150)
        )
        for i in range(60)
    }
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 23}):
        assert_matches_reference(
            spark, texts, 14, crowded_from=crowded_from, block_bytes=90
        )


@pytest.mark.parametrize("options", [{}, {"crowded_from": 3, "block_bytes": 400}])
def test_keeps_passage_in_smallest_doc_id_regardless_of_row_order(spark, options):
    doc_ids = Random(7).sample(range(-40, 40), 80)
    texts = {
        i: f"{generate_text(i, 3)} {generate_text(100 + i % 3, 8)} {generate_text(200, i % 7 * 12)}"
        for i in doc_ids
    }
    assert_matches_reference(spark, texts, 20, **options)


def test_repeated_passages_handles_unordered_and_duplicate_ids(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = sorted(
        read_table_rows(data_dir, "documents"), key=lambda row: row["text"] or ""
    )
    texts = {row["doc_id"]: row["text"] for row in rows if row["doc_id"] is not None}
    actual = collect_by_key(repeated_passages(spark, data_dir))
    assert actual.keys() == texts.keys()
    mismatched_ids = [
        doc_id
        for doc_id, (kept_bytes, num_spans) in remove_repeats_naively(
            texts, 100
        ).items()
        if (actual[doc_id]["kept_sha256"], actual[doc_id]["n_spans"])
        != (sha256(kept_bytes).hexdigest(), num_spans)
    ]
    assert not mismatched_ids, f"{len(mismatched_ids)} of {len(texts)} documents differ"


def test_handles_boundaries_periodic_text_and_text_longer_than_block(spark):
    passage = generate_text(1, 40).encode("ascii", "ignore").decode()
    long_text = generate_text(2, 160_000)
    texts = [
        passage,
        f"#{passage[:99]}#",
        f"%{passage[5:105]}%",
        passage[:60],
        passage[60:],
        "x" * 500,
        "ab" * 300,
        f"{long_text} {long_text[1000:1500]}",
        long_text[-300:],
    ]
    assert_matches_reference(spark, dict(enumerate(texts)), 100)


@pytest.fixture
def dealt(monkeypatch):
    """Spy on ``_keyed_runs``, counting its input texts and the rows it emits for the shuffle."""
    counts = {}
    original_keyed_runs = repeats._keyed_runs

    def keyed_runs_spy(texts, *args):
        runs_df = original_keyed_runs(texts, *args)
        counts.update(texts=texts.count(), rows=runs_df.count())
        return runs_df

    monkeypatch.setattr(repeats, "_keyed_runs", keyed_runs_spy)
    return counts


def test_removes_duplicate_documents_before_suffix_sort(spark, dealt):
    texts = {doc_id: generate_text(doc_id % 3, 60) for doc_id in range(20, -20, -1)}
    assert_matches_reference(
        spark, {**texts, 30: "short", 31: "short", 32: f"{texts[0]}!"}, 100
    )
    assert dealt["texts"] == 6


def test_batches_multiple_runs_per_shuffle_row(spark, dealt):
    text = generate_text(1, 100_000)
    assert_matches_reference(spark, {2**62: text, -(2**62): text[5000:5400]}, 100)
    assert dealt["rows"] < len(text) / 300


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "abcdé")] * 2,
        (3, "aaa"),
        (None, "abcd"),
        (4, "abcdè!"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"spans": lit(7), "kept_text": lit(0)}
    )
    result_df = remove_repeats(docs_df, length=4)
    assert collect_sorted_rows(
        result_df, "doc_id", "spans", "removed_spans", "kept_bytes", "kept_text"
    ) == [
        (1, 7, [], b"", ""),
        (2, 7, [], b"", ""),
        (3, 7, [], "abcdé".encode(), "abcdé"),
        (4, 7, [{"start": 0, "end": 5}], b"\xa8!", "!"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
