"""Tests for tokenizing documents into pieces and packing them into sequences."""

import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starmart.llm.encoder import Encoder
from starmart.llm.packing import assemble_sequences, pack_pieces, plan_packing
from starmart.llm.queries import TOKENIZER, packed_pieces
from starmart.llm.tokens import tokenize_pieces, get_tokenizer_path
from tests.llm.corpus import make_documents_df, generate_text, read_document_texts
from tests.rows import make_df, collect_sorted_rows

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aZéİıſΣßЖ中 \n\xa0 ́\x1c.,!'<9😀", "'s", "'ll", "</w>", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    blocks = encoder.encode(pa.array(texts, pa.string()))
    return [
        token_ids.tolist()
        for ids, counts in blocks
        for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ]


def pack_naively(lengths, capacity):
    """Pack pieces one at a time and return the piece lengths in each sequence."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidates := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bins[-1].append(candidates[-1])
    for length in sorted(
        (size for size in lengths if 3 * size <= capacity), reverse=True
    ):
        if candidate_bins := [
            contents for contents in bins if sum(contents) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def assert_contiguous_sequences(rows, capacity):
    """Validate ``(sequence_id, offset, length)`` rows and return the number of sequences.

    Sequence IDs and offsets must be contiguous from 0, and no sequence may exceed ``capacity``.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(rows):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_histogram_plan_matches_naive_packing(lengths):
    bins = defaultdict(list)
    for placement in plan_packing(Counter(lengths), 30):
        for rank in range(placement.end_rank - placement.first_rank):
            contents = bins[placement.first_sequence + rank // placement.each]
            assert (
                sum(contents)
                == placement.first_offset + rank % placement.each * placement.length
            )
            contents.append(placement.length)
    assert [bins[i] for i in range(len(bins))] == pack_naively(lengths, 30)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_packing({length: 10**9 + length for length in range(1, 4097)}, 4096))
        < 20_000
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(EDGE_CASE_FRAGMENTS, max_size=12).map("".join), max_size=4))
def test_encoder_matches_tokenizer(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        get_token_ids(tokenizer, text) for text in texts
    ]


def test_encoder_matches_tokenizer_on_common_alphabets(tokenizer, encoder):
    texts = [f"{char} a{char}b{char}, x{char}" for char in map(chr, range(0x500))]
    assert encode_texts(encoder, texts) == [
        get_token_ids(tokenizer, text) for text in texts
    ]


def test_packed_pieces_packs_all_tokens_near_optimally(spark, small_data, tokenizer):
    expected = []
    for doc_id, text in read_document_texts(small_data).items():
        token_ids = np.array([*get_token_ids(tokenizer, text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), 4096)):
            piece = token_ids[start : start + 4096]
            expected.append(
                (doc_id, piece_index, start, len(piece), zlib.crc32(piece.tobytes()))
            )
    rows = collect_sorted_rows(packed_pieces(spark, small_data))
    assert [row[:5] for row in rows] == sorted(expected)
    num_sequences = assert_contiguous_sequences(
        [(row[5], row[6], row[3]) for row in rows], 4096
    )
    assert num_sequences <= ceil(sum(row[3] for row in rows) / 4096) + 1


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    rows = [
        (0, None),
        (1, ""),
        (2, generate_text(2, 9000)),
        (3, "Twice."),
        (3, "Twice."),
        (None, "No id"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"length": lit("x"), "ids": lit(0)}
    )
    pieces_df = tokenize_pieces(
        docs_df, get_tokenizer_path(name), end_id=1, capacity=64
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"rank": lit("kept"), "offset": lit(-1)}), 64
    )
    placements = collect_sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length", "rank"
    )
    assert_contiguous_sequences([row[2:5] for row in placements], 64)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for doc_id, _, sequence_id, offset, length, passthrough_value in placements:
        assert passthrough_value == "kept"
        actual[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[offset:][
            :length
        ].tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in rows:
        expected[doc_id] += [*get_token_ids(tokenizer, text), 1]
    assert actual == expected


def test_empty_input_returns_no_pieces(spark):
    pieces_df = tokenize_pieces(
        make_documents_df(spark, []), get_tokenizer_path(TOKENIZER), 1, 64
    )
    assert pack_pieces(pieces_df, 64).isEmpty()


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = make_df(
        spark, [(1, 0, 65), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 64)
