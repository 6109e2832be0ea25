"""Tests for tokenization and the underlying array utilities."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.arrays import (
    distinct_by_segment,
    sizes_to_offsets,
    iter_bounded_slices,
    sum_by_segment,
)
from starmart.llm.words import PUNCTUATION_TRANSLATION, WHITESPACE_TRANSLATION, tokenize

ALPHABET = "aAbZ9 \t\n\x0b\x1c\x00.-_éİ\xa0"
TEXTS = st.lists(st.text(ALPHABET, max_size=40).map(str.encode), max_size=5)
PARTS = st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6)
TOKENIZER_CASES = [
    (WHITESPACE_TRANSLATION, rb"[^\x20\x09-\x0D]+"),
    (PUNCTUATION_TRANSLATION, rb"[a-z0-9\x80-\xFF]+"),
]


@settings(deadline=None)
@given(TEXTS, st.sampled_from(TOKENIZER_CASES))
def test_tokens_match_regex_and_hash_without_collisions(texts, tokenizer_case):
    translation, pattern = tokenizer_case
    tokens = tokenize(texts, translation)
    expected = [re.findall(pattern, text.lower()) for text in texts]
    assert [
        tokens.spelt(start, end)
        for start, end in zip(tokens.offsets, tokens.offsets[1:])
    ] == expected
    flat_tokens = sum(expected, [])
    hashes = tokens.hashes().tolist()
    assert (
        len(set(flat_tokens)) == len(set(hashes)) == len(set(zip(flat_tokens, hashes)))
    )


def test_hash_depends_on_every_byte_of_long_token():
    texts = [b"a" * n + b"b" + b"a" * (99 - n) for n in range(100)]
    assert len(set(tokenize(texts, WHITESPACE_TRANSLATION).hashes())) == 100


@settings(deadline=None)
@given(PARTS)
def test_segment_operations_handle_empty_segments(segments):
    values = np.array(sum(segments, []), int)
    offsets = sizes_to_offsets([len(segment) for segment in segments])
    assert sum_by_segment(values, offsets).tolist() == [
        sum(segment) for segment in segments
    ]
    distinct_values, distinct_offsets = distinct_by_segment(values, offsets)
    actual = [
        distinct_values[start:end].tolist()
        for start, end in zip(distinct_offsets, distinct_offsets[1:])
    ]
    assert actual == [sorted(set(segment)) for segment in segments]


def test_oversized_segment_gets_separate_slice():
    slices = iter_bounded_slices(np.array([2, 3, 9, 1, 4, 1]), 5)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
