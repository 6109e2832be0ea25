"""Heuristic labelling functions for text quality, and hashed features for training the scorer."""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import (
    distinct_by_segment,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    sum_by_segment,
)
from starmart.llm.label_model import ABSTAIN, BAD, GOOD
from starmart.llm.words import WHITESPACE_TRANSLATION, chain_hashes, tokenize

FEATURE_BITS = 16

# Bit flags for the character classes in a word. Non-ASCII bytes count as lowercase letters.
_SMALL, _CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = (1 << bit for bit in range(6))


def _classify_char(character: str) -> int:
    if character in " \t\n\v\f\r":
        return 0
    if not character.isascii() or character.islower():
        return _SMALL
    if character.isalnum():
        return _DIGIT if character.isdigit() else _CAPITAL
    return (
        _STOP
        if character in ".?!"
        else _PUNCTUATION if character in ",;:'\"()-" else _SYMBOL
    )


_CHAR_CLASSES = bytes(_classify_char(chr(byte)) for byte in range(256))


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


class TextMetrics:
    """Per-text quality metrics for a batch. Word fractions are 0 for texts with no words."""

    def __init__(self, texts: list[bytes]):
        self._texts = texts
        self._words = words = tokenize(texts, WHITESPACE_TRANSLATION)
        self._hashes = words.hashes()
        char_classes = np.frombuffer(
            b" ".join([b"", *texts]).translate(_CHAR_CLASSES), np.uint8
        )
        self._kinds = np.bitwise_or.reduceat(char_classes, words.starts)
        self._previous = np.where(words.opens_text(), 0, np.roll(self._hashes, 1))
        self.words = words.counts()

    @cached_property
    def plain(self) -> np.ndarray:
        """The fraction of words that contain lowercase letters and no digits or symbols."""
        return self._share(self._kinds & (_SMALL | _DIGIT | _SYMBOL) == _SMALL)

    @cached_property
    def shouted(self) -> np.ndarray:
        """The fraction of all-caps words."""
        return self._share(self._kinds & (_SMALL | _CAPITAL) == _CAPITAL)

    @cached_property
    def symbolic(self) -> np.ndarray:
        """The fraction of words that contain symbols."""
        return self._share(self._kinds & _SYMBOL > 0)

    @cached_property
    def letterless(self) -> np.ndarray:
        """The fraction of words that contain no letters."""
        return self._share(self._kinds & (_SMALL | _CAPITAL) == 0)

    @cached_property
    def stops(self) -> np.ndarray:
        """The fraction of words that contain sentence-ending punctuation."""
        return self._share(self._kinds & _STOP > 0)

    @cached_property
    def stutter(self) -> np.ndarray:
        """The fraction of words that repeat the previous word."""
        return self._share(self._hashes == self._previous)

    @cached_property
    def word_bytes(self) -> np.ndarray:
        """The mean word length in bytes."""
        return self._share(self._words.ends - self._words.starts)

    @cached_property
    def distinct_pairs(self) -> np.ndarray:
        """The number of distinct word bigrams."""
        bigram_hashes = chain_hashes(self._previous, self._hashes)
        return np.diff(distinct_by_segment(bigram_hashes, self._words.offsets)[1])

    @cached_property
    def variety(self) -> np.ndarray:
        """The ratio of distinct bigrams to words."""
        return self.distinct_pairs / np.maximum(self.words, 1)

    @cached_property
    def repeated_lines(self) -> np.ndarray:
        """The fraction of bytes in lines that duplicate an earlier line."""
        lines_by_text = [text.split(b"\n") for text in self._texts]
        duplicate_bytes = [
            sum(map(len, lines)) - sum(map(len, set(lines))) for lines in lines_by_text
        ]
        return np.array(duplicate_bytes) / np.maximum(
            [len(text) for text in self._texts], 1
        )

    def features(self) -> Features:
        """Build hashed features from words, word shapes, and binned length and bigram diversity.

        Words and word shapes are weighted by the square root of their relative frequency.
        """
        lengths = np.minimum(self._words.ends - self._words.starts, 15)
        shapes = self._kinds | lengths >> 2 << 6 | (self._hashes == self._previous) << 8
        row_bits = sizes_to_segment_ids(self.words).astype(np.uint32) << FEATURE_BITS
        keys = [
            row_bits | _slots(self._hashes),
            row_bits | _slots(_hash_features(1, np.arange(512)))[shapes],
        ]
        unique_keys, counts = np.unique_counts(np.concatenate(keys))
        row_ids = unique_keys >> FEATURE_BITS
        text_ids = np.arange(len(self.words))
        slots = unique_keys & (1 << FEATURE_BITS) - 1
        length_hashes = _hash_features(2, 2 * np.log2(self.words + 1))
        diversity_hashes = _hash_features(3, 10 * self.variety)
        return Features(
            np.concatenate([row_ids, text_ids, text_ids]),
            np.concatenate([slots, _slots(length_hashes), _slots(diversity_hashes)]),
            np.concatenate(
                [np.sqrt(counts / self.words[row_ids]), np.ones(2 * len(text_ids))]
            ),
        )

    def _share(self, word_values: np.ndarray) -> np.ndarray:
        return sum_by_segment(word_values, sizes_to_offsets(self.words)) / np.maximum(
            self.words, 1
        )


class LabellingFunction(NamedTuple):
    """A rule that labels matching texts with ``vote`` and abstains on the rest."""

    name: str
    vote: int
    applies: Callable[[TextMetrics], np.ndarray]


LABELLING_FUNCTIONS = (
    LabellingFunction("shouting", BAD, lambda metrics: metrics.shouted > 0.25),
    LabellingFunction("symbols", BAD, lambda metrics: metrics.symbolic > 0.15),
    LabellingFunction("few_letters", BAD, lambda metrics: metrics.letterless > 0.2),
    LabellingFunction("few_plain_words", BAD, lambda metrics: metrics.plain < 0.75),
    LabellingFunction(
        "odd_word_length",
        BAD,
        lambda metrics: (metrics.word_bytes < 2) | (metrics.word_bytes > 15),
    ),
    LabellingFunction(
        "choppy", BAD, lambda metrics: (metrics.stops > 0.4) & (metrics.words >= 20)
    ),
    LabellingFunction("stutter", BAD, lambda metrics: metrics.stutter > 0.15),
    LabellingFunction("repeated_phrases", BAD, lambda metrics: metrics.variety < 0.55),
    LabellingFunction(
        "repeated_lines", BAD, lambda metrics: metrics.repeated_lines > 0.3
    ),
    LabellingFunction(
        "varied_prose",
        GOOD,
        lambda metrics: (metrics.plain > 0.85) & (metrics.variety > 0.65),
    ),
    LabellingFunction(
        "whole_sentences",
        GOOD,
        lambda metrics: (metrics.stops > 0.02)
        & (metrics.plain > 0.8)
        & (metrics.stutter < 0.1),
    ),
    LabellingFunction(
        "substantial",
        GOOD,
        lambda metrics: (metrics.distinct_pairs >= 50)
        & (metrics.plain * metrics.variety > 0.7),
    ),
)


def apply_labelling_functions(
    metrics: TextMetrics, rules: tuple[LabellingFunction, ...]
) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labelling function."""
    votes = [np.where(rule.applies(metrics), rule.vote, ABSTAIN) for rule in rules]
    return np.column_stack(votes).astype(np.int8)


def _hash_features(namespace: int, codes: np.ndarray) -> np.ndarray:
    return mix64(codes.astype(np.uint64) | np.uint64(namespace << 32))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - FEATURE_BITS).astype(np.uint32)
