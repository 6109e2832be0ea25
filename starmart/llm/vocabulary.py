"""Build a vocabulary with a minimum document frequency and encode texts as token pairs (bigrams).

A word maps to its own token if it is in the vocabulary, falling back to its stem and then to the
unknown token. Tasks cache the most frequent entries and resolve most pairs locally. A pair stays
*unresolved* (``open``) if either word may be in the uncached table, and is resolved after a join
with that table.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
)

from starmart.errors import StarmartError
from starmart.llm.arrays import (
    distinct_by_segment,
    isin_sorted,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
)
from starmart.llm.documents import materialize_step, iter_text_blocks
from starmart.llm.key_filter import BloomFilter
from starmart.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts, tokenize
from starmart.operators.joins import lookup_join

# `guessed` holds a text's unresolved pairs in order, encoded using only the cache. `counted` marks
# those that also occur among the text's resolved pairs. Pair n uses lookup slot 2n for its second
# word and slot 2n + 1 for that word's stem.
UNRESOLVED_PAIRS_SCHEMA = "struct<guessed: array<long>, counted: array<boolean>, slot: array<long>, word: array<long>>"

_STEM_BYTES = 5
# Token 0 is reserved for out-of-vocabulary words and token 1 for the start of a text.
_START, _RESERVED = 1, 2
# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


class Vocabulary:
    """The first ``size`` tokens, cached in every task, and a Bloom filter of ``uncached`` words."""

    def __init__(self, hashes: np.ndarray, uncached: BloomFilter):
        self._index = pd.Index(hashes)
        self.size = len(hashes) + _RESERVED
        self.uncached = uncached

    def completed(self, uncached: pa.Table) -> Self:
        """Return a copy extended with ``uncached`` (``word``, ``token``), so all pairs resolve."""
        uncached_hashes = uncached.sort_by("token")["word"].to_numpy()
        return Vocabulary(
            np.concatenate([self._index, uncached_hashes]), BloomFilter.empty()
        )

    def pairs(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, Iterator[tuple]]:
        """Return each text's distinct resolved pairs, their offsets, and its unresolved pairs.

        A pair is packed as ``previous << 32 | token``. Unresolved pairs are yielded as one
        ``UNRESOLVED_PAIRS_SCHEMA`` tuple per text.
        """
        words = tokenize(texts, PUNCTUATION_TRANSLATION)
        hashes = np.column_stack(_hash_words_and_stems(words))
        is_first = words.opens_text()
        tokens, needs_lookup = self._tokens(hashes)
        pairs = np.where(is_first, _START, np.roll(tokens, 1)) << 32 | tokens

        maybe_uncached = needs_lookup[:, 0] | needs_lookup[:, 1]
        is_unresolved = maybe_uncached | np.roll(maybe_uncached, 1) & ~is_first
        unresolved_idx = np.flatnonzero(is_unresolved)
        unresolved_offsets = np.searchsorted(unresolved_idx, words.offsets)
        resolved, offsets = distinct_by_segment(
            pairs[~is_unresolved], words.offsets - unresolved_offsets
        )

        def iter_unresolved_pairs() -> Iterator[tuple]:
            provisional = pairs[unresolved_idx]
            lookup_mask = needs_lookup[unresolved_idx]
            lookup_hashes = hashes[unresolved_idx]
            for (lo, hi), (start, stop) in zip(
                pairwise(unresolved_offsets.tolist()), pairwise(offsets.tolist())
            ):
                slots = np.flatnonzero(lookup_mask[lo:hi])
                is_counted = isin_sorted(provisional[lo:hi], resolved[start:stop])
                yield provisional[lo:hi], is_counted, slots, lookup_hashes[lo:hi].take(
                    slots
                )

        return resolved, offsets, iter_unresolved_pairs()

    def _tokens(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cached token and a mask of word and stem hashes that need a lookup."""
        cache_idx = self._index.get_indexer(hashes[:, 0])
        needs_lookup = np.zeros(hashes.shape, bool)
        misses = np.flatnonzero(cache_idx < 0)
        needs_lookup[misses, 0] = self.uncached.may_hold(hashes[misses, 0])
        cache_idx[misses] = self._index.get_indexer(hashes[misses, 1])
        misses = misses[cache_idx[misses] < 0]
        needs_lookup[misses, 1] = self.uncached.may_hold(hashes[misses, 1])
        return np.where(cache_idx < 0, 0, cache_idx + _RESERVED), needs_lookup


def fit_vocabulary(
    examples: DataFrame, min_doc_freq: int, cache_size: int
) -> tuple[Vocabulary, DataFrame, int]:
    """Return the cached vocabulary, the uncached (``word``, ``token``) rows and the total size."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_hashes = []
            for _, block in iter_text_blocks(batch["text"]):
                words = tokenize(block, PUNCTUATION_TRANSLATION)
                doc_hashes += (
                    distinct_by_segment(hashes, words.offsets)[0]
                    for hashes in _hash_words_and_stems(words)
                )
            yield pa.record_batch(
                list(np.unique_counts(np.concatenate(doc_hashes))), ["word", "count"]
            )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_freqs, "word long, count long"
    )
    doc_freqs = partial_counts.groupBy("word").agg(F.sum("count").alias("documents"))
    frequent_words = materialize_step(doc_freqs.where(col("documents") >= min_doc_freq))
    cached, remaining_words = split_most_frequent(frequent_words, "word", cache_size)
    uncached, vocab_size = _assign_token_ids(
        remaining_words, cached.num_rows + _RESERVED
    )
    if vocab_size > 1 << 31:
        raise StarmartError(
            f"A pair of {vocab_size} different tokens does not fit into 64 bits"
        )
    return (
        Vocabulary(cached["word"].to_numpy(), BloomFilter.of(uncached, "word")),
        uncached,
        vocab_size,
    )


def split_most_frequent(
    df: DataFrame, key: str, top_n: int
) -> tuple[pa.Table, DataFrame]:
    """Split ``df`` into the ``top_n`` rows by ``documents``, collected to Arrow, and the rest."""
    doc_freq = col("documents")
    top_rows = df.orderBy(doc_freq.desc(), key).limit(top_n).toArrow()
    if not top_rows.num_rows:
        return top_rows, df
    cutoff_freq, cutoff_key = (
        top_rows[name][-1].as_py() for name in ("documents", key)
    )
    is_after_cutoff = (doc_freq < cutoff_freq) | (doc_freq == cutoff_freq) & (
        col(key) > cutoff_key
    )
    return top_rows, df.where(is_after_cutoff)


def look_up_open_pairs(
    texts: DataFrame, keys: list[str], uncached: DataFrame
) -> DataFrame:
    """Return the ``keys`` and lookup results (``answers``) of each text with unresolved pairs.

    ``texts`` must be materialized and unique on ``keys``, with its unresolved pairs in ``open``.
    ``answers.found`` lists the rows of ``uncached`` that matched the text's lookups.
    """
    lookups = texts.select(*keys, inline(arrays_zip("open.slot", "open.word")))
    entry = struct("slot", *uncached.drop("word").columns)
    matches = (
        lookup_join(lookups, uncached, ["word"], "inner")
        .groupBy(*keys)
        .agg(collect_list(entry).alias("found"))
    )
    unresolved = texts.select(*keys, "open.guessed", "open.counted").where(
        size("guessed") > 0
    )
    lookup_results = struct(
        "guessed", "counted", coalesce("found", array()).alias("found")
    )
    return unresolved.join(matches, keys, "left").select(
        *keys, lookup_results.alias("answers")
    )


def resolve_pairs(lookup_results: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct pairs not already resolved by the cache, and their offsets."""
    provisional, is_counted, matches = lookup_results.flatten()
    offsets = sizes_to_offsets(pc.list_value_length(provisional).to_numpy())
    text_idx = sizes_to_segment_ids(pc.list_value_length(matches).to_numpy())
    slots, tokens = (
        matches.flatten().field(name).to_numpy() for name in ("slot", "token")
    )
    slot_tokens = np.zeros(2 * offsets[-1], np.int64)
    slot_tokens[2 * offsets[text_idx] + slots] = tokens
    current = np.where(slot_tokens[0::2], slot_tokens[0::2], slot_tokens[1::2])
    previous = np.roll(current, 1)
    previous[offsets[:-1]] = 0

    provisional = provisional.flatten().to_numpy()
    pairs = np.where(previous, previous, provisional >> 32) << 32 | np.where(
        current, current, provisional & 0xFFFFFFFF
    )
    new_idx = np.flatnonzero(
        (pairs != provisional) | ~is_counted.flatten().to_numpy(zero_copy_only=False)
    )
    return distinct_by_segment(pairs[new_idx], np.searchsorted(new_idx, offsets))


def _hash_words_and_stems(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and the stem hashes."""
    return words.hashes().view(np.int64), mix64(words.leading_bytes(_STEM_BYTES)).view(
        np.int64
    )


def _assign_token_ids(words: DataFrame, start_id: int) -> tuple[DataFrame, int]:
    """Assign each ``word`` a consecutive ``token`` from ``start_id``; also return the next ID."""
    indexed = materialize_step(
        words.select("word", monotonically_increasing_id().alias("id"))
    )
    partition_id = shiftright("id", _ROW_BITS)
    row_idx = col("id").bitwiseAND((1 << _ROW_BITS) - 1)
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = start_id + sizes_to_offsets(
        [row_counts.get(n, 0) for n in range(max(row_counts, default=0) + 1)]
    )
    return indexed.select(
        "word", (lit(offsets)[partition_id] + row_idx).alias("token")
    ), int(offsets[-1])
