"""Per-class Kneser-Ney bigram language models that back off to counts shared by all classes.

    P(w | v, class) = (count(v w) - D) / sum_x count(v x) + backoff(v) * P(w | class)
    P(w | class)    = (contexts(w) - D) / sum_x contexts(x) + backoff * P(w | all classes)

``contexts(w)`` is the continuation count: the number of distinct words that precede w. Bigrams are
counted once per document, so a phrase repeated many times on one page gets no extra weight.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from starmart.llm.documents import map_texts, materialize_step, iter_text_blocks
from starmart.llm.vocabulary import (
    UNRESOLVED_PAIRS_SCHEMA,
    Vocabulary,
    fit_vocabulary,
    look_up_open_pairs,
    resolve_pairs,
    split_most_frequent,
)
from starmart.operators.joins import fits_broadcast, lookup_join
from starmart.operators.reshape import explode_variants, union_by_name

_DISCOUNT = 0.75
_SHARED_PAIR_COUNT = 50
# Sum fractional counts as fixed-point integers so that summation order cannot affect the model.
_UNITS_PER_COUNT = 1 << 16


@dataclass(frozen=True)
class ModelLimits:
    """Minimum document frequencies and cache sizes for a model.

    The model includes every word, stem and bigram that meets its minimum, so its size is uncapped.
    Each task caches the ``max_words`` most frequent words and stems and the ``cached_pairs`` most
    frequent bigrams, about 7 MB by default. The rest stay in tables, so neither cache size affects
    the results.
    """

    max_words: int = 1 << 17
    min_word_documents: int = 3
    min_pair_documents: int = 5
    cached_pairs: int = 1 << 17


@dataclass(frozen=True)
class ClassModels:
    """The fitted model parameters that are cached in every task.

    ``terms`` has one column per cached token, followed by one per entry of ``added_tokens``. Its
    rows hold the per-class unigram probabilities, backoff weights and follower counts.
    """

    vocabulary: Vocabulary
    terms: np.ndarray
    added_tokens: np.ndarray
    cached_pairs: pd.Index
    cached_counts: np.ndarray

    def with_tokens(self, token_terms: pa.StructArray) -> Self:
        """Return the cached models extended with the ``terms`` of each given uncached ``token``."""
        tokens, first_indices = np.unique(
            token_terms.field("token").to_numpy(), return_index=True
        )
        added_terms = lists_to_columns(
            token_terms.field("terms").take(first_indices), len(self.terms)
        )
        terms = np.hstack([self.terms[:, : self.vocabulary.size], added_terms])
        return replace(self, terms=terms, added_tokens=tokens)

    def completed(self, uncached: pa.Table) -> Self:
        """Return a copy extended with the ``token`` and ``terms`` of every uncached ``word``."""
        added_terms = lists_to_columns(
            uncached.sort_by("token")["terms"], len(self.terms)
        )
        vocabulary = self.vocabulary.completed(uncached)
        return replace(
            self, vocabulary=vocabulary, terms=np.hstack([self.terms, added_terms])
        )

    def counts_of(self, pairs: np.ndarray) -> np.ndarray:
        """Look up discounted bigram counts. Cache misses map to index -1, which holds 0."""
        return self.cached_counts.take(self.cached_pairs.get_indexer(pairs), 1)

    def probabilities(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return P(w | v, class) for each bigram (v, w), given its discounted counts."""
        previous_terms = self._terms_of(pairs >> 32)
        current_terms = self._terms_of(pairs & 0xFFFFFFFF)
        return compute_bigram_probabilities(previous_terms, current_terms, counts)

    def _terms_of(self, tokens: np.ndarray) -> np.ndarray:
        num_cached = self.vocabulary.size
        indices = np.minimum(tokens, num_cached) + np.searchsorted(
            self.added_tokens, tokens
        )
        return self.terms.take(indices, 1)


def fit_class_models(
    examples: DataFrame, classes: int, size: ModelLimits, scratch: str
) -> tuple[ClassModels, DataFrame, DataFrame]:
    """Fit on all materialized ``examples``, which have a zero-based ``label`` and binary ``text``.

    Returns the models and two DataFrames of uncached entries, backed by the ``scratch`` directory.
    The first has each ``word`` with its ``token`` and ``terms``. The second has each ``pair`` with
    its discounted per-class ``counts``, and the terms of its two tokens as ``before`` and ``own``.

    Counting and smoothing are distributed and exact. The probability mass of bigrams below the
    minimum document frequency goes to the backoff, so every distribution sums to 1.
    """
    vocabulary, uncached_words, num_tokens = fit_vocabulary(
        examples, size.min_word_documents, size.max_words
    )
    labels = [f"class_{label}" for label in range(classes)]
    counts = _count_bigrams(examples, vocabulary, uncached_words, labels, scratch)
    totals = materialize_step(
        _compute_token_totals(counts, labels, num_tokens), f"{scratch}/totals"
    )
    totals = _with_unigrams(totals, labels, size.min_word_documents)

    frequent = counts.where(sum(map(col, labels)) >= size.min_pair_documents)
    smoothed = materialize_step(
        _smooth_bigrams(frequent, labels, totals), f"{scratch}/listed"
    )
    terms = materialize_step(
        _compute_token_terms(totals, smoothed, labels), f"{scratch}/terms"
    )
    cached_terms = (
        terms.where(col("token") < vocabulary.size).toArrow().sort_by("token")
    )

    discounted = array(*(col(f"kept_{label}") / _UNITS_PER_COUNT for label in labels))
    bigrams = smoothed.select(
        "pair", "documents", discounted.cast("array<float>").alias("counts")
    )
    cached, uncached = split_most_frequent(bigrams, "pair", size.cached_pairs)
    models = ClassModels(
        vocabulary,
        lists_to_columns(cached_terms["terms"], 3 * classes),
        np.empty(0, np.int64),
        pd.Index(cached["pair"].to_numpy()),
        np.pad(lists_to_columns(cached["counts"], classes), [(0, 0), (0, 1)]),
    )
    return (
        models,
        uncached_words.join(terms, "token"),
        _with_terms(uncached.drop("documents"), terms),
    )


def compute_bigram_probabilities(
    before: np.ndarray, own: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute P(w | v, class) from the terms of v and w and the discounted counts of (v, w)."""
    (_, backoffs, followers), (unigrams, _, _) = np.vsplit(before, 3), np.vsplit(own, 3)
    return backoffs * unigrams + counts / followers


def lists_to_columns(lists: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a 2D NumPy array with one column per list."""
    return np.ascontiguousarray(pc.list_flatten(lists).to_numpy().reshape(-1, length).T)


def _with_terms(pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """Join the ``terms`` of each bigram's first token as ``before`` and its second as ``own``."""
    join_keys = {
        "before": shiftright("pair", 32),
        "own": col("pair").bitwiseAND(0xFFFFFFFF),
    }
    for output_col, token in join_keys.items():
        joined = lookup_join(
            pairs.withColumn("token", token), terms, ["token"], "inner"
        )
        pairs = joined.withColumnRenamed("terms", output_col).drop("token")
    return pairs


def _smooth_bigrams(
    counts: DataFrame, labels: Sequence[str], totals: DataFrame
) -> DataFrame:
    """Redistribute each bigram's counts across classes, then discount them.

    For each class, ``moved`` is the change from redistribution and ``kept`` is the count after
    discounting, both in fixed-point units.
    """
    output_cols = ["pair", "documents", *_class_column_names(labels, "moved", "kept")]

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            observed = np.array([batch[label].to_numpy() for label in labels])
            followers, _ = np.vsplit(
                lists_to_columns(batch["before"], 2 * len(labels)), 2
            )
            _, unigrams = np.vsplit(lists_to_columns(batch["own"], 2 * len(labels)), 2)
            smoothed = _redistribute_counts(observed, followers * unigrams)
            values = np.vstack(
                [smoothed - observed, np.maximum(smoothed - _DISCOUNT, 0)]
            )
            fixed_point = np.rint(values * _UNITS_PER_COUNT).astype(np.int64)
            yield pa.record_batch(
                [batch["pair"], observed.sum(axis=0), *fixed_point], output_cols
            )

    terms = array(*_class_column_names(labels, "followers", "unigram")).alias("terms")
    counts = _with_terms(counts, totals.select("token", terms))
    return counts.mapInArrow(
        smooth_batches, ", ".join(f"{name} long" for name in output_cols)
    )


def _redistribute_counts(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Shrink each bigram's per-class counts toward the split predicted by its two words.

    Totals are preserved, and rare bigrams are shrunk the most. Without this, near duplicates of a
    single document would attribute all of its phrases to their class.
    """
    totals = observed.sum(axis=0)
    prior = _SHARED_PAIR_COUNT * expected / expected.sum(axis=0)
    return (observed + prior) * totals / (totals + _SHARED_PAIR_COUNT)


def _with_unigrams(
    totals: DataFrame, labels: Sequence[str], min_contexts: int
) -> DataFrame:
    """Add P(w | class) columns. Tokens below ``min_contexts`` use the shared probability."""
    contexts = [col(name) for name in _class_column_names(labels, "contexts")]
    all_contexts = sum(contexts)
    is_frequent = all_contexts >= min_contexts
    count_cols = [
        all_contexts,
        *(when(is_frequent, count).otherwise(0) for count in (all_contexts, *contexts)),
    ]
    frequent_fraction, (total, discounted), (_, frequent_discounted), *class_sums = (
        totals.agg(
            count_if(is_frequent) / F.count("*"),
            *(
                struct(greatest(F.sum(n), lit(1)), F.sum(_discount(n)))
                for n in count_cols
            ),
        ).first()
    )

    # Redistribute the mass removed by discounting according to the lower-order distribution.
    shared_prob = (
        _discount(all_contexts) / total + (1 - discounted / total) / totals.count()
    )
    frequent_mass = (
        frequent_discounted / total + (1 - discounted / total) * frequent_fraction
    )
    for label, count, (total, discounted) in zip(labels, contexts, class_sums):
        class_prob = (
            frequent_mass * _discount(count) / total
            + (1 - discounted / total) * shared_prob
        )
        totals = totals.withColumn(
            f"unigram_{label}", when(is_frequent, class_prob).otherwise(shared_prob)
        )
    return totals


def _discount(count: Column) -> Column:
    return greatest(count - _DISCOUNT, lit(0.0))


def _class_column_names(labels: Sequence[str], *prefixes: str) -> list[str]:
    return [f"{prefix}_{label}" for prefix in prefixes for label in labels]


def _count_bigrams(
    examples: DataFrame,
    vocabulary: Vocabulary,
    uncached_words: DataFrame,
    labels: Sequence[str],
    scratch: str,
) -> DataFrame:
    """Materialize the document frequency of each ``pair``, with one column per class."""
    if not vocabulary.uncached.is_empty() and fits_broadcast(uncached_words):
        vocabulary = vocabulary.completed(uncached_words.toArrow())

    def extract_resolved_pairs(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [vocabulary.pairs(block)[0] for _, block in iter_text_blocks(texts)]
        )

    partial_counts = _count_bigrams_per_batch(examples, "text", extract_resolved_pairs)
    if not vocabulary.uncached.is_empty():
        unresolved = map_texts(
            lambda block: [*vocabulary.pairs(block)[2]],
            UNRESOLVED_PAIRS_SCHEMA,
            col("text"),
        )
        row_id = monotonically_increasing_id().alias("number")
        texts = examples.select(row_id, "label", unresolved.alias("open"))
        texts = materialize_step(texts, f"{scratch}/open")
        lookups = look_up_open_pairs(texts, ["number", "label"], uncached_words)
        uncached_counts = _count_bigrams_per_batch(
            lookups, "answers", lambda results: resolve_pairs(results)[0]
        )
        partial_counts = partial_counts.unionByName(uncached_counts)
    class_sums = (
        F.sum(when(col("label") == label, col("count")).otherwise(0)).alias(name)
        for label, name in enumerate(labels)
    )
    return materialize_step(
        partial_counts.groupBy("pair").agg(*class_sums), f"{scratch}/counts"
    )


def _count_bigrams_per_batch(
    examples: DataFrame, column: str, extract_pairs: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Count each ``pair`` extracted from ``column``, per Arrow batch and ``label``."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_labels = batch["label"].to_numpy()
            for label in np.unique(batch_labels):
                label_pairs = extract_pairs(batch[column].filter(batch_labels == label))
                pairs, counts = np.unique_counts(label_pairs)
                yield pa.record_batch(
                    {
                        "pair": pairs,
                        "label": np.full(len(pairs), label),
                        "count": counts,
                    }
                )

    labelled = examples.select(col("label").cast("int"), column)
    return labelled.mapInArrow(count_pairs, "pair long, label int, count long")


def _compute_token_totals(
    counts: DataFrame, labels: Sequence[str], num_tokens: int
) -> DataFrame:
    """Compute follower and continuation counts per token and class.

    ``followers`` is the total count of bigrams that start with the token, and ``contexts`` is the
    number of distinct bigrams that end with it.
    """
    zeros = dict.fromkeys(
        _class_column_names(labels, "followers", "contexts"), lit(0).cast("long")
    )
    follower_cols = {f"followers_{name}": col(name) for name in labels}
    context_cols = {f"contexts_{name}": (col(name) > 0).cast("long") for name in labels}
    as_previous = {"token": shiftright("pair", 32), **zeros, **follower_cols}
    as_next = {"token": col("pair").bitwiseAND(0xFFFFFFFF), **zeros, **context_cols}
    all_tokens = counts.sparkSession.range(num_tokens).toDF("token").withColumns(zeros)
    token_counts = counts.select(explode_variants(as_previous, as_next)).unionByName(
        all_tokens
    )
    return _sum_by_token(token_counts)


def _compute_token_terms(
    totals: DataFrame, smoothed: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Compute the ``terms`` of every ``token`` using the smoothed bigrams that start with it."""
    by_previous = smoothed.withColumn("token", shiftright("pair", 32)).drop(
        "pair", "documents"
    )
    followers, backoffs = [], []
    for label in labels:
        adjustment, discounted = (
            col(f"{prefix}_{label}") / _UNITS_PER_COUNT for prefix in ("moved", "kept")
        )
        followers.append(greatest(col(f"followers_{label}") + adjustment, lit(1.0)))
        backoffs.append(1 - discounted / followers[-1])
    terms = array(*_class_column_names(labels, "unigram"), *backoffs, *followers).cast(
        "array<float>"
    )
    return _sum_by_token(union_by_name([totals, by_previous])).select(
        "token", terms.alias("terms")
    )


def _sum_by_token(df: DataFrame) -> DataFrame:
    """Group by ``token`` and sum every other column, replacing null sums with 0."""
    value_cols = [name for name in df.columns if name != "token"]
    return (
        df.groupBy("token")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .fillna(0)
    )
