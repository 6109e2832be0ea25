"""Score toxicity by comparing language models of toxic and non-toxic text.

A text's log-likelihood ratio is a sum over its bigrams. Tasks locally sum the cached and unseen
bigrams of cached words. One join adds the bigrams with uncached words, and a second adds the
corrections for uncached bigrams. A table within the broadcast limit is looked up map-side instead,
which avoids exploding to one row per word and the shuffle to regroup those rows. Sums use
fixed-point integers, so scores are independent of caching and partitioning.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    crc32,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sha2,
    sqrt,
    tanh,
    unhex,
)

from starmart.llm.arrays import sigmoid, sum_by_segment
from starmart.llm.documents import (
    ddl_to_arrow_type,
    broadcast_if_small,
    nondeterministic_arrow_udf,
    map_texts,
    unpack_row,
    materialize_step,
    to_utf8,
    pack_row,
)
from starmart.llm.key_filter import BloomFilter
from starmart.llm.kneser_ney import (
    ClassModels,
    ModelLimits,
    lists_to_columns,
    fit_class_models,
    compute_bigram_probabilities,
)
from starmart.llm.vocabulary import (
    UNRESOLVED_PAIRS_SCHEMA,
    look_up_open_pairs,
    resolve_pairs,
)
from starmart.operators.joins import fits_broadcast, lookup_join
from starmart.storage import scratch_folder

REJECT_THRESHOLD = 0.7

# Mixture weight of the toxic model. It is small because even toxic documents are mostly benign.
_TOXIC_SHARE = 0.001
# Features are linear up to about these values, which noise alone can reach, and logarithmic beyond.
_EVIDENCE_SCALES = (0.5 * _TOXIC_SHARE, 10 * _TOXIC_SHARE)
# One in this many labelled texts is held out from training for probability calibration.
_CALIBRATION_INTERVAL = 5
# Calibration is regularised towards these weights, so a small sample moves them only slightly.
_PRIOR_WEIGHTS = (-5.0, 2.0, 2.0)
_PRIOR_STRENGTH = 0.5
_FIXED_POINT_SCALE = 1 << 30

_PARTIAL_SUMS_SCHEMA = "length: long, ratio: long, asked: array<long>"


@dataclass(frozen=True)
class ToxicityModel:
    """Non-toxic and toxic language models, with logistic calibration weights.

    ``uncached`` is a table in shared storage with the ``ratio`` correction for each ``pair`` not
    cached in ``languages``. ``uncached_words`` is the corresponding table of uncached words.
    """

    languages: ClassModels
    uncached: DataFrame
    uncached_filter: BloomFilter
    uncached_words: DataFrame
    weights: tuple[float, ...] = _PRIOR_WEIGHTS


@dataclass(frozen=True)
class _ExecutorModel:
    """The part of a model held in executor memory.

    ``missing`` is a Bloom filter of the bigrams that need a lookup join. ``corrections`` has the
    ratio correction for each bigram in ``corrected``, plus a trailing 0 for lookup misses.
    """

    languages: ClassModels
    missing: BloomFilter
    corrected: pd.Index
    corrections: np.ndarray

    def is_complete(self) -> bool:
        """Return True if every word and bigram is available in executor memory."""
        return self.missing.is_empty() and self.languages.vocabulary.uncached.is_empty()


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, limits: ModelLimits = ModelLimits()
) -> ToxicityModel:
    """Fit a model on all documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    Exact duplicates count once, as toxic if any copy is labelled toxic. Null ids and labels are
    ignored, and null text is treated as empty. With no examples, every text scores below 0.01.
    """
    int_labels_df = labels_df.select("doc_id", col("toxic").cast("int").alias("label"))
    labelled_df = (
        docs_df.select("doc_id", to_utf8().alias("text"))
        .join(broadcast_if_small(int_labels_df.where("label IN (0, 1)")), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    is_holdout = crc32("text") % _CALIBRATION_INTERVAL == 0
    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        examples_df = materialize_step(labelled_df, f"{scratch_dir}/examples")
        class_models, uncached_words_df, uncached_bigrams_df = fit_class_models(
            examples_df.where(~is_holdout), classes=2, size=limits, scratch=scratch_dir
        )
        corrections_df = materialize_step(_ratio_corrections(uncached_bigrams_df))
        words_df = materialize_step(uncached_words_df)
        model = ToxicityModel(
            class_models,
            corrections_df,
            BloomFilter.of(corrections_df, "pair"),
            words_df,
        )
        return replace(model, weights=_calibrate(model, examples_df.where(is_holdout)))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 that depends only on the row's full text.

    Null and empty texts get the baseline (no evidence) score, identical texts get identical scores,
    and empty input yields empty output. An existing ``toxicity`` column is replaced.
    """
    return unpack_row(
        _with_ratios(docs_df, model, _build_executor_model(model)),
        {"toxicity": _score(model)},
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    is_toxic = _score(model) >= threshold
    executor_model = _build_executor_model(model)
    if executor_model.is_complete():
        return unpack_row(
            _with_ratios(docs_df, model, executor_model).where(~is_toxic), {}
        )
    rejected_df = materialize_step(
        _ratios_by_digest(docs_df, model, executor_model)
        .where(is_toxic)
        .select("digest")
    )
    packed_df = docs_df.select(pack_row(docs_df), _digest())
    return unpack_row(lookup_join(packed_df, rejected_df, ["digest"], "anti"), {})


def _build_executor_model(model: ToxicityModel) -> _ExecutorModel:
    """Combine the model's caches with each lookup table that fits within the broadcast limit."""
    class_models = model.languages
    missing_filter = model.uncached_filter
    bigrams = corrections = np.empty(0, np.int64)
    if not class_models.vocabulary.uncached.is_empty() and fits_broadcast(
        model.uncached_words
    ):
        class_models = class_models.completed(model.uncached_words.toArrow())
    if not missing_filter.is_empty() and fits_broadcast(model.uncached):
        table = model.uncached.toArrow()
        missing_filter = BloomFilter.empty()
        bigrams = table["pair"].to_numpy()
        corrections = table["ratio"].to_numpy()
    return _ExecutorModel(
        class_models, missing_filter, pd.Index(bigrams), np.append(corrections, 0)
    )


def _log_ratios(probabilities: np.ndarray) -> np.ndarray:
    """Return each bigram's toxic to non-toxic log-likelihood ratio as a fixed-point integer."""
    p_non_toxic, p_toxic = probabilities
    log_ratios = np.log1p(_TOXIC_SHARE * (p_toxic / p_non_toxic - 1))
    return np.rint(log_ratios * _FIXED_POINT_SCALE).astype(np.int64)


def _ratio_corrections(uncached_df: DataFrame) -> DataFrame:
    """Compute each bigram's true ``ratio`` minus the ratio it gets when scored as unseen."""

    def compute_corrections(
        context_terms: pa.Array, word_terms: pa.Array, counts: pa.Array
    ) -> pa.Array:
        counts = lists_to_columns(counts, 2)
        context_terms, word_terms = (
            lists_to_columns(terms, 3 * len(counts))
            for terms in (context_terms, word_terms)
        )
        unseen_ratios = _log_ratios(
            compute_bigram_probabilities(
                context_terms, word_terms, np.zeros_like(counts)
            )
        )
        return pa.array(
            _log_ratios(compute_bigram_probabilities(context_terms, word_terms, counts))
            - unseen_ratios
        )

    correction = nondeterministic_arrow_udf(compute_corrections, "long")(
        "before", "own", "counts"
    )
    return uncached_df.select("pair", correction.alias("ratio"))


def _compute_partial_sums(
    executor_model: _ExecutorModel, bigrams: np.ndarray, offsets: np.ndarray
) -> list[tuple]:
    """Return a (``length``, ``ratio``, ``asked``) tuple for each text.

    These are its bigram count, its locally computed ratio, and the bigrams that need a lookup join.
    """
    counts = executor_model.languages.counts_of(bigrams)
    bigram_ratios = _log_ratios(executor_model.languages.probabilities(bigrams, counts))
    cache_misses = np.flatnonzero(~counts.any(axis=0))
    bigram_ratios[cache_misses] += executor_model.corrections[
        executor_model.corrected.get_indexer(bigrams[cache_misses])
    ]
    text_ratios = sum_by_segment(bigram_ratios, offsets)
    cache_misses = cache_misses[executor_model.missing.may_hold(bigrams[cache_misses])]
    lookup_keys = np.split(
        bigrams[cache_misses], np.searchsorted(cache_misses, offsets[1:-1])
    )
    return list(
        zip(
            np.diff(offsets).tolist(),
            text_ratios.astype(np.int64).tolist(),
            lookup_keys,
        )
    )


def _cached_pair_sums(executor_model: _ExecutorModel) -> Column:
    """Compute partial sums for bigrams of cached words, returning unresolved bigrams in ``open``."""

    def compute_sums(texts: list[bytes]) -> list[tuple]:
        bigrams, offsets, unresolved_by_text = (
            executor_model.languages.vocabulary.pairs(texts)
        )
        partial_sums = _compute_partial_sums(executor_model, bigrams, offsets)
        return [
            (*sums, unresolved)
            for sums, unresolved in zip(partial_sums, unresolved_by_text)
        ]

    return map_texts(
        compute_sums,
        f"struct<{_PARTIAL_SUMS_SCHEMA}, open: {UNRESOLVED_PAIRS_SCHEMA}>",
        col("text"),
    ).alias("read")


def _resolved_pair_sums(executor_model: _ExecutorModel) -> Column:
    """Compute partial sums for the remaining bigrams from the word lookup results in ``answers``."""
    return_type = f"struct<{_PARTIAL_SUMS_SCHEMA}>"
    arrow_type = ddl_to_arrow_type(return_type)

    def compute_sums(lookup_results: pa.Array) -> pa.Array:
        extended_models = executor_model.languages.with_tokens(
            lookup_results.field("found").flatten()
        )
        return pa.array(
            _compute_partial_sums(
                replace(executor_model, languages=extended_models),
                *resolve_pairs(lookup_results),
            ),
            arrow_type,
        )

    return nondeterministic_arrow_udf(compute_sums, return_type)("answers").alias(
        "read"
    )


def _digest() -> Column:
    return unhex(sha2(to_utf8(), 256)).alias("digest")


def _ratios_by_digest(
    docs_df: DataFrame, model: ToxicityModel, executor_model: _ExecutorModel
) -> DataFrame:
    """Compute the ``length`` and ``ratio`` of each distinct text.

    The lookup joins identify texts by a surrogate key, which is a quarter of the digest's size.
    """
    surrogate_key = monotonically_increasing_id().alias("number")
    texts_df = materialize_step(
        docs_df.select(_digest(), _cached_pair_sums(executor_model)).select(
            surrogate_key, "digest", "read.*"
        )
    )
    sums_df = texts_df.drop("open")
    if not executor_model.languages.vocabulary.uncached.is_empty():
        lookup_results_df = look_up_open_pairs(
            texts_df, ["number"], model.uncached_words
        )
        resolved_df = lookup_results_df.select(
            "number", _resolved_pair_sums(executor_model)
        ).select("number", "read.*")
        sums_df = sums_df.unionByName(
            materialize_step(resolved_df), allowMissingColumns=True
        )
    if not executor_model.missing.is_empty():
        lookup_keys_df = sums_df.select("number", explode("asked").alias("pair"))
        corrections_df = lookup_join(
            lookup_keys_df, model.uncached, ["pair"], "inner"
        ).drop("pair")
        sums_df = sums_df.drop("asked").unionByName(
            corrections_df, allowMissingColumns=True
        )
    totals_df = sums_df.groupBy("number").agg(
        *(F.sum(name).alias(name) for name in ("length", "ratio"))
    )
    return (
        texts_df.select("number", "digest")
        .join(totals_df, "number")
        .drop("number")
        .distinct()
    )


def _with_ratios(
    docs_df: DataFrame, model: ToxicityModel, executor_model: _ExecutorModel
) -> DataFrame:
    """Return each packed ``row`` with its text's ``length`` and ``ratio``, joining only if needed."""
    if executor_model.is_complete():
        sums_df = docs_df.select(pack_row(docs_df), _cached_pair_sums(executor_model))
        return sums_df.select("row", "read.length", "read.ratio")
    ratios_df = materialize_step(_ratios_by_digest(docs_df, model, executor_model))
    return lookup_join(
        docs_df.select(pack_row(docs_df), _digest()), ratios_df, ["digest"], "inner"
    )


def _calibration_features() -> tuple[Column, ...]:
    """Build two length-normalised features from the log-likelihood ratio.

    Dividing by the length measures average toxicity. Dividing by its square root measures
    statistical confidence, which catches a few insults in a long text.
    """
    log_ratio = col("ratio") / _FIXED_POINT_SCALE
    length = greatest("length", lit(1))
    normalised = (log_ratio / length, log_ratio / sqrt(length))
    return tuple(
        asinh(value / scale) for value, scale in zip(normalised, _EVIDENCE_SCALES)
    )


def _score(model: ToxicityModel) -> Column:
    """Return the calibrated probability that a text is toxic."""
    bias, *weights = model.weights
    log_odds = bias + sum(
        weight * value for weight, value in zip(weights, _calibration_features())
    )
    return 0.5 + 0.5 * tanh(0.5 * log_odds)


def _calibrate(model: ToxicityModel, examples_df: DataFrame) -> tuple[float, ...]:
    """Fit logistic regression weights by Newton's method on a histogram of the features.

    Features are rounded to bound the size of the histogram collected to the driver.
    """
    binned_features = array(
        *(F.round(value, 1) for value in _calibration_features())
    ).alias("evidence")
    histogram = (
        _with_ratios(examples_df, model, _build_executor_model(model))
        .groupBy(binned_features, "row.label")
        .count()
    )
    histogram = sorted(histogram.collect())
    inputs = np.array([[1, *features] for features, _, _ in histogram]).reshape(-1, 3)
    labels, counts = (
        np.array([row[name] for row in histogram]) for name in ("label", "count")
    )

    prior = np.array(_PRIOR_WEIGHTS)

    def loss(weights: np.ndarray) -> float:
        log_odds = inputs @ weights
        log_loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + _PRIOR_STRENGTH * np.square(weights - prior).sum() / 2

    weights = prior
    while True:
        predicted = sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (predicted - labels)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = inputs.T * (counts * predicted * (1 - predicted)) @ inputs
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return tuple(weights.tolist())
