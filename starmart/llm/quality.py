"""Weakly supervised document quality classifier that needs no manual labels.

Labelling functions vote on every document, and a label model estimates their accuracies from how
the votes overlap. Its posteriors are used to train a linear classifier on hashed features, which
generalises beyond the heuristics' thresholds.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32, lit, pmod, xxhash64

from starmart.llm.arrays import sigmoid
from starmart.llm.documents import map_texts, unpack_row, to_utf8, pack_row
from starmart.llm.heuristics import (
    FEATURE_BITS,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    TextMetrics,
    apply_labelling_functions,
)
from starmart.llm.label_model import BAD, LabelModel, fit_label_model

_NUM_FEATURES = 1 << FEATURE_BITS
_EXAMPLES_PER_TASK = 2500
_PASSES = 100
_LEARNING_RATE = 2.0
_MOMENTUM = 0.9
_RIDGE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """The labelling functions, the fitted label model and the classifier weights."""

    labellers: tuple[LabellingFunction, ...]
    label_model: LabelModel
    weights: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labelling function, keyed by name."""
        names = (labeller.name for labeller in self.labellers)
        return dict(zip(names, self.label_model.accuracies().tolist()))


def fit_quality(
    docs: DataFrame,
    labellers: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS,
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit the label model on the votes for all documents, and the classifier on a sample.

    Votes are aggregated by pattern; n labelling functions produce at most 2**n patterns. About
    ``max_examples`` distinct texts are sampled by hash. Each task fits a logistic regression on one
    partition of the sample, and the weights are averaged (Mann et al., 2009). Null texts are
    treated as empty, and a model fitted on empty input scores every document 0.5.
    """
    votes = map_texts(
        lambda texts: apply_labelling_functions(TextMetrics(texts), labellers).tolist(),
        "array<byte>",
        col("text"),
    )
    patterns = sorted(
        docs.select(votes.alias("votes")).groupBy("votes").count().collect()
    )
    counts = np.array([count for _, count in patterns], np.int64)
    vote_matrix = np.array([row for row, _ in patterns], np.int8).reshape(
        -1, len(labellers)
    )
    label_model = fit_label_model(vote_matrix, counts)

    num_docs = int(counts.sum())
    sample_key = pmod(xxhash64("text"), lit(max(num_docs, 1)))
    sample = (
        docs.select(to_utf8().alias("text")).where(sample_key < max_examples).distinct()
    )
    num_partitions = max(1, ceil(min(num_docs, max_examples) / _EXAMPLES_PER_TASK))
    examples = sample.select(
        (crc32("text") % num_partitions).alias("part"),
        xxhash64("text").alias("ticket"),
        _build_training_example(labellers, label_model).alias("example"),
    )
    avg_weights = (
        examples.select("part", "ticket", "example.*")
        .groupBy("part")
        .applyInArrow(_fit_logistic_regression, "slot long, weight double")
        .groupBy("slot")
        .agg(avg("weight").cast("float").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(_NUM_FEATURES, np.float32)
    weights[avg_weights["slot"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(labellers, label_model, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``quality_score`` from 0 to 1 and a ``keep`` flag for scores of at least ``threshold``.

    For comparison, ``weak_label`` holds the label model's posterior and ``objections`` lists the
    labelling functions that voted ``BAD``. All outputs depend only on the row's full text, so
    duplicate rows get identical results. Null texts are treated as empty, and empty input returns
    no rows. Input columns with the same name as an output column are overwritten.
    """
    names = np.array([labeller.name for labeller in model.labellers])

    def score_batch(texts: list[bytes]) -> list[tuple]:
        metrics = TextMetrics(texts)
        rows, feature_ids, values = metrics.features()
        scores = sigmoid(
            np.bincount(rows, model.weights[feature_ids] * values, len(texts))
        )
        votes = apply_labelling_functions(metrics, model.labellers)
        objections = (names[doc_votes == BAD].tolist() for doc_votes in votes)
        return list(zip(scores, model.label_model.posterior(votes), objections))

    return_type = (
        "struct<quality_score: double, weak_label: double, objections: array<string>>"
    )
    scored = docs.select(
        pack_row(docs), map_texts(score_batch, return_type, col("text")).alias("judged")
    )
    output_cols = {
        name: col("judged")[name]
        for name in ("quality_score", "weak_label", "objections")
    }
    return unpack_row(
        scored, output_cols | {"keep": output_cols["quality_score"] >= threshold}
    )


def _build_training_example(
    labellers: tuple[LabellingFunction, ...], label_model: LabelModel
) -> Column:
    """Build each text's posterior label and sparse features, bounded in size by the hash space."""

    def featurize(texts: list[bytes]) -> list[tuple]:
        metrics = TextMetrics(texts)
        rows, feature_ids, values = metrics.features()
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(1, len(texts)))
        labels = label_model.posterior(apply_labelling_functions(metrics, labellers))
        feature_ids = feature_ids[order].astype(np.int32)
        values = values[order].astype(np.float32)
        return list(
            zip(labels, np.split(feature_ids, offsets), np.split(values, offsets))
        )

    return_type = "struct<label: double, slots: array<int>, values: array<float>>"
    return map_texts(featurize, return_type, col("text"))


def _fit_logistic_regression(examples: pa.Table) -> pa.Table:
    """Fit a logistic regression on soft labels using gradient descent with momentum."""
    examples = examples.sort_by("ticket")
    labels = examples["label"].to_numpy()
    feature_lists = examples["slots"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    feature_ids = feature_lists.flatten().to_numpy().astype(np.intp)
    values = examples["values"].combine_chunks().flatten().to_numpy().astype(np.float64)
    weights = np.zeros(_NUM_FEATURES)
    velocity = np.zeros(_NUM_FEATURES)
    for _ in range(_PASSES):
        errors = (
            sigmoid(np.bincount(rows, weights[feature_ids] * values, len(labels)))
            - labels
        )
        gradient = (
            np.bincount(feature_ids, errors[rows] * values, _NUM_FEATURES) / len(labels)
            + _RIDGE * weights
        )
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * gradient
        weights += velocity
    return pa.table({"slot": np.arange(_NUM_FEATURES), "weight": weights})
