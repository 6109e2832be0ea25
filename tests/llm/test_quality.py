"""Tests for the label model and the quality scorer trained on its labels."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starmart.llm.label_model import fit_label_model
from starmart.llm.quality import fit_quality, score_quality
from starmart.llm.queries import quality_scores
from starmart.sources.tables import read_table
from tests.llm.corpus import collect_by_key, make_documents_df, read_table_rows
from tests.rows import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return fit_quality(read_table(spark, medium_data, "documents"), max_examples=500)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = rng.choice([-1, 1], (50_000, 1), p=[0.3, 0.7])
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random((50_000, 5)) < 0.7
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert label_model.shares == pytest.approx([0.3, 0.7], abs=0.02)
    is_positive = true_labels[:, 0] > 0
    model_preds = label_model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == is_positive).mean() > (
        majority_preds == is_positive
    ).mean() + 0.02


def test_quality_scores_agree_with_held_out_manual_labels(spark, medium_data):
    rows_by_id = collect_by_key(quality_scores(spark, medium_data))
    for quality in (0, 1):
        labelled = [
            row
            for row in read_table_rows(medium_data, "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean([rows_by_id[row["doc_id"]]["keep"] == quality for row in labelled])
            > 0.95
        )


def test_model_reports_accuracy_for_every_labeller(model):
    accuracies = model.accuracies()
    assert list(accuracies) == [labeller.name for labeller in model.labellers]
    assert (
        min(accuracies[name] for name in ("shouting", "stutter", "varied_prose")) > 0.9
    )


def test_handles_edge_case_rows(spark, model):
    all_caps_text = "BUY!! THIS!! NOW!! " * 9
    rows = [
        (1, None),
        (2, ""),
        (3, "again " * 300_000),
        *[(4, all_caps_text)] * 2,
        (None, all_caps_text),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"judged": lit("x"), "keep": lit(7)}
    )
    actual = collect_sorted_rows(
        score_quality(docs_df, model),
        "doc_id",
        "quality_score",
        "objections",
        "keep",
        "judged",
    )
    assert actual[0][1:] == actual[1][1:] and 0 <= actual[0][1] <= 1
    assert actual[3][1:] == actual[4][1:] == actual[5][1:]
    assert "stutter" in actual[2][2] and "shouting" in actual[3][2]
    assert [row[3:] for row in actual[2:]] == [(False, "x")] * 4


def test_handles_empty_tables(spark, model):
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
    untrained_model = fit_quality(make_documents_df(spark, []))
    assert collect_sorted_rows(
        score_quality(make_documents_df(spark, [None]), untrained_model),
        "quality_score",
    ) == [(0.5,)]
