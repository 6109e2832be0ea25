"""Tests for the Kneser-Ney models and toxicity scoring. All insults are synthetic."""

import os
import zlib
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from starmart.llm import kneser_ney
from starmart.llm.key_filter import BloomFilter
from starmart.llm.kneser_ney import ModelLimits
from starmart.llm.queries import toxicity_scores
from starmart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from starmart.operators.joins import BROADCAST_SETTING, fits_broadcast
from starmart.sources.tables import read_table
from tests.llm.corpus import collect_by_key, make_documents_df, read_table_rows, words
from tests.rows import NO_BROADCAST_CONFIG, make_df, collect_sorted_rows, settings

LABEL_SCHEMA = "doc_id long, toxic int"
NEUTRAL_WORDS = words(0, 40)
# Most training bigrams fall below this document frequency, so they are scored by backoff.
MODEL_SIZE = ModelLimits(min_pair_documents=21)


def generate_comment(seed, word_count, insults=0, phrases=()):
    rng = Random(seed)
    insult_forms = ["grobnik", "snarfle", f"grobnik{seed}"]
    terms = [
        *rng.choices(NEUTRAL_WORDS, k=word_count),
        *rng.choices(insult_forms, k=insults),
        *phrases,
    ]
    return " ".join(rng.sample(terms, len(terms)))


@pytest.fixture(scope="module")
def examples(spark):
    # Insert a harmless bigram into toxic texts only, as duplicates of one document would.
    phrases = [["left right"]] + [["left", "right"]] * 7
    texts = [
        generate_comment(n, 100, 3 * (n % 4 == 0), phrases[n % 8]) for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (400, 0),
        (401, None),
        (None, 1),
    ]
    docs_df = make_documents_df(spark, [*texts, None, "", (None, "no id")]).withColumn(
        "label", lit("x")
    )
    return docs_df, make_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples, MODEL_SIZE)


def score_texts(spark, model, texts):
    scored_df = score_toxicity(make_documents_df(spark, texts), model)
    return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "toxicity")]


def test_conditional_probabilities_sum_to_one(model):
    language_models = model.languages
    vocab_size = model.languages.vocabulary.size
    assert (
        model.uncached.isEmpty()
        and 0 < len(language_models.cached_pairs) < len(NEUTRAL_WORDS) ** 2
    )
    for prev_word_id in range(vocab_size):
        bigrams = prev_word_id << 32 | np.arange(vocab_size)
        totals = language_models.probabilities(
            bigrams, language_models.counts_of(bigrams)
        ).sum(axis=1)
        assert totals == pytest.approx([1, 1], abs=1e-4)


@pytest.mark.parametrize("cached_pairs, joins", [(0, {}), (100, NO_BROADCAST_CONFIG)])
def test_bigram_cache_size_does_not_affect_scores(
    spark, examples, model, cached_pairs, joins
):
    texts = [
        None,
        "",
        *[(9, "left right")] * 3,
        (None, generate_comment(1, 50_000, insults=9)),
    ]
    docs_df = make_documents_df(
        spark, texts + [generate_comment(n, 80, n % 3) for n in range(30)]
    )
    docs_df = docs_df.withColumns(
        {name: lit("x") for name in ("digest", "ratio", "row")}
    )
    with settings(spark, joins):
        small_cache_model = fit_toxicity(
            *examples, replace(MODEL_SIZE, cached_pairs=cached_pairs)
        )
        assert len(small_cache_model.languages.cached_pairs) == cached_pairs
        assert cached_pairs + small_cache_model.uncached.count() == len(
            model.languages.cached_pairs
        )
        assert collect_sorted_rows(
            score_toxicity(docs_df, small_cache_model)
        ) == collect_sorted_rows(score_toxicity(docs_df, model))
        assert collect_sorted_rows(
            drop_toxic(docs_df, small_cache_model)
        ) == collect_sorted_rows(drop_toxic(docs_df, model))
    assert drop_toxic(docs_df.limit(0), small_cache_model).isEmpty()


@pytest.mark.parametrize(
    "caches", [{"max_words": 0}, {"max_words": 50, "cached_pairs": 100}]
)
def test_vocabulary_cache_size_does_not_affect_scores(spark, examples, model, caches):
    texts = [
        None,
        "",
        "snarfle",
        "grobniks a grobniks",
        "unheard of and unheard again left",
    ]
    texts += [generate_comment(n, 80, n % 3, words(n + 1, 30)) for n in range(30)]
    expected = score_texts(spark, model, texts)
    small_cache_model = fit_toxicity(*examples, replace(MODEL_SIZE, **caches))
    assert score_texts(spark, small_cache_model, texts) == expected

    vocabulary = small_cache_model.languages.vocabulary
    assert (
        0
        < small_cache_model.uncached_words.count()
        == model.languages.vocabulary.size - vocabulary.size
    )
    # A saturated Bloom filter makes tasks look up every uncached word, even out-of-vocabulary ones.
    vocabulary.uncached = BloomFilter(np.array([-1]))
    with settings(spark, NO_BROADCAST_CONFIG):
        assert score_texts(spark, small_cache_model, texts) == expected


def test_small_model_tables_avoid_per_word_joins(spark, examples, monkeypatch, capsys):
    monkeypatch.delattr(kneser_ney, "look_up_open_pairs")
    small_cache_model = fit_toxicity(
        *examples, replace(MODEL_SIZE, max_words=10, cached_pairs=10)
    )
    score_toxicity(
        make_documents_df(spark, [generate_comment(1, 80, 2)]), small_cache_model
    ).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "Join" not in plan


def test_scores_match_when_tables_exceed_broadcast_limit(spark, examples, model):
    texts = [
        None,
        "",
        "grobniks a grobniks",
        *[generate_comment(n, 80, n % 3) for n in range(10)] * 2,
    ]
    expected = score_texts(spark, model, texts)
    with settings(spark, NO_BROADCAST_CONFIG):
        small_cache_model = fit_toxicity(
            *examples, replace(MODEL_SIZE, max_words=30, cached_pairs=100)
        )
        assert score_texts(spark, small_cache_model, texts) == expected
    smaller_table_bytes = min(
        16 * small_cache_model.uncached.count(),
        80 * small_cache_model.uncached_words.count(),
    )
    with settings(spark, {BROADCAST_SETTING: smaller_table_bytes}):
        assert fits_broadcast(small_cache_model.uncached) != fits_broadcast(
            small_cache_model.uncached_words
        )
        assert score_texts(spark, small_cache_model, texts) == expected


def test_scores_unseen_insult_form_by_stem(spark, model):
    texts = [
        f"{generate_comment(1, 60)} {word} a {word}" for word in ("grobniks", "unheard")
    ]
    toxic_score, neutral_score = score_texts(spark, model, texts)
    assert toxic_score > 0.7 > 0.3 > neutral_score


def test_rare_neutral_bigram_has_low_likelihood_ratio(model):
    bigram = model.languages.vocabulary.pairs([b"left right"])[0][-1:]
    assert bigram[0] in model.languages.cached_pairs
    neutral_prob, toxic_prob = model.languages.probabilities(
        bigram, model.languages.counts_of(bigram)
    )
    assert toxic_prob / neutral_prob < 10


def test_holdout_recall_and_precision_meet_thresholds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions = collect_by_key(toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    assert all(
        row["predicted"] == (1 >= row["score"] >= 0.7) for row in predictions.values()
    )
    outcomes = [
        (label["toxic"], predictions[label["doc_id"]]["predicted"])
        for label in read_table_rows(data_dir, "labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.85
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.95


def test_holdout_labels_and_extra_columns_do_not_affect_scores(
    spark, small_data, tmp_path
):
    is_holdout = expr("crc32(CAST(doc_id AS STRING)) % 3 = 1")
    flipped_label = when(is_holdout, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_table(spark, small_data, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = (
        read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = collect_sorted_rows(toxicity_scores(spark, small_data))
    assert collect_sorted_rows(toxicity_scores(spark, str(tmp_path))) == expected


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_comment(1, 200_000)} {generate_comment(2, 40, insults=20)}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "grobnik"),
        (4, "grobnik"),
        (None, generate_comment(3, 50)),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("toxicity", lit("x"))
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs_df, model), "doc_id", "toxicity"
        )
    ]
    assert scores[0] == scores[1] and scores[3] == scores[4]
    assert [score >= 0.7 for score in scores] == [False, False, True, True, True, False]
    non_toxic_df = drop_toxic(docs_df, model)
    assert collect_sorted_rows(non_toxic_df, "doc_id", "toxicity") == [
        (1, "x"),
        (2, "x"),
        (None, "x"),
    ]


def test_handles_empty_tables(spark, model):
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()
    empty_model = fit_toxicity(
        make_documents_df(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert max(score_texts(spark, empty_model, ["", "any text"])) < 0.01
