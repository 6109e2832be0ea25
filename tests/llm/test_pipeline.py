"""Integration tests for the five-stage corpus pipeline. The injected credential is fake."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm.queries import TOKENIZER
from starmart.llm.tokens import get_tokenizer_path
from starmart.session import BATCH_BYTES, BATCH_BYTES_SETTING
from tests.ahead import run_checks_concurrently
from tests.llm.corpus import generate_text, read_table_rows
from tests.rows import make_df, collect_sorted_rows, settings

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_cleans_injected_cases_and_packs_clean_documents_intact(
    spark, medium_data, tmp_path
):
    benchmark_text = read_table_rows(medium_data, "benchmark")[0]["text"].rstrip(".")
    cases = {
        -6: (generate_text(1, 200), generate_text(1, 200)),
        -5: (f"{generate_text(1, 200)} and so on", None),
        -4: (f"{generate_text(2, 80)} stupid idiot, pathetic loser", None),
        -3: (f"{generate_text(3, 200)} {benchmark_text}", generate_text(3, 200)),
        -2: (benchmark_text, None),
        -1: (
            f"{generate_text(4, 50)} password=madeup42",
            f"{generate_text(4, 50)} password=[REDACTED]",
        ),
    }
    rows = [tuple(row.values()) for row in read_table_rows(medium_data, "documents")]
    rows += [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, (text, _) in cases.items()
    ]
    make_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels", "benchmark"):
        shutil.copyfile(
            Path(medium_data, f"{name}.parquet"), tmp_path / f"{name}.parquet"
        )

    pieces = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = {
        doc_id: [*tokenizer.encode(cleaned).ids, 1]
        for doc_id, (_, cleaned) in cases.items()
        if cleaned
    }
    assert {
        doc_id: np.frombuffer(ids, "<u4").tolist()
        for doc_id, ids in pieces
        if doc_id < 0
    } == expected
    assert 0.7 < len({doc_id for doc_id, _ in pieces}) / len(rows) < 0.9


@pytest.mark.parametrize("chosen", [None, 3 * BATCH_BYTES])
def test_arrow_batch_size_is_bounded_for_long_texts(spark, small_data, chosen):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    docs_df = spark.range(0, 300, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) AS text"
    )
    with settings(spark, {BATCH_BYTES_SETTING: chosen or 1}):
        if not chosen:
            spark.conf.unset(BATCH_BYTES_SETTING)
        cleaned_df = STAGES["decontamination"](spark, docs_df, small_data)
        (max_batch_bytes,) = max(
            collect_sorted_rows(cleaned_df.mapInArrow(get_batch_sizes, "size long"))
        )
    assert max_batch_bytes == pytest.approx(chosen or BATCH_BYTES, rel=0.05)


@pytest.fixture(scope="module")
def odd_runs(request, spark, small_data):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, generate_text(1, 150_000), "en", "a", 7),
        *[(4, "twice the same", "en", "a", 14)] * 2,
    ]
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"keep": lit(0), "row": lit("x")}
    )

    def check_stage(name):
        result_df = STAGES[name](spark, docs_df, small_data)
        if name == "packing":
            assert {
                doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
            } == {1, 2, 3, 4}
        else:
            assert result_df.dtypes == docs_df.dtypes
            assert (
                collect_sorted_rows(result_df)
                == collect_sorted_rows(docs_df)[: 4 if name == "near_duplicates" else 5]
            )
        assert STAGES[name](spark, docs_df.limit(0), small_data).isEmpty()

    yield from run_checks_concurrently(request, check_stage)


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_clean_edge_case_rows_and_handles_empty_input(odd_runs, name):
    odd_runs[name].result()
