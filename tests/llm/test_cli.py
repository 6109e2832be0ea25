"""End-to-end tests for the corpus CLI. The credential and chat turns are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm.cli import main
from starmart.llm.queries import TOKENIZER
from starmart.llm.tokens import get_tokenizer_path
from tests.llm.corpus import generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its output rows.

    Each keyword argument maps a CLI option to an input table, given as a dict of columns.
    """

    def run_command(command, **tables):
        options = ["--output", str(tmp_path / "output")]
        for name, columns in tables.items():
            pq.write_table(pa.table(columns), tmp_path / name)
            options += [f"--{name}", str(tmp_path / name)]
        assert main([*command.split(), *options]) == 0
        return pq.read_table(tmp_path / "output").to_pylist()

    return run_command


def make_document_columns(*texts):
    return {"doc_id": range(len(texts)), "text": texts, "source": ["one"] * len(texts)}


def get_texts_by_id(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_fails_without_overwriting_existing_output(spark, tmp_path):
    (tmp_path / "earlier").write_text("kept")
    assert (
        main(["score-quality", "--input", str(tmp_path), "--output", str(tmp_path)])
        == 1
    )
    assert (tmp_path / "earlier").read_text() == "kept"


def test_redact_secrets_does_not_leak_secret_in_any_column(run):
    rows = run("redact-secrets", input=make_document_columns("password=madeup42", None))
    assert get_texts_by_id(rows) == {0: "password=[REDACTED]", 1: None}
    assert "madeup42" not in str(rows)


def test_decontaminate_removes_passages_and_drops_contaminated_documents(run):
    docs = make_document_columns(f"{generate_text(1, 9)} two plus two", "two plus two")
    rows = run(
        "decontaminate",
        input=docs,
        benchmark={"item_id": [1], "text": ["two plus two"]},
    )
    assert get_texts_by_id(rows) == {0: f"{generate_text(1, 9)} \n"}


def test_remove_repeats_keeps_first_occurrence(run):
    rows = run(
        "remove-repeats --length 10",
        input=make_document_columns("a shared passage", "0a shared passage1"),
    )
    assert get_texts_by_id(rows) == {0: "a shared passage", 1: "01"}


def test_drop_near_duplicates_keeps_one_document_per_group(run):
    docs = make_document_columns(
        generate_text(1, 99), f"{generate_text(1, 99)} again", generate_text(2, 99)
    )
    assert set(get_texts_by_id(run("drop-near-duplicates", input=docs))) == {0, 2}


def test_drop_toxic_trains_on_separate_labelled_corpus(run, medium_data):
    training_args = f"--labels {medium_data}/labels.parquet --labelled {medium_data}/documents.parquet"
    docs = make_document_columns(
        generate_text(1, 200), f"{generate_text(2, 80)} stupid idiot, pathetic loser"
    )
    assert set(get_texts_by_id(run(f"drop-toxic {training_args}", input=docs))) == {0}


def test_score_quality_accepts_threshold(run):
    rows = run(
        "score-quality --keep-from 0",
        input=make_document_columns(generate_text(1, 99), "### ### ###"),
    )
    assert [row["keep"] for row in rows] == [True, True]


def test_judge_urls_follows_redirects(run, tmp_path):
    (tmp_path / "rules.csv").write_text("host,path,verdict\nbad.example,/,block\n")
    urls = ["https://alias.example/", "https://other.example/"]
    rows = run(
        f"judge-urls --rules {tmp_path}/rules.csv",
        input={"page_id": [0, 1], "url": urls, "html": ["", ""]},
        redirects={"url": urls[:1], "target": ["https://bad.example/"]},
    )
    assert {row["page_id"]: row["verdict"] for row in rows} == {0: "block", 1: "allow"}


def test_link_tool_calls_writes_canonical_arguments(run, tmp_path):
    (tmp_path / "tools.json").write_text(json.dumps({"add": {"type": "object"}}))
    call = json.dumps({"id": "c", "name": "add", "arguments": {"b": 2, "a": 1}})
    turns = {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "role": ["assistant", "tool"],
        "text": [
            f"<tool_call>{call}</tool_call>",
            '<tool_result>{"id": "c"}</tool_result>',
        ],
    }
    rows = run(f"link-tool-calls --tools {tmp_path}/tools.json", input=turns)
    assert '{"a":1,"b":2}' in str(rows)


def test_search_ranks_by_inner_product(run):
    rows = run(
        "search --top 1 --scale 10",
        input={"vec_id": [1, 2], "embedding": [[1.0, 0.0], [0.0, 1.0]]},
        queries={"vec_id": [9], "embedding": [[0.25, 0.5]]},
    )
    assert rows == [{"query_id": 9, "rank": 1, "vec_id": 2, "score": 50}]


def test_pack_writes_assembled_sequences(run):
    command = (
        f"pack --tokenizer {get_tokenizer_path(TOKENIZER)} --end-id 1 --capacity 6"
    )
    rows = run(command, input=make_document_columns("a a a", "a", "a a a a a"))
    assert sorted((row["doc_ids"], len(row["ids"]) // 4) for row in rows) == [
        ([0, 1], 6),
        ([2], 6),
    ]
