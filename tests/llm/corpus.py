"""Helpers for building small test corpora. All generated text is synthetic."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.rows import make_df

_SYLLABLES = "ba ke li mo nu ra se ti vo wu é ñ ß".split()


def words(seed, count):
    """Generate random words with few duplicates."""
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(seed, word_count):
    return " ".join(words(seed, word_count))


def make_documents_df(spark, texts):
    """Build a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return make_df(spark, rows, "doc_id long, text string")


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def read_document_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def collect_by_key(df, key="doc_id"):
    """Collect rows as dicts indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
