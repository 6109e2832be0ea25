"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with the labels and
the benchmark, and processes the full output of the previous stage. All but the last preserve their
input columns. See the docstring of each stage's operator for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from starmart.llm.decontamination import decontaminate
from starmart.llm.documents import materialize_step, pack_row
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.packing import pack_pieces
from starmart.llm.queries import (
    SEQUENCE_TOKENS,
    train_toxicity_model,
    build_training_pieces,
)
from starmart.llm.secret_scan import scan_secrets
from starmart.llm.shingles import ShingleSimilarity
from starmart.llm.toxicity import drop_toxic
from starmart.session import limit_arrow_batch_size
from starmart.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the folder's labelled data and drop documents scoring >= 0.7."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by 80% five-word shingle similarity."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, ShingleSimilarity(words=5, threshold=0.8))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    limit_arrow_batch_size(spark)
    benchmark = read_table(spark, sf_dir, "benchmark")
    decontaminated = decontaminate(docs.select("text", pack_row(docs)), benchmark)
    return _replace_text(decontaminated.where("keep"), "clean_text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials, leaving widely copied example values unchanged."""
    limit_arrow_batch_size(spark)
    scanned = scan_secrets(docs.select("doc_id", "text", "source", pack_row(docs)))
    return _replace_text(scanned, "redacted_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    limit_arrow_batch_size(spark)
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(stage(spark, docs, sf_dir))
    return docs


def _replace_text(df: DataFrame, text_column: str) -> DataFrame:
    """Unpack ``row``, replacing its text and recomputing ``n_chars`` where the text changed."""
    row, text = col("row"), col(text_column)
    updates = {
        "text": text,
        "n_chars": when(text != row["text"], length(text)).otherwise(row["n_chars"]),
    }
    field_names = df.schema["row"].dataType.names
    return df.select(
        *(updates.get(name, row[name]).alias(name) for name in field_names)
    )
