"""Queries that run the corpus operators on a data directory with production settings.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Results
contain digests instead of texts and token ids, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from starmart.llm.decontamination import decontaminate
from starmart.llm.near_duplicates import find_near_duplicate_groups
from starmart.llm.packing import pack_pieces
from starmart.llm.pivot_search import quantize, top_inner_products
from starmart.llm.quality import fit_quality, score_quality
from starmart.llm.repeats import remove_repeats
from starmart.llm.secret_scan import OPAQUE, scan_secrets
from starmart.llm.shingles import ShingleSimilarity
from starmart.llm.tokens import tokenize_pieces, get_tokenizer_path
from starmart.llm.toxicity import (
    REJECT_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from starmart.llm.url_filter import ALLOW, BLOCK, classify_urls
from starmart.operators.reshape import literal_frame
from starmart.session import limit_arrow_batch_size
from starmart.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096

# The crawl policy: host, path and verdict of each rule.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Return the crawl policy as a DataFrame."""
    return literal_frame(spark, URL_RULES, "host STRING, path STRING, verdict STRING")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a third for testing."""
    limit_arrow_batch_size(spark)
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces with the production tokenizer and add a checksum to each."""
    pieces = tokenize_pieces(
        docs, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 4096 tokens and return their positions."""
    pieces = build_training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more and summarise the result per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(docs, length=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised model and flag the documents to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs))
    return scored.withColumn("objections", array_join("objections", ",")).drop("text")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 80% similarity of two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, ShingleSimilarity(words=2, threshold=0.8))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each page's URL and alias URLs against the crawl policy."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), build_url_rules(spark)
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs.select("doc_id", "text"), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= REJECT_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of live secrets and copied examples."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    def count_findings(predicate) -> Column:
        return size(F.filter("findings", predicate)).cast("long")

    def count_by_kind(kind: str) -> Column:
        return count_findings(lambda finding: finding.kind == kind).alias(f"n_{kind}")

    pattern_findings = F.filter("findings", lambda finding: finding.kind != OPAQUE)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return scan_secrets(docs).select(
        "doc_id",
        *map(count_by_kind, ("assign", "access", "hex")),
        sha2(format_spans(pattern_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        count_findings(lambda finding: finding.live).alias("n_live"),
        count_findings(lambda finding: ~finding.live).alias("n_examples"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate(
        docs, read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
