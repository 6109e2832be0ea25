"""CLI for the corpus operators. Each command reads a Parquet table and writes a new one."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.files import exists
from starmart.llm.decontamination import decontaminate
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.packing import assemble_sequences, pack_pieces
from starmart.llm.pivot_search import quantize, top_inner_products
from starmart.llm.quality import fit_quality, score_quality
from starmart.llm.queries import SEQUENCE_TOKENS
from starmart.llm.repeats import remove_repeats
from starmart.llm.secret_scan import scan_secrets
from starmart.llm.shingles import ShingleSimilarity
from starmart.llm.tokens import tokenize_pieces
from starmart.llm.tool_calls import link_tool_calls
from starmart.llm.toxicity import REJECT_THRESHOLD, drop_toxic, fit_toxicity
from starmart.llm.url_filter import classify_urls
from starmart.session import get_session
from starmart.storage import temporary_outputs

log = logging.getLogger("starmart")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or 1 if the output path already exists."""
    arguments = _parser().parse_args(argv)
    spark = get_session(arguments.input)
    if exists(spark, arguments.output):
        log.error("%s exists already", arguments.output)
        return 1
    with temporary_outputs(spark):
        result = arguments.run(spark.read.parquet(arguments.input), arguments)
        result.write.parquet(arguments.output)
    return 0


def _apply_url_rules(pages: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Allow or block each page using URL rules, which also apply to its aliases."""
    spark = pages.sparkSession
    redirects = spark.read.parquet(arguments.redirects) if arguments.redirects else None
    return classify_urls(pages, spark.read.csv(arguments.rules, header=True), redirects)


def _score_quality(docs: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Score each document with a quality model trained on the input corpus."""
    return score_quality(docs, fit_quality(docs), arguments.keep_from)


def _drop_toxic(docs: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Train a toxicity classifier on labelled examples and drop the documents it flags."""
    spark = docs.sparkSession
    labelled_docs = (
        spark.read.parquet(arguments.labelled) if arguments.labelled else docs
    )
    model = fit_toxicity(labelled_docs, spark.read.parquet(arguments.labels))
    return drop_toxic(docs, model, arguments.reject_from)


def _drop_near_duplicates(docs: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, ShingleSimilarity(words=arguments.words))


def _remove_repeats(docs: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence."""
    return _replace_text(
        remove_repeats(docs, arguments.length).drop("kept_bytes"), "kept_text"
    )


def _decontaminate(docs: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    benchmark = docs.sparkSession.read.parquet(arguments.benchmark)
    decontaminated_df = decontaminate(docs, benchmark, arguments.window)
    return _replace_text(decontaminated_df.where("keep").drop("keep"), "clean_text")


def _redact_secrets(docs: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Redact credentials that appear to be live and report their locations."""
    return _replace_text(
        scan_secrets(docs, arguments.owner, arguments.repository), "redacted_text"
    )


def _link_tool_calls(turns: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Convert chat turns to canonical messages, with tool calls linked and validated."""
    return link_tool_calls(
        turns, json.loads(Path(arguments.tools).read_text(encoding="utf-8"))
    )


def _search(embeddings: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Find the top-k embeddings by inner product for each query, excluding self-matches."""
    vector = quantize(col("embedding"), arguments.scale).alias("vector")
    queries = embeddings.sparkSession.read.parquet(arguments.queries).select(
        "vec_id", vector
    )
    return top_inner_products(
        queries, embeddings.select("vec_id", vector), arguments.top
    )


def _pack(docs: DataFrame, arguments: argparse.Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces = tokenize_pieces(
        docs, arguments.tokenizer, arguments.end_id, arguments.capacity
    )
    return assemble_sequences(pack_pieces(pieces, arguments.capacity))


def _replace_text(df: DataFrame, source_col: str) -> DataFrame:
    """Move ``source_col`` into ``text`` so that the next command reads the edited text."""
    return df.withColumn("text", col(source_col)).drop(source_col)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., DataFrame], columns: str
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help=f"Parquet table with {columns}"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the result; must not exist"
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_option = add_command("judge-urls", _apply_url_rules, "page_id, url and html")
    add_option(
        "--rules", required=True, help="CSV file with the header host,path,verdict"
    )
    add_option("--redirects", help="Parquet table with url and target")

    add_option = add_command("score-quality", _score_quality, "text")
    add_option(
        "--keep-from",
        type=float,
        default=0.5,
        help="least score to mark as worth keeping",
    )

    add_option = add_command("drop-toxic", _drop_toxic, "doc_id and text")
    add_option("--labels", required=True, help="Parquet table with doc_id and toxic")
    add_option(
        "--labelled", help="the documents that the labels name, if not the input"
    )
    add_option(
        "--reject-from",
        type=float,
        default=REJECT_THRESHOLD,
        help="least score to drop",
    )

    add_option = add_command(
        "drop-near-duplicates", _drop_near_duplicates, "doc_id and text"
    )
    add_option(
        "--words", type=int, default=ShingleSimilarity.words, help="words in a shingle"
    )

    add_option = add_command("remove-repeats", _remove_repeats, "doc_id and text")
    add_option("--length", type=int, default=100, help="bytes in the shortest repeat")

    add_option = add_command("decontaminate", _decontaminate, "text")
    add_option("--benchmark", required=True, help="Parquet table with item_id and text")
    add_option("--window", type=int, default=10, help="words in the shortest passage")

    add_option = add_command("redact-secrets", _redact_secrets, "doc_id and text")
    add_option("--owner", default="source", help="column that names a document's owner")
    add_option(
        "--repository", default="doc_id", help="column that names its repository"
    )

    add_option = add_command(
        "link-tool-calls", _link_tool_calls, "conv_id, turn, role and text"
    )
    add_option(
        "--tools", required=True, help="local JSON file with each tool's schema by name"
    )

    add_option = add_command("search", _search, "vec_id and embedding")
    add_option("--queries", required=True, help="Parquet table like the input")
    add_option("--top", type=int, default=5, help="results for each query")
    add_option(
        "--scale",
        type=int,
        default=256,
        help="factor that turns components into integers",
    )

    add_option = add_command("pack", _pack, "doc_id and text")
    add_option(
        "--tokenizer", required=True, help="local JSON file of the tokenizers library"
    )
    add_option("--end-id", type=int, required=True, help="token that ends a document")
    add_option(
        "--capacity", type=int, default=SEQUENCE_TOKENS, help="tokens in a sequence"
    )
    return parser
