"""Detect credentials and classify them as live secrets or copied examples.

An example key from documentation appears under many unrelated owners, whereas a leaked key appears
under only one or two, however often they repeat it.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.functions.values import quoted
from starmart.llm.documents import (
    ddl_to_arrow_type,
    broadcast_if_small,
    merge_spans,
    split_around_spans,
    unpack_row,
    to_utf8,
    pack_row,
)
from starmart.operators.joins import lookup_join, null_safe_join
from starmart.storage import materialize

REDACTED = "[REDACTED]"


class Detector(NamedTuple):
    """A regex whose last group captures the credential, and a predicate that validates it."""

    kind: str
    pattern: str
    accepts: Callable[[str], bool] = bool


def _looks_random(value: str) -> bool:
    """Return True if the value mixes lowercase, uppercase and digits and has high entropy."""
    if not all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    ):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * log2(p) for p in probabilities) >= 0.85 * log2(min(len(value), 64))


# Opaque strings are reported only when classified as live; other kinds are always reported.
OPAQUE = "opaque"
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", r"([0-9a-f]{24,})"),
    Detector(OPAQUE, r"([A-Za-z0-9+_-]{32,})", _looks_random),
)

_ROW_KEY = ["doc_id", "text_hash"]
_CANDIDATE_SCHEMA = (
    "struct<doc_id: long, text_hash: long, owner: string, repository: string, start: long,"
    " detector: int, kind: string, value_start: long, end: long, fingerprint: binary>"
)


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = 5,
    min_example_repos: int = 10,
) -> DataFrame:
    """Add ``findings`` and ``redacted_text`` to every document.

    Each detector returns its leftmost non-overlapping matches. A finding has a ``kind`` and the
    code point offsets ``start``, ``value_start`` and ``end``. Findings are sorted by start and
    detector. ``n_owners`` and ``n_repositories`` count the distinct owners and repositories that
    contain the same value across the corpus, based on ``owner_col`` and ``repository_col``. A value
    that reaches both ``min_example_owners`` and ``min_example_repos`` is classified as a copied
    example. Otherwise it is ``live`` and is masked in ``redacted_text``. Only SHA-256 fingerprints
    of the values are stored and counted.

    Null or empty texts have no findings and are returned unchanged; long texts are not truncated.
    All null owners count as one, as do an owner's null repositories. Duplicate rows each get their
    findings but are counted once, and ids may be null. Input columns with the same name as an
    output column are overwritten.
    """
    key_cols = [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(to_utf8()).alias("text_hash"),
    ]
    sources = docs.select(
        *key_cols,
        col(quoted(owner_col)).cast("string").alias("owner"),
        col(quoted(repository_col)).cast("string").alias("repository"),
        to_utf8().alias("text"),
    )
    candidates = materialize(_detect_candidates(sources))
    is_live = (col("n_owners") < min_example_owners) | (
        col("n_repositories") < min_example_repos
    )
    finding_struct = struct(
        "start",
        "detector",
        "kind",
        "value_start",
        "end",
        "n_owners",
        "n_repositories",
        "live",
    )
    findings = materialize(
        lookup_join(
            candidates,
            materialize(_count_owners_and_repositories(candidates)),
            ["fingerprint"],
            "inner",
        )
        .withColumn("live", is_live)
        .where(col("live") | (col("kind") != OPAQUE))
        .groupBy(*_ROW_KEY)
        .agg(sort_array(collect_set(finding_struct)).alias("findings"))
    )
    keyed_docs = docs.select(*key_cols, pack_row(docs))
    joined = null_safe_join(keyed_docs, broadcast_if_small(findings), _ROW_KEY)
    secrets = F.filter("findings", lambda finding: finding["live"])
    text_to_redact = when(size(secrets) > 0, to_utf8("row.text"))
    redacted = arrow_udf(_redact, "binary")(text_to_redact, secrets)
    output_findings = transform(
        "findings", lambda finding: finding.dropFields("detector")
    )
    return unpack_row(
        joined,
        {
            "findings": coalesce(output_findings, array()),
            "redacted_text": coalesce(redacted.cast("string"), "row.text"),
        },
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count owners and repositories per fingerprint, in stages to avoid skew on common values."""
    repositories = candidates.select("fingerprint", "owner", "repository").distinct()
    owners = repositories.groupBy("fingerprint", "owner").count()
    return owners.groupBy("fingerprint").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _detect_candidates(sources: DataFrame) -> DataFrame:
    schema = pa.schema(ddl_to_arrow_type(_CANDIDATE_SCHEMA))
    combined_pattern = "|".join(detector.pattern for detector in DETECTORS)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Prefilter with Arrow: it returns no offsets, but rules out most texts much faster.
            has_match = pc.match_substring_regex(batch["text"], combined_pattern)
            candidates = []
            for source in batch.filter(has_match).to_pylist():
                text = source.pop("text").decode(errors="surrogateescape")
                candidates += [source | match for match in _iter_matches(text)]
            yield pa.RecordBatch.from_pylist(candidates, schema)

    return sources.mapInArrow(detect, _CANDIDATE_SCHEMA)


def _iter_matches(text: str) -> Iterator[dict]:
    for index, detector in enumerate(DETECTORS):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value = match[match.lastindex]
            if detector.accepts(value):
                yield {
                    "start": match.start(),
                    "detector": index,
                    "kind": detector.kind,
                    "value_start": match.start(match.lastindex),
                    "end": match.end(),
                    "fingerprint": sha256(value.encode()).digest(),
                }


def _redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
    redacted = [None] * len(texts)
    for row in np.flatnonzero(texts.is_valid()):
        text = texts[row].as_py().decode(errors="surrogateescape")
        spans = merge_spans(
            (finding["value_start"], finding["end"]) for finding in secrets[row].as_py()
        )
        redacted[row] = REDACTED.join(split_around_spans(text, spans)).encode(
            errors="surrogateescape"
        )
    return pa.array(redacted, pa.binary())
