"""Remove benchmark passages from training documents to prevent test set leakage."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, octet_length

from starmart.llm.documents import (
    ddl_to_arrow_type,
    nondeterministic_arrow_udf,
    merge_spans,
    split_around_spans,
    unpack_row,
    iter_text_blocks,
    to_utf8,
    pack_row,
)
from starmart.llm.suffix_automaton import WindowMatch, SearchPattern, SuffixAutomaton
from starmart.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    chain_hashes,
    tokenize,
)
from starmart.operators.running import running
from starmart.storage import materialize

_REPORT_SCHEMA = (
    "struct<n_words: long, n_hit: long, longest_match: long, items: array<string>,"
    " spans: array<struct<start: long, end: long>>, cut_text: binary>"
)

# Number of hash bits used to index the prefilter table of benchmark unigrams and bigrams.
_FILTER_BITS = 22
_ITEM_PAIR, _SHORT_WINDOW = 1, 2


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_coverage: float = 1.0,
    max_hit_ratio: float = 0.5,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Find and remove passages of ``benchmark`` (``item_id``, ``text``) in every document.

    Text is split into words on ASCII punctuation and whitespace, with A-Z lowercased. A match must
    span at least ``window`` words or the fraction ``item_coverage`` of its item. Added columns:

    - ``n_words``, ``n_hit``: total and matched word counts; ``spans``: matched word ranges;
    - ``longest_match``: length in words; ``items``: matched item IDs as sorted strings;
    - ``clean_text``: the text with each span replaced by a newline. Matching uses the input text;
    - ``keep``: false if the fraction of matched words exceeds ``max_hit_ratio``.

    Documents stream through a suffix automaton of the items and are never shuffled. The benchmark
    is split by size into shards of ``shard_bytes`` plus at most one item. Shards are broadcast one
    at a time, with one pass each. A task needs about 100 times the shard size in memory.

    Null or empty texts have no words and are left unchanged; long texts are not truncated. Rows are
    processed independently, regardless of ID. Output columns replace input columns of the same
    name. Items without words match nothing, and duplicate item IDs are listed once. Matches of an
    item with a null ID are removed, but the item is not listed in ``items``.
    """
    if window < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "window must be positive, and item_coverage above 0 and at most 1"
        )
    scanned_df = docs.select(
        pack_row(docs), lit(None).cast(_REPORT_SCHEMA).alias("report")
    )
    for shard_idx, items in enumerate(_iter_benchmark_shards(benchmark, shard_bytes)):
        prev_df = materialize(scanned_df) if shard_idx else scanned_df
        scanned_df = prev_df.withColumn(
            "report", _scan_shard(items, window, item_coverage)
        )
    report = col("report")
    new_columns = {
        name: report[name]
        for name in ("n_words", "n_hit", "longest_match", "spans", "items")
    }
    new_columns["clean_text"] = coalesce(report["cut_text"].cast("string"), "row.text")
    new_columns["keep"] = report["n_hit"] <= max_hit_ratio * report["n_words"]
    return unpack_row(scanned_df, new_columns)


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    items_df = benchmark.select(col("item_id").cast("string"), to_utf8().alias("text"))
    item_bytes = F.length("text") + coalesce(octet_length("item_id"), lit(0)) + 16
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    shards = [items_df]
    if total_bytes > shard_bytes:
        keyed_df = items_df.withColumns(
            {"key": F.hash("item_id", "text"), "end": item_bytes.cast("long")}
        )
        cumulative_df = materialize(running(keyed_df, [], ["key", "item_id"], "end"))
        shard_idx = floor((col("end") - 1) / shard_bytes)
        shards = (
            cumulative_df.where(shard_idx == i)
            for i in range(ceil(total_bytes / shard_bytes))
        )
    for shard_df in shards:
        yield [(row.item_id, bytes(row.text)) for row in shard_df.collect()]


def _scan_shard(
    items: list[tuple[str, bytes]], window: int, item_coverage: float
) -> Column:
    """Return the ``report`` column updated with the matches from one benchmark shard."""
    arrow_type = ddl_to_arrow_type(_REPORT_SCHEMA)

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = _Matcher(items, window, item_coverage)
        for texts, prev_reports in batches:
            reports = []
            for row_slice, block in iter_text_blocks(texts):
                words = tokenize(block, PUNCTUATION_TRANSLATION)
                matches = matcher.finds_by_text(words)
                for i, (text, prev_report) in enumerate(
                    zip(block, prev_reports[row_slice].to_pylist())
                ):
                    reports.append(
                        _merge_report(text, words, i, matches.get(i, []), prev_report)
                    )
            yield pa.array(reports, arrow_type)

    return nondeterministic_arrow_udf(scan, _REPORT_SCHEMA)(
        to_utf8("row.text"), "report"
    )


class _Matcher:
    """A suffix automaton over benchmark items, with a prefilter to skip words that cannot match.

    A match cannot span a bigram that occurs in no item, so texts are split into independent
    segments at those bigrams. Most segments are shorter than the window and can be skipped. Hash
    collisions in the prefilter can only add candidates, never lose a match.
    """

    def __init__(
        self, items: Sequence[tuple[str, bytes]], window: int, coverage: float
    ):
        self._window = window
        self._marks = np.zeros(1 << _FILTER_BITS, np.uint8)
        words = tokenize([text for _, text in items], PUNCTUATION_TRANSLATION)
        unigrams, bigrams = self._slots(words)
        patterns = []
        for (item_id, _), start, end in zip(items, words.offsets, words.offsets[1:]):
            if start < end:
                item_window = min(window, ceil(coverage * (end - start)))
                patterns.append(
                    SearchPattern(item_id, words.spelt(start, end), item_window)
                )
                self._marks[bigrams[start : end - 1]] |= _ITEM_PAIR
                if item_window < window:
                    slots = (
                        unigrams[start:end]
                        if item_window == 1
                        else bigrams[start : end - 1]
                    )
                    self._marks[slots] |= _SHORT_WINDOW
        self._automaton = SuffixAutomaton(patterns)

    def finds_by_text(self, words: TokenizedTexts) -> dict[int, list[WindowMatch]]:
        """Return matches grouped by text index, with word positions relative to each text."""
        matches = defaultdict(list)
        for segment_start, segment_end in self._stretches(words):
            text_idx = int(np.searchsorted(words.offsets, segment_start, "right")) - 1
            offset = segment_start - int(words.offsets[text_idx])
            for start, end, length, item_ids in self._automaton.find(
                words.spelt(segment_start, segment_end)
            ):
                matches[text_idx].append(
                    WindowMatch(start + offset, end + offset, length, item_ids)
                )
        return matches

    def _stretches(self, words: TokenizedTexts) -> Iterator[tuple[int, int]]:
        unigrams, bigrams = self._slots(words)
        flags = self._marks[unigrams]
        bigram_flags = self._marks[bigrams]
        is_segment_start = words.opens_text()
        is_segment_start[1:] |= (bigram_flags & _ITEM_PAIR) == 0
        bounds = np.append(np.flatnonzero(is_segment_start), len(is_segment_start))
        is_candidate = np.diff(bounds) >= self._window
        flags[1:] |= bigram_flags
        is_candidate[
            np.searchsorted(bounds, np.flatnonzero(flags & _SHORT_WINDOW), "right") - 1
        ] = True
        return zip(
            bounds[:-1][is_candidate].tolist(), bounds[1:][is_candidate].tolist()
        )

    @staticmethod
    def _slots(words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        unigrams = words.hashes()
        bigrams = chain_hashes(unigrams[:-1], unigrams[1:])
        return tuple(
            (hashes >> 64 - _FILTER_BITS).view(np.int64)
            for hashes in (unigrams, bigrams)
        )


def _merge_report(
    text: bytes,
    words: TokenizedTexts,
    text_idx: int,
    matches: list[WindowMatch],
    prev_report: dict | None,
) -> dict:
    """Merge the matches for text ``text_idx`` of a block into its report from earlier shards."""
    word_start, word_end = words.offsets[text_idx : text_idx + 2]
    prev_report = prev_report or {"longest_match": 0, "items": [], "spans": []}
    spans = merge_spans(
        [(span["start"], span["end"]) for span in prev_report["spans"]]
        + [(match.start, match.end) for match in matches]
    )
    text_offset = words.origins[text_idx]
    byte_spans = [
        (
            words.starts[word_start + start] - text_offset,
            words.ends[word_start + end - 1] - text_offset,
        )
        for start, end in spans
    ]
    return {
        "n_words": word_end - word_start,
        "n_hit": sum(end - start for start, end in spans),
        "longest_match": max(
            [prev_report["longest_match"], *(match.matched for match in matches)]
        ),
        "items": sorted(
            set(prev_report["items"]).union(*(match.names for match in matches))
            - {None}
        ),
        "spans": spans,
        "cut_text": (
            b"\n".join(split_around_spans(text, byte_spans)) if byte_spans else None
        ),
    }
