"""Exact substring deduplication using a distributed suffix sort.

1. A document with the same SHA-256 digest as an earlier one is removed in full and skips the
   remaining steps.
2. Each task groups its suffixes into anchored runs (see ``anchors``) and marks runs duplicated
   within a block as confirmed repeats. For the other runs, only keys and positions are shuffled.
3. Runs with a unique key cannot be duplicates and are dropped. The rest are joined to their bytes
   and shuffled by key.
4. Each key's suffixes are sorted using hash comparisons, and every occurrence after the first is
   marked as a duplicate.

There is one run for every few dozen bytes of text, so runs are shuffled in packed batches (see
``parcels``), and the number of buckets scales with the corpus size.

A passage therefore reaches a bucket once per block, however many copies it has. To limit skew, a
hot anchor (one that occurs in many distinct contexts, such as a licence line) has its bucket split
by window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from starmart.llm.anchors import TextBlock, AnchorRuns, iter_blocks
from starmart.llm.arrays import (
    isin_sorted,
    to_list_array,
    mix64,
    sizes_to_offsets,
    is_run_start,
    sizes_to_segment_ids,
    concat_ranges,
    iter_bounded_slices,
)
from starmart.llm.documents import (
    BLOCK_BYTES,
    broadcast_if_small,
    deduplicate_by_id,
    split_around_spans,
    unpack_row,
    materialize_step,
    to_utf8,
    pack_row,
)
from starmart.llm.parcels import (
    PARCEL_SCHEMA,
    RecordChunk,
    to_records,
    to_binary_array,
    concat_bytes,
    map_buckets,
    pack_records,
    unpack_records,
)
from starmart.llm.suffix_sort import HashedText, HashPowers, mark_duplicate_suffixes
from starmart.operators.joins import lookup_join

_POSITION_FIELDS = [("doc_id", "<i8"), ("start", "<i4")]
_RUN_DTYPE = np.dtype(
    [("key", "<u8"), *_POSITION_FIELDS, ("windows", "<i4"), ("lead", "<i4")]
)
_SPAN_DTYPE = np.dtype([*_POSITION_FIELDS, ("end", "<i4")])
# Sentinel ``lead`` value for a run that is already known to be a repeat.
_CONFIRMED_REPEAT = -1

_RUNS_PER_BUCKET = 1 << 17
_MIN_BUCKETS = 1024
# Lehmer generator constants, for a hash that gives identical results in Spark and numpy.
_MULTIPLIER, _MODULUS = 950_706_376, (1 << 31) - 1

# Sample one in this many documents to detect hot anchors. This only affects partitioning.
_PROBE_INTERVAL = 64
_MAX_HOT_ANCHORS = 1 << 20
_SUFFIXES_PER_SORT = 1 << 19
_FRAGMENTS_PER_BATCH = 10_000


class _BucketPartitioner(NamedTuple):
    """Hash-partitions records into ``number`` buckets, by key or by document."""

    number: int

    def by_key(self, runs: np.ndarray) -> np.ndarray:
        return (mix64(runs["key"]) % self.number).view(np.int64)

    def by_document(self, records: np.ndarray) -> np.ndarray:
        return records["doc_id"] % _MODULUS * _MULTIPLIER % _MODULUS % self.number

    def of_text(self) -> Column:
        return pmod("doc_id", lit(_MODULUS)) * _MULTIPLIER % _MODULUS % self.number


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    crowded_from: int = 512,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a smaller offset in
    the same document. Substrings never cross documents, may overlap, and are matched against the
    original input. Adds ``removed_spans`` (maximal byte ranges), ``kept_bytes`` and ``kept_text``,
    which also drops any characters split by a span boundary.

    The other arguments only affect performance; the result is always exact. A bucket is split once
    its anchor has about ``crowded_from`` distinct contexts, and tasks process ``block_bytes`` bytes
    at a time.

    Null texts are treated as empty, and long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the row with the greatest text. Empty input
    returns no rows. Input columns with the same name as an output column are overwritten.
    """
    if length < 1:
        raise ValueError("length must be positive")
    docs = deduplicate_by_id(docs)
    doc_id = col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, to_utf8().alias("text"))

    duplicate_docs, distinct_bytes = _find_duplicate_documents(texts, length)
    texts = texts.join(
        broadcast_if_small(duplicate_docs.select("doc_id")), "doc_id", "anti"
    )
    buckets = _BucketPartitioner(
        max(_MIN_BUCKETS, 3 * distinct_bytes // length // _RUNS_PER_BUCKET)
    )

    hot_anchors = _find_hot_anchors(texts, length, crowded_from, block_bytes)
    runs = _keyed_runs(texts, length, hot_anchors, block_bytes, buckets)
    fragments = _extract_fragments(
        texts, materialize_step(_find_candidate_runs(runs, buckets)), length, buckets
    )
    repeated_spans = _merge_document_spans(
        _find_repeated_spans(fragments, length, buckets)
    )
    removed_spans = materialize_step(repeated_spans.unionByName(duplicate_docs))

    joined = docs.select(doc_id, pack_row(docs)).join(removed_spans, "doc_id", "left")
    original_bytes = to_utf8("row.text")
    udf_args = when(col("spans").isNotNull(), original_bytes), "spans"
    kept_bytes = arrow_udf(_remove_spans_as_bytes, "binary")(*udf_args)
    kept_text = arrow_udf(_remove_spans_as_text, "string")(*udf_args)
    return unpack_row(
        joined,
        {
            "removed_spans": coalesce("spans", array()),
            "kept_bytes": coalesce(kept_bytes, original_bytes),
            "kept_text": coalesce(kept_text, original_bytes.cast("string")),
        },
    )


def _find_duplicate_documents(texts: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Return the ``spans`` of exact duplicate documents and the number of bytes left to sort."""
    size = octet_length("text").cast("long")
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = materialize_step(
        texts.where(size >= length).select("doc_id", digest, size.alias("end"))
    )
    originals = materialize_step(
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = lookup_join(
        digests, originals, ["digest"], "inner", col("doc_id") > col("first")
    )
    sizes = digests.select("end").union(duplicates.select(-col("end")))
    spans = array(struct(lit(0).cast("long").alias("start"), "end"))
    return (
        duplicates.select("doc_id", spans.alias("spans")),
        sizes.agg(F.sum("end")).first()[0] or 0,
    )


def _find_hot_anchors(
    texts: DataFrame, length: int, min_contexts: int, block_bytes: int
) -> np.ndarray:
    def hash_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, length, block_bytes):
            runs = block.runs(length)
            hashes = block.text.hashes(runs.start, runs.windows + length - 1)
            yield pa.record_batch(
                {"key": runs.key.view(np.int64), "around": hashes.view(np.int64)}
            )

    sample_interval = min(_PROBE_INTERVAL, max(1, min_contexts // 8))
    hot_anchors = (
        texts.where(pmod(xxhash64("doc_id"), lit(sample_interval)) == 0)
        .mapInArrow(hash_contexts, "key long, around long")
        .groupBy("key")
        .agg(count_distinct("around").alias("surroundings"))
        .where(col("surroundings") * sample_interval >= min_contexts)
        .orderBy(desc("surroundings"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["key"].to_numpy().view(np.uint64))


def _keyed_runs(
    texts: DataFrame,
    length: int,
    crowded: np.ndarray,
    block_bytes: int,
    buckets: _BucketPartitioner,
) -> DataFrame:
    """Assign every window to one run and return the runs as parcels bucketed by key."""

    def iter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[RecordChunk]:
        for block in iter_blocks(batches, length, block_bytes):
            runs = block.runs(length)
            is_duplicate = runs.copies(block.text, length)
            is_hot = isin_sorted(runs.key, crowded)
            hot_windows = runs.where(is_hot & ~is_duplicate).single_windows(
                block.text, length
            )
            is_duplicate_window = hot_windows.copies(block.text, length)
            distinct = AnchorRuns.joined(
                [
                    runs.where(~is_hot & ~is_duplicate),
                    hot_windows.where(~is_duplicate_window),
                ]
            )
            repeats = AnchorRuns.joined(
                [runs.where(is_duplicate), hot_windows.where(is_duplicate_window)]
            )
            positions = block.locate(distinct.start)
            yield to_records(
                _RUN_DTYPE, distinct.key, *positions, distinct.windows, distinct.lead
            ), None
            yield _build_confirmed_runs(block, repeats), None

    return texts.mapInArrow(
        lambda batches: pack_records(iter_runs(batches), buckets.by_key), PARCEL_SCHEMA
    )


def _build_confirmed_runs(block: TextBlock, repeats: AnchorRuns) -> np.ndarray:
    doc_ids, starts = block.locate(repeats.start)
    doc_ids, starts, ends = _merge_intervals(doc_ids, starts, starts + repeats.windows)
    synthetic_keys = mix64(mix64(doc_ids.view(np.uint64)) + starts.view(np.uint64))
    return to_records(
        _RUN_DTYPE, synthetic_keys, doc_ids, starts, ends - starts, _CONFIRMED_REPEAT
    )


def _find_candidate_runs(runs: DataFrame, buckets: _BucketPartitioner) -> DataFrame:
    """Return confirmed repeats and runs with a non-unique key, as parcels bucketed by document."""

    def filter_candidates(bucket: pa.RecordBatch) -> RecordChunk:
        runs = unpack_records(bucket, _RUN_DTYPE)
        order = np.argsort(runs["key"])
        is_key_start = np.append(is_run_start(runs["key"][order]), True)
        is_unique = is_key_start[:-1] & is_key_start[1:]
        return (
            runs.take(order[~is_unique | (runs["lead"][order] == _CONFIRMED_REPEAT)]),
            None,
        )

    return map_buckets(
        runs,
        lambda batches: pack_records(
            map(filter_candidates, batches), buckets.by_document
        ),
        PARCEL_SCHEMA,
    )


def _fragment_sizes(runs: np.ndarray, length: int) -> np.ndarray:
    return np.where(
        runs["lead"] == _CONFIRMED_REPEAT, 0, runs["windows"] + (length - 1)
    )


def _extract_fragments(
    texts: DataFrame, runs: DataFrame, length: int, buckets: _BucketPartitioner
) -> DataFrame:
    """Attach window bytes to unconfirmed runs and return all runs as parcels bucketed by key."""

    def slice_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[RecordChunk]:
        for bucket in batches:
            candidates = unpack_records(
                bucket.filter(bucket["doc_id"].is_null()), _RUN_DTYPE
            )
            docs = bucket.filter(bucket["doc_id"].is_valid()).sort_by("doc_id")
            data = concat_bytes(docs["text"]).to_pybytes()
            doc_offsets = sizes_to_offsets(pc.binary_length(docs["text"]).to_numpy())
            doc_indices = np.searchsorted(
                docs["doc_id"].to_numpy(), candidates["doc_id"]
            )
            starts = doc_offsets[doc_indices] + candidates["start"]
            sizes = _fragment_sizes(candidates, length)
            for chunk in iter_bounded_slices(sizes, BLOCK_BYTES):
                byte_ranges = zip(
                    starts[chunk].tolist(), (starts[chunk] + sizes[chunk]).tolist()
                )
                yield candidates[chunk], pa.array(
                    [data[start:end] for start, end in byte_ranges], pa.binary()
                )

    texts_and_runs = texts.withColumn("bucket", buckets.of_text()).unionByName(
        runs, allowMissingColumns=True
    )
    return map_buckets(
        texts_and_runs,
        lambda batches: pack_records(slice_fragments(batches), buckets.by_key),
        PARCEL_SCHEMA,
    )


def _find_repeated_spans(
    fragments: DataFrame, length: int, buckets: _BucketPartitioner
) -> DataFrame:
    """Return spans of confirmed repeats and duplicate windows, as parcels bucketed by document."""

    def iter_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[RecordChunk]:
        powers, pending = HashPowers(), []
        for bucket in batches:
            runs = unpack_records(bucket, _RUN_DTYPE)
            confirmed = runs[runs["lead"] == _CONFIRMED_REPEAT]
            ends = confirmed["start"] + confirmed["windows"] + (length - 1)
            yield to_records(
                _SPAN_DTYPE, confirmed["doc_id"], confirmed["start"], ends
            ), None
            for batch in _iter_sorted_fragments(runs, bucket["payload"], length):
                is_duplicate = _mark_duplicate_fragments(batch, length, powers)
                yield _fragments_to_spans(batch.filter(is_duplicate)), None
                pending.append(batch.filter(~is_duplicate))
            if sum(map(len, pending)) >= _FRAGMENTS_PER_BATCH:
                yield from iter_window_spans(pending, powers)
                pending = []
        if pending:
            yield from iter_window_spans(pending, powers)

    def iter_window_spans(
        distinct: list[pa.RecordBatch], powers: HashPowers
    ) -> Iterator[RecordChunk]:
        distinct = pa.concat_batches(distinct)
        key_offsets = np.append(
            np.flatnonzero(is_run_start(distinct["key"].to_numpy())), len(distinct)
        )
        for key_slice in iter_bounded_slices(
            np.diff(key_offsets), 2 * _FRAGMENTS_PER_BATCH
        ):
            key_groups = distinct[
                key_offsets[key_slice.start] : key_offsets[key_slice.stop]
            ]
            yield from (
                (spans, None)
                for spans in _find_duplicate_windows(key_groups, length, powers)
            )

    return map_buckets(
        fragments,
        lambda batches: pack_records(iter_spans(batches), buckets.by_document),
        PARCEL_SCHEMA,
    )


def _iter_sorted_fragments(
    runs: np.ndarray, payload: pa.Array, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of unconfirmed runs with their ``fragment``, sorted by key and position."""
    fragments = to_binary_array(
        concat_bytes(payload), sizes_to_offsets(_fragment_sizes(runs, length))
    )
    order = np.lexsort((runs["start"], runs["doc_id"], runs["key"]))
    order = order[runs["lead"][order] != _CONFIRMED_REPEAT]
    for offset in range(0, len(order), _FRAGMENTS_PER_BATCH):
        indices = order[offset : offset + _FRAGMENTS_PER_BATCH]
        columns = {
            name: runs[name][indices] for name in ("key", "doc_id", "start", "lead")
        }
        yield pa.record_batch({**columns, "fragment": fragments.take(indices)})


def _concat_fragments(
    fragments: pa.RecordBatch, length: int, powers: HashPowers
) -> tuple[HashedText, AnchorRuns]:
    column = fragments["fragment"]
    sizes = pc.binary_length(column).to_numpy().astype(np.int64)
    keys = fragments["key"].to_numpy()
    leads = fragments["lead"].to_numpy()
    runs = AnchorRuns(
        keys, sizes_to_offsets(sizes)[:-1], sizes - length + 1, leads.astype(np.int64)
    )
    return HashedText(concat_bytes(column), powers), runs


def _mark_duplicate_fragments(
    fragments: pa.RecordBatch, length: int, powers: HashPowers
) -> np.ndarray:
    text, runs = _concat_fragments(fragments, length, powers)
    return runs.copies(text, length)


def _fragments_to_spans(fragments: pa.RecordBatch) -> np.ndarray:
    starts = fragments["start"].to_numpy()
    ends = starts + pc.binary_length(fragments["fragment"]).to_numpy()
    return to_records(_SPAN_DTYPE, fragments["doc_id"].to_numpy(), starts, ends)


def _find_duplicate_windows(
    fragments: pa.RecordBatch, length: int, powers: HashPowers
) -> Iterator[np.ndarray]:
    """Yield spans of duplicate windows by sorting suffixes within each key and anchor position.

    ``fragments`` must contain every fragment for each of its keys.
    """
    is_key_start = np.append(is_run_start(fragments["key"].to_numpy()), True)
    fragments = fragments.filter(~(is_key_start[:-1] & is_key_start[1:]))
    if not fragments.num_rows:
        return
    text, runs = _concat_fragments(fragments, length, powers)
    key_ids = np.cumsum(is_run_start(runs.key))
    leads_per_sort = max(1, _SUFFIXES_PER_SORT // fragments.num_rows)
    for min_lead in range(0, int(runs.lead.max()) + 1, leads_per_sort):
        first_window = np.maximum(runs.lead - (min_lead + leads_per_sort - 1), 0)
        counts = np.maximum(
            np.minimum(runs.lead - min_lead + 1, runs.windows) - first_window, 0
        )
        run_ids, offsets = sizes_to_segment_ids(counts), concat_ranges(
            first_window, counts
        )
        buckets = key_ids[run_ids] * length + runs.lead[run_ids] - offsets
        is_duplicate = mark_duplicate_suffixes(
            text, runs.start[run_ids] + offsets, np.full(len(run_ids), length), buckets
        )
        run_ids, starts, ends = _merge_intervals(
            run_ids[is_duplicate], offsets[is_duplicate], offsets[is_duplicate] + length
        )
        doc_ids, run_starts = (
            fragments[name].to_numpy()[run_ids] for name in ("doc_id", "start")
        )
        yield to_records(_SPAN_DTYPE, doc_ids, run_starts + starts, run_starts + ends)


def _merge_intervals(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals within each group.

    Starts and ends are sorted independently, since their pairing does not affect the result.
    """
    by_start = np.lexsort((starts, group_ids))
    by_end = np.lexsort((ends, group_ids))
    group_ids = group_ids[by_start]
    starts = starts[by_start]
    ends = ends[by_end]
    is_start = is_run_start(group_ids)
    is_start[1:] |= starts[1:] > ends[:-1]
    return group_ids[is_start], starts[is_start], ends[np.roll(is_start, -1)]


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into maximal ranges, returning one row per document that has any."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in batches:
            records = unpack_records(bucket, _SPAN_DTYPE)
            doc_ids, *bounds = _merge_intervals(
                *(records[name].astype(np.int64) for name in _SPAN_DTYPE.names)
            )
            doc_offsets = np.flatnonzero(is_run_start(doc_ids))
            merged = pa.StructArray.from_arrays(bounds, ["start", "end"])
            span_lists = to_list_array(merged, np.append(doc_offsets, len(doc_ids)))
            yield pa.record_batch({"doc_id": doc_ids[doc_offsets], "spans": span_lists})

    return map_buckets(
        spans, merge, "doc_id long, spans array<struct<start: long, end: long>>"
    )


def _iter_retained_parts(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes] | None]:
    for text, removed in zip(texts, spans.to_pylist()):
        yield removed and split_around_spans(
            text.as_py(), (span.values() for span in removed)
        )


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [parts and b"".join(parts) for parts in _iter_retained_parts(texts, spans)],
        pa.binary(),
    )


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def decode_parts(parts: list[bytes]) -> str:
        return "".join(part.decode(errors="ignore") for part in parts)

    return pa.array(
        [parts and decode_parts(parts) for parts in _iter_retained_parts(texts, spans)],
        pa.string(),
    )
