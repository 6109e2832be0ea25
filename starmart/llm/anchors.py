"""Partition the suffixes of a corpus so that equal prefixes always fall in the same bucket.

A *window* is the first ``window_size`` bytes of a suffix. Its *anchor* is its minimizer (Roberts
et al., 2004): the lowest-hashing substring of a third of that size. Equal windows have the same
anchor at the same offset. Adjacent windows usually share an anchor and are grouped into a *run*.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    mix64,
    sizes_to_offsets,
    is_run_start,
    sizes_to_segment_ids,
    concat_ranges,
    iter_bounded_slices,
)
from starmart.llm.suffix_sort import HashedText, HashPowers, mark_duplicate_suffixes


class AnchorRuns(NamedTuple):
    """Runs of ``windows`` consecutive windows from ``start``, each anchored at ``start + lead``."""

    key: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence[Self]) -> Self:
        """Concatenate several batches of runs."""
        return cls(*map(np.concatenate, zip(*batches)))

    def where(self, selector: np.ndarray) -> Self:
        """Return the runs selected by a boolean mask or an index array."""
        return self._make(column[selector] for column in self)

    def copies(self, text: HashedText, window_size: int) -> np.ndarray:
        """Flag exact duplicates of earlier runs, sorting only the first suffix of each run."""
        shape_hashes = mix64((self.lead << 32 | self.windows).view(np.uint64))
        sizes = self.windows + window_size - 1
        # Adding the content hash makes bucket collisions rare, so little merging is needed.
        buckets = self.key + shape_hashes + mix64(text.hashes(self.start, sizes))
        return mark_duplicate_suffixes(text, self.start, sizes, buckets)

    def single_windows(self, text: HashedText, window_size: int) -> Self:
        """Split into one run per window, keyed by the hash of the whole window."""
        starts = concat_ranges(self.start, self.windows)
        return self._make(
            (
                text.hashes(starts, window_size),
                starts,
                np.ones_like(starts),
                np.zeros_like(starts),
            )
        )


class TextBlock:
    """A concatenation of document chunks. Windows never cross a chunk boundary."""

    def __init__(
        self,
        chunks: list[memoryview],
        doc_ids: np.ndarray,
        doc_offsets: np.ndarray,
        powers: HashPowers,
    ):
        self.text = HashedText(b"".join(chunks), powers)
        self._offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
        self._doc_ids = doc_ids
        self._origins = doc_offsets

    def locate(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map block offsets to document ids and offsets within those documents."""
        chunk_ids = self._pieces_at(starts)
        return (
            self._doc_ids[chunk_ids],
            self._origins[chunk_ids] + starts - self._offsets[chunk_ids],
        )

    def runs(self, window_size: int) -> AnchorRuns:
        """Group all windows of the block, in order, into runs keyed by anchor hash."""
        anchor_size = max(1, window_size // 3)
        hashes = self.text.all_hashes(anchor_size)
        # Pack the position into the low bits, so ties between hashes resolve to the leftmost.
        position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        packed = hashes & ~position_mask
        packed |= np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(packed, window_size - anchor_size + 1)

        window_ends = self._offsets[1:] - window_size + 1
        is_start = is_run_start(minimizers)
        is_start[self._offsets[:-1]] = is_start[window_ends[:-1]] = True
        starts = np.flatnonzero(is_start)
        anchors = (minimizers[starts] & position_mask).view(np.int64)
        runs = AnchorRuns(
            hashes[anchors],
            starts,
            np.diff(starts, append=len(minimizers)),
            anchors - starts,
        )
        return runs.where(starts < window_ends[self._pieces_at(starts)])

    def _pieces_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, starts, "right") - 1


def iter_blocks(
    batches: Iterator[pa.RecordBatch], window_size: int, block_bytes: int
) -> Iterator[TextBlock]:
    """Yield blocks that cover every window once, splitting long documents into overlapping chunks.

    Chunks are ordered by ``doc_id`` and document offset regardless of input row order, so the
    order within a block matches the order in the corpus.
    """
    powers = HashPowers()
    for batch in batches:
        texts, doc_ids = batch["text"], batch["doc_id"].to_numpy()
        window_counts = np.maximum(
            pc.binary_length(texts).to_numpy() - window_size + 1, 0
        )
        order = np.argsort(doc_ids)
        chunk_counts = -(-window_counts[order] // block_bytes)
        rows, doc_offsets = (
            order[sizes_to_segment_ids(chunk_counts)],
            concat_ranges(0, chunk_counts) * block_bytes,
        )
        sizes = (
            np.minimum(window_counts[rows] - doc_offsets, block_bytes) + window_size - 1
        )
        for block_slice in iter_bounded_slices(sizes, block_bytes):
            chunks = [
                memoryview(texts[row].as_buffer())[offset : offset + size]
                for row, offset, size in zip(
                    rows[block_slice], doc_offsets[block_slice], sizes[block_slice]
                )
            ]
            yield TextBlock(
                chunks, doc_ids[rows[block_slice]], doc_offsets[block_slice], powers
            )


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """Compute the rolling minimum over ``span`` values by doubling. Overwrites ``values``."""
    scratch, current_span = np.empty_like(values), 1
    while current_span < span:
        step = min(current_span, span - current_span)
        minima = np.minimum(
            values[:-step], values[step:], out=scratch[: len(values) - step]
        )
        values, scratch, current_span = minima, values, current_span + step
    return values
