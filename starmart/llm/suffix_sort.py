"""Suffix sorting by mergesort, with logarithmic-time comparisons.

Polynomial prefix hashes (Karp and Rabin, 1987) test substring equality in constant time, so a
binary search finds the longest common prefix (LCP) of two suffixes and the next byte determines
their order. Each step is vectorised across all comparisons in a merge level.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
)

Extensions = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_COMPARED_BYTES = 1 << 20


class HashPowers:
    """Cached powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int = int(GOLDEN_GAMMA)):
        self._bases = (base, pow(base, -1, 1 << 64))
        self._tables = [np.empty(0, np.uint64)] * 2

    def up_to(self, exponent: int) -> list[np.ndarray]:
        """Return powers 1 through ``exponent`` of the base and of its inverse."""
        if exponent > len(self._tables[0]):
            self._tables = [
                np.full(exponent, base, np.uint64).cumprod() for base in self._bases
            ]
        return [table[:exponent] for table in self._tables]


class HashedText:
    """A byte string with precomputed polynomial hashes of all its prefixes."""

    def __init__(self, data: bytes | np.ndarray, powers: HashPowers):
        self.bytes = np.frombuffer(data, np.uint8)
        base_powers, self._falling = powers.up_to(len(self.bytes) + 1)
        self._prefixes = np.zeros(len(self.bytes) + 1, np.uint64)
        np.multiply(self.bytes, base_powers[1:], out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the substrings with the given starts and lengths."""
        return (
            self._prefixes[starts + lengths] - self._prefixes[starts]
        ) * self._falling[starts]

    def all_hashes(self, length: int) -> np.ndarray:
        """Return the hashes of all substrings of the given length."""
        hashes = self._prefixes[length:] - self._prefixes[:-length]
        hashes *= self._falling[: len(hashes)]
        return hashes

    def extensions_by_hash(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the LCP lengths of the suffixes at ``a`` and ``b``, capped at ``limits``.

        A hash collision can cause an overestimate.
        """
        lcp = limits.copy()
        mismatches = np.flatnonzero(self.hashes(a, limits) != self.hashes(b, limits))
        a = a[mismatches]
        b = b[mismatches]
        limits = limits[mismatches]
        prefixes = self._prefixes
        scale_a = self._falling[a]
        scale_b = self._falling[b]
        start_diff = prefixes[a] * scale_a - prefixes[b] * scale_b
        match_lengths = np.zeros_like(limits)
        for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
            probe = np.minimum(match_lengths + (1 << bit), limits)
            is_equal = (
                prefixes[a + probe] * scale_a - prefixes[b + probe] * scale_b
                == start_diff
            )
            np.copyto(match_lengths, probe, where=is_equal)
        lcp[mismatches] = match_lengths
        return lcp

    def extensions_by_bytes(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return exact LCP lengths up to ``limits`` by comparing bytes, in linear time."""
        width = int(limits.max(initial=0)) + 1
        suffixes = sliding_window_view(np.pad(self.bytes, (0, width)), width)
        lcp = np.empty_like(limits)
        batch_size = max(1, _COMPARED_BYTES // width)
        for start in range(0, len(limits), batch_size):
            batch = slice(start, start + batch_size)
            is_mismatch = suffixes[a[batch]] != suffixes[b[batch]]
            is_mismatch[:, -1] = True
            lcp[batch] = is_mismatch.argmax(axis=1)
        return np.minimum(lcp, limits)


def mark_duplicate_suffixes(
    text: HashedText, starts: np.ndarray, depths: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Flag each suffix whose first ``depths`` bytes match an earlier entry in the same bucket.

    Each bucket is sorted into a suffix array, which makes duplicates adjacent. Adjacent suffixes
    are then verified byte by byte; if a hash collision corrupted the order, the sort is retried
    with byte comparisons.
    """
    bucket_order = np.argsort(buckets, kind="stable")
    is_bucket_start = is_run_start(buckets[bucket_order], depths[bucket_order])
    sizes = np.diff(np.append(np.flatnonzero(is_bucket_start), len(bucket_order)))
    successors = np.flatnonzero(~is_bucket_start)

    def compare(
        lcp_fn: Extensions, x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        lcp = lcp_fn(starts[x], starts[y], depths[x])
        is_equal = lcp == depths[x]
        next_x, next_y = (text.bytes.take(starts[z] + lcp, mode="clip") for z in (x, y))
        return np.where(is_equal, x < y, next_x < next_y), is_equal

    for lcp_fn in (text.extensions_by_hash, text.extensions_by_bytes):
        order = _mergesort(bucket_order, sizes, lambda x, y: compare(lcp_fn, x, y)[0])
        is_ordered, is_equal = compare(
            text.extensions_by_bytes, order[successors - 1], order[successors]
        )
        if is_ordered.all():
            break
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[order[successors[is_equal]]] = True
    return is_duplicate


def _mergesort(
    items: np.ndarray,
    sizes: np.ndarray,
    precedes: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Mergesort each contiguous bucket bottom-up, skipping runs that are already in order."""
    items = items.copy()
    starts = sizes_to_offsets(sizes)[:-1]
    width = 1
    while (is_unsorted := sizes > width).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        n_merges = (sizes + width - 1) // (2 * width)
        midpoints = np.repeat(starts + width, n_merges) + 2 * width * concat_ranges(
            0, n_merges
        )
        right_sizes = np.minimum(np.repeat(starts + sizes, n_merges) - midpoints, width)
        needs_merge = ~precedes(items[midpoints - 1], items[midpoints])
        _merge(items, midpoints[needs_merge], width, right_sizes[needs_merge], precedes)
        width *= 2
    return items


def _merge(
    items: np.ndarray,
    midpoints: np.ndarray,
    width: int,
    right_sizes: np.ndarray,
    precedes: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> None:
    """Merge pairs of runs in place by binary searching the left run for each right-run item."""
    rank = concat_ranges(0, right_sizes)
    mid = np.repeat(midpoints, right_sizes)
    right = items[mid + rank]
    left = items[concat_ranges(midpoints - width, np.full(len(midpoints), width))]
    low, high = mid - width, mid - (rank == 0)
    while len(active := np.flatnonzero(low < high)):
        probe = (low[active] + high[active]) >> 1
        is_before = precedes(items[probe], right[active])
        low[active[is_before]] = probe[is_before] + 1
        high[active[~is_before]] = probe[~is_before]
    # Keep output positions unique even if hash collisions make the comparisons inconsistent.
    positions = np.maximum.accumulate(low) + rank
    left_mask = np.zeros(len(items), bool)
    left_mask[concat_ranges(midpoints - width, width + right_sizes)] = True
    left_mask[positions] = False
    items[left_mask] = left
    items[positions] = right
