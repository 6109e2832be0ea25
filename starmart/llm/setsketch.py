"""SetSketch (Ertl, 2021): mergeable like HyperLogLog and locality-sensitive like MinHash."""

from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    iter_bounded_slices,
)

_ELEMENTS_PER_BATCH = 1 << 15
_LIKELIHOOD_GRID = np.linspace(0, 1, 65)


@dataclass(frozen=True)
class SetSketch:
    """Parameters for a sketch with ``size`` 16-bit registers.

    Each element hashes to one exponentially distributed value per register. A register stores the
    minimum over all elements, quantised to a power of ``base``.
    """

    size: int
    base: float = 1.001
    rate: float = 20.0

    def registers(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of registers per set of 64-bit hashes.

        Large sets are sketched in chunks, which are then merged.
        """
        sizes = np.diff(offsets)
        chunk_counts = np.maximum(-(-sizes // _ELEMENTS_PER_BATCH), 1)
        starts = (
            offsets[sizes_to_segment_ids(chunk_counts)]
            + concat_ranges(0, chunk_counts) * _ELEMENTS_PER_BATCH
        )
        bounds = np.append(starts, offsets[-1])
        minima = [
            self._minima(
                elements[bounds[batch.start] : bounds[batch.stop]],
                np.diff(bounds)[batch],
            )
            for batch in iter_bounded_slices(
                np.diff(bounds) + self.size, 2 * _ELEMENTS_PER_BATCH
            )
        ]
        levels = 1 - np.log(np.concatenate(minima)) / np.log(self.base)
        registers = np.clip(levels, 0, np.iinfo(np.uint16).max).astype(np.uint16)
        return np.maximum.reduceat(registers, sizes_to_offsets(chunk_counts)[:-1])

    def band_keys(self, registers: np.ndarray, rows_per_band: int) -> np.ndarray:
        """Hash each band of ``rows_per_band`` registers in each sketch to a 64-bit LSH key."""
        bands = registers.reshape(len(registers), -1, rows_per_band)
        keys = np.arange(1, bands.shape[1] + 1, dtype=np.uint64)
        for row in range(rows_per_band):
            keys = mix64(keys * GOLDEN_GAMMA + bands[:, :, row])
        return keys.view(np.int64)

    def jaccard(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        query_size: int,
        candidate_sizes: np.ndarray,
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of the query to each candidate, given the set sizes.

        Maximises the joint likelihood of the counts of greater, smaller and equal registers.
        """
        n_greater = np.count_nonzero(query > candidates, axis=1, keepdims=True)
        n_smaller = np.count_nonzero(query < candidates, axis=1, keepdims=True)
        u = (query_size / (query_size + candidate_sizes))[:, None]
        v = 1 - u
        similarity = np.minimum(u / v, v / u) * _LIKELIHOOD_GRID
        p_greater = self._leads(u - v * similarity)
        p_smaller = self._leads(v - u * similarity)
        log_likelihood = (
            n_greater * np.log(p_greater)
            + n_smaller * np.log(p_smaller)
            + (self.size - n_greater - n_smaller)
            * np.log(np.maximum(1 - p_greater - p_smaller, 1e-12))
        )
        return similarity[np.arange(len(candidates)), log_likelihood.argmax(axis=1)]

    def _leads(self, exclusive_fraction: np.ndarray) -> np.ndarray:
        """Return the probability that one set's register is greater than the other's.

        ``exclusive_fraction`` is the fraction of the union that belongs only to the first set.
        """
        probability = -np.log1p(
            -exclusive_fraction * (self.base - 1) / self.base
        ) / np.log(self.base)
        return np.maximum(probability, 1e-12)

    def _minima(self, elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute the minimum value per register for each set.

        Each element draws ascending, exponentially spaced points and assigns each to a random
        register. It stops once its points exceed all of its set's minima, usually after one draw.
        """
        minima = np.full((len(sizes), self.size), np.inf)
        set_ids = sizes_to_segment_ids(sizes)
        last_points = np.zeros(len(elements))
        n_draws = 0
        while len(elements):
            draw_ids = np.arange(
                n_draws, n_draws + max(1, n_draws // 2), dtype=np.uint64
            )
            random_bits = mix64(elements + GOLDEN_GAMMA * draw_ids[:, None])
            spacings = -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40)
            points = last_points + spacings.cumsum(axis=0)
            register_ids = (random_bits & 0xFFFFFF).view(np.int64) * self.size >> 24
            np.minimum.at(
                minima.ravel(),
                (set_ids * self.size + register_ids).ravel(),
                points.ravel(),
            )
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
            elements = elements[active]
            set_ids = set_ids[active]
            last_points = points[-1][active]
            n_draws += len(draw_ids)
        return minima / (self.size * self.rate)
