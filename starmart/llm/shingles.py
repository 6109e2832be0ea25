"""Sets of word shingles, and linking the similar ones among a few hundred of them."""

from dataclasses import dataclass
from fractions import Fraction
from math import sqrt

import numpy as np

from starmart.llm.arrays import (
    distinct_by_segment,
    isin_sorted,
    sizes_to_offsets,
    is_run_start,
    concat_ranges,
    sum_by_segment,
)
from starmart.llm.setsketch import SetSketch
from starmart.llm.words import WHITESPACE_TRANSLATION, chain_hashes, tokenize

# An estimate may fall this many standard errors short of the threshold and still be verified.
_ESTIMATE_MARGIN = 6


@dataclass(frozen=True)
class ShingleSimilarity:
    """Texts are linked if their sets of ``words``-word shingles reach a Jaccard ``threshold``.

    Linked texts are found if they agree in one of ``bands`` bands of ``rows`` registers. With the
    defaults that fails for one pair in 190,000 at exactly 0.8, and one in 10**13 at 0.9.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 6

    @property
    def sketch(self) -> SetSketch:
        """The sketch whose registers the bands divide."""
        return SetSketch(self.bands * self.rows)

    def shingle_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct shingles as ascending 64-bit hashes, and the offsets of the sets.

        A text of fewer words than a shingle has them all as one; a text without words has none.
        """
        words = tokenize(texts, WHITESPACE_TRANSLATION)
        hashes = words.hashes()
        counts = words.counts()
        firsts = words.offsets[:-1]
        shingles = hashes.copy()
        for taken in range(1, self.words):
            complete = firsts[(counts > 0) & (counts <= taken)]
            unchanged = shingles[complete]
            shingles[:-taken] = chain_hashes(shingles[:-taken], hashes[taken:])
            shingles[complete] = unchanged
        sizes = np.maximum(counts - self.words + 1, counts > 0)
        return distinct_by_segment(
            shingles[concat_ranges(firsts, sizes)], sizes_to_offsets(sizes)
        )

    def is_reached(self, common, union):
        """Whether shared shingles are enough of all, in whole numbers; for arrays and columns."""
        needed, of = Fraction(str(self.threshold)).as_integer_ratio()
        return of * common >= needed * union

    def unite(
        self,
        groups: np.ndarray,
        registers: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Merge the groups of linked sets; a merged group takes the least of their numbers.

        Sets that are in one group by then are not compared, so n near copies cost n comparisons.
        Nor are those with too many shingles that no other set has, like pages of one template.
        """
        groups, sizes = groups.copy(), np.diff(offsets)
        ascending = np.sort(shingles)
        recurring = ascending[1:][ascending[1:] == ascending[:-1]]
        shared = sum_by_segment(
            isin_sorted(shingles, recurring[is_run_start(recurring)]), offsets
        )
        hopeful = np.flatnonzero(self.is_reached(shared, sizes))
        for place, own in enumerate(hopeful[:-1]):
            later = hopeful[place + 1 :]
            most = np.minimum(shared[later], shared[own])
            possible = self.is_reached(most, sizes[later] + sizes[own] - most)
            others = later[possible & (groups[later] != groups[own])]
            others = self._likely(own, others, registers, sizes)
            if not len(others):
                continue
            theirs = shingles[concat_ranges(offsets[others], sizes[others])]
            found = isin_sorted(theirs, shingles[offsets[own] : offsets[own + 1]])
            common = sum_by_segment(found, sizes_to_offsets(sizes[others]))
            linked = others[
                self.is_reached(common, sizes[own] + sizes[others] - common)
            ]
            merged = np.zeros(len(groups), bool)
            merged[groups[linked]] = merged[groups[own]] = True
            groups[merged[groups]] = merged.argmax()
        return groups

    def _likely(
        self, own: int, others: np.ndarray, registers: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Those of the other sets whose estimated similarity is within reach of the threshold."""
        sketch = self.sketch
        error = sqrt(self.threshold * (1 - self.threshold) / sketch.size)
        least = self.threshold - _ESTIMATE_MARGIN * error
        # Counting equal registers is cheap, and spares hopeless pairs the likelihood.
        equal = (registers[others] == registers[own]).sum(axis=1)
        others = others[equal >= (least - error) * sketch.size]
        if not len(others):
            return others
        estimates = sketch.jaccard(
            registers[own], registers[others], sizes[own], sizes[others]
        )
        return others[estimates >= least]
