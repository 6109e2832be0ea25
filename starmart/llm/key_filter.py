"""A size-bounded Bloom filter that lets tasks skip lookups for keys that are not in a table."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from starmart.llm.arrays import mix64
from starmart.llm.documents import nondeterministic_arrow_udf

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each key sets three bits of one 64-bit word.

    Exceeding its capacity only increases the false positive rate.
    """

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key_col: str, most_words: int = _MAX_WORDS) -> Self:
        """Build a filter (at most 16 MiB by default) from a materialized table's 64-bit keys."""
        num_words = min(df.count() // _KEYS_PER_WORD + 1, most_words)

        def compute_masks(keys: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                _marks(keys.to_numpy(), num_words), ["word", "bits"]
            )

        mask_col = nondeterministic_arrow_udf(
            compute_masks, "struct<word: long, bits: long>"
        )(key_col).alias("mark")
        word_masks = (
            df.select(mask_col).groupBy("mark.word").agg(bit_or("mark.bits")).toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return cls(words)

    @classmethod
    def empty(cls) -> Self:
        """Return a filter that contains no keys."""
        return cls(np.zeros(1, np.int64))

    def is_empty(self) -> bool:
        """Return whether the filter contains no keys."""
        return not self.words.any()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        word_indices, masks = _marks(keys, len(self.words))
        return self.words[word_indices] & masks == masks


def _marks(keys: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys.view(np.uint64))
    masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
    return ((hashes >> 32) * num_words >> 32).view(np.int64), masks.view(np.int64)
