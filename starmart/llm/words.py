"""Vectorized word tokenization of UTF-8 texts, without allocating a Python object per word."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import GOLDEN_GAMMA, mix64, sizes_to_offsets, concat_ranges

_SPACE_BYTE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps separators to spaces."""
    separators = set(separators)
    return bytes(
        _SPACE_BYTE if byte in separators else byte for byte in range(256)
    ).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, as byte ranges into the normalized text buffer ``data``.

    Text ``n`` starts at byte ``origins[n]`` and contains words ``offsets[n]:offsets[n + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def opens_text(self) -> np.ndarray:
        """Return a boolean mask marking the first word of each text."""
        is_first = np.zeros(len(self.starts) + 1, bool)
        is_first[self.offsets] = True
        return is_first[:-1]

    def spelt(self, start: int, stop: int) -> list[bytes]:
        """Return the normalized words in the range ``start:stop`` as bytes."""
        return (
            self.data[self.starts[start] : self.ends[stop - 1]].split()
            if start < stop
            else []
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(self.leading_bytes(8)) + lengths.astype(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            chunk_counts = (lengths[long_idx] - 1) >> 3
            byte_offsets = concat_ranges(1, chunk_counts) << 3
            tail_chunks = self._read(
                np.repeat(self.starts[long_idx], chunk_counts) + byte_offsets,
                np.minimum(
                    np.repeat(lengths[long_idx], chunk_counts) - byte_offsets, 8
                ),
            )
            chunk_hashes = mix64(
                mix64(tail_chunks) + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA
            )
            hashes[long_idx] += np.add.reduceat(
                chunk_hashes, sizes_to_offsets(chunk_counts)[:-1]
            )
        return mix64(hashes)

    def leading_bytes(self, size: int) -> np.ndarray:
        """Pack the first ``size`` bytes (at most 8) of each word into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, size))

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[sizes]


def tokenize(texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
    """Split texts into words using ``WHITESPACE_TRANSLATION`` or ``PUNCTUATION_TRANSLATION``.

    Only ASCII characters act as separators.
    """
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != _SPACE_BYTE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    return TokenizedTexts(
        data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
    )


def chain_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes by combining each prefix hash with the hash of the final word."""
    return mix64(prefix_hashes * GOLDEN_GAMMA + word_hashes)
