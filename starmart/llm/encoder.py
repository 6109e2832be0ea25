"""Batch tokenization that encodes each distinct word once when doing so gives identical output."""

import json
import os
import re
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.arrays import sizes_to_offsets, concat_ranges, iter_bounded_slices

ID_TYPE = np.dtype("<u4")

# The concatenated token IDs of a batch of texts, and the token count of each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]

# Words are deduplicated within blocks of this size. Larger blocks eliminate more duplicates.
_VOCABULARY_BYTES = 40 << 20
# Limit the input size per call, since the tokenizer uses on the order of 100 bytes per token.
_ENCODING_BYTES = 256 << 10
_WORDS_PER_CALL = 200

# A split pattern that keeps runs of letters, single digits and punctuation, and drops whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalisers that transform each word independently of its context.
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# A plain word always pre-tokenizes into one run of letters and an optional run of punctuation.
_PUNCTUATION_PATTERN = r"[!-&(-/:-@]"
_PLAIN_WORD_PATTERN = rf"^[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-Ωα-ωЀ-џ]+{_PUNCTUATION_PATTERN}*$"
# Special tokens of this form cannot span words or occur inside a plain word.
_SPECIAL_TOKEN_PATTERN = r"<\|\w+\|>"


class Encoder:
    """Wrapper for a ``tokenizers`` tokenizer loaded from a JSON string. Adds no special tokens."""

    def __init__(self, description: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(description)
        self._word_ends = _word_ends(config["model"]) if _is_wordwise(config) else None

    def encode(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        """Yield the token IDs and per-text token counts for each block of texts."""
        return self._whole(texts) if self._word_ends is None else self._wordwise(texts)

    def _whole(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        for row_slice in iter_bounded_slices(
            pc.binary_length(texts).to_numpy(), _ENCODING_BYTES
        ):
            block = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                block, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            yield np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
                map(len, ids), int
            )

    def _wordwise(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        sizes = pc.binary_length(texts).to_numpy()
        for block_slice in iter_bounded_slices(sizes, _VOCABULARY_BYTES):
            word_offsets, words = _split_and_dictionary_encode(texts[block_slice])
            token_ids, token_offsets, token_counts = self._distinct_words(
                words.dictionary
            )
            word_indices = words.indices.to_numpy()
            for row_slice in iter_bounded_slices(sizes[block_slice], _ENCODING_BYTES):
                bounds = word_offsets[row_slice.start : row_slice.stop + 1]
                batch_indices = word_indices[bounds[0] : bounds[-1]]
                counts = token_counts[batch_indices]
                tokens_per_text = np.diff(sizes_to_offsets(counts)[bounds - bounds[0]])
                yield token_ids[
                    concat_ranges(token_offsets[batch_indices], counts)
                ], tokens_per_text

    def _distinct_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``words``, plus each word's offset and token count.

        The overhead of a tokenizer call is as high as encoding one word, so plain words are joined
        into lines and the output is split on end-of-word tokens.
        """
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        lines = [
            " ".join(batch)
            for batch in batched(_iter_words(plain_words), _WORDS_PER_CALL)
        ]
        plain_ids, _ = self._all_at_once(pa.array(lines, pa.string()))
        pretoken_counts = 1 + pc.match_substring_regex(
            plain_words, f"{_PUNCTUATION_PATTERN}$"
        ).to_numpy(zero_copy_only=False)
        plain_ends = (
            np.flatnonzero(self._word_ends[plain_ids])[np.cumsum(pretoken_counts) - 1]
            + 1
        )
        other_ids, other_counts = self._all_at_once(words.filter(~is_plain))

        counts = np.concatenate([np.diff(plain_ends, prepend=0), other_counts])
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return (
            np.concatenate([plain_ids, other_ids]),
            sizes_to_offsets(counts)[indices],
            counts[indices],
        )

    def _all_at_once(self, texts: pa.Array) -> EncodedBatch:
        ids, counts = zip((np.empty(0, ID_TYPE), np.empty(0, int)), *self._whole(texts))
        return np.concatenate(ids), np.concatenate(counts)


def _split_and_dictionary_encode(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.DictionaryArray]:
    word_lists = pc.ascii_split_whitespace(texts)
    return word_lists.offsets.to_numpy(), word_lists.flatten().dictionary_encode()


def _iter_words(words: pa.Array) -> Iterator[str]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield from words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)


def _is_wordwise(config: dict) -> bool:
    """Return whether the tokenizer is known to encode words independently and mark word ends."""
    normaliser = config["normalizer"] or {"normalizers": []}
    first_step, *remaining_steps = (config["pre_tokenizer"] or {}).get(
        "pretokenizers"
    ) or [None]
    added_tokens = (token["content"] for token in config["added_tokens"])
    return (
        all(
            step in _WORDWISE_NORMALISERS
            for step in normaliser.get("normalizers", [normaliser])
        )
        and first_step == _WORD_SPLIT
        and [step["type"] for step in remaining_steps] == ["ByteLevel"]
        and bool(config["model"].get("end_of_word_suffix"))
        and all(re.fullmatch(_SPECIAL_TOKEN_PATTERN, token) for token in added_tokens)
    )


def _word_ends(model: dict) -> np.ndarray:
    """Return a boolean mask of end-of-word tokens, indexed by token ID."""
    is_word_end = np.zeros(max(model["vocab"].values()) + 1, bool)
    suffix = model["end_of_word_suffix"]
    is_word_end[
        [
            token_id
            for token, token_id in model["vocab"].items()
            if token.endswith(suffix)
        ]
    ] = True
    return is_word_end
