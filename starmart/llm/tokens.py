"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from starmart.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from starmart.llm.encoder import ID_TYPE, Encoder

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Each output row has ``doc_id``, the zero-based ``piece`` index, ``start`` (the token offset in
    the document), ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which is read on the driver.

    A null or empty text yields one piece containing only ``end_id``, and invalid UTF-8 is replaced
    with U+FFFD. Every row is tokenized, even with a duplicate or null id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            row_offset = 0
            for ids, counts in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(ids, np.cumsum(counts), end_id)
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(counts)),
                    ids_with_eos,
                    counts + 1,
                    capacity,
                )
                row_offset += len(counts)

    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    texts_df = docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )
    return texts_df.mapInArrow(tokenize, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-token_counts // capacity)
    doc_indices = sizes_to_segment_ids(pieces_per_doc)
    piece_indices = concat_ranges(0, pieces_per_doc)
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    byte_offsets = pa.array(sizes_to_offsets(lengths) * ID_TYPE.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
