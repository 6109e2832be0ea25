"""Batch many small records into a few rows to reduce shuffle overhead.

Spark's per-row cost of converting, shuffling and sorting far outweighs a record of a few bytes, so
each task packs its records for a bucket into a single row, called a *parcel*.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.arrays import to_list_array, is_run_start

PARCEL_SCHEMA = "bucket long, records binary, payload binary"

# Fixed-size records, with an optional binary payload per record.
RecordChunk = tuple[np.ndarray, pa.Array | None]

_FLUSH_BYTES = 16 << 20


def pack_records(
    chunks: Iterable[RecordChunk], bucket_fn: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Pack record chunks into ``PARCEL_SCHEMA`` batches, flushing by size to bound memory use."""
    buffer, buffered_bytes = [], 0
    for records, payload in chunks:
        if len(records):
            buffer.append((records, payload))
            buffered_bytes += records.nbytes + (
                0 if payload is None else payload.nbytes
            )
        if buffered_bytes >= _FLUSH_BYTES:
            yield _build_parcel_batch(buffer, bucket_fn)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_parcel_batch(buffer, bucket_fn)


def map_buckets(
    parcels: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by ``bucket`` and apply ``func`` via ``mapInArrow``, with one batch per bucket."""

    def split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_starts = np.flatnonzero(
                is_run_start(batch["bucket"].to_numpy())
            ).tolist()
            yield from (
                batch[start:stop]
                for start, stop in pairwise([*bucket_starts, batch.num_rows])
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buckets = groupby(
            split_by_bucket(batches), lambda batch: batch["bucket"][0].as_py()
        )
        return func(pa.concat_batches(list(slices)) for _, slices in buckets)

    return (
        parcels.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(process_partition, schema)
    )


def unpack_records(parcels: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Deserialize the records in a batch of parcels into a NumPy array."""
    return np.frombuffer(concat_bytes(parcels["records"]), dtype)


def concat_bytes(values: pa.Array) -> pa.Buffer:
    """Concatenate a binary array into a single buffer. The array must not contain nulls."""
    separator = pa.scalar(b"", values.type)
    return pc.binary_join(to_list_array(values, [0, len(values)]), separator)[
        0
    ].as_buffer()


def to_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one column per field. All but the first may be scalars."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], data]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_parcel_batch(
    chunks: list[RecordChunk], bucket_fn: Callable[[np.ndarray], np.ndarray]
) -> pa.RecordBatch:
    records, payloads = zip(*chunks)
    records = np.frombuffer(b"".join(records), records[0].dtype)
    buckets = bucket_fn(records)
    # Downcast because NumPy uses radix sort for small integer types.
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    bucket_starts = np.flatnonzero(is_run_start(buckets[order]))
    offsets = np.append(bucket_starts, len(order))
    sorted_records = pa.py_buffer(records.take(order).view(np.uint8))
    data = to_binary_array(sorted_records, offsets * records.itemsize)
    payload = pa.nulls(len(bucket_starts), pa.binary())
    if payloads[0] is not None:
        payload = pc.binary_join(
            to_list_array(pa.concat_arrays(payloads).take(order), offsets), b""
        )
    return pa.record_batch(
        {"bucket": buckets[order[bucket_starts]], "records": data, "payload": payload}
    )
