"""Helpers to pass texts to Python in size-bounded blocks and attach the results to their rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmart.functions.values import quoted
from starmart.llm.arrays import iter_bounded_slices
from starmart.operators.joins import fits_broadcast
from starmart.storage import materialize

# Intermediate arrays use tens of bytes per input byte, plus a per-text overhead.
BLOCK_BYTES = 1 << 20
_TEXT_OVERHEAD = 1024

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = Lock()


def to_utf8(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def iter_text_blocks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(row_slice, block)`` pairs from a ``to_utf8`` column, without splitting any text."""
    for row_slice in iter_bounded_slices(
        pc.binary_length(texts).to_numpy() + _TEXT_OVERHEAD, BLOCK_BYTES
    ):
        yield row_slice, texts[row_slice].to_pylist()


def map_texts(
    func: Callable[[list[bytes]], Iterable], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to blocks of texts. It must return one ``return_type`` value per text."""
    arrow_type = ddl_to_arrow_type(return_type)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = (
            pa.array(func(block), arrow_type) for _, block in iter_text_blocks(texts)
        )
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return nondeterministic_arrow_udf(apply, return_type)(to_utf8(text))


def nondeterministic_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic so that filter pushdown cannot duplicate it."""
    return arrow_udf(func, return_type).asNondeterministic()


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    """Convert a DDL type string to the Arrow type that Spark expects."""
    return to_arrow_type(DataType.fromDDL(ddl))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(quoted, df.columns)).alias("row")


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``pack_row`` struct and append ``new_columns``, replacing same-named columns."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def materialize_step(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame in the shared folder with shuffle file cleanup enabled."""
    spark = df.sparkSession
    with _CONF_LOCK:
        cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) != "true"
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, folder)
    finally:
        if cleanup_was_disabled:
            with _CONF_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP, "false")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit."""
    return broadcast(df) if fits_broadcast(df) else df


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate on ``doc_id``, keeping the row whose text sorts last.

    IDs are checked first, so texts are shuffled only if there are duplicates.
    """
    valid_df = docs.where(col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_df
    packed_df = valid_df.select(pack_row(valid_df))
    max_row = max_by("row", struct("row.text", col("row").cast("string")))
    return packed_df.groupBy("row.doc_id").agg(max_row.alias("row")).select("row.*")


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def split_around_spans[T: (str, bytes)](
    text: T, spans: Iterable[Iterable[int]]
) -> list[T]:
    """Return the parts of ``text`` before, between and after the sorted, disjoint ``spans``."""
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])]
