"""Exact top-k inner-product search with a pivot index (Micó, Oncina and Vidal, 1994).

By the triangle inequality, d(q, x) >= |d(q, p) - d(x, p)| for a query q, a row x and any pivot p.
Since dot(q, x) = (|q|^2 + |x|^2 - d(q, x)^2) / 2, the largest of these lower bounds on the distance
gives an upper bound on the score.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from starmart.llm.arrays import sizes_to_segment_ids, concat_ranges
from starmart.storage import materialize

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)

# Relative slack added to the bounds. Rounding error may loosen a bound but must never tighten it.
_TOLERANCE = 1e-6


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or null if non-finite or out of range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    pivots: int = 32,
    skip_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` rows as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both DataFrames need a ``vec_id`` and an integer ``vector``. They are hash-partitioned into
    blocks of about ``block_rows`` rows, and each pair of query and corpus blocks is searched
    independently. Candidates are scored in descending order of their upper bounds, until no
    remaining bound reaches the k-th score. Nothing is broadcast. The amount of pruning depends on
    the data, but the result is always exact.

    Ties go to the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns them
    all. Shorter vectors are zero-padded. Rows are dropped if their id, vector or any component is
    null, or if their norm is at least 2**31, where scores could overflow. Duplicate ids are
    resolved by keeping the greatest vector. Other columns are ignored.
    """
    queries = materialize(_clean_vectors(queries))
    corpus = materialize(_clean_vectors(corpus))
    inputs = {"query_block": queries, "row_block": corpus}
    num_blocks = {
        name: max(1, ceil(df.count() / block_rows)) for name, df in inputs.items()
    }

    def group_by_block_pair(block_col: str, other_col: str) -> GroupedData:
        block_id = pmod(xxhash64("vec_id"), lit(num_blocks[block_col])).cast("int")
        other_ids = explode(sequence(lit(0), lit(num_blocks[other_col] - 1)))
        return (
            inputs[block_col]
            .withColumns({block_col: block_id, other_col: other_ids})
            .groupBy(*inputs)
        )

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_block(query_block, corpus_block, k, pivots, skip_own_id)

    block_pairs = group_by_block_pair("query_block", "row_block").cogroup(
        group_by_block_pair("row_block", "query_block")
    )
    hits = block_pairs.applyInArrow(search, "query_id long, vec_id long, score long")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").where(col("rank") <= k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = typed.where(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


class PivotIndex:
    """Index of vectors and their distances to pivots selected by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int):
        self.scored = 0
        self._ids, self._vectors = ids, vectors
        points = vectors.astype(np.float64)
        self._squared_norms = np.square(points).sum(axis=1)
        pivot_points, distances = [], []
        min_distances = np.full(len(points), np.inf)
        for _ in range(min(pivots, len(points))):
            pivot_points.append(points[min_distances.argmax()])
            distances.append(np.linalg.norm(points - pivot_points[-1], axis=1))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = np.array(pivot_points)
        self._distances = np.array(distances, np.float32)
        self._farthest = self._distances.max()

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (id, score) pairs. ``scored`` counts the inner products computed."""
        bounds = self._score_bounds(query)
        candidates = np.argsort(-bounds)
        if exclude_id is not None:
            candidates = candidates[self._ids[candidates] != exclude_id]
        ids = scores = np.empty(0, np.int64)
        batch_size = 8 * k
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            self.scored += len(batch)
            ids = np.append(ids, self._ids[batch])
            scores = np.append(scores, self._vectors.take(batch, axis=0) @ query)
            if len(scores) >= k:
                kth_score = np.partition(scores, -k)[-k]
                ids = ids[scores >= kth_score]
                scores = scores[scores >= kth_score]
                # A bound equal to the k-th score could still win the tie with a smaller id.
                candidates = candidates[
                    : np.count_nonzero(bounds[candidates] >= kth_score)
                ]
        top_k = np.lexsort((ids, -scores))[:k]
        return list(zip(ids[top_k].tolist(), scores[top_k].tolist()))

    def _score_bounds(self, query: np.ndarray) -> np.ndarray:
        point = query.astype(np.float64)
        pivot_dists = np.linalg.norm(self._pivots - point, axis=1).astype(np.float32)
        diffs = self._distances - pivot_dists[:, None]
        min_dists = np.abs(diffs, out=diffs).max(axis=0).astype(np.float64)
        min_dists = np.maximum(
            min_dists - _TOLERANCE * max(self._farthest, pivot_dists.max()), 0
        )
        return (
            (1 + _TOLERANCE) * (point @ point + self._squared_norms) - min_dists**2
        ) / 2


def _search_block(
    queries: pa.Table, corpus: pa.Table, k: int, pivots: int, skip_own_id: bool
) -> pa.Table:
    hits = []
    if queries.num_rows and corpus.num_rows:
        dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, corpus)
        )
        index = PivotIndex(corpus["vec_id"].to_numpy(), _to_matrix(corpus, dim), pivots)
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), _to_matrix(queries, dim)
        ):
            for vec_id, score in index.search(
                query, k, query_id if skip_own_id else None
            ):
                hits.append({"query_id": query_id, "vec_id": vec_id, "score": score})
    return pa.Table.from_pylist(hits, _HITS_SCHEMA)


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix[sizes_to_segment_ids(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix
