"""Bin-pack document pieces into training sequences without splitting them further.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, one run
of identically packed sequences at a time. The plan's size depends on the capacity rather than the
corpus, and the result is the same as packing all pieces on a single machine.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starmart.llm.documents import broadcast_if_small, unpack_row, pack_row
from starmart.operators.running import running
from starmart.storage import materialize


class Placement(NamedTuple):
    """An assignment of equal-length pieces ranked ``first_rank:end_rank`` to consecutive sequences.

    Starting at ``first_sequence``, every sequence gets ``each`` pieces at offset ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    first_offset: int
    each: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``.

    Pieces longer than a third of ``capacity`` are packed at most two per sequence, pairing the
    longest with the longest other piece that fits. The rest are packed best-fit decreasing.
    Sequence ids start at 0, and pieces are contiguous from offset 0. Ties are broken by a hash of
    ``doc_id`` and ``piece``.

    Other columns are preserved unless their names collide with an output column. Duplicate rows and
    null ids are packed normally, and empty input gives an empty result. Raises ValueError if any
    length is null or not between 1 and ``capacity``.
    """
    pieces = materialize(pieces)
    valid_length = when(col("length").between(1, capacity), col("length").cast("long"))
    histogram = dict(pieces.groupBy(valid_length.alias("length")).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    placements = [
        placement._asdict() for placement in plan_packing(histogram, capacity)
    ]
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(placements, schema))

    placed = (
        _rank_within_length(pieces, max(histogram.values(), default=1))
        .join(broadcast_if_small(plan), "length")
        .where("rank >= first_rank AND rank < end_rank")
    )
    return unpack_row(
        placed,
        {
            "sequence_id": expr("first_sequence + (rank - first_rank) div each"),
            "offset": expr("first_offset + (rank - first_rank) % each * length"),
        },
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``doc_ids``, ``offsets`` and ``ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            token_ids.alias("ids"),
        )
    )


def _rank_within_length(pieces: DataFrame, max_count: int) -> DataFrame:
    """Rank the n pieces of each length from 0, sharding to keep windows to about sqrt(n) rows."""
    sharded = pieces.select(
        "doc_id",
        "piece",
        "length",
        pmod(xxhash64("doc_id", "piece"), lit(isqrt(max_count))).alias("shard"),
        lit(1).cast("long").alias("rank"),
        pack_row(pieces),
    )
    ranked = running(
        sharded, ["length"], ["shard", "doc_id", "piece"], "rank", block_bits=[0]
    )
    return ranked.withColumn("rank", col("rank") - 1)


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram of piece lengths.

    Each length adds at most three runs of sequences, and a sequence holds fewer than
    sqrt(2 * capacity) distinct lengths, so the plan's size is bounded regardless of the counts.
    """
    plan = _PackingPlan(histogram, capacity)
    plan.match_large_pieces()
    for length in sorted(histogram, reverse=True):
        plan.fill_tightest_gaps(length)
    return plan.placements


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._left = dict(histogram)
        self._runs: list[_SequenceRun] = []
        self._sequences = 0

    def match_large_pieces(self) -> None:
        large_lengths = sorted(
            length for length in self._left if 3 * length > self._capacity
        )
        while large_lengths:
            pair = [large_lengths[-1]]
            num_candidates = len(large_lengths) - (self._left[large_lengths[-1]] == 1)
            if num_fitting := bisect_right(
                large_lengths, self._capacity - large_lengths[-1], hi=num_candidates
            ):
                pair.append(large_lengths[num_fitting - 1])
            run = self._open(
                min(self._left[length] // pair.count(length) for length in pair)
            )
            for length in pair:
                run = self._put(run, length, each=1)
                if not self._left[length]:
                    large_lengths.pop(bisect_left(large_lengths, length))
            insort(self._runs, run)

    def fill_tightest_gaps(self, length: int) -> None:
        while remaining := self._left[length]:
            best_fit_index = bisect_left(self._runs, (length,))
            if best_fit_index < len(self._runs):
                run = self._runs.pop(best_fit_index)
            else:
                run = self._open(max(1, remaining // (self._capacity // length)))
            # After receiving a piece, a sequence remains the best fit as long as the next one fits.
            per_sequence = min(run.gap // length, remaining)
            num_used = min(run.size, remaining // per_sequence)
            if num_used < run.size:
                insort(
                    self._runs,
                    _SequenceRun(run.gap, run.first + num_used, run.size - num_used),
                )
            insort(
                self._runs, self._put(run._replace(size=num_used), length, per_sequence)
            )

    def _open(self, size: int) -> _SequenceRun:
        self._sequences += size
        return _SequenceRun(self._capacity, self._sequences - size, size)

    def _put(self, run: _SequenceRun, length: int, each: int) -> _SequenceRun:
        end_rank = self._left[length]
        self._left[length] -= run.size * each
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(length, self._left[length], end_rank, run.first, offset, each)
        )
        return run._replace(gap=run.gap - each * length)
