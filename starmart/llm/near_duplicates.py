"""Near-duplicate detection using LSH banding of SetSketch registers, verified on full shingle sets.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Representatives that share a band form a *bucket*. Each is assigned to its largest bucket, which
   is salted into *tiles* that all include the bucket's most central member. Within a tile,
   similarity is estimated and then verified. This merges nearly every group of near duplicates,
   however large, at linear cost.
3. Buckets that still contain multiple groups are tiled so that all cross-group pairs are compared.
   Large buckets are first pruned of documents with too many unique shingles to match any other.
4. The resulting edges, at most one per tile member, are resolved into connected components.
"""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from starmart.llm.arrays import to_list_array, sizes_to_offsets, is_run_start
from starmart.llm.documents import (
    broadcast_if_small,
    nondeterministic_arrow_udf,
    deduplicate_by_id,
    unpack_row,
    materialize_step,
    iter_text_blocks,
    to_utf8,
    pack_row,
)
from starmart.llm.shingles import ShingleSimilarity
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.reshape import explode_variants, union_by_name

# A document's load is its shingle count plus a fixed overhead, which bounds a tile's bytes and rows.
_DOCUMENT_LOAD = 4096
_TILE_LOAD = 1 << 20
# Buckets holding at least this fraction of a group are pooled; at most eight per band can qualify.
_POOLED_SHARE = 1 / 8


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tile_load: int = _TILE_LOAD,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    ``component_id`` is the smallest id in the document's connected component, and that document is
    the one kept. Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated.
    ``tile_load`` controls task size and does not affect the result; bucket sizes are not capped.

    Null texts and texts without words match nothing. Rows with a null id are dropped, and duplicate
    ids are resolved to the row with the greatest text. Empty input gives an empty result. Other
    columns are ignored.
    """
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), to_utf8().alias("text"))
    )
    sketches = materialize_step(_compute_sketches(texts, similarity))
    representatives = materialize_step(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("holders"))
        .where("holders > 1")
    )
    with_representative = lookup_join(sketches, representatives, ["digest"]).withColumn(
        "original", coalesce("original", "doc_id")
    )
    members = _find_bucket_members(
        with_representative.where("doc_id = original AND n_shingles > 0")
    )
    components = _find_connected_components(
        _find_similarity_edges(members, texts, similarity, tile_load)
    )
    component_id = coalesce("component_id", "original")
    projected = with_representative.select("doc_id", "n_shingles", "original")
    return lookup_join(projected, components, ["original"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = materialize_step(
        find_near_duplicate_groups(docs, similarity).where("NOT kept").select("doc_id")
    )
    packed_rows = docs.select("doc_id", pack_row(docs))
    return unpack_row(
        packed_rows.join(broadcast_if_small(duplicate_ids), "doc_id", "anti"), {}
    )


def _compute_sketches(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles, offsets, registers in _iter_sketched_blocks(
            batches, similarity
        ):
            shingle_sets = np.split(shingles, offsets[1:-1])
            digests = [
                blake2b(shingle_set, digest_size=16).digest()
                for shingle_set in shingle_sets
            ]
            keys = similarity.sketch.band_keys(registers, similarity.rows)
            bands = to_list_array(
                keys.ravel(), np.arange(len(keys) + 1) * similarity.bands
            )
            yield pa.record_batch(
                [doc_ids, np.diff(offsets), digests, bands],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _compute_shingle_sets(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    def serialize_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles, offsets, registers in _iter_sketched_blocks(
            batches, similarity
        ):
            shingle_sets = [
                shingles[start:stop].tobytes() for start, stop in pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "registers": list(map(bytes, registers)),
                    "shingles": shingle_sets,
                }
            )

    return texts.mapInArrow(
        serialize_shingle_sets, "doc_id long, registers binary, shingles binary"
    )


def _iter_sketched_blocks(
    batches: Iterator[pa.RecordBatch], similarity: ShingleSimilarity
) -> Iterator[tuple]:
    for batch in batches:
        for rows, block in iter_text_blocks(batch["text"]):
            shingles, offsets = similarity.shingle_sets(block)
            registers = similarity.sketch.registers(shingles, offsets)
            yield batch["doc_id"][rows], shingles, offsets, registers


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with their document and bucket loads."""
    load = (col("n_shingles") + _DOCUMENT_LOAD).alias("load")
    bands = sketches.select("doc_id", load, explode("bands").alias("bucket"))
    candidate_buckets = materialize_step(
        bands.groupBy("bucket")
        .agg(count("*").alias("members"), F.sum("load").alias("bucket_load"))
        .where("members > 1")
        .drop("members")
    )
    return materialize_step(lookup_join(bands, candidate_buckets, ["bucket"], "inner"))


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, similarity: ShingleSimilarity, tile_load: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all within-bucket matches."""
    primary_tiles = materialize_step(_assign_primary_tiles(members, tile_load // 2))
    candidate_ids = broadcast_if_small(primary_tiles.select("doc_id"))
    shingle_sets = materialize_step(
        _compute_shingle_sets(texts.join(candidate_ids, "doc_id", "semi"), similarity)
    )
    primary_edges = materialize_step(
        _link_tiles(
            _build_primary_tile_members(members, primary_tiles),
            shingle_sets,
            similarity,
        )
    )

    groups = primary_tiles.join(
        primary_edges.toDF("doc_id", "joined"), "doc_id", "left"
    ).select("doc_id", "load", "home", coalesce("joined", "doc_id").alias("group"))
    pooled = _prune_low_overlap_documents(
        _find_unresolved_pools(members, groups), shingle_sets, similarity, 8 * tile_load
    )
    tile_members = _build_cross_tile_members(pooled, tile_load)
    return primary_edges.unionByName(
        materialize_step(_link_tiles(tile_members, shingle_sets, similarity))
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _assign_primary_tiles(members: DataFrame, tile_load: int) -> DataFrame:
    """Assign each document a primary tile (``home``) in its largest bucket.

    ``centrality`` is the total load of all buckets that contain the document.
    """
    largest = F.max(struct("bucket_load", "bucket"))
    salt = _block_id(ceil(largest["bucket_load"] / tile_load))
    return members.groupBy("doc_id", "load").agg(
        largest["bucket"].alias("bucket"),
        xxhash64(largest["bucket"], salt).alias("home"),
        F.sum("bucket_load").alias("centrality"),
    )


def _build_primary_tile_members(
    members: DataFrame, primary_tiles: DataFrame
) -> DataFrame:
    """Return each primary tile's documents, preceded by the bucket's most central member as pivot.

    A source text shares the most bands with its copies, so it is chosen as the pivot.
    """
    pivots = (
        members.join(primary_tiles.select("doc_id", "centrality"), "doc_id")
        .groupBy("bucket")
        .agg(max_by("doc_id", struct("centrality", "doc_id")).alias("doc_id"))
    )
    tile_pivots = (
        primary_tiles.select("bucket", "home").distinct().join(pivots, "bucket")
    )
    return union_by_name(
        df.select(
            col("home").alias("tile"),
            lit(sort_order).alias("seat"),
            "doc_id",
            col("doc_id").alias("group"),
        )
        for sort_order, df in enumerate([tile_pivots, primary_tiles])
    )


def _find_unresolved_pools(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple groups and multiple primary tiles.

    A large group fills a bucket in every band. Those buckets are merged into one ``pool`` so that
    its members are shuffled once rather than once per band. Every other bucket is its own pool.
    """
    grouped = materialize_step(
        members.select("bucket", "doc_id").join(groups, "doc_id")
    )
    unresolved_buckets = (
        grouped.groupBy("bucket", "group")
        .agg(
            F.sum("load").alias("load"),
            F.min("home").alias("low"),
            F.max("home").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "group")).alias("largest"),
            ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
        )
        .where("is_open")
        .select("bucket", "largest.*")
    )
    group_loads = groups.groupBy("group").agg(F.sum("load").alias("whole"))
    should_pool = col("load") >= _POOLED_SHARE * col("whole")
    pools = unresolved_buckets.join(group_loads, "group").select(
        "bucket",
        when(should_pool, xxhash64("group")).otherwise(col("bucket")).alias("pool"),
        col("group").alias("largest"),
    )
    pooled = lookup_join(grouped, materialize_step(pools), ["bucket"], "inner")
    in_largest = (col("group") == col("largest")).alias("in_largest")
    return materialize_step(
        pooled.select("pool", "doc_id", "load", "group", in_largest).distinct()
    )


def _prune_low_overlap_documents(
    pooled: DataFrame,
    shingle_sets: DataFrame,
    similarity: ShingleSimilarity,
    load_threshold: int,
) -> DataFrame:
    """Prune oversized pools of documents that share too few shingles with all others combined.

    Pages built from one template can fill a bucket without being near duplicates. Tiling them takes
    quadratic work, whereas counting their shingles is linear and loses no matches.
    """
    pool_loads = (
        pooled.where("NOT in_largest").groupBy("pool").agg(F.sum("load").alias("crowd"))
    )
    oversized_pools = pool_loads.where(col("crowd") > load_threshold)
    if oversized_pools.isEmpty():
        return pooled

    def unpack_shingles(packed: pa.Array) -> pa.Array:
        shingles = np.frombuffer(b"".join(packed.to_pylist()), np.int64)
        return to_list_array(
            shingles, sizes_to_offsets(pc.binary_length(packed).to_numpy() // 8)
        )

    pooled = lookup_join(pooled, materialize_step(oversized_pools), ["pool"])
    is_oversized = col("crowd") > 0
    low_overlap_ids = (
        shingle_sets.join(pooled.where(is_oversized).select("doc_id"), "doc_id", "semi")
        .select(
            "doc_id",
            nondeterministic_arrow_udf(unpack_shingles, "array<long>")(
                "shingles"
            ).alias("own"),
        )
        .select(
            "doc_id",
            size("own").cast("long").alias("size"),
            explode("own").alias("hash"),
        )
        .groupBy("hash")
        .agg(
            count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("doc_id", "size")),
        )
        .where("holders = 1")
        .groupBy("doc_id", "size")
        .count()
        .where(~similarity.is_reached(col("size") - col("count"), col("size")))
        .select(col("doc_id").alias("loner"))
    )
    should_prune = is_oversized & (col("doc_id") == col("loner"))
    return materialize_step(
        pooled.join(low_overlap_ids, should_prune, "anti").drop("crowd")
    )


def _build_cross_tile_members(pooled: DataFrame, tile_load: int) -> DataFrame:
    """Build tiles covering every pair of pool members, except pairs within the largest group."""
    in_largest = col("in_largest")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("load")).otherwise(0)) / tile_load)

    block_counts = pooled.groupBy("pool").agg(
        count_blocks(in_largest).alias("largest"),
        count_blocks(~in_largest).alias("others"),
    )
    largest = col("largest")
    others = col("others")
    block_id = when(in_largest, others + _block_id(largest)).otherwise(
        _block_id(others)
    )
    partner_blocks = sequence(
        lit(0), when(in_largest, others).otherwise(others + largest) - 1
    )
    tile = xxhash64("pool", least(block_id, "partner"), greatest(block_id, "partner"))
    return (
        lookup_join(
            pooled, materialize_step(block_counts.where(others > 0)), ["pool"], "inner"
        )
        .withColumn("partner", explode(partner_blocks))
        .select(
            tile.alias("tile"), in_largest.cast("int").alias("seat"), "doc_id", "group"
        )
    )


def _link_tiles(
    tile_members: DataFrame, shingle_sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Merge matching groups per tile, emitting an edge from each group ``a`` to the earliest, ``b``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            group_ids = tiles["group"].to_numpy()
            registers = np.frombuffer(
                b"".join(tiles["registers"].to_pylist()), np.uint16
            )
            registers = registers.reshape(len(group_ids), -1)
            tile_offsets = np.append(
                np.flatnonzero(is_run_start(tiles["tile"].to_numpy())), len(group_ids)
            )
            merged_ids = group_ids.copy()
            for start, stop in pairwise(tile_offsets):
                packed_sets = tiles["shingles"][start:stop].to_pylist()
                offsets = sizes_to_offsets(
                    [len(shingles) // 8 for shingles in packed_sets]
                )
                shingles = np.frombuffer(b"".join(packed_sets), np.uint64)
                _, first_indices, inverse = np.unique(group_ids[start:stop], True, True)
                roots = similarity.unite(
                    first_indices[inverse], registers[start:stop], shingles, offsets
                )
                merged_ids[start:stop] = group_ids[start + roots]
            yield pa.record_batch(
                {
                    "a": group_ids[merged_ids != group_ids],
                    "b": merged_ids[merged_ids != group_ids],
                }
            )

    partitioned = tile_members.join(shingle_sets, "doc_id").repartition("tile")
    return partitioned.sortWithinPartitions("tile", "seat", "doc_id").mapInArrow(
        find_edges, "a long, b long"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that no tile is split across output tables."""
    pending = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_tile_start)])
            pending = []
        pending.append(batch.slice(last_tile_start))
    if pending:
        yield pa.Table.from_batches(pending)


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``original``) to the smallest id in its connected component.

    Nearly all documents are leaves with a single neighbour. They inherit that anchor's component,
    so the iterative search only runs over the few remaining edges.
    """
    endpoints = explode_variants(
        *({"original": col(endpoint), "towards": col("b")} for endpoint in "ab")
    )
    is_leaf = F.min("towards") == F.max("towards")
    anchor = when(is_leaf, F.min("towards")).otherwise(col("original"))
    anchors = materialize_step(
        edges.select(endpoints).groupBy("original").agg(anchor.alias("node"))
    )
    internal_nodes = anchors.where("original = node").select(col("node").alias("a"))
    labels = connected_components(
        edges.join(broadcast_if_small(internal_nodes), "a", "semi")
    )

    component = coalesce("component", "node").alias("component")
    labelled = lookup_join(anchors, labels, ["node"]).select("original", component)
    min_ids = materialize_step(
        labelled.groupBy("component").agg(F.min("original").alias("component_id"))
    )
    return materialize_step(
        lookup_join(labelled, min_ids, ["component"], "inner").drop("component")
    )
