"""Community detection by local moves that greedily optimize modularity."""

from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from starmart.operators.joins import null_safe_join
from starmart.operators.reshape import explode_variants
from starmart.storage import checkpoint_frame, scratch_folder, materialize

# Gain a node must exceed to move, as a fraction of the best gain, on each successive attempt.
_MOVE_FRACTIONS = (0.0, 0.25, 0.75)


def refine_communities(
    edges: DataFrame, initial_groups: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Return the ``degree`` and ``community`` of each ``node`` in edges ``(src, dst, weight)``.

    Edges are treated as undirected. ``initial_groups`` is the starting assignment
    ``(node, group)``; nodes with a missing or null group form a single group. Each iteration moves
    all nodes with a positive gain at once. Simultaneous moves can cancel out, so an iteration that
    does not increase modularity is retried with fewer nodes, and finally with only the best one.
    The result is therefore never worse than ``initial_groups``, and no single move improves it by
    more than ``tolerance``. Each community is labelled with its minimum node id.
    """
    bidirectional = explode_variants(
        {"node": col("src"), "neighbour": col("dst")},
        {"node": col("dst"), "neighbour": col("src")},
    )
    with scratch_folder(edges.sparkSession) as scratch_dir:
        scratch_paths = (f"{scratch_dir}/{index}" for index in count())
        adjacency = materialize(
            edges.select(bidirectional, "weight"), next(scratch_paths)
        )
        total_weight = adjacency.agg(F.sum("weight")).first()[0] or 1

        def evaluate_assignments(assignments: DataFrame) -> tuple[DataFrame, Row]:
            moves = materialize(
                _best_moves(assignments, adjacency, total_weight), next(scratch_paths)
            )
            summary = moves.agg(
                F.sum("modularity").alias("modularity"),
                coalesce(F.max("gain"), lit(0.0)).alias("best_gain"),
                max_by("node", struct("gain", "node")).alias("best_node"),
            )
            return moves, summary.first()

        degrees = adjacency.groupBy("node").agg(F.sum("weight").alias("degree"))
        moves, stats = evaluate_assignments(
            _label_communities(degrees.join(initial_groups, "node", "left"), "group")
        )
        while stats.best_gain > tolerance:
            move_conditions = [
                col("gain") > fraction * stats.best_gain for fraction in _MOVE_FRACTIONS
            ]
            for should_move in [*move_conditions, col("node") == stats.best_node]:
                trial_moves, trial_stats = evaluate_assignments(
                    _apply_moves(moves, should_move)
                )
                if trial_stats.modularity > stats.modularity + tolerance / 2:
                    break
            moves, stats = trial_moves, trial_stats
        return checkpoint_frame(_label_communities(moves, "community"))


def _best_moves(
    assignments: DataFrame, adjacency: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's best ``target`` community and the modularity ``gain`` of moving to it.

    ``modularity`` is the node's contribution to the current modularity.
    """
    neighbours = assignments.select("node", "community").toDF("neighbour", "target")
    node_community_weights = (
        adjacency.join(neighbours, "neighbour")
        .select("node", "target", "weight")
        .union(assignments.select("node", "community", lit(0)))
        .groupBy("node", "target")
        .agg((F.sum("weight") / total_weight).alias("tie"))
    )
    volumes = assignments.groupBy(col("community").alias("target")).agg(
        (F.sum("degree") / total_weight).alias("volume")
    )
    degree_fraction = col("degree") / total_weight
    is_current = col("target") == col("community")
    # Observed minus expected edge weight between the node and the community's other nodes.
    affinity = col("tie") - degree_fraction * (
        col("volume") - when(is_current, degree_fraction).otherwise(0)
    )
    current_affinity = F.max(when(is_current, affinity))
    return (
        node_community_weights.join(volumes, "target")
        .join(assignments, "node")
        .groupBy("node", "degree", "community")
        .agg(
            max_by("target", struct(affinity, "target")).alias("target"),
            (2 * (F.max(affinity) - current_affinity)).alias("gain"),
            (current_affinity - degree_fraction * degree_fraction).alias("modularity"),
        )
    )


def _apply_moves(moves: DataFrame, should_move: Column) -> DataFrame:
    community = when(should_move, col("target")).otherwise(col("community"))
    return moves.select("node", "degree", community.alias("community"))


def _label_communities(assignments: DataFrame, group_col: str) -> DataFrame:
    min_nodes = assignments.groupBy(group_col).agg(F.min("node").alias("lowest"))
    labelled = null_safe_join(assignments, min_nodes, [group_col])
    return labelled.select("node", "degree", col("lowest").alias("community"))
