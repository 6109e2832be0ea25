"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from starmart.errors import StarmartError
from starmart.operators.reshape import explode_variants
from starmart.storage import checkpoint_frame, scratch_folder, materialize

# Fewer steps per pass mean more writes; with more steps, query planning outweighs execution.
_STEPS_PER_PASS = 8
_MAX_PASSES = 200


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute ``score``, ``weight_out`` and ``weight_in`` per ``node`` of ``(src, dst, weight)``.

    Scores sum to 1, and the score of a dangling node (one with no outgoing edges) is redistributed
    over all nodes. Redistribution only scales the solution, so it is updated once per multi-step
    pass, leaving each step a single join and sum. Iteration stops once a pass changes the scores
    by less than ``tolerance`` in L1 norm.
    """
    score = col("score")
    is_dangling = col("weight_out") == 0
    with scratch_folder(edges.sparkSession) as scratch_dir:
        edges = materialize(edges, f"{scratch_dir}/edges")
        nodes = materialize(_node_weights(edges), f"{scratch_dir}/nodes")
        transitions = materialize(
            _shares(edges, nodes, damping), f"{scratch_dir}/shares"
        )
        num_nodes, num_dangling = nodes.agg(count("*"), count_if(is_dangling)).first()
        ranks = nodes.withColumn("score", try_divide(lit(1), lit(num_nodes)))
        if num_nodes == 0:
            return checkpoint_frame(ranks)

        dangling_mass = num_dangling / num_nodes
        for pass_index in range(_MAX_PASSES):
            base_scores = nodes.select(
                "node", lit((1 - damping + damping * dangling_mass) / num_nodes)
            )
            new_scores = _propagate_scores(
                ranks.select("node", "score"), transitions, base_scores
            )
            with_previous = materialize(
                new_scores.join(ranks.withColumnRenamed("score", "before"), "node"),
                f"{scratch_dir}/pass-{pass_index}",
            )
            total_score, l1_delta, dangling_mass = with_previous.agg(
                F.sum(score),
                F.sum(F.abs(score - col("before"))),
                F.sum(when(is_dangling, score).otherwise(0)) / F.sum(score),
            ).first()
            ranks = with_previous.withColumn("score", score / total_score).drop(
                "before"
            )
            if l1_delta < tolerance:
                return checkpoint_frame(ranks)
    raise StarmartError(
        f"PageRank did not converge in {_MAX_PASSES * _STEPS_PER_PASS} steps"
    )


def _node_weights(edges: DataFrame) -> DataFrame:
    weight = col("weight")
    zero = lit(0).cast("long")
    endpoints = explode_variants(
        {"node": col("src"), "weight_out": weight, "weight_in": zero},
        {"node": col("dst"), "weight_out": zero, "weight_in": weight},
    )
    totals = (F.sum(name).alias(name) for name in ("weight_out", "weight_in"))
    return edges.select(endpoints).groupBy("node").agg(*totals)


def _shares(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return the damped transition probability (``share``) from each ``node`` to each ``dst``."""
    share = damping * col("weight") / col("weight_out")
    outgoing = edges.join(nodes, col("src") == col("node"))
    return outgoing.select("node", "dst", share.alias("share"))


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, base_scores: DataFrame
) -> DataFrame:
    contribution_cols = [
        col("dst").alias("node"),
        (col("score") * col("share")).alias("score"),
    ]
    for _ in range(_STEPS_PER_PASS):
        contributions = (
            scores.join(transitions, "node")
            .select(*contribution_cols)
            .union(base_scores)
        )
        scores = contributions.groupBy("node").agg(F.sum("score").alias("score"))
    return scores
