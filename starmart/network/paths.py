"""All-pairs shortest paths."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from starmart.storage import checkpoint_frame, scratch_folder, materialize

_SINGLE_EDGE_PASSES = 8


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the shortest path from each ``src`` to every other reachable ``dst``.

    ``edges`` is ``(src, dst, cost)`` with positive integer costs. The result has the minimum
    ``cost``, the fewest ``legs`` at that cost, and the ``direct_cost`` of the direct edge, if any.

    Each pass extends only the paths improved by the previous pass, initially by a single edge. On
    deep graphs, later passes extend them by entire known paths, doubling the reach each time.
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        edges = materialize(edges, f"{scratch_dir}/edges")
        # length = cost * scale + legs orders paths by cost, then legs, and is additive along a path.
        scale = edges.select("src").distinct().count() + 1
        edge_lengths = edges.select(
            "src", "dst", (col("cost") * scale + 1).alias("length")
        )
        paths = edge_lengths.withColumn("improved", lit(True))
        for pass_index in count():
            extensions = (
                edge_lengths
                if pass_index < _SINGLE_EDGE_PASSES
                else paths.drop("improved")
            )
            paths = materialize(
                _extend(paths, extensions), f"{scratch_dir}/pass-{pass_index}"
            )
            if paths.where("improved").isEmpty():
                break
        direct_edges = edges.withColumnRenamed("cost", "direct_cost")
        return checkpoint_frame(
            paths.join(direct_edges, ["src", "dst"], "left").select(
                "src",
                "dst",
                call_function("div", col("length"), lit(scale)).alias("cost"),
                (col("length") % scale).cast("int").alias("legs"),
                "direct_cost",
            )
        )


def _extend(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    candidates = (
        paths.where("improved")
        .join(extensions.toDF("dst", "end", "rest"), "dst")
        .where(col("src") != col("end"))
        .select(
            "src",
            col("end").alias("dst"),
            (col("length") + col("rest")).alias("length"),
        )
    )
    return (
        paths.select("src", "dst", "length", col("length").alias("known"))
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            F.min("length").alias("length"),
            (~F.min("length").eqNullSafe(F.min("known"))).alias("improved"),
        )
    )
