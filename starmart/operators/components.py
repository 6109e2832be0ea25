"""Connected components by randomised contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from starmart.operators.joins import lookup_join
from starmart.operators.reshape import explode_variants
from starmart.storage import checkpoint_frame


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges ``(a, b)`` with a ``component``.

    The label is one of the component's nodes. Each pass merges every node into the node with the
    lowest hash among itself and its neighbours. This removes a constant fraction of the nodes
    regardless of topology, so even a long chain needs only O(log n) passes over shrinking inputs.
    No task holds an entire component or all edges of a high-degree node.
    """
    mappings = []
    edges = checkpoint_frame(edges.select("a", "b"))
    while True:
        mapping = checkpoint_frame(_min_neighbour_labels(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = checkpoint_frame(_contract_edges(edges, mapping))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("_final")
        )
        resolved = lookup_join(mapping, final_labels, ["component"])
        labels = checkpoint_frame(
            resolved.select("node", coalesce("_final", "component").alias("component"))
        )
    return labels


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str):
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node")
        )

    min_key = least(build_sort_key("a"), build_sort_key("b"))
    endpoints = edges.select(
        explode_variants(
            *({"node": col(endpoint), "ticket": min_key} for endpoint in "ab")
        )
    )
    return endpoints.groupBy("node").agg(F.min("ticket")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    return (
        edges.where(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
