"""Connected components by alternating large-star and small-star rounds.

The algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014), works on an edge table only: each round is a partial
``min`` aggregate and a join, and it needs O(log^2 n) rounds on any graph,
so long chains (a road network) do not cost one round per hop. Node ids may
be of any orderable type; a component is labelled by its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node links its larger neighbours to the smallest node of its closed neighbourhood.
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.join(low, "u")
        .filter(F.col("v") > F.col("u"))
        .select(F.col("v").alias("a"), F.least("m", "u").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to the smallest of them.
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(low, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    # Converged when every node has at most one smaller neighbour and that one is a root.
    multi = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).limit(1).count()
    if multi:
        return False
    centres = edges.select(F.col("b").alias("a")).distinct()
    return centres.join(edges.select("a").distinct(), "a", "left_semi").limit(1).count() == 0


def connected_components(
    pairs: DataFrame, nodes: DataFrame, a: str = "a", b: str = "b"
) -> DataFrame:
    """``(id, component)`` for every node in ``nodes`` (column ``id``).

    ``pairs`` holds undirected links between columns ``a`` and ``b``; links
    with a NULL end are ignored and self-loops only keep their node. A node
    without links is its own component.
    """
    edges = (
        pairs.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    edges = cut_lineage(edges)
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            break
    labels = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return nodes.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def component_sizes(components: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per component: its nodes, and its distinct unordered links between distinct nodes.

    ``pairs`` are unordered ``(node_a, node_b)`` links; each is counted in the
    component of ``node_a`` (both ends share it).
    """
    nodes = components.groupBy("component").agg(F.count(F.lit(1)).alias("nodes"))
    links = (
        pairs.join(components.select(F.col("id").alias("node_a"), "component"), "node_a")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    return nodes.join(links, "component", "left").select(
        "component", "nodes", F.coalesce("links", F.lit(0)).cast("long").alias("links")
    )
