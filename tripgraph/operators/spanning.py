"""Minimum spanning forest by Borůvka rounds, and paths along it.

Edges are ordered by (weight, lower id, higher id), a total order, so the
minimum spanning forest is unique and every algorithm finds the same one.
Each Borůvka round picks, per component, its lightest edge to another
component (a partial ``min`` aggregate), merges components along the picked
edges by pointer jumping and keeps only the lightest edge between each pair
of merged components. The number of components at least halves per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.operators.components import connected_components
from tripgraph.operators.ordering import number_rows
from tripgraph.session import cut_lineage


def _root_pointers(best: DataFrame) -> DataFrame:
    """``(c, p)``: the root component every component merges into this round."""
    ptr = best.select("c", F.col("e.other").alias("p"))
    # Two components that picked the same edge point at each other; the smaller becomes the root.
    back = ptr.select(F.col("c").alias("p"), F.col("p").alias("pp"))
    ptr = cut_lineage(
        ptr.join(back, "p", "left").select(
            "c",
            F.when((F.col("pp") == F.col("c")) & (F.col("c") < F.col("p")), F.col("c")).otherwise(F.col("p")).alias("p"),
        )
    )
    def jump(ptr: DataFrame) -> DataFrame:
        up = ptr.select(F.col("c").alias("p"), F.col("p").alias("pp"))
        return ptr.join(up, "p", "left").select("c", F.coalesce("pp", "p").alias("p"))

    while True:
        once = jump(ptr)
        up = once.select(F.col("c").alias("p"), F.col("p").alias("pp"))
        jumped = cut_lineage(once.join(up, "p", "left").select("c", "p", F.coalesce("pp", "p").alias("np")))
        if jumped.filter(F.col("np") != F.col("p")).limit(1).count() == 0:
            return jumped.select("c", "p")
        ptr = jumped.select("c", F.col("np").alias("p"))


def spanning_forest(weighted_pairs: DataFrame) -> DataFrame:
    """Edges ``(node_a, node_b, weight)`` of the unique minimum spanning forest.

    ``weighted_pairs`` holds one row per unordered pair (``node_a < node_b``)
    with its weight. Negative weights are rejected.
    """
    if weighted_pairs.filter(F.col("weight") < 0).limit(1).count():
        raise ValueError("negative edge weights are not supported")
    edges = weighted_pairs.select(
        F.col("node_a").alias("ca"),
        F.col("node_b").alias("cb"),
        F.col("weight").alias("w"),
        F.col("node_a").alias("a"),
        F.col("node_b").alias("b"),
    )
    picked: list[DataFrame] = []
    while True:
        edges = cut_lineage(edges)
        if edges.limit(1).count() == 0:
            break
        incident = edges.select(F.col("ca").alias("c"), F.col("cb").alias("other"), "w", "a", "b").unionByName(
            edges.select(F.col("cb").alias("c"), F.col("ca").alias("other"), "w", "a", "b")
        )
        best = cut_lineage(
            incident.groupBy("c").agg(F.min(F.struct("w", "a", "b", "other")).alias("e"))
        )
        # ``best`` is already written, so its picked edges are read from there at the end.
        picked.append(best.select(F.col("e.a").alias("node_a"), F.col("e.b").alias("node_b"), F.col("e.w").alias("weight")))
        ptr = _root_pointers(best)
        relabelled = (
            edges.join(ptr.select(F.col("c").alias("ca"), F.col("p").alias("na")), "ca")
            .join(ptr.select(F.col("c").alias("cb"), F.col("p").alias("nb")), "cb")
            .filter(F.col("na") != F.col("nb"))
        )
        edges = relabelled.groupBy(F.least("na", "nb").alias("ca"), F.greatest("na", "nb").alias("cb")).agg(
            F.min(F.struct("w", "a", "b")).alias("k")
        ).select("ca", "cb", F.col("k.w").alias("w"), F.col("k.a").alias("a"), F.col("k.b").alias("b"))
    spark: SparkSession = weighted_pairs.sparkSession
    if not picked:
        return spark.createDataFrame([], weighted_pairs.select("node_a", "node_b", "weight").schema)
    forest = picked[0]
    for part in picked[1:]:
        forest = forest.unionByName(part)
    # Two components may pick the same edge; keep it once.
    return forest.distinct()


def _tree_arcs(forest: DataFrame) -> DataFrame:
    """Both directions of every forest edge, numbered in (src, dst) order as ``idx``."""
    arcs = forest.select(
        F.col("node_a").alias("src"), F.col("node_b").alias("dst"), F.col("weight").cast("long").alias("w")
    ).unionByName(
        forest.select(F.col("node_b").alias("src"), F.col("node_a").alias("dst"), F.col("weight").cast("long").alias("w"))
    )
    return number_rows(arcs, ["src", "dst"], name="idx")


def _euler_successors(arcs: DataFrame, source) -> DataFrame:
    """``(idx, nxt)``: the Euler tour of every tree, cut open where it leaves ``source``.

    After arc u->v the tour takes v's next arc after v->u in v's (cyclic)
    neighbour order. Arcs of one node are consecutive in ``idx``, so the next
    arc is ``idx + 1`` unless that leaves the node, in which case the tour
    wraps to the node's first arc. Trees without ``source`` stay cycles.
    """
    bounds = arcs.groupBy("src").agg(F.min("idx").alias("first"), F.max("idx").alias("last"))
    reverse = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("idx").alias("rev"))
    with_rev = arcs.join(reverse, ["src", "dst"])
    at_dst = bounds.select(F.col("src").alias("dst"), "first", "last")
    succ = with_rev.join(at_dst, "dst").select(
        "idx", F.when(F.col("rev") == F.col("last"), F.col("first")).otherwise(F.col("rev") + 1).alias("nxt")
    )
    start = bounds.filter(F.col("src") == F.lit(source)).select(F.col("first").alias("start"))
    return succ.join(F.broadcast(start), F.col("nxt") == F.col("start"), "left").select(
        "idx", F.when(F.col("start").isNull(), F.col("nxt")).alias("nxt")
    )


def _rank_list(succ: DataFrame, rounds: int) -> DataFrame:
    """``(idx, dist)``: steps to the end of the cut-open tour, by pointer jumping.

    After ``rounds`` doublings (2^rounds at least the arc count) every arc on
    the open tour has reached its end; arcs still pointing somewhere lie on
    closed tours of other trees and are dropped.
    """
    def jump(state: DataFrame) -> DataFrame:
        ahead = state.select(F.col("idx").alias("nxt"), F.col("nxt").alias("nxt2"), F.col("dist").alias("dist2"))
        return state.join(ahead, "nxt", "left").select(
            "idx", F.col("nxt2").alias("nxt"), (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist")
        )

    state = cut_lineage(succ.select("idx", "nxt", F.when(F.col("nxt").isNull(), 0).otherwise(1).cast("long").alias("dist")))
    # Two jumps per written table: half the writes, each plan two self-joins deep.
    for _ in range((rounds + 1) // 2):
        state = cut_lineage(jump(jump(state)))
    return state.filter(F.col("nxt").isNull()).select("idx", "dist")


def tree_paths(forest: DataFrame, nodes: DataFrame, source) -> DataFrame:
    """``(id, cost, path)`` along the forest from ``source``; other trees get NULLs.

    The tree is rooted at ``source`` without walking it level by level: an
    Euler tour ranked by pointer jumping tells, for every edge, which end is
    met first, and so every node's parent. Costs and paths then come from
    pointer doubling up the parent links. Both need O(log n) rounds whatever
    the depth of the tree.
    """
    spark: SparkSession = forest.sparkSession
    if nodes.filter(F.col("id") == F.lit(source)).limit(1).count() == 0:
        raise ValueError(f"source {source} is not a node of the graph")
    arcs = _tree_arcs(forest)
    n_arcs = arcs.count()
    id_type = nodes.schema["id"].dataType
    root = spark.range(1).select(
        F.lit(source).cast(id_type).alias("id"),
        F.lit(None).cast(id_type).alias("anc"),
        F.lit(0).cast("long").alias("cost"),
        F.array(F.lit(source).cast("long")).alias("seg"),
    )
    if n_arcs:
        ranked = _rank_list(_euler_successors(arcs, source), max(1, (n_arcs - 1).bit_length()) + 1)
        placed = arcs.join(ranked, "idx")
        back = placed.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("dist").alias("back_dist"))
        # An arc met before its reverse on the tour goes down the tree: its source is the parent.
        down = placed.join(back, ["src", "dst"]).filter(F.col("dist") > F.col("back_dist"))
        state = down.select(
            F.col("dst").alias("id"),
            F.col("src").alias("anc"),
            F.col("w").alias("cost"),
            F.array(F.col("dst").cast("long")).alias("seg"),
        ).unionByName(root)
    else:
        state = root
    state = cut_lineage(state)
    def climb(state: DataFrame) -> DataFrame:
        up = state.select(
            F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("cost").alias("cost2"), F.col("seg").alias("seg2")
        )
        done = F.col("anc").isNull()
        return state.join(up, "anc", "left").select(
            "id",
            F.when(done, F.lit(None)).otherwise(F.col("anc2")).alias("anc"),
            F.when(done, F.col("cost")).otherwise(F.col("cost") + F.col("cost2")).alias("cost"),
            F.when(done, F.col("seg")).otherwise(F.concat("seg2", "seg")).alias("seg"),
        )

    while True:
        if state.filter(F.col("anc").isNotNull()).limit(1).count() == 0:
            break
        state = cut_lineage(climb(climb(state)))
    return nodes.select("id").join(state, "id", "left").select(
        "id", "cost", F.array_join(F.transform("seg", lambda x: x.cast("string")), "-").alias("path")
    )


def forest_weights(forest: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per component (label: smallest node id): nodes, tree edges and total tree weight."""
    comps = connected_components(forest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), nodes)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("nodes"))
    weights = (
        forest.join(comps.select(F.col("id").alias("node_a"), "component"), "node_a")
        .groupBy("component")
        .agg(F.sum("weight").cast("long").alias("total_weight"))
    )
    return sizes.join(weights, "component", "left").select(
        "component",
        "nodes",
        (F.col("nodes") - 1).alias("tree_edges"),
        F.coalesce("total_weight", F.lit(0)).cast("long").alias("total_weight"),
    )
