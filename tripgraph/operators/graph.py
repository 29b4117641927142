"""Graphs from trips and link rows: edges, adjacency, degrees, triangles, cores.

Edge tables are plain DataFrames. A directed graph is ``(src, dst)``; an
undirected one keeps each unordered pair once as ``(node_a, node_b)`` with
``node_a < node_b``. Aggregates are partial, so a hub with many links is
combined inside map tasks before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.operators.components import connected_components
from tripgraph.operators.quality import rows_per_rule
from tripgraph.session import cut_lineage

FEW_CHANGES = 1_000_000  # changed nodes up to this many are sent to every task


def station_edges(trips: DataFrame) -> DataFrame:
    """Distinct directed (start name, stop name) pairs ridden; self-pairs kept."""
    return (
        trips.select(F.col("start_station_name").alias("source"), F.col("stop_station_name").alias("target"))
        .filter(F.col("source").isNotNull() & F.col("target").isNotNull())
        .distinct()
    )


def station_adjacency(edges: DataFrame) -> DataFrame:
    """Per station with an edge out: its destinations sorted by code point, and their number.

    The list is the station's own row of output; edges are distinct before
    they are gathered, so a list never holds more than one entry per station.
    """
    return edges.groupBy(F.col("source").alias("start_station_name")).agg(
        F.sort_array(F.collect_list("target")).alias("neighbours"),
        F.count(F.lit(1)).alias("num_neighbours"),
    )


def out_in_degrees(edges: DataFrame, src: str = "source", dst: str = "target") -> DataFrame:
    """Distinct out- and in-neighbours per node of a directed edge table (one aggregate)."""
    pairs = edges.select(F.col(src).alias("s"), F.col(dst).alias("t")).distinct()
    ends = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("s").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("t").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("id").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree")
    )


def station_degrees(edges: DataFrame) -> DataFrame:
    """Per station name: distinct stations ridden to and ridden from."""
    return out_in_degrees(edges).select(
        F.col("id").alias("station"),
        F.col("out_degree").alias("out_neighbours"),
        F.col("in_degree").alias("in_neighbours"),
    )


def link_nodes(links: DataFrame) -> DataFrame:
    """Every id in ``source`` or ``target`` of any link row."""
    ends = links.select(F.explode(F.array("source", "target")).alias("id"))
    return ends.filter(F.col("id").isNotNull()).distinct()


def undirected_links(links: DataFrame) -> DataFrame:
    """One row per unordered pair of distinct ids with a weight, keeping the least weight."""
    usable = links.filter(
        F.col("source").isNotNull()
        & F.col("target").isNotNull()
        & F.col("weight").isNotNull()
        & (F.col("source") != F.col("target"))
    )
    return usable.groupBy(
        F.least("source", "target").alias("node_a"), F.greatest("source", "target").alias("node_b")
    ).agg(F.min("weight").alias("weight"))


def unweighted_pairs(links: DataFrame) -> DataFrame:
    """Unordered pairs ``(node_a < node_b)`` of rows with both ends, self-loops dropped, weights ignored."""
    usable = links.filter(
        F.col("source").isNotNull() & F.col("target").isNotNull() & (F.col("source") != F.col("target"))
    )
    return usable.select(
        F.least("source", "target").alias("node_a"), F.greatest("source", "target").alias("node_b")
    ).distinct()


def both_directions(pairs: DataFrame, a: str = "node_a", b: str = "node_b", extra: list[str] | None = None) -> DataFrame:
    """``(src, dst, *extra)`` rows for both directions of each undirected pair."""
    extra = extra or []
    return pairs.select(F.col(a).alias("src"), F.col(b).alias("dst"), *extra).unionByName(
        pairs.select(F.col(b).alias("src"), F.col(a).alias("dst"), *extra)
    )


def node_degrees(links: DataFrame) -> DataFrame:
    """Distinct out- and in-neighbours of every node; self-loops count, repeats count once."""
    usable = links.filter(F.col("source").isNotNull() & F.col("target").isNotNull())
    return out_in_degrees(usable)


def link_validation(links: DataFrame) -> DataFrame:
    """Counts of link rows breaking each rule of a clean undirected weighted graph.

    One scan: rows are grouped into copies, then by unordered pair, then summed.
    All eight rules are always present.
    """
    s, t, w, n = F.col("source"), F.col("target"), F.col("weight"), F.col("n")
    row_rules = {
        "null_endpoint": s.isNull() | t.isNull(),
        "null_weight": w.isNull(),
        "negative_weight": w < 0,
        "zero_weight": w == 0,
        "self_loop": s == t,
    }
    between = F.when(s != t, w)
    pairs = (
        links.groupBy("source", "target", "weight")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.least(s, t), F.greatest(s, t))
        .agg(
            *[F.sum(F.when(broken, n).otherwise(0)).alias(rule) for rule, broken in row_rules.items()],
            F.sum(n - 1).alias("repeated_row"),
            F.coalesce(F.min(between) < F.max(between), F.lit(False)).cast("long").alias("parallel_weights"),
            (F.count_if(s < t).cast("boolean") != F.count_if(s > t).cast("boolean")).cast("long").alias("one_way"),
        )
    )
    rules = [*row_rules, "repeated_row", "parallel_weights", "one_way"]
    return rows_per_rule(pairs.agg(*[F.coalesce(F.sum(rule), F.lit(0)).alias(rule) for rule in rules]))


def station_travel_graph(trips: DataFrame) -> DataFrame:
    """Undirected station-id graph weighted by the fastest recorded ride, both directions.

    weight = max(1, least duration over the pair's trips in either direction).
    """
    usable = trips.filter(
        F.col("start_station_id").isNotNull()
        & F.col("stop_station_id").isNotNull()
        & (F.col("start_station_id") != F.col("stop_station_id"))
        & F.col("trip_duration").isNotNull()
    )
    pairs = usable.groupBy(
        F.least("start_station_id", "stop_station_id").alias("a"),
        F.greatest("start_station_id", "stop_station_id").alias("b"),
    ).agg(F.greatest(F.lit(1), F.min("trip_duration")).cast("long").alias("weight"))
    return pairs.select(F.col("a").alias("source"), F.col("b").alias("target"), "weight").unionByName(
        pairs.select(F.col("b").alias("source"), F.col("a").alias("target"), "weight")
    )


def triangle_counts(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Triangles through every node of an undirected graph of ``(node_a, node_b)`` pairs.

    Each edge is oriented from the end of lower (degree, id) rank to the
    higher one. A triangle is then found exactly once, at its lowest-ranked
    node, from two of that node's out-edges; every node has at most about
    sqrt(2m) out-edges, so a hub never pairs up its whole neighbourhood.
    """
    ends = both_directions(pairs)
    degree = ends.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    da = degree.select(F.col("id").alias("node_a"), F.col("deg").alias("deg_a"))
    db = degree.select(F.col("id").alias("node_b"), F.col("deg").alias("deg_b"))
    ranked = pairs.join(da, "node_a").join(db, "node_b")
    a_first = F.struct("deg_a", "node_a") < F.struct("deg_b", "node_b")
    oriented = cut_lineage(
        ranked.select(
            F.when(a_first, F.col("node_a")).otherwise(F.col("node_b")).alias("lo"),
            F.when(a_first, F.col("node_b")).otherwise(F.col("node_a")).alias("hi"),
        )
    )
    left = oriented.select(F.col("lo"), F.col("hi").alias("v"))
    right = oriented.select(F.col("lo"), F.col("hi").alias("w"))
    wedges = left.join(right, "lo").filter(F.col("v") < F.col("w"))
    closed = wedges.join(
        pairs.select(F.col("node_a").alias("x"), F.col("node_b").alias("y")),
        (F.least("v", "w") == F.col("x")) & (F.greatest("v", "w") == F.col("y")),
        "left_semi",
    )
    per_node = (
        closed.select(F.explode(F.array("lo", "v", "w")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )
    return nodes.join(per_node, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def without_hanging_trees(pairs: DataFrame) -> DataFrame:
    """The ``(node_a, node_b)`` links left once every tree that hangs on the graph is taken off: its 2-core.

    Nodes with one or two links form chains. A chain with a loose end goes as a
    whole, however long it is; that leaves at most half of a tree's branching
    nodes, so rounds grow with the logarithm of its size, not with its depth.
    """
    left = cut_lineage(pairs.select("node_a", "node_b"))
    while True:
        degree = both_directions(left).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n"))
        thin = cut_lineage(degree.filter("n <= 2"))
        ends = thin.filter("n = 1").select("id")
        if ends.limit(1).count() == 0:
            return left
        inside = left
        for end in ("node_a", "node_b"):
            inside = inside.join(thin.select(F.col("id").alias(end)), end, "left_semi")
        chains = cut_lineage(connected_components(inside, thin, "node_a", "node_b"))
        loose = chains.join(ends, "id", "left_semi").select("component").distinct()
        gone = chains.join(loose, "component", "left_semi")
        for end in ("node_a", "node_b"):
            left = left.join(gone.select(F.col("id").alias(end)), end, "left_anti")
        left = cut_lineage(left)


def core_numbers(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """k-core number of every node of an undirected graph of ``(node_a, node_b)`` pairs.

    Hanging trees are taken off first; their nodes have core number 1. On the
    rest runs a distributed h-index iteration: every node starts at its degree and
    repeatedly takes the h-index of its neighbours' current values (never
    rising), which converges to the core number. The h-index of a node is
    max over distinct neighbour values c of min(c, #neighbours with value >= c),
    computed from a per-node histogram of distinct values, so a hub's
    neighbourhood is aggregated, never listed. Once few values change, only
    nodes beside those are computed again.
    """
    linked = both_directions(pairs).select(F.col("src").alias("id")).distinct()
    ends = cut_lineage(both_directions(without_hanging_trees(pairs)))
    core = cut_lineage(ends.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("core")))
    near = ends
    while True:
        own = core.select(F.col("id").alias("src"), F.col("core").alias("own"))
        theirs = core.select(F.col("id").alias("dst"), F.col("core").alias("val"))
        seen = near.join(theirs, "dst").join(own, "src").select(
            "src", F.least("val", "own").alias("val")
        )
        hist = seen.groupBy("src", "val").agg(F.count(F.lit(1)).alias("n"))
        at_least = Window.partitionBy("src").orderBy(F.col("val").desc()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        h = (
            hist.select("src", F.least(F.col("val").cast("long"), F.sum("n").over(at_least)).alias("h"))
            .groupBy(F.col("src").alias("id"))
            .agg(F.max("h").cast("int").alias("core"))
        )
        lower = h.withColumnRenamed("core", "lower")
        changed = cut_lineage(lower.join(core, "id").filter("lower < core").select("id", "lower"))
        count = changed.count()
        if count == 0:
            break
        core = cut_lineage(core.join(changed, "id", "left").select("id", F.coalesce("lower", "core").alias("core")))
        near = ends
        if count <= FEW_CHANGES:
            moved = F.broadcast(changed.select(F.col("id").alias("dst")))
            beside = cut_lineage(ends.join(moved, "dst", "left_semi").select("src").distinct())
            near = ends.join(beside, "src", "left_semi")
    found = linked.join(core, "id", "left").select("id", F.coalesce("core", F.lit(1)).alias("core"))
    return nodes.join(found, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core"))
