"""Jobs over the weighted link graph (``road_links``: source, target, weight)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.operators import graph, ranking, reports, spanning
from tripgraph.operators.components import component_sizes as sizes_of
from tripgraph.operators.components import connected_components
from tripgraph.operators.paths import hop_distances as hops_from
from tripgraph.operators.paths import least_costs, shortest_paths as paths_from, weighted_adjacency
from tripgraph.session import cut_lineage
from tripgraph.sources.tables import read_table

DEFAULT_SOURCE = 1
HUBS = list(range(1, 17))


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw link rows."""
    return read_table(spark, data_dir, "road_links").select("source", "target", "weight")


def _nodes(rows: DataFrame) -> DataFrame:
    return cut_lineage(graph.link_nodes(rows))


def undirected_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unordered pair, keeping the least weight."""
    return graph.undirected_links(links(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct out- and in-neighbours of every node."""
    return graph.node_degrees(links(spark, data_dir))


def link_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of link rows breaking each rule of a clean undirected weighted graph."""
    return graph.link_validation(links(spark, data_dir))


def shortest_paths(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Least-cost path and cost from ``source`` to every node, edges undirected."""
    rows = links(spark, data_dir)
    return paths_from(weighted_adjacency(rows), _nodes(rows), source)


def shortest_paths_report(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Least-cost paths from ``source`` as numbered ``Row(...)`` lines by node id."""
    return reports.shortest_paths_report(shortest_paths(spark, data_dir, source))


def directed_shortest_paths(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Least-cost paths from ``source`` following links only in their written direction."""
    rows = links(spark, data_dir)
    return paths_from(weighted_adjacency(rows, directed=True), _nodes(rows), source)


def hop_distances(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Fewest links from ``source`` to every node."""
    rows = links(spark, data_dir)
    return hops_from(weighted_adjacency(rows), _nodes(rows), source)


def hub_distances(spark: SparkSession, data_dir: str, hubs: list[int] = HUBS) -> DataFrame:
    """Least cost from each hub node to every node it reaches."""
    rows = links(spark, data_dir)
    nodes = _nodes(rows)
    sources = nodes.filter(F.col("id").isin(hubs))
    costs = least_costs(weighted_adjacency(rows), nodes, sources)
    return costs.select(F.col("origin").alias("hub"), "id", "cost")


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected component of every node, labelled by its smallest id."""
    rows = links(spark, data_dir)
    return connected_components(rows, _nodes(rows), a="source", b="target")


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node and link counts of each connected component."""
    rows = links(spark, data_dir)
    comps = cut_lineage(connected_components(rows, _nodes(rows), a="source", b="target"))
    return sizes_of(comps, graph.unweighted_pairs(rows))


def link_pagerank(spark: SparkSession, data_dir: str, reset_probability: float = 0.15, iterations: int = 10) -> DataFrame:
    """Fixed-round unnormalised PageRank of the directed link graph."""
    return ranking.pagerank(links(spark, data_dir), reset_probability, iterations)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through every node of the undirected link graph."""
    rows = links(spark, data_dir)
    return graph.triangle_counts(cut_lineage(graph.unweighted_pairs(rows)), _nodes(rows))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-core number of every node of the undirected link graph."""
    rows = links(spark, data_dir)
    return graph.core_numbers(graph.unweighted_pairs(rows), _nodes(rows))


def spanning_forest_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the unique minimum spanning forest."""
    return spanning.spanning_forest(cut_lineage(undirected_links(spark, data_dir)))


def spanning_forest_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component: nodes, tree edges and minimum spanning tree weight."""
    rows = links(spark, data_dir)
    forest = cut_lineage(spanning.spanning_forest(cut_lineage(graph.undirected_links(rows))))
    return spanning.forest_weights(forest, _nodes(rows))


def spanning_tree_paths(spark: SparkSession, data_dir: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    """Cost and path from ``source`` along the minimum spanning tree."""
    rows = links(spark, data_dir)
    forest = cut_lineage(spanning.spanning_forest(cut_lineage(graph.undirected_links(rows))))
    return spanning.tree_paths(forest, _nodes(rows), source)
