"""Path and spanning-tree operators on hand-made graphs."""

from __future__ import annotations

import pytest

from tests.builders import SIX_NODES, links_frame
from tripgraph.operators import graph, spanning
from tripgraph.operators.paths import HubCosts, hop_distances, least_costs, shortest_paths, weighted_adjacency

GOLDEN = {1: (0, "1"), 2: (3, "1-2"), 3: (4, "1-3"), 4: (5, "1-2-4"), 5: (6, "1-2-4-5"), 6: (10, "1-2-4-5-6")}


def _paths(spark, text, source, both_ways=True):
    links = links_frame(spark, text, both_ways)
    nodes = graph.link_nodes(links)
    shortest = {r.id: (r.cost, r.path) for r in shortest_paths(weighted_adjacency(links), nodes, source).collect()}
    forest = spanning.spanning_forest(graph.undirected_links(links))
    tree = {r.id: (r.cost, r.path) for r in spanning.tree_paths(forest, nodes, source).collect()}
    return shortest, tree


def test_golden_six_nodes(spark):
    shortest, tree = _paths(spark, SIX_NODES, 1)
    assert shortest == GOLDEN
    assert tree == GOLDEN


@pytest.mark.parametrize(
    "text,source,node,best,along_tree",
    [
        ("1-2:2 2-3:2 1-3:3", 1, 3, (3, "1-3"), (4, "1-2-3")),
        ("1-2:1 1-3:2 2-3:3 3-4:10", 1, 4, (12, "1-3-4"), (12, "1-3-4")),
        (SIX_NODES, 6, 3, (9, "6-5-3"), (14, "6-5-4-2-1-3")),
        ("1-2:1 3-4:1", 1, 3, (None, None), (None, None)),
        ("1-2:1 1-10:1 2-4:1 4-10:1", 1, 4, (2, "1-2-4"), (2, "1-2-4")),
        ("1-2:0 2-3:0 1-3:0", 1, 3, (0, "1-3"), (0, "1-3")),
        ("1-2:2000000000 2-3:2000000000", 1, 3, (4000000000, "1-2-3"), (4000000000, "1-2-3")),
    ],
    ids=["triangle", "revisit", "reverse", "islands", "tie", "zero_cycle", "overflow"],
)
def test_cases(spark, text, source, node, best, along_tree):
    shortest, tree = _paths(spark, text, source)
    assert shortest[node] == best
    assert tree[node] == along_tree


def test_links_written_one_way_are_undirected(spark):
    shortest, tree = _paths(spark, SIX_NODES, 1, both_ways=False)
    assert shortest == GOLDEN and tree == GOLDEN


def test_directed_paths_follow_written_direction(spark):
    links = links_frame(spark, "1-2:1 2-3:1 3-1:1", both_ways=False)
    got = {r.id: (r.cost, r.path) for r in shortest_paths(weighted_adjacency(links, directed=True), graph.link_nodes(links), 2).collect()}
    assert got == {1: (2, "2-3-1"), 2: (0, "2"), 3: (1, "2-3")}


def test_missing_source_and_negative_weights_fail(spark):
    links = links_frame(spark, "1-2:1")
    nodes = graph.link_nodes(links)
    with pytest.raises(ValueError):
        shortest_paths(weighted_adjacency(links), nodes, 9)
    negative = links_frame(spark, "1-2:-1")
    with pytest.raises(ValueError):
        shortest_paths(weighted_adjacency(negative), graph.link_nodes(negative), 1)
    with pytest.raises(ValueError):
        spanning.spanning_forest(graph.undirected_links(negative))


def test_self_loops_parallel_rows_and_nulls(spark):
    rows = [(1, 2, 5), (2, 1, 3), (1, 1, 0), (2, 3, None), (3, None, 1), (2, 3, 4)]
    links = spark.createDataFrame(rows, "source bigint, target bigint, weight int")
    nodes = graph.link_nodes(links)
    got = {r.id: (r.cost, r.path) for r in shortest_paths(weighted_adjacency(links), nodes, 1).collect()}
    assert got == {1: (0, "1"), 2: (3, "1-2"), 3: (7, "1-2-3")}
    hops = {r.id: r.hops for r in hop_distances(weighted_adjacency(links), nodes, 3).collect()}
    assert hops == {1: 2, 2: 1, 3: 0}


def test_least_costs_from_several_origins(spark):
    links = links_frame(spark, SIX_NODES + " 7-8:1")
    nodes = graph.link_nodes(links)
    sources = nodes.filter("id IN (1, 6, 7)")
    got = {(r.origin, r.id): r.cost for r in least_costs(weighted_adjacency(links), nodes, sources).collect()}
    assert got[(1, 6)] == 10 and got[(6, 3)] == 9 and got[(7, 8)] == 1
    assert (1, 7) not in got and len(got) == 6 + 6 + 2


def test_more_origins_than_fit_one_row(spark, monkeypatch):
    monkeypatch.setattr("tripgraph.operators.paths.HUBS_AT_ONCE", 2)
    links = links_frame(spark, SIX_NODES)
    nodes = graph.link_nodes(links)
    got = {(r.origin, r.id): r.cost for r in least_costs(weighted_adjacency(links), nodes, nodes.filter("id IN (1, 3, 6)")).collect()}
    assert len(got) == 18 and got[(1, 6)] == got[(6, 1)] == 10 and got[(6, 3)] == got[(3, 6)] == 9


def test_links_and_known_costs_are_read_without_a_shuffle(spark):
    links = links_frame(spark, SIX_NODES)
    starts = spark.range(1, 2).selectExpr("id", "0L AS cost_0")
    state = HubCosts(weighted_adjacency(links), starts, ["cost_0"])
    try:
        state.relax(state.improved())
        for rows in (state.best(), state.offered(state.improved())):
            assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
        assert {r.id: r.cost_0 for r in state.best().collect()} == {1: 0, 2: 3, 3: 4}
    finally:
        state.close()


def test_forest_weights(spark):
    links = links_frame(spark, SIX_NODES + " 7-8:2")
    nodes = graph.link_nodes(links).unionByName(spark.createDataFrame([(9,)], "id bigint"))
    forest = spanning.spanning_forest(graph.undirected_links(links))
    got = {r.component: (r.nodes, r.tree_edges, r.total_weight) for r in spanning.forest_weights(forest, nodes).collect()}
    assert got == {1: (6, 5, 14), 7: (2, 1, 2), 9: (1, 0, 0)}
