"""Core numbers of long chains, deep trees and random graphs, against plain peeling."""

from __future__ import annotations

import random

from tripgraph.operators import components, graph


def peeled(pairs: set[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found, level = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        level = max(level, len(near[node]))
        found[node] = level
        for other in near.pop(node):
            near[other].discard(node)
    return found


def cores(spark, pairs: set[tuple[int, int]], extra: tuple[int, ...] = ()) -> dict[int, int]:
    frame = spark.createDataFrame(sorted(pairs), "node_a long, node_b long")
    nodes = spark.createDataFrame([(n,) for n in {n for pair in pairs for n in pair}.union(extra)], "id long")
    return {row["id"]: row["core"] for row in graph.core_numbers(frame, nodes).collect()}


def test_a_long_chain_needs_few_rounds(spark, monkeypatch):
    written = []
    keep = graph.cut_lineage

    def counting(frame):
        written.append(frame.columns)
        return keep(frame)

    monkeypatch.setattr(graph, "cut_lineage", counting)
    monkeypatch.setattr(components, "cut_lineage", counting)
    assert cores(spark, {(n, n + 1) for n in range(199)}) == dict.fromkeys(range(200), 1)
    assert len(written) < 20


def test_rings_with_trees_and_chains_between_them(spark):
    pairs = {(0, 1), (1, 2), (0, 2), (10, 11), (11, 12), (10, 12)}  # two rings
    pairs |= {(2, 3), (3, 4), (4, 10)}  # a chain between them belongs to the 2-core
    pairs |= {(12, 20), (20, 21), (20, 22), (22, 23), (22, 24), (24, 25)}  # a tree
    pairs |= {(30, 31), (31, 32), (31, 33)}  # a tree of its own
    pairs |= {(a, b) for a in range(40, 45) for b in range(a + 1, 45)} | {(44, 50), (50, 51)}
    assert cores(spark, pairs, extra=(99,)) == peeled(pairs) | {99: 0}


def test_random_sparse_graphs(spark):
    chance = random.Random(2)
    for links in (70, 110):
        pairs = {tuple(sorted(chance.sample(range(80), 2))) for _ in range(links)}
        assert cores(spark, pairs) == peeled(pairs)


def test_no_links(spark):
    assert graph.core_numbers(spark.createDataFrame([], "node_a long, node_b long"), spark.range(2)).collect() == [(0, 0), (1, 0)]
