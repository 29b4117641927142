"""Iterative graph jobs against plain single-machine algorithms on the stored link rows."""

from __future__ import annotations

import collections
import heapq
import os

import duckdb
import pytest

from tests.conftest import odd_dir
from tripgraph.plans import links


def _rows(folder):
    path = os.path.join(folder, "road_links.parquet")
    return duckdb.connect().execute(f"SELECT source, target, weight FROM read_parquet('{path}')").fetchall()


def _nodes(rows):
    return {x for s, t, _ in rows for x in (s, t) if x is not None}


def _weighted(rows, directed=False):
    best = {}
    for s, t, w in rows:
        if s is None or t is None or w is None or s == t:
            continue
        key = (s, t) if directed else (min(s, t), max(s, t))
        best[key] = min(w, best.get(key, w))
    return best


def _adjacency(best, directed=False):
    adj = collections.defaultdict(list)
    for (a, b), w in best.items():
        adj[a].append((b, w))
        if not directed:
            adj[b].append((a, w))
    return adj


def dijkstra(adj, source):
    """Least (cost, hops, path) per node; paths compare as integer sequences."""
    best = {source: (0, 0, (source,))}
    heap = [(0, 0, (source,))]
    while heap:
        cost, hops, path = heapq.heappop(heap)
        u = path[-1]
        if best.get(u) != (cost, hops, path):
            continue
        for v, w in adj[u]:
            cand = (cost + w, hops + 1, path + (v,))
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(heap, cand)
    return best


def kruskal(best):
    parent = {}

    def find(x):
        while parent.get(x, x) != x:
            parent[x] = parent.get(parent[x], parent[x])
            x = parent[x]
        return x

    forest = []
    for (a, b), w in sorted(best.items(), key=lambda kv: (kv[1], kv[0][0], kv[0][1])):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            forest.append((a, b, w))
    return forest


def components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def core_numbers(nodes, pairs):
    nbrs = {n: set() for n in nodes}
    for a, b in pairs:
        nbrs[a].add(b)
        nbrs[b].add(a)
    deg = {n: len(v) for n, v in nbrs.items()}
    core, removed, k = {}, set(), 0
    while len(removed) < len(nodes):
        n = min((d, n) for n, d in deg.items() if n not in removed)[1]
        k = max(k, deg[n])
        core[n] = k
        removed.add(n)
        for m in nbrs[n]:
            if m not in removed:
                deg[m] -= 1
    return core


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = odd_dir(data_root) if request.param == "odd" else os.path.join(data_root, request.param)
    if path is None:
        pytest.skip("no table copy with odd rows")
    return path


def _path_text(path):
    return "-".join(str(x) for x in path)


def test_shortest_paths(spark, folder):
    rows = _rows(folder)
    want = dijkstra(_adjacency(_weighted(rows)), 1)
    got = {r.id: (r.cost, r.path) for r in links.shortest_paths(spark, folder).collect()}
    assert set(got) == _nodes(rows)
    for node, (cost, path) in got.items():
        expected = want.get(node)
        assert (cost, path) == ((expected[0], _path_text(expected[2])) if expected else (None, None)), node


def test_directed_shortest_paths(spark, folder):
    rows = _rows(folder)
    want = dijkstra(_adjacency(_weighted(rows, directed=True), directed=True), 1)
    got = {r.id: (r.cost, r.path) for r in links.directed_shortest_paths(spark, folder).collect()}
    for node, (cost, path) in got.items():
        expected = want.get(node)
        assert (cost, path) == ((expected[0], _path_text(expected[2])) if expected else (None, None)), node


def test_hop_distances(spark, folder):
    rows = _rows(folder)
    adj = _adjacency(_weighted(rows))
    hops, queue = {1: 0}, collections.deque([1])
    while queue:
        u = queue.popleft()
        for v, _ in adj[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    got = {r.id: r.hops for r in links.hop_distances(spark, folder).collect()}
    assert got == {n: hops.get(n) for n in _nodes(rows)}


def test_hub_distances(spark, folder):
    rows = _rows(folder)
    adj = _adjacency(_weighted(rows))
    nodes = _nodes(rows)
    want = {}
    for hub in range(1, 17):
        if hub in nodes:
            for node, (cost, _, _) in dijkstra(adj, hub).items():
                want[(hub, node)] = cost
    got = {(r.hub, r.id): r.cost for r in links.hub_distances(spark, folder).collect()}
    assert got == want


def test_spanning_forest_and_tree_paths(spark, folder):
    rows = _rows(folder)
    forest = kruskal(_weighted(rows))
    got = sorted(tuple(r) for r in links.spanning_forest_edges(spark, folder).collect())
    assert got == sorted(forest)
    tree = _adjacency({(a, b): w for a, b, w in forest})
    want = {1: (0, (1,))}
    queue = collections.deque([1])
    while queue:
        u = queue.popleft()
        for v, w in tree[u]:
            if v not in want:
                want[v] = (want[u][0] + w, want[u][1] + (v,))
                queue.append(v)
    shortest = dijkstra(_adjacency(_weighted(rows)), 1)
    paths = {r.id: (r.cost, r.path) for r in links.spanning_tree_paths(spark, folder).collect()}
    assert set(paths) == _nodes(rows)
    for node, (cost, path) in paths.items():
        expected = want.get(node)
        assert (cost, path) == ((expected[0], _path_text(expected[1])) if expected else (None, None)), node
        if cost is not None:
            assert cost >= shortest[node][0]


def test_spanning_forest_weight(spark, folder):
    rows = _rows(folder)
    nodes = _nodes(rows)
    forest = kruskal(_weighted(rows))
    comp = components(nodes, [(a, b) for a, b, _ in forest])
    want = collections.defaultdict(lambda: [0, 0])
    for n in nodes:
        want[comp[n]][0] += 1
    for a, _, w in forest:
        want[comp[a]][1] += w
    got = {r.component: (r.nodes, r.tree_edges, r.total_weight) for r in links.spanning_forest_weight(spark, folder).collect()}
    assert got == {c: (n, n - 1, w) for c, (n, w) in want.items()}


def test_components_and_sizes(spark, folder):
    rows = _rows(folder)
    nodes = _nodes(rows)
    pairs = {(min(s, t), max(s, t)) for s, t, _ in rows if s is not None and t is not None and s != t}
    comp = components(nodes, pairs)
    got = {r.id: r.component for r in links.link_components(spark, folder).collect()}
    assert got == comp
    sizes = collections.Counter(comp.values())
    link_counts = collections.Counter(comp[a] for a, _ in pairs)
    got_sizes = {r.component: (r.nodes, r.links) for r in links.component_sizes(spark, folder).collect()}
    assert got_sizes == {c: (n, link_counts.get(c, 0)) for c, n in sizes.items()}


def test_core_numbers(spark, folder):
    rows = _rows(folder)
    nodes = _nodes(rows)
    pairs = {(min(s, t), max(s, t)) for s, t, _ in rows if s is not None and t is not None and s != t}
    got = {r.id: r.core for r in links.core_numbers(spark, folder).collect()}
    assert got == core_numbers(nodes, pairs)
