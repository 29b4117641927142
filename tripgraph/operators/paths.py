"""Least-cost and fewest-hop paths by frontier relaxation.

Each round joins only the nodes whose value improved in the previous round
(the frontier) to their out-edges and keeps the best candidate per node with a
partial ``min`` aggregate. What a round improves is added to a log; the state
so far is never rewritten, only merged now and then. With non-negative weights
the loop ends after as many rounds as the longest best path has edges.

Ties among equal-cost paths are broken by fewer edges, then by the smaller
sequence of node ids compared element by element. Rounds carry no paths: each
row knows its predecessor, and its rank in the order of the paths found in its
round decides ties in the next one. The predecessors form a tree, from which
pointer doubling builds all paths at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgraph.session import create_bucketed, cut_lineage, unused_table_name

MERGE_AFTER = 8  # rounds of improvements that are kept apart
HUBS_AT_ONCE = 16  # a node's costs from so many hubs stand in one row


def weighted_adjacency(links: DataFrame, directed: bool = False) -> DataFrame:
    """``(src, dst, weight long)`` from link rows with both ends, a weight and distinct ends.

    Several rows on one pair keep the least weight; undirected graphs get
    both directions of every unordered pair.
    """
    usable = links.filter(
        F.col("source").isNotNull()
        & F.col("target").isNotNull()
        & F.col("weight").isNotNull()
        & (F.col("source") != F.col("target"))
    )
    if directed:
        return usable.groupBy(F.col("source").alias("src"), F.col("target").alias("dst")).agg(
            F.min("weight").cast("long").alias("weight")
        )
    pairs = usable.groupBy(
        F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")
    ).agg(F.min("weight").cast("long").alias("weight"))
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight")
    )


def _require_no_negative(adjacency: DataFrame) -> None:
    if adjacency.filter(F.col("weight") < 0).limit(1).count():
        raise ValueError("negative edge weights are not supported")


def _require_nodes(nodes: DataFrame, ids: list) -> None:
    found = nodes.filter(F.col("id").isin(ids)).select("id").distinct().count()
    if found != len(set(ids)):
        raise ValueError(f"source {ids} is not a node of the graph")


class ImprovementLog:
    """The least ``cost`` per key, kept as the rows that each round improved."""

    def __init__(self, start: DataFrame, keys: list[str]):
        self.keys, self.rounds, self._parts = keys, 0, [cut_lineage(start)]

    def add(self, offers: DataFrame, order: list[str] | None = None) -> DataFrame:
        """Write those ``offers`` that are better than all before, and return them.

        There is at most one offer per key. One that only equals an earlier cost needs more edges, so it loses.
        With ``order``, the written column ``rank`` numbers them in that order, with gaps.
        """
        known = self._rows().select(*[F.col(key).alias(f"known_{key}") for key in self.keys], F.col("cost").alias("known_cost"))
        same = reduce(lambda a, b: a & b, [F.col(key) == F.col(f"known_{key}") for key in self.keys])
        fresh = offers.join(known, same & (F.col("known_cost") <= F.col("cost")), "left_anti")
        if order:
            fresh = fresh.repartitionByRange(*order).sortWithinPartitions(*order)
            fresh = fresh.withColumn("rank", F.monotonically_increasing_id())
        fresh = cut_lineage(fresh)
        self._parts.append(fresh)
        self.rounds += 1
        if len(self._parts) > MERGE_AFTER:
            self._parts = [cut_lineage(self.best())]
        return fresh

    def best(self) -> DataFrame:
        """The best row of every key."""
        rows = self._rows()
        rest = [name for name in rows.columns if name not in (*self.keys, "cost")]
        return rows.groupBy(*self.keys).agg(F.min(F.struct("cost", *rest)).alias("_best")).select(*self.keys, "_best.*")

    def _rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._parts)


def _start_at(nodes: DataFrame, source, **columns) -> DataFrame:
    # One row for the source, with the type that node ids have.
    row = nodes.sparkSession.range(1).select(F.lit(source).cast(nodes.schema["id"].dataType).alias("id"))
    return row.withColumns(columns)


def shortest_paths(adjacency: DataFrame, nodes: DataFrame, source) -> DataFrame:
    """``(id, cost, path)`` for every node: least total weight from ``source`` and its path.

    ``path`` is the node ids joined by ``-``; unreached nodes get NULLs.
    """
    _require_nodes(nodes, [source])
    adjacency = cut_lineage(adjacency)
    _require_no_negative(adjacency)
    kind = nodes.schema["id"].dataType
    start = _start_at(nodes, source, cost=F.lit(0).cast("long"), pred=F.lit(None).cast(kind), rank=F.lit(0).cast("long"))
    log = ImprovementLog(start, ["id"])
    frontier = start
    while True:
        offers = (
            frontier.join(adjacency, frontier["id"] == adjacency["src"])
            .select("dst", F.struct(F.col("cost") + F.col("weight"), "rank", "id").alias("offer"))
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("offer").alias("offer"))
            .select("id", F.col("offer.col1").alias("cost"), F.col("offer.id").alias("pred"), F.col("offer.rank").alias("rank"))
        )
        # All paths of a round have as many edges, so they sort like the predecessor's path, then the node.
        frontier = log.add(offers, order=["rank", "id"])
        if frontier.isEmpty():
            break
    reached = _tree_paths(log.best().select("id", "cost", "pred"), log.rounds)
    return nodes.select("id").join(reached, "id", "left").select("id", "cost", "path")


def _tree_paths(tree: DataFrame, longest: int) -> DataFrame:
    """Add ``path`` to ``tree(id, cost, pred)``, whose paths have at most ``longest`` edges.

    Every row holds the ids behind an ancestor, ``up``; each step puts the ancestor's own ids in front, which
    doubles their number.
    """
    rows = cut_lineage(tree.select("id", "cost", F.col("pred").alias("up"), F.col("id").cast("string").alias("path")))
    for _ in range(longest.bit_length()):
        above = rows.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("before"))
        longer = rows.join(above, "up").select("id", "cost", F.col("next").alias("up"), F.concat_ws("-", "before", "path").alias("path"))
        rows = cut_lineage(rows.filter("up IS NULL").unionByName(longer))
    return rows


class HubCosts:
    """Least cost per node and hub, kept as the rows that each round improved.

    A row holds a node's costs from all hubs, one column each, NULL where it improved nothing. The table is
    bucketed by node, as the links are by their start, so a round shuffles only what links offer to nodes.
    """

    def __init__(self, adjacency: DataFrame, starts: DataFrame, costs: list[str]):
        self.spark, self.costs, self.round, self._merged = adjacency.sparkSession, costs, 0, 0
        self._links, self._log = unused_table_name(), unused_table_name()
        kind = starts.schema["id"].dataType.simpleString()
        create_bucketed(self.spark, self._links, f"src {kind}, dst {kind}, weight bigint", "src")
        create_bucketed(self.spark, self._log, f"id {kind}, {', '.join(f'{c} bigint' for c in costs)}, round int", "id", "round")
        adjacency.select("src", "dst", "weight").repartition("src").write.insertInto(self._links)
        self._write(starts, 0)

    def best(self) -> DataFrame:
        """The least costs of every node reached so far."""
        # What was merged after a round stands under its negative number.
        number = F.col("round")
        rows = self.spark.table(self._log).filter((number == -self._merged) | (number > self._merged))
        return rows.groupBy("id").agg(*[F.min(c).alias(c) for c in self.costs])

    def improved(self) -> DataFrame:
        """What the last round improved."""
        return self.spark.table(self._log).filter(F.col("round") == self.round).drop("round")

    def offered(self, frontier: DataFrame) -> DataFrame:
        """What the links of the nodes in ``frontier`` offer to their other ends."""
        links = self.spark.table(self._links)
        met = links.join(frontier.hint("shuffle_hash"), links["src"] == frontier["id"])
        return met.select(F.col("dst").alias("id"), *[(F.col(c) + F.col("weight")).alias(c) for c in self.costs])

    def relax(self, frontier: DataFrame) -> None:
        """Offer the costs in ``frontier`` to all neighbours, and write those that are better than all before."""
        offers = self.offered(frontier).groupBy("id").agg(*[F.min(c).alias(c) for c in self.costs])
        known = self.best().select("id", *[F.col(c).alias(f"known_{c}") for c in self.costs])
        better = {c: F.col(c) < F.coalesce(f"known_{c}", F.col(c) + 1) for c in self.costs}
        self._write(_where(offers.join(known, "id", "left"), better), self.round + 1)
        self.round += 1
        if self.round - self._merged >= MERGE_AFTER:
            self._write(self.best(), -self.round)
            self._merged = self.round

    def _write(self, rows: DataFrame, number: int) -> None:
        rows.select("id", *self.costs, F.lit(number).alias("round")).write.insertInto(self._log)

    def close(self) -> None:
        """Forget the names of both tables; their files stay."""
        for name in (self._links, self._log):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _where(rows: DataFrame, wanted: dict[str, Column]) -> DataFrame:
    # Filtered before the costs are cleared: a filter on the cleared ones would keep the optimizer busy for very long.
    kept = rows.filter(reduce(lambda a, b: a | b, wanted.values()))
    return kept.select("id", *[F.when(condition, F.col(name)).alias(name) for name, condition in wanted.items()])


def _between(rows: DataFrame, costs: list[str], above: int, limit: int) -> DataFrame:
    return _where(rows, {c: (F.col(c) > above) & (F.col(c) <= limit) for c in costs})


def _least(rows: DataFrame, costs: list[str], above: int) -> int | None:
    return rows.agg(F.min(F.array_min(F.array(*[F.when(F.col(c) > above, F.col(c)) for c in costs])))).first()[0]


def least_costs(adjacency: DataFrame, nodes: DataFrame, sources: DataFrame) -> DataFrame:
    """``(origin, id, cost)`` for every node reachable from every origin in ``sources`` (column ``id``).

    Costs only, no paths. Origins are relaxed together, ``HUBS_AT_ONCE`` at a time. Low costs go first, in steps of
    two average links: once no cost up to a limit improves, all of them are final, so few are offered twice.
    """
    adjacency = cut_lineage(adjacency)
    _require_no_negative(adjacency)
    step = int(2 * (adjacency.agg(F.avg("weight")).first()[0] or 0))
    origins = [row["id"] for row in sources.select("id").distinct().orderBy("id").collect()]
    kind = nodes.schema["id"].dataType
    found = nodes.limit(0).select(F.col("id").alias("origin"), "id", F.lit(0).cast("long").alias("cost"))
    for first in range(0, len(origins), HUBS_AT_ONCE):
        found = found.unionByName(_costs_from(adjacency, origins[first : first + HUBS_AT_ONCE], kind, step))
    return found


def _costs_from(adjacency: DataFrame, origins: list, kind: T.DataType, step: int) -> DataFrame:
    costs = [f"cost_{place}" for place in range(len(origins))]
    starts = adjacency.sparkSession.range(len(origins)).select(
        F.element_at(F.array(*map(F.lit, origins)), F.col("id").cast("int") + 1).cast(kind).alias("id"),
        *[F.when(F.col("id") == place, F.lit(0).cast("long")).alias(name) for place, name in enumerate(costs)],
    )
    state = HubCosts(adjacency, starts, costs)
    try:
        settled = -1
        while (low := _least(state.best(), costs, settled)) is not None:
            limit = low + step
            state.relax(_between(state.best(), costs, settled, limit))
            while (low := _least(state.improved(), costs, settled)) is not None and low <= limit:
                state.relax(_between(state.improved(), costs, settled, limit))
            settled = limit
        best = cut_lineage(state.best())
    finally:
        state.close()
    each = F.array(*[F.struct(F.lit(origin).cast(kind).alias("origin"), F.col(name).alias("cost")) for origin, name in zip(origins, costs, strict=True)])
    return best.select("id", F.explode(each).alias("of")).select("of.origin", "id", "of.cost").filter("cost IS NOT NULL")


def hop_distances(adjacency: DataFrame, nodes: DataFrame, source) -> DataFrame:
    """``(id, hops)``: fewest edges from ``source`` (breadth-first), NULL when unreachable."""
    _require_nodes(nodes, [source])
    links = cut_lineage(adjacency.select("src", "dst").distinct())
    frontier = _start_at(nodes, source, cost=F.lit(0))
    log = ImprovementLog(frontier, ["id"])
    while not frontier.isEmpty():
        reached = frontier.join(links, frontier["id"] == links["src"]).select(F.col("dst").alias("id")).distinct()
        frontier = log.add(reached.withColumn("cost", F.lit(log.rounds + 1)))
    return nodes.select("id").join(log.best(), "id", "left").select("id", F.col("cost").cast("int").alias("hops"))
