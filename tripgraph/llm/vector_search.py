"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards and queries into blocks. Each block meets each
shard once. There a ball tree gives upper bounds on the inner product, nodes
are visited best bound first, and a node that cannot reach a query's current
k-th score is skipped. A first search in one shard per block gives the k-th
scores that all other shards start from.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.session import cut_lineage

LEAF = 256  # vectors in a leaf of the tree
SHARD = 16_384  # vectors in a shard
BLOCK = 4_096  # queries in a block


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.concatenate([np.asarray(c.flatten()) for c in column.chunks] or [np.zeros(0)]).astype(np.float64).reshape(-1, width)


class Ball:
    """A node of a ball tree: centre, radius, and either two halves or the rows of a leaf."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        own = vectors[rows]
        self.centre = own.mean(axis=0)
        away = ((own - self.centre) ** 2).sum(axis=1)
        self.radius = math.sqrt(away.max())
        self.rows, self.halves = rows, ()
        if len(rows) > LEAF and self.radius > 0:
            # Split between the farthest vector and the one farthest from it.
            one = own[away.argmax()]
            other = own[((own - one) ** 2).sum(axis=1).argmax()]
            order = np.argsort(own @ (other - one), kind="stable")
            middle = len(order) // 2
            self.halves = (Ball(vectors, rows[order[:middle]]), Ball(vectors, rows[order[middle:]]))


def search(queries: np.ndarray, own_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray):
    """All ``(query row, vector row, score)`` that may be among a query's ``k`` best, and its k-th scores.

    ``least`` are known lower bounds of the k-th scores. Vectors with the
    query's own id are left out. Ties at the k-th score are all returned.
    """
    best = np.full((len(queries), k), -np.inf)
    kth = least.copy()
    norms = np.sqrt((queries**2).sum(axis=1))
    found = []
    waiting = [(Ball(vectors, np.arange(len(vectors))), np.arange(len(queries)))]
    while waiting:
        ball, asked = waiting.pop()
        bound = queries[asked] @ ball.centre + norms[asked] * ball.radius
        asked = asked[bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 >= kth[asked]]
        if not len(asked):
            continue
        if ball.halves:
            mean = queries[asked].mean(axis=0)
            waiting += [(half, asked) for half in sorted(ball.halves, key=lambda b: mean @ b.centre + norms[asked].mean() * b.radius)]
            continue
        scores = queries[asked] @ vectors[ball.rows].T
        scores[own_ids[asked][:, None] == ids[ball.rows]] = -np.inf
        both = np.concatenate([best[asked], scores], axis=1)
        best[asked] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        kth[asked] = np.maximum(kth[asked], best[asked].min(axis=1))
        query, place = np.nonzero((scores >= kth[asked][:, None]) & np.isfinite(scores))
        found.append((asked[query], ball.rows[place], scores[query, place]))
    query, row, score = (np.concatenate(parts) for parts in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3
    kept = score >= kth[query]
    return query[kept], row[kept], score[kept], kth


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best ``vectors`` for each of the ``queries``.

    Both have ``vec_id`` and ``vector``, an array of whole numbers as doubles;
    inner products must stay below 2**53 to be exact. A vector is no match for
    the query with its own id. Ties go to the smaller ``vec_id``. NULL vectors and those
    with a NULL ``vec_id`` or a NULL or non-finite component take no part; a query
    only meets vectors of its own length. Repeated rows count once, and different
    vectors under one ``vec_id`` all take part. Other columns are ignored.
    """
    sound = "vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    vectors, queries = (
        frame.select("vec_id", F.col("vector").cast("array<double>"), F.size("vector").alias("width")).filter(sound).distinct()
        for frame in (vectors, queries)
    )
    shards = max(1, math.ceil(vectors.count() / SHARD))
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)))
    keys = ["width", "shard", "block"]

    def both(left: pa.Table, right: pa.Table):
        width = (left if len(left) else right)["width"][0].as_py()
        ids, own = (t["vec_id"].to_numpy() for t in (left, right))
        least = right["least"].to_numpy() if "least" in right.column_names else np.full(len(right), -np.inf)
        if not len(left) or not len(right):
            return own, ids, np.zeros(0, int), np.zeros(0, int), np.zeros(0), least
        query, row, score, kth = search(_matrix(right["vector"], width), own, _matrix(left["vector"], width), ids, k, least)
        return own, ids, query, row, score, kth

    def first(left: pa.Table, right: pa.Table) -> pa.Table:
        own, *_, kth = both(left, right)
        return pa.table({"vec_id": pa.array(own, pa.int64()), "least": pa.array(kth, pa.float64())})

    def every(left: pa.Table, right: pa.Table) -> pa.Table:
        own, ids, query, row, score, _ = both(left, right)
        return pa.table({
            "query_id": pa.array(own[query], pa.int64()),
            "vec_id": pa.array(ids[row], pa.int64()),
            "score": pa.array(score.astype(np.int64)),
        })

    at_home = asked.withColumn("shard", F.col("block") % shards)
    near = dealt.withColumn("block", F.explode(F.expr(f"sequence(shard, greatest(shard, {blocks - 1}L), {shards}L)")))
    start = near.groupBy(*keys).cogroup(at_home.groupBy(*keys)).applyInArrow(first, "vec_id long, least double")
    start = start.groupBy("vec_id").agg(F.min("least").alias("least"))
    everywhere = cut_lineage(asked.join(start, "vec_id")).withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")))
    copies = dealt.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    found = copies.groupBy(*keys).cogroup(everywhere.groupBy(*keys)).applyInArrow(every, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
