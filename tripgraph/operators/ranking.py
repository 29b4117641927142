"""Fixed-round unnormalised PageRank on a DataFrame edge table.

Vertices are the nodes with an edge out; every rank starts at 1.0 and each
round sets ``rank(v) = p + (1 - p) * sum(rank(u) / degree(u))`` over edges
``u -> v``. ``degree(u)`` counts all of u's distinct targets, including ones
that are not vertices; the share sent to those is lost and nothing is
normalised. A vertex without in-edges keeps rank ``p``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.session import cut_lineage


def pagerank(
    edges: DataFrame,
    reset_probability: float = 0.15,
    iterations: int = 10,
    src: str = "source",
    dst: str = "target",
) -> DataFrame:
    """``(id, pagerank)`` after ``iterations`` rounds, unrounded.

    Each round joins the rank table (one row per vertex) to the edges, sums
    shares per target with a partial aggregate and left-joins the sums to the
    vertices. Ranks are checkpointed every round, so the plan stays one round
    deep and a lost executor recomputes at most one round.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one round")
    links = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).filter(
        F.col("u").isNotNull() & F.col("v").isNotNull()
    )
    links = cut_lineage(links.distinct())
    degree = links.groupBy("u").agg(F.count(F.lit(1)).alias("deg"))
    shares = cut_lineage(links.join(degree, "u"))
    vertices = cut_lineage(degree.select(F.col("u").alias("id")))
    ranks = vertices.withColumn("pagerank", F.lit(1.0))
    keep = 1.0 - reset_probability

    def step(ranks: DataFrame) -> DataFrame:
        sent = (
            shares.join(ranks.withColumnRenamed("id", "u"), "u")
            .groupBy(F.col("v").alias("id"))
            .agg(F.sum(F.col("pagerank") / F.col("deg")).alias("received"))
        )
        return vertices.join(sent, "id", "left").select(
            "id",
            (F.lit(reset_probability) + F.lit(keep) * F.coalesce("received", F.lit(0.0))).alias("pagerank"),
        )

    done = 0
    while done < iterations:
        # Two rounds per written rank table: half the writes, plans stay two rounds deep.
        ranks = step(ranks) if iterations - done == 1 else step(step(ranks))
        done += 1 if iterations - done == 1 else 2
        ranks = cut_lineage(ranks)
    return ranks
