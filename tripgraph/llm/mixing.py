"""Mix text sources to target weights by weighted sampling without replacement.

Efraimidis-Spirakis sampling: every document gets an exponential random key
scaled by its quality weight, and each source takes its documents in key order
until its word budget is spent. Whole passes over a source come before that
selection. Random numbers come from the document id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.operators.ordering import number_rows, running_sum
from tripgraph.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``, one row per source.

    ``weights`` repeat over the sources in code point order, NULL last. The
    targets share ``budget`` times all words by weight; none exceeds ``most``
    times its source, and what it leaves over is shared again by weight.
    """
    order = [F.col("source").isNull(), F.col("source")]
    numbered = number_rows(sizes, order, "place").withColumn("limit", F.col("source_size") * most)
    cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    numbered = numbered.withColumn("weight", F.get(cycle, F.col("place") % len(weights)))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        # A source whose share passes its limit stays at the limit; the rest share what remains.
        over = F.col("weight") * share > F.col("limit")
        now = numbered.agg(
            F.count_if(over).alias("full"),
            F.sum(F.when(over, F.col("limit")).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if now["full"] == full or not now["open"]:
            break
        full, share = now["full"], (budget * total - now["fixed"]) / now["open"]
    return numbered.select("source", "source_size", F.least(F.col("weight") * share, "limit").alias("target"))


def word_counts(documents: DataFrame) -> DataFrame:
    """``documents`` with their number of words as ``size`` instead of the text; empty and NULL texts have 0."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.withColumn("size", size).drop("text")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document a mix takes.

    ``documents(doc_id, text, source, quality)``: see :func:`mix_sizes`, which
    this runs on the texts' word counts. Other columns are ignored.
    """
    sized = word_counts(documents.select("doc_id", "text", "source", "quality"))
    return mix_sizes(sized, weights, budget, most, seed)


def mix_sizes(
    sized: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document a mix takes, from the documents' sizes.

    ``sized(doc_id, size, source, quality)``: a document with twice the
    ``quality`` tends to be picked earlier; NULL or non-positive quality counts
    as 1. Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` of
    the source and ``taken``, which counts every pass. A source's last document
    may be taken in part, so that the source meets its target. Empty and NULL
    texts have size 0 and give nothing. Other columns are ignored.
    """
    quality = F.when(F.col("quality") > 0, F.col("quality").cast("double")).otherwise(1.0)
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = cut_lineage(sized.select("doc_id", "source", "size", (-F.log(chance) / quality).alias("key")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, budget, most)

    ranked = running_sum(sized, [F.col("source").isNull(), "source", "key", "doc_id"], "size", "reached")
    begins = ranked.groupBy("source").agg(F.min(F.col("reached") - F.col("size")).alias("begin"))
    plan = targets.join(begins, targets["source"].eqNullSafe(begins["source"])).select(targets["*"], "begin")
    passes = F.floor(F.col("target") / F.col("source_size"))
    left = F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")
    before = F.col("reached") - F.col("size") - F.col("begin")
    part = F.greatest(F.lit(0), F.least("size", F.col("left") - before))
    plan = plan.withColumn("passes", F.coalesce(passes, F.lit(0))).withColumn("left", left).withColumnRenamed("source", "of")
    return ranked.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes") + part).cast("long").alias("taken")
    )
