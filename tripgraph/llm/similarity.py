"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

The shingles of the corpus have one global order, rarest first. A document can
only reach the similarity threshold with a partner that shares one of its
rarest shingles, so those few are the join keys; a document whose rare
shingles occur nowhere else is settled at once. The global order is cut into
fragments. Each fragment counts its part of a pair's overlap by itself, and
the parts are summed per pair.

Equal shingle sets count as one record. Groups of near copies are not expanded
into all pairs: every member is first compared with one leader per shared
shingle, the least edited text that has it, and only records that are then still in different components are
compared with each other. No link between different components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.llm import shared
from tripgraph.llm.words import mix, split_words, window_hashes
from tripgraph.operators.components import connected_components
from tripgraph.session import cut_lineage

_ORDER_MASK = np.uint64(0xFFFFFFFFFFFFFFFF << 16 & 0xFFFFFFFFFFFFFFFF)  # 48 bits are enough to order shingles


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, and each text's bounds in that array.

    A text of fewer than ``size`` words has its whole word sequence as its one shingle.
    """
    words = split_words(texts, lower=True)
    windows = window_hashes(words.hashes, size)
    sets, bounds = [], [0]
    for low, high in zip(words.bounds.tolist(), words.bounds[1:].tolist(), strict=False):
        if high - low >= size:
            grams = np.unique(windows[low : high - size + 1])
        elif high > low:
            grams = window_hashes(words.hashes[low:high], high - low) ^ np.uint64(high - low)
        else:
            grams = windows[:0]
        sets.append(grams)
        bounds.append(bounds[-1] + len(grams))
    return np.concatenate(sets) if sets else windows[:0], np.array(bounds)


def _records(documents: DataFrame, size: int, percent: int) -> DataFrame:
    # One numbered row per document: its set's size and hash, and its join keys and fragments if it can have partners.
    bits = shared.shard_bits(documents)
    frequency = shared.KeyTable(shared.new_folder(documents.sparkSession), bits)

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        grams, _ = shingle_sets(batch.column("text"), size)
        yield shared.packed_counts(grams & _ORDER_MASK, bits)

    shared.write_counts(shared.map_text(documents, count, shared.COUNTS_SCHEMA), frequency, least=2)

    def describe(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        grams, bounds = shingle_sets(batch.column("text"), size)
        seen = frequency.get(grams & _ORDER_MASK, default=1)
        content = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(size)), dtype=np.uint64)])
        keys, fragments, typical, unshared = [], [], [], []
        for low, high in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
            own, times = grams[low:high], seen[low:high]
            needed = (percent * len(own) + 99) // 100  # shingles any partner must share
            alone = int((times == 1).sum())
            unshared.append(alone)
            first = len(own) - needed + 1 - alone
            if first <= 0 or not len(own):
                keys.append(None)
                fragments.append(None)
                typical.append(None)
                continue
            order = np.argsort(times, kind="stable")[alone:]
            level = np.log2(times[order]).astype(np.int64)
            typical.append(float(np.log2(times).mean()))
            keys.append(own[order[:first]].view(np.int64))
            fragments.append(np.split(own[order].view(np.int64), np.searchsorted(level, np.arange(1, level[-1] + 1))))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array(np.diff(bounds)),
            "content": pa.array((content[bounds[1:]] - content[bounds[:-1]]).view(np.int64)),
            "unshared": pa.array(unshared),
            "typical": pa.array(typical, pa.float64()),
            "keys": pa.array(keys, pa.list_(pa.int64())),
            "fragments": pa.array(fragments, pa.list_(pa.list_(pa.int64()))),
        })

    schema = "doc_id long, n_shingles long, content long, unshared long, typical double, keys array<long>, fragments array<array<long>>"
    return cut_lineage(shared.map_text(documents, describe, schema).withColumn("row", F.monotonically_increasing_id()))


def _slack(n: Column, place: Column, percent: int) -> Column:
    # A pair that first meets in a shingle at this place of an n-shingle record overlaps in n - place at most.
    # That is enough for the threshold if the slack reaches percent times the other record's size.
    return n * 100 - place * (100 + percent)


def _links(pairs: DataFrame, records: DataFrame, percent: int) -> DataFrame:
    # Pairs (a, b, n_a, n_b) whose similarity reaches the threshold.
    parts = records.select("id", F.posexplode("fragments").alias("fragment", "grams"))
    left = parts.select(F.col("id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = parts.select(F.col("id").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    overlap = F.sum(F.size(F.array_intersect("grams_a", "grams_b")))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .groupBy("a", "b", "n_a", "n_b")
        .agg(overlap.alias("shared"))
        .filter(F.col("shared") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("shared")) * percent)
        .select("a", "b")
    )


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents(doc_id, text)``.

    Two documents link when their sets of ``size``-word shingles (letters A-Z
    folded) have a Jaccard similarity of at least ``percent`` / 100;
    ``component_id`` is the smallest ``doc_id`` reachable over links. NULL, empty
    and blank texts have no shingles and link with nothing. Other columns are
    ignored and an empty table gives an empty result. Repeated rows count once. If
    rows of one ``doc_id`` differ in text, one of the texts stands for it. A row
    without ``doc_id`` joins the group of its exact copies, or has no group.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    described = _records(documents, size, percent)
    classes = (
        described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("content", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.min_by("row", "doc_id").alias("row"))
    )
    records = cut_lineage(
        described.filter("keys IS NOT NULL")
        .join(classes.groupBy("id").agg(F.min("row").alias("row")), "row", "left_semi")
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "unshared", "typical", "keys", "fragments")
    )
    keys = records.select("id", "n", "typical", "unshared", F.posexplode("keys").alias("place", "gram"))
    slack = _slack(F.col("n"), F.col("unshared") + F.col("place"), percent)
    member = F.struct("typical", "id", "n", slack.alias("slack"))
    postings = cut_lineage(keys.select("gram", member.alias("a")))

    def pairs(candidates: DataFrame) -> DataFrame:
        enough = (F.col("a.slack") >= F.col("b.n") * percent) & (F.col("b.slack") >= F.col("a.n") * percent)
        return candidates.filter(enough).select(
            F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b")
        ).distinct()

    # The record with the most widespread shingles is the least edited of a group, hence near most of it.
    leaders = postings.groupBy("gram").agg(F.max("a").alias("b"))
    found = cut_lineage(_links(pairs(postings.join(leaders, "gram").filter("a.id != b.id")), records, percent))
    nodes = records.select("id")
    near = connected_components(found, nodes).select(F.col("id").alias("node"), "component")

    tagged = cut_lineage(postings.join(near, F.col("a.id") == F.col("node")).select("gram", "a", "component"))
    # A record goes on to another component only if that has a member it could link with.
    present = tagged.groupBy("gram", F.col("component").alias("other")).agg(
        F.min("a.n").alias("least"), F.max("a.slack").alias("most")
    )
    possible = (F.col("a.slack") >= F.col("least") * percent) & (F.col("most") >= F.col("a.n") * percent)
    lower = tagged.join(present, "gram").filter((F.col("component") < F.col("other")) & possible).select("gram", "a", F.col("other").alias("component"))
    across = lower.join(tagged.withColumnRenamed("a", "b"), ["gram", "component"])
    linked = cut_lineage(found.unionByName(_links(pairs(across), records, percent)))
    groups = connected_components(linked, nodes)

    labels = classes.join(groups, "id", "left").select(
        "content", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    return described.join(labels, ["content", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
