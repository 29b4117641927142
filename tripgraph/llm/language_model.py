"""An interpolated modified Kneser-Ney bigram model, counted in Spark and memory-mapped by workers.

The model is a set of sorted hash arrays in the shared checkpoint folder: words,
word pairs, contexts and continuation counts. Word ids hold 32 bits at most, so
a vocabulary may have up to four billion words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.llm import shared
from tripgraph.llm.words import mix, split_words
from tripgraph.session import cut_lineage

END = mix(np.array([0xE0D], np.uint64))[0]  # the token after the last word of a text
_WORD = np.dtype([("count", "<u8"), ("rank", "<u4")])
_CONTEXT = np.dtype([("total", "<u8"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4")])
_TALLY = ("once", "twice", "thrice", "four", "distinct")
_TALLY_SCHEMA = ", ".join(f"{name} long" for name in _TALLY)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def _tally(counts: np.ndarray) -> dict[str, list[int]]:
    return dict(zip(_TALLY, ([int((counts == n).sum())] for n in (1, 2, 3, 4)), strict=False)) | {"distinct": [len(counts)]}


def _discounts(tally: dict[str, int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more; small corpora that lack some counts use 0.75."""
    n = [tally[name] or 0 for name in _TALLY[:4]]
    if not all(n):
        return np.array([0, 0.75, 0.75, 0.75])
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0, *(min(max(d, 0.05), k) for k, d in zip((1, 2, 3), found, strict=True))])


@dataclass
class LanguageModel:
    """A trained model; ``score`` runs it over texts."""

    words: shared.KeyTable
    pairs: shared.KeyTable
    contexts: shared.KeyTable
    follows: shared.KeyTable
    rank_bits: int
    tokens: int  # N
    vocabulary: int  # V
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    distinct_pairs: int
    word_rest: float  # probability that the continuation distribution leaves to a uniform word

    def ids(self, tokens: np.ndarray, found: np.ndarray) -> np.ndarray:
        return _ids(tokens, found, self.words.bits, self.rank_bits)

    def probabilities(self, tokens: np.ndarray, found: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The probability of every token after the one before it; ``starts`` mark first tokens of texts."""
        width = self.words.bits + self.rank_bits
        known = found["count"] > 0
        ids = self.ids(tokens, found)
        follows = np.where(known, self.follows.get(ids << np.uint64(64 - width)), 0).astype(np.float64)
        kept = np.maximum(follows - self.word_discounts[np.minimum(follows, 3).astype(int)], 0)
        lower = kept / max(1, self.distinct_pairs) + self.word_rest / (self.vocabulary + 1)

        before = np.roll(ids, 1)
        before[starts] = (1 << width) - 1
        seen = np.roll(known, 1)
        seen[starts] = True
        context = self.contexts.get(before << np.uint64(64 - width))
        count = np.where(known & seen, self.pairs.get(_pair_keys(before, ids, width)), 0).astype(np.float64)
        total = np.where(seen, context["total"], 0).astype(np.float64)
        kept = np.maximum(count - self.pair_discounts[np.minimum(count, 3).astype(int)], 0)
        rest = sum(self.pair_discounts[k] * context[name] for k, name in ((1, "once"), (2, "twice"), (3, "more")))
        return np.where(total > 0, (kept + rest * lower) / np.maximum(total, 1), lower)

    def score(self, documents: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """``(doc_id, n_tokens, n_known, base_score, score)`` for every row of ``documents(doc_id, text)``.

        Scores are log10 probabilities of the whole text and its end;
        ``base_score`` is that of single words with additive ``smoothing``. NULL
        and empty texts consist of their end. Other columns are ignored.
        """
        floor = self.tokens + smoothing * (self.vocabulary + 1)

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            tokens, bounds = _tokens(batch.column("text"))
            found = self.words.get(tokens)
            starts = bounds[:-1]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(np.diff(bounds)),
                "n_known": pa.array(np.add.reduceat((found["count"] > 0).astype(np.int64), starts)),
                "base_score": pa.array(np.add.reduceat(np.log10((found["count"] + smoothing) / floor), starts)),
                "score": pa.array(np.add.reduceat(np.log10(self.probabilities(tokens, found, starts)), starts)),
            })

        schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
        return shared.map_text(documents.select(F.col("doc_id").cast("long"), "text"), work, schema)


def _ids(tokens: np.ndarray, found: np.ndarray, bits: int, rank_bits: int) -> np.ndarray:
    return (tokens >> np.uint64(64 - bits) << np.uint64(rank_bits)) | found["rank"].astype(np.uint64)


def _pair_keys(before: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
    return before << np.uint64(64 - width) | ids << np.uint64(64 - 2 * width)


def train(documents: DataFrame) -> LanguageModel:
    """Count a model over every text of ``documents(text)``; an empty table gives a uniform model."""
    documents = documents.select("text")
    bits = shared.shard_bits(documents)
    folder = shared.new_folder(documents.sparkSession)
    words = shared.KeyTable(folder, bits, "words", _WORD)
    pairs = shared.KeyTable(folder, bits, "pairs", np.uint32)
    contexts = shared.KeyTable(folder, bits, "contexts", _CONTEXT)
    follows = shared.KeyTable(folder, bits, "follows", np.uint32)

    def count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield shared.packed_counts(_tokens(batch.column("text"))[0], bits)

    def save_words(group: pa.Table) -> pa.Table:
        keys, counts = shared.merge_counts(group)
        values = np.zeros(len(keys), _WORD)
        values["count"], values["rank"] = counts, np.arange(len(keys))
        words.write(group["shard"][0].as_py(), keys, values)
        return pa.table({"distinct": [len(keys)], "total": [int(counts.sum())]})

    sizes = (
        shared.map_text(documents, count_words, shared.COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(save_words, "distinct long, total long")
        .agg(F.max("distinct"), F.sum("distinct"), F.sum("total"))
        .first()
    )
    largest, vocabulary, total = (value or 0 for value in sizes)
    rank_bits = int(largest).bit_length() + 1  # the id of all ones stays free for the start of a text
    width = bits + rank_bits
    if width > 32:
        raise ValueError("the vocabulary has more words than 32-bit ids can name")

    def count_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens, bounds = _tokens(batch.column("text"))
        ids = _ids(tokens, words.get(tokens), bits, rank_bits)
        before = np.roll(ids, 1)
        before[bounds[:-1]] = (1 << width) - 1
        yield shared.packed_counts(_pair_keys(before, ids, width), bits)

    def save_pairs(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        keys, counts = shared.merge_counts(group)
        pairs.write(shard, keys, np.minimum(counts, np.iinfo(np.uint32).max))
        before = keys >> np.uint64(64 - width)
        first = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        stats = np.zeros(len(first), _CONTEXT)
        stats["total"] = np.add.reduceat(counts, first)
        for name, chosen in (("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
            stats[name] = np.add.reduceat(chosen.astype(np.int64), first)
        contexts.write(shard, before[first] << np.uint64(64 - width), stats)
        packed = shared.packed_counts(keys << np.uint64(width) >> np.uint64(64 - width) << np.uint64(64 - width), bits)
        table = pa.Table.from_batches([packed])
        for name, (value,) in _tally(counts).items():
            table = table.append_column(name, pa.array([value] + [0] * (len(table) - 1)))
        return table

    def save_follows(group: pa.Table) -> pa.Table:
        keys, counts = shared.merge_counts(group)
        follows.write(group["shard"][0].as_py(), keys, counts)
        return pa.table(_tally(counts))

    sums = [F.sum(name).alias(name) for name in _TALLY]
    counted = cut_lineage(
        shared.map_text(documents, count_pairs, shared.COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(save_pairs, f"{shared.COUNTS_SCHEMA}, {_TALLY_SCHEMA}")
    )
    pair_tally = counted.agg(*sums).first().asDict()
    word_tally = counted.groupBy("shard").applyInArrow(save_follows, _TALLY_SCHEMA).agg(*sums).first().asDict()
    word_discounts = _discounts(word_tally)
    once, twice, distinct = (word_tally[name] or 0 for name in ("once", "twice", "distinct"))
    taken = word_discounts[1] * once + word_discounts[2] * twice + word_discounts[3] * (distinct - once - twice)
    distinct_pairs = pair_tally["distinct"] or 0
    return LanguageModel(
        words, pairs, contexts, follows, rank_bits, total, vocabulary, _discounts(pair_tally), word_discounts,
        distinct_pairs, taken / distinct_pairs if distinct_pairs else 1.0,
    )


def held_out_scores(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Score all texts with a model of those whose ``crc32(doc_id) % folds`` is not 0.

    Adds ``held_out`` and ``train_tokens``, the number of tokens the model has read.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    model = train(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
