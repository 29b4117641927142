"""Remove passages that repeat an earlier document, word for word.

A passage is any run of ``size`` consecutive words. Every run has an anchor,
the least hash among its short phrases, so equal runs have equal anchors. Only
text around anchors that recur in the corpus is gathered, by anchor. There
each shard confirms which runs recur, compiles them into an Aho-Corasick
automaton over words and streams the gathered text through it to locate every
occurrence. Equal stretches of text travel once per batch, whatever number of
documents share them, and documents get their results back by row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.llm import shared
from tripgraph.llm.words import mix, split_words, window_hashes, within_rows
from tripgraph.session import cut_lineage

_PHRASE = 5  # words of an anchor
_NEVER = np.iinfo(np.int64).max
_ROWS = "batch string, shard long, lengths binary, words binary, first binary, last binary, uses binary, ids binary, places binary"


def _stretches(texts: pa.Array, size: int) -> tuple:
    # Runs of neighbouring windows with one anchor: their words, first window, length and anchor.
    words = split_words(texts)
    inside = within_rows(words, size)
    if not inside.any():
        return words, *(np.zeros(0, np.int64),) * 2, np.zeros(0, np.uint64)
    phrases = window_hashes(words.hashes, _PHRASE)
    choice = sliding_window_view(phrases, size - _PHRASE + 1).argmin(axis=1) + np.arange(len(inside))
    starts = np.flatnonzero(inside)
    anchors = choice[starts]
    new = np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(starts) != 1)])
    first = np.flatnonzero(new)
    return words, starts[first], np.diff(np.append(first, len(starts))), mix(phrases[anchors[first]])


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    # start, start + 1, ... for every run, one after another.
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _gather(documents: DataFrame, size: int, bits: int, recurring: shared.KeyTable) -> DataFrame:
    def gather(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, starts, lengths, anchors = _stretches(batch.column("text"), size)
        known = recurring.get(anchors) > 0
        starts, lengths, anchors = starts[known], lengths[known], anchors[known]
        if not len(starts):
            return
        row = words.rows()[starts]
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[row]
        windows = window_hashes(words.hashes, size)
        content = mix(windows[starts] ^ mix(windows[starts + lengths - 1] + lengths.astype(np.uint64)))
        # By shard, then equal text together, then document.
        shard = (anchors >> np.uint64(64 - bits)).astype(np.int64)
        order = np.lexsort((ids, content, shard))
        starts, lengths, shard, content, ids, row = (x[order] for x in (starts, lengths, shard, content, ids, row))
        head = np.flatnonzero(np.concatenate([[True], (content[1:] != content[:-1]) | (shard[1:] != shard[:-1])]))
        tail = np.append(head[1:], len(ids)) - 1
        use = np.repeat(np.arange(len(head)), tail - head + 1)
        cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
        name_of_batch = uuid.uuid4().hex
        for low, high in zip(cuts, cuts[1:], strict=False):
            a, b = use[low], use[high - 1] + 1
            picked = _spread(starts[head[a:b]], lengths[head[a:b]] + size - 1)
            parts = (
                lengths[head[a:b]].astype(np.uint8),
                (words.hashes[picked] >> np.uint64(32)).astype(np.uint32),
                ids[head[a:b]],
                ids[tail[a:b]],
                (use[low:high] - a).astype(np.uint32),
                ids[low:high],
                (starts[low:high] - words.bounds[row[low:high]]).astype(np.uint32),
            )
            yield pa.RecordBatch.from_pydict(
                {"batch": pa.array([name_of_batch]), "shard": pa.array([int(shard[low])])}
                | {name: pa.array([part.tobytes()], pa.binary()) for name, part in zip(("lengths", "words", "first", "last", "uses", "ids", "places"), parts, strict=True)}
            )

    return cut_lineage(shared.map_text(documents, gather, _ROWS))


def _array(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype) for x in column])


def _letters(words: np.ndarray) -> str:
    # Two letters per word from a small alphabet: an automaton's nodes search their children one by one.
    distinct, number = np.unique(words, return_inverse=True)
    base = int(np.ceil(np.sqrt(len(distinct))))
    return (np.stack([number // base, number % base], axis=1) + 1).astype("<u4").tobytes().decode("utf-32-le")


def _locate(size: int):
    def locate(group: pa.Table) -> pa.Table:
        """For every window gathered in a shard, the first document that has it, if another has it too."""
        lengths = _array(group["lengths"], np.uint8).astype(np.int64)
        words = _array(group["words"], np.uint32)
        spans = lengths + size - 1
        begins = np.cumsum(spans) - spans
        windows = _spread(begins, lengths)
        hashes = window_hashes(words.astype(np.uint64), size)[windows]
        order = np.argsort(hashes, kind="stable")
        head = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
        first = np.minimum.reduceat(np.repeat(_array(group["first"], np.int64), lengths)[order], head)
        last = np.maximum.reduceat(np.repeat(_array(group["last"], np.int64), lengths)[order], head)

        found = np.full(len(words), _NEVER)
        confirmed = np.flatnonzero(first != last)
        if len(confirmed):
            text = _letters(words)
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for number, at in zip(confirmed.tolist(), (2 * windows[order[head[confirmed]]]).tolist(), strict=True):
                automaton.add_word(text[at : at + 2 * size], number)
            automaton.make_automaton()
            for low in range(0, len(begins), 4096):
                high = min(low + 4096, len(begins))
                start, end = int(begins[low]), int(begins[high - 1] + spans[high - 1])
                hits = np.array(list(automaton.iter(text[2 * start : 2 * end])), np.int64).reshape(-1, 2)
                hits = hits[hits[:, 0] % 2 == 1]
                found[hits[:, 0] // 2 + start - size + 1] = first[hits[:, 1]]
        counts = [int(np.frombuffer(x.as_buffer(), np.uint8).sum()) for x in group["lengths"]]
        parts = np.split(found[windows], np.cumsum(counts)[:-1])
        return pa.table({"batch": group["batch"], "shard": group["shard"], "found": pa.array([part.tobytes() for part in parts], pa.binary())})

    return locate


def _repeats(gathered: pa.Table, located: pa.Table) -> pa.Table:
    """Give every document of one batch the places of its windows that an earlier document has."""
    owners, all_places = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    found = located.sort_by("shard")["found"]
    for row, there in zip(gathered.sort_by("shard").to_pylist(), found, strict=True):
        lengths = np.frombuffer(row["lengths"], np.uint8).astype(np.int64)
        uses, ids, places = (np.frombuffer(row[k], t) for k, t in (("uses", np.uint32), ("ids", np.int64), ("places", np.uint32)))
        begins = np.cumsum(lengths) - lengths
        first = np.frombuffer(there.as_buffer(), np.int64)[_spread(begins[uses], lengths[uses])]
        owner = np.repeat(ids, lengths[uses])
        repeated = first < owner
        owners.append(owner[repeated])
        all_places.append(_spread(places.astype(np.int64), lengths[uses])[repeated].astype(np.uint32))
    owner, place = np.concatenate(owners), np.concatenate(all_places)
    order = np.argsort(owner, kind="stable")
    owner, place = owner[order], place[order]
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
    parts = np.split(place, first[1:]) if len(first) else []
    return pa.table({"doc_id": pa.array(owner[first], pa.int64()), "places": pa.array([x.tobytes() for x in parts], pa.binary())})


def remove_repeated_passages(documents: DataFrame, size: int = 13) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``documents(doc_id, text)``.

    A word goes if it lies in a run of ``size`` words that also stands in a
    document with a smaller ``doc_id``; runs are judged on the given texts, not
    on what is left of them. ``kept`` holds the other words, joined by one space.
    Words are compared exactly, by 32 bits of hash each. NULL, empty and short
    texts lose nothing, nor do rows without ``doc_id``. Repeated rows get equal
    results; rows of one ``doc_id`` that differ in text lose the places found in
    any of them. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    bits = shared.shard_bits(documents)
    recurring = shared.KeyTable(shared.new_folder(documents.sparkSession), bits, dtype=np.uint8)

    def anchors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield shared.packed_counts(_stretches(batch.column("text"), size)[3], bits)

    shared.write_counts(shared.map_text(documents, anchors, shared.COUNTS_SCHEMA), recurring, least=2)
    gathered = _gather(documents.filter("doc_id IS NOT NULL"), size, bits, recurring)
    located = gathered.select("batch", "shard", "lengths", "words", "first", "last").groupBy("shard").applyInArrow(
        _locate(size), "batch string, shard long, found binary"
    )
    places = (
        gathered.select("batch", "shard", "lengths", "uses", "ids", "places")
        .groupBy("batch")
        .cogroup(located.groupBy("batch"))
        .applyInArrow(_repeats, "doc_id long, places binary")
        .groupBy("doc_id")
        .agg(F.collect_list("places").alias("places"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shared.pieces(batch):
                totals, removed, kept = [], [], []
                for text, places in zip(part.column("text").to_pylist(), part.column("places").to_pylist(), strict=True):
                    words = (text or "").encode().split()
                    totals.append(len(words))
                    gone = np.zeros(len(words) + 1, np.int64)
                    if places:
                        starts = np.frombuffer(b"".join(places), np.uint32).astype(np.int64)
                        starts = starts[starts + size <= len(words)]
                        np.add.at(gone, starts, 1)
                        np.add.at(gone, starts + size, -1)
                        stays = np.cumsum(gone)[:-1] == 0
                        words = [word for word, stay in zip(words, stays.tolist(), strict=True) if stay]
                    removed.append(totals[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_words": pa.array(totals, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "kept": pa.array(kept, pa.string()),
                })

    schema = "doc_id long, n_words long, n_removed long, kept string"
    return documents.join(places, "doc_id", "left").mapInArrow(cut, schema)


def passage_digests(documents: DataFrame, size: int = 13) -> DataFrame:
    """Word counts per document and a SHA-256 digest of the words that stay."""
    return remove_repeated_passages(documents, size).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
