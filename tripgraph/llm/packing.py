"""Pack tokenized documents into training sequences of one length with little padding.

Only lengths matter for packing, and there are at most as many as a sequence
has tokens. So the documents are counted per length, the plan is made from
those counts, and every document finds its place from its rank among the
documents of its length.

The plan looks for exact complements: a long piece leaves a gap, and a single
length, a pair or a triple that sums to the gap fills it, as often as all of
them are available. What is left over is packed best fit, longest first.
"""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tripgraph.llm import shared
from tripgraph.llm.words import utf8, word_spans
from tripgraph.operators.ordering import number_rows
from tripgraph.session import cut_lineage

CAPACITY = 2048
END = 0  # the id behind every document
KEPT_WORDS = 400_000  # encoded words that a task keeps before it starts afresh


def byte_letters() -> dict[int, str]:
    """The visible letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, encoded when first asked for.

    For a lower-casing tokenizer that drops white space, so that a text has the
    tokens of its words.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.split = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.letters = byte_letters()
        self.parts: dict[str, list[int]] = {}

    def _part(self, part: str) -> list[int]:
        if part not in self.parts:
            shown = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            self.parts[part] = [token.id for token in self.tokenizer.model.tokenize(shown)]
        return self.parts[part]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > KEPT_WORDS:
            self.clear()
            self.parts.clear()
        text = word.decode()
        if not text.isprintable() or any(token in text for token in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            # str.lower() has a second small sigma for word ends, which the tokenizer does not know.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            parts = [text] if text.isalpha() else self.split(text)
            ids = [token for part in parts for token in self._part(part)]
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Encode ``documents(doc_id, text)`` and cut them into pieces that fit a sequence.

    ``tokenizer_json`` is the content of a tokenizer file. A document is its
    token ids and the id ``end``; only one longer than ``capacity`` is cut.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids`` (binary, little-endian 32-bit). An empty or NULL
    text is one piece with ``end`` alone. Other columns are ignored.
    """
    stop = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds(tokenizer_json)
        for batch in batches:
            for part in shared.pieces(batch):
                yield encode(part, known)

    def encode(batch: pa.RecordBatch, known: WordIds) -> pa.RecordBatch:
        data, rows = utf8(batch.column("text"))
        starts, ends = word_spans(data, rows)
        spans = np.stack([starts, ends], axis=1).ravel()
        # Every second slice is a word, the others are the space between.
        slices = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), max(0, len(spans) - 1), [None, pa.py_buffer(spans.astype(np.int64)), pa.py_buffer(data)]
        )
        words = slices.take(pa.array(np.arange(0, len(slices), 2))).dictionary_encode()
        distinct = [known[word] for word in words.dictionary.to_pylist()]
        which, bounds = words.indices.to_numpy().tolist(), np.searchsorted(starts, rows).tolist()
        texts = [b"".join([distinct[i] for i in which[a:b]]) + stop for a, b in zip(bounds, bounds[1:], strict=False)]
        row, piece, ids = [], [], []
        for i, text in enumerate(texts):
            for number, at in enumerate(range(0, len(text), 4 * capacity)):
                row.append(i)
                piece.append(number)
                ids.append(text[at : at + 4 * capacity])
        piece = np.array(piece, np.int32)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())),
            "piece": pa.array(piece),
            "start": pa.array(piece.astype(np.int64) * capacity),
            "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
            "ids": pa.array(ids, pa.binary()),
        })

    columns = documents.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class Complements:
    """Available lengths, indexed by the sums of one, two and three of them."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        there = (self.left > 0).astype(np.float64)
        self.pairs = np.rint(np.convolve(there, there)[: len(there)]).astype(np.int64)  # ordered pairs per sum

    def take(self, lengths: list[int]) -> int:
        """Take the combination as often as it is available; 0 if it is not."""
        need = Counter(lengths)
        times = int(min(self.left[length] // uses for length, uses in need.items()))
        for length, uses in need.items() if times else ():
            self.left[length] -= times * uses
            if not self.left[length]:
                there = (self.left > 0).astype(np.int64)
                self.pairs[length:] -= 2 * there[: len(there) - length]
                self.pairs[2 * length : 2 * length + 1] -= 1
        return times

    def fill(self, gap: int, parts: int) -> Iterator[list[int]]:
        """Combinations of ``parts`` lengths, one to three, that sum to ``gap``, those with long pieces first."""
        if parts == 1 and self.left[gap]:
            yield [gap]
        if parts == 2:
            for first in np.flatnonzero(self._second(gap))[::-1].tolist():
                if 2 * first >= gap:
                    yield [first, gap - first]
        if parts == 3:
            for first in np.flatnonzero((self.left[: gap + 1] > 0) & (self.pairs[gap::-1] > 0))[::-1].tolist():
                for second in np.flatnonzero(self._second(gap - first))[::-1].tolist():
                    if first >= second >= gap - first - second:
                        yield [first, second, gap - first - second]

    def _second(self, gap: int) -> np.ndarray:
        return (self.left[: gap + 1] > 0) & (self.left[gap::-1] > 0)


def _exact(stock: Complements, capacity: int) -> Iterator[tuple[int, list[int]]]:
    if stock.left[capacity]:
        yield stock.take([capacity]), [capacity]
    for length in range(capacity - 1, 0, -1):
        for parts in (1, 2, 3):
            # Short pieces come several at once, so that the fill can complete them.
            for copies in range(capacity // length, 0, -1):
                gap = capacity - copies * length
                if gap > parts * length:
                    break
                fills = stock.fill(gap, parts)
                while stock.left[length] >= copies and (fill := next(fills, None)):
                    if times := stock.take([length] * copies + fill):
                        yield times, [length] * copies + fill
                        fills = stock.fill(gap, parts)


def _best_fit(left: np.ndarray, capacity: int) -> Iterator[tuple[int, list[int]]]:
    # Sequences with equal content are one entry: how many there are, and the lengths in each.
    open_by_gap: dict[int, list[tuple[int, list[int]]]] = {capacity: []}
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            gap = min((gap for gap, entries in open_by_gap.items() if gap >= length and entries), default=capacity)
            entries = open_by_gap[gap]
            have, content = entries.pop() if entries else (count, [])
            copies = min(gap // length, count)
            used = min(have, count // copies)
            if have > used and content:
                entries.append((have - used, content))
            open_by_gap.setdefault(gap - copies * length, []).append((used, content + [length] * copies))
            count -= used * copies
    for entries in open_by_gap.values():
        yield from entries


@dataclass
class PackingPlan:
    """Where the pieces go, in order of their length: each run of equal pieces fills equal sequences.

    Piece ``k`` of a run goes to sequence ``base + k // copies``, behind
    ``offset`` tokens and its ``k % copies`` equals.
    """

    first: np.ndarray
    length: np.ndarray
    copies: np.ndarray
    base: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of the pieces with these ranks among all, shortest first."""
        run = np.searchsorted(self.first, rank, side="right") - 1
        number, equal = np.divmod(rank - self.first[run], self.copies[run])
        return self.base[run] + number, self.offset[run] + equal * self.length[run]


def plan_sequences(counts: np.ndarray, capacity: int) -> PackingPlan:
    """Plan sequences for ``counts[length]`` pieces of every length from 1 to ``capacity``.

    Where long pieces abound, exact fills use up short ones that the others
    need. If best fit alone then takes fewer sequences, its plan is the one.
    """
    stock = Complements(counts)
    recipes = list(_exact(stock, capacity))
    recipes += _best_fit(stock.left, capacity)
    recipes = min(recipes, list(_best_fit(counts, capacity)), key=lambda plan: sum(times for times, _ in plan))
    following = np.cumsum(counts) - counts
    runs, base = [], 0
    for times, lengths in recipes:
        offset = 0
        for length, copies in Counter(lengths).items():
            runs.append((following[length], length, copies, base, offset))
            following[length] += times * copies
            offset += length * copies
        base += times
    return PackingPlan(*np.array(sorted(runs), np.int64).reshape(-1, 5).T, sequences=base)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ...)``.

    No sequence holds more than ``capacity`` tokens, and its pieces follow each
    other without a gap. Lengths must be from 1 to ``capacity``. Repeated rows
    are pieces of their own. All columns travel with the pieces, so leave out
    wide ones and join them later. Only the number of pieces per length, at
    most ``capacity`` rows, reaches the driver.
    """
    pieces = cut_lineage(pieces)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        if not 0 < (length or 0) <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit")
        counts[length] = count
    plan = plan_sequences(counts, capacity)
    rank = "rank_by_length"
    names = pieces.columns
    others = [name for name in names if name not in ("length", "doc_id", "piece")]
    ranked = number_rows(pieces, ["length", "doc_id", "piece", *others], rank)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.place(batch.column(rank).to_numpy())
            kept = {name: batch.column(name) for name in names}
            yield pa.RecordBatch.from_pydict(kept | {"sequence_id": pa.array(sequence), "offset": pa.array(offset)})

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ranked.mapInArrow(work, StructType([*pieces.schema.fields, *added]))


def filled_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of every sequence, from pieces packed with their ``ids``."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(inside, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_digests(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences and a checksum of its ids."""
    pieces = token_pieces(documents, tokenizer_json)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
