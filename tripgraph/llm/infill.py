"""Turn texts into fill-in-the-middle examples: prefix, suffix and middle behind markers.

Texts are cut at two random unit boundaries. A unit is a word with the white
space before it; white space at the end of a text is a unit of its own. Fixed
blocks over the text bytes hold their numbers of units and characters in a
Fenwick tree: a descent finds the block with a cut, and only that block is
searched for the exact place.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.llm import shared
from tripgraph.llm.words import is_space, utf8

BLOCK_BYTES = 512
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class TextBlocks:
    """Units and characters of a text column, counted per fixed block of its bytes.

    ``data`` holds the texts one after another and ``rows`` where each begins
    and ends. Units and characters are numbered through all texts.
    """

    def __init__(self, data: np.ndarray, rows: np.ndarray):
        size = -(-len(data) // BLOCK_BYTES) * BLOCK_BYTES
        space = is_space(data)
        ends = np.zeros(size, bool)
        ends[: len(data) - 1] = ~space[:-1] & space[1:]
        ends[rows[1:][np.diff(rows) > 0] - 1] = True
        first = np.zeros(size, bool)
        first[: len(data)] = (data & 0xC0) != 0x80
        self.marks = np.stack([ends, first]).reshape(2, -1, BLOCK_BYTES)
        below = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(self.marks.sum(axis=2), axis=1)], axis=1)
        node = np.arange(below.shape[1])
        self.tree = below - below[:, node - (node & -node)]

    def counts(self, place: np.ndarray) -> np.ndarray:
        """Units that end, and characters that begin, before each byte position."""
        block, inside = np.divmod(place, BLOCK_BYTES)
        total = self._within(np.minimum(block, self.marks.shape[1] - 1), inside)
        while block.any():
            total += self.tree[:, block]
            block = block & (block - 1)
        return total

    def _within(self, block: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return (self.marks[:, block] & (np.arange(BLOCK_BYTES) < inside[:, None])).sum(axis=2)

    def find(self, unit: np.ndarray) -> np.ndarray:
        """The byte position behind each unit, counting from 1; 0 for unit 0."""
        block, left = np.zeros_like(unit), unit.copy()
        step = 1 << (self.tree.shape[1] - 1).bit_length()
        while step := step >> 1:
            ahead = np.minimum(block + step, self.tree.shape[1] - 1)
            units = self.tree[0, ahead]
            go = (ahead == block + step) & (units < left)
            block, left = np.where(go, ahead, block), np.where(go, left - units, left)
        reached = np.cumsum(self.marks[0, np.minimum(block, self.marks.shape[1] - 1)], axis=1) >= left[:, None]
        return np.where(unit > 0, block * BLOCK_BYTES + reached.argmax(axis=1) + 1, 0)


def _examples(batch: pa.RecordBatch, seed: int, rate: int, suffix_first: int) -> pa.RecordBatch:
    ids = batch.column("doc_id").to_pylist()
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    chance = np.array(list(struct.iter_unpack(">4I", digests)), np.int64)
    data, rows = utf8(batch.column("text"))
    units, chars = np.zeros(len(ids), np.int64), np.zeros((2, len(ids)), np.int64)
    cuts = np.zeros((2, len(ids)), np.int64)
    if len(data):
        blocks = TextBlocks(data, rows)
        before, start = blocks.counts(rows)
        units = np.diff(before)
        chosen = np.sort(chance[:, :2] % (units + 1)[:, None], axis=1).T
        # The end of the unit before a text is where the text begins, or where the empty texts before it stand.
        cuts = np.where(chosen > 0, np.stack([blocks.find(before[:-1] + k) for k in chosen]), rows[:-1])
        at = np.stack([blocks.counts(place)[1] for place in cuts])
        chars = np.stack([at[0] - start[:-1], at[1] - at[0]])
    forms, outputs = [], []
    whole = data.tobytes()
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    for i, (low, high) in enumerate(zip(rows.tolist(), rows[1:].tolist(), strict=False)):
        text = whole[low:high]
        if not text or chance[i, 2] % 100 >= rate or any(mark in text for mark in marks):
            forms.append("plain")
            outputs.append(text)
            continue
        one, two = (cuts[:, i] - low).tolist()
        prefix, suffix = marks[0] + text[:one], marks[1] + text[two:]
        forms.append("spm" if chance[i, 3] % 100 < suffix_first else "psm")
        ahead = suffix + prefix if forms[-1] == "spm" else prefix + suffix
        outputs.append(ahead + marks[2] + text[one:two])
    plain = np.array([form == "plain" for form in forms], bool)
    return pa.RecordBatch.from_pydict({
        "doc_id": batch.column("doc_id"),
        "n": pa.array(units),
        "form": pa.array(forms, pa.string()),
        "prefix_chars": pa.array(chars[0], mask=plain),
        "middle_chars": pa.array(chars[1], mask=plain),
        "output": pa.array(outputs, pa.binary()).cast(pa.string()),
    })


def fill_in_middle(documents: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Format ``rate`` per cent of ``documents(doc_id, text)`` as fill-in-the-middle examples.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (characters), and ``output``. The form ``psm`` writes
    prefix, suffix, middle and ``spm`` suffix, prefix, middle, each behind its
    marker; ``suffix_first`` per cent of the examples are ``spm``. The rest is
    ``plain``: the text alone, with NULL lengths. So are empty and NULL texts
    (output is empty) and texts that contain a marker. Cuts and forms depend on
    ``seed`` and ``doc_id`` only, so rows with one id, or without one, draw
    alike. Other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield _examples(batch, seed, rate, suffix_first)

    columns = documents.select(F.col("doc_id").cast("long"), "text")
    return shared.map_text(
        columns, work, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""

    def part(mark: str, following: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(mark), F.lit(2)), F.lit(following), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    psm = F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE))
    spm = F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def example_digests(documents: DataFrame) -> DataFrame:
    """Every example's form and lengths, with digests of the output and of the text restored from it."""
    examples = fill_in_middle(documents)
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
