"""Token counts that follow edits: only the text around an edit is encoded again.

A text is cut into leaves at single spaces between two visible characters. The
tokenizer's own split never crosses such a space, so a leaf's count does not
depend on its neighbours. A segment tree keeps the sums. An edit merges the
leaves that it touches into the first of them and updates that leaf's path.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgraph.llm import shared

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512

_CUT = re.compile(r"(?<=\S) (?=\S)")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-pair encoding from the content of a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranked", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


class TokenTree:
    """Leaf lengths of one text and a segment tree of their token counts."""

    def __init__(self, text: str, encoding: tiktoken.Encoding):
        self.text, self.encoding = text, encoding
        cuts, at = [0], LEAF_CHARS
        while cut := _CUT.search(text, at):
            cuts.append(cut.start())
            at = cut.start() + LEAF_CHARS
        self.lengths = np.diff([*cuts, len(text)])
        self.width = 1 << max(0, len(self.lengths) - 1).bit_length()
        self.sums = np.zeros(2 * self.width, np.int64)
        self.sums[self.width : self.width + len(self.lengths)] = [
            self._count(a, b) for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)
        ]
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
        self.encoded = 0  # characters encoded again since the tree was built

    def _count(self, low: int, high: int) -> int:
        return len(self.encoding.encode_ordinary(self.text[low:high]))

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def edit(self, start: int, length: int, new: str) -> None:
        """Replace ``length`` characters from ``start`` by ``new``; both are cut to the text's end."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        ends = np.cumsum(self.lengths)
        # A cut looks at one character on either side, so a leaf is touched from two characters away.
        first = min(int(np.searchsorted(ends, start - 1)), len(ends) - 1)
        last = min(int(np.searchsorted(ends, end + 2)), len(ends) - 1)
        low = int(ends[first] - self.lengths[first])
        self.text = self.text[:start] + new + self.text[end:]
        high = int(ends[last]) + len(new) - (end - start)
        self.lengths[first : last + 1] = 0
        self.lengths[first] = high - low
        self.encoded += high - low
        for leaf in range(first, last + 1):
            node = self.width + leaf
            change = (self._count(low, high) if leaf == first else 0) - self.sums[node]
            while node and change:
                self.sums[node] += change
                node //= 2


def count_after_edits(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token counts of ``documents(doc_id, text, edits)`` before and after their edits.

    ``edits`` is an array of ``struct<start, length, text>``, applied in order,
    each to the text that the one before left; positions count code points.
    Returns ``doc_id``, ``tokens_before``, ``tokens_after``, ``chars_after`` and
    ``chars_encoded_again``. NULL texts are empty, NULL edits are none, and NULL
    fields of an edit are 0 or empty. Other columns are ignored. ``ranks_path``
    names a byte-pair rank file; by default ``byte_bpe_50k.tiktoken`` in the
    folder ``TOKENIZER_DIR``.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    made: list[tiktoken.Encoding] = []

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if not made:
            made.append(load_encoding(ranks.value))
        rows = []
        for text, edits in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist(), strict=True):
            tree = TokenTree(text or "", made[0])
            before = tree.total
            for edit in edits or []:
                if edit:
                    tree.edit(edit["start"] or 0, edit["length"] or 0, edit["text"] or "")
            rows.append((before, tree.total, len(tree.text), tree.encoded))
        names = ("tokens_before", "tokens_after", "chars_after", "chars_encoded_again")
        columns = {name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(names)}
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | columns)

    schema = "doc_id long, tokens_before long, tokens_after long, chars_after long, chars_encoded_again long"
    return shared.map_text(documents.select(F.col("doc_id").cast("long"), "text", "edits"), work, schema)
