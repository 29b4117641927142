"""Align the tokens of two tokenizers, and count how often each pair of tokens ends together.

Both tokenizers cover the same bytes. Where a token of each ends at the same
byte, the tokens since the last such place form a group, and the two that end
there are linked. Texts are cut before spaces into chunks that neither
tokenizer reads across, so a chunk is encoded once for a whole batch.

The ends of both sides are merged along the merge path: binary searches on its
diagonals cut the merge into pieces of equal work that do not depend on each
other. A pair of ends that a cut separates is put together again afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripgraph.llm import shared
from tripgraph.llm.packing import byte_letters
from tripgraph.llm.token_counts import PATTERN
from tripgraph.llm.words import is_space, utf8

PIECE_ENDS = 1 << 16  # token ends of both sides that one piece of the merge holds
TEXT_BYTES = 3 << 20  # text encoded at once; its tokens take many times as much memory
SPACE = "▁"  # stands for a space in the second vocabulary


def merge_path(a: np.ndarray, b: np.ndarray, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the merge of two sorted arrays into ``pieces`` of equal size: the cuts in ``a`` and in ``b``.

    Of equal values, the one in ``a`` comes first.
    """
    diagonal = np.linspace(0, len(a) + len(b), pieces + 1).astype(np.int64)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(diagonal), bool)
        first[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in two increasing arrays that hold equal values."""
    cuts = merge_path(a, b, max(1, (len(a) + len(b)) // PIECE_ENDS))
    found_a, found_b = [], []
    for low, high, left, right in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:], strict=False):
        # An end whose equal a cut moved to the next piece is the last one in a, and that equal the first in b.
        if left < len(b) and low and a[low - 1] == b[left]:
            found_a.append([low - 1])
            found_b.append([left])
        if high > low and right > left:
            at = np.minimum(np.searchsorted(b[left:right], a[low:high]), right - left - 1)
            same = np.flatnonzero(b[left:right][at] == a[low:high])
            found_a.append(same + low)
            found_b.append(at[same] + left)
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(found_a or empty).astype(np.int64), np.concatenate(found_b or empty).astype(np.int64)


def split_chunks(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut every text, with a space before it, into chunks; row ``i`` owns those from ``bounds[i]`` on.

    A chunk begins at a space that follows a visible character. White space
    outside ASCII counts as such, since byte-level splits run through it.
    """
    data, rows = utf8(pc.binary_join_element_wise(" ", column.cast(pa.string()).fill_null(""), ""))
    ahead = np.concatenate([np.zeros(3, np.uint8), data])
    three, two, one = (ahead[i : i + len(data)].astype(np.int32) for i in range(3))
    code = (three & 15) << 12 | (two & 63) << 6 | one & 63
    wide = (three >= 0xE0) & (
        (code == 0x1680) | (code >= 0x2000) & (code <= 0x200A) | np.isin(code, [0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
    )
    wide |= (two == 0xC2) & ((one == 0x85) | (one == 0xA0))
    begins = (data == 0x20) & ~is_space(one) & ~wide & ~((one >= 0x1C) & (one <= 0x1F))
    begins[rows[:-1]] = True
    starts = np.flatnonzero(begins)
    chunks = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    )
    return chunks.dictionary_encode(), np.searchsorted(starts, rows)


@dataclass
class Alignment:
    """Aligned chunks: all their tokens one after another, and where each chunk's tokens, groups and links lie.

    Each bounds array has one entry more than there are chunks. Chunks that the
    second tokenizer does not give back byte for byte are not ``whole`` and have
    no tokens.
    """

    whole: np.ndarray
    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    a_last: np.ndarray  # the last token of every group, on either side
    b_last: np.ndarray
    group_bounds: np.ndarray


class Aligner:
    """Encode chunks with a byte-level tokenizer (A) and a piece tokenizer (B), and align them."""

    def __init__(self, byte_json: str, piece_model: bytes):
        letters = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary = Tokenizer.from_str(byte_json).get_vocab(with_added_tokens=False)
        ranks = {bytes(letters[x] for x in token): number for token, number in vocabulary.items()}
        self.bytes_a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        size = self.pieces_b.vocab_size()
        names = [self.pieces_b.id_to_piece(i) for i in range(size)]
        self.text_b = [
            bytes([int(name[3:5], 16)]) if self.pieces_b.is_byte(i) else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        self.one_space = [names.index(SPACE)]
        self.length_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length_a[list(ranks.values())] = [len(token) for token in ranks]
        self.length_b = np.array([len(token) for token in self.text_b], np.int64)

    def align(self, chunks: list[bytes]) -> Alignment:
        """Align ``chunks``, each of which begins with a space."""
        texts = [chunk.decode() for chunk in chunks]
        b = [ids or self.one_space for ids in self.pieces_b.encode([text[1:] for text in texts], num_threads=1)]
        whole = np.ones(len(chunks), bool)
        if b"".join([self.text_b[i] for i in chain.from_iterable(b)]) != b"".join(chunks):
            whole[:] = [b"".join([self.text_b[i] for i in ids]) == chunk for ids, chunk in zip(b, chunks, strict=True)]
        a = [self.bytes_a.encode_ordinary(text) if fine else [] for text, fine in zip(texts, whole, strict=True)]
        b = [ids if fine else [] for ids, fine in zip(b, whole, strict=True)]
        a_bounds, b_bounds = (np.cumsum([0, *map(len, side)]) for side in (a, b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        a_last, b_last = common_ends(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        return Alignment(whole, a, b, a_bounds, b_bounds, a_last, b_last, np.searchsorted(a_last, a_bounds))


@lru_cache(maxsize=1)
def load_aligner(byte_json: str, piece_model: bytes) -> Aligner:
    """An aligner that a worker keeps from task to task."""
    return Aligner(byte_json, piece_model)


def _labels(found: Alignment) -> list[bytes]:
    # Each chunk's groups as text: A ids, a bar, B ids, a semicolon.
    count = len(found.a) + len(found.b)
    ids = np.array([b"%d" % i for i in range(max(found.a.max(initial=0), found.b.max(initial=0)) + 1)], object)
    last_a, last_b = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
    last_a[found.a_last], last_b[found.b_last] = 1, 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    parts = np.empty(2 * count, object)
    before = np.append(0, found.b_last + 1)
    place_a = 2 * (np.arange(len(found.a)) + before[group_a])
    place_b = 2 * (np.arange(len(found.b)) + np.append(found.a_last + 1, 0)[group_b])
    parts[place_a], parts[place_b] = ids[found.a], ids[found.b]
    parts[place_a + 1] = np.array([b",", b"|"], object)[last_a]
    parts[place_b + 1] = np.array([b",", b";"], object)[last_b]
    parts, bounds = parts.tolist(), (2 * (found.a_bounds + found.b_bounds)).tolist()
    return [b"".join(parts[low:high]) for low, high in zip(bounds, bounds[1:], strict=False)]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[bounds])


@dataclass
class PairCounts:
    """How often each pair of ids is linked in a corpus: sorted ``pairs`` (A id * ``width`` + B id) and ``counts``."""

    width: int
    pairs: np.ndarray
    counts: np.ndarray

    def of(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of every link, and whether no other pair with its B id has a higher one."""
        if not len(links):
            return links, links.astype(bool)
        most = np.zeros(self.width, np.int64)
        np.maximum.at(most, self.pairs % self.width, self.counts)
        count = self.counts[np.searchsorted(self.pairs, links)]
        return count, count == most[links % self.width]


def _chunked(batch: pa.RecordBatch, aligner: Aligner) -> tuple[Alignment, np.ndarray, np.ndarray, np.ndarray]:
    """A batch's aligned chunks, each text's run of them, and which texts have tokens."""
    column = batch.column("text")
    chunks, bounds = split_chunks(column)
    found, which = aligner.align(chunks.dictionary.to_pylist()), chunks.indices.to_numpy()
    filled = pc.fill_null(pc.greater(pc.binary_length(column), 0), False).to_numpy(zero_copy_only=False)
    return found, which, bounds, filled & (_sums(~found.whole[which], bounds) == 0)


def pair_counts(documents: DataFrame, byte_json: str, piece_model: bytes) -> PairCounts:
    """Count all linked pairs of ids in ``documents(text)``.

    One of two linked tokens ends with the other's bytes. So there are at most
    as many pairs as both vocabularies have bytes, whatever the corpus holds.
    """
    width = sentencepiece.SentencePieceProcessor(model_proto=piece_model).vocab_size()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_json, piece_model)
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in (part for whole in batches for part in shared.pieces(whole, size=TEXT_BYTES)):
            found, which, bounds, kept = _chunked(batch, aligner)
            uses = np.bincount(which[np.repeat(kept, np.diff(bounds))], minlength=len(found.whole))
            links = found.a[found.a_last] * width + found.b[found.b_last]
            pairs, place = np.unique(np.append(pairs, links), return_inverse=True)
            weight = np.append(counts, np.repeat(uses, np.diff(found.group_bounds)))
            counts = np.rint(np.bincount(place, weight)).astype(np.int64)
        used = counts > 0
        yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs[used]), "count": pa.array(counts[used])})

    found = documents.select("text").mapInArrow(run, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    table = found.toArrow().sort_by("pair")
    return PairCounts(width, table["pair"].to_numpy(), table["count"].to_numpy())


def align_tokens(documents: DataFrame, byte_json: str, piece_model: bytes) -> DataFrame:
    """Align both tokenizations of every text in ``documents(doc_id, text)``.

    ``byte_json`` is the content of a byte-level tokenizer file (A), which
    reads the text behind a space, and ``piece_model`` that of a piece model
    (B), which adds the space itself. Special tokens in a text are plain text.
    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups
    and of links, ``n_best`` (links whose pair is linked most often among the
    pairs with its B id, ties included), ``count_sum`` (the corpus-wide counts
    of all links, summed) and ``groups`` as ``a1,a2|b1;a3|b2,b3``. NULL and
    empty texts, and those that B does not give back byte for byte, have zeros
    and no groups. Repeated rows count each. Other columns are ignored.
    """
    counts = pair_counts(documents, byte_json, piece_model)
    spread = documents.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, known = load_aligner(byte_json, piece_model), spread.value
        for batch in (part for whole in batches for part in shared.pieces(whole, size=TEXT_BYTES)):
            found, which, bounds, kept = _chunked(batch, aligner)
            count, best = known.of(found.a[found.a_last] * known.width + found.b[found.b_last])
            n_groups = np.diff(found.group_bounds)
            each = {
                "n_a": np.diff(found.a_bounds), "n_b": np.diff(found.b_bounds), "n_groups": n_groups, "n_links": n_groups,
                "n_best": _sums(best, found.group_bounds), "count_sum": _sums(count, found.group_bounds),
            }
            labels, order = _labels(found), which.tolist()
            runs = zip(kept.tolist(), bounds.tolist(), bounds[1:].tolist(), strict=False)
            groups = [b"".join([labels[i] for i in order[low:high]])[:-1] if fine else b"" for fine, low, high in runs]
            totals = {name: pa.array(np.where(kept, _sums(value[which], bounds), 0)) for name, value in each.items()}
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id")} | totals | {"groups": pa.array(groups, pa.binary()).cast(pa.string())}
            )

    numbers = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {numbers}, groups string")


def alignment_digests(documents: DataFrame, byte_json: str, piece_model: bytes) -> DataFrame:
    """Every document's alignment with a digest of its groups; '' for documents without tokens."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_tokens(documents, byte_json, piece_model).withColumn("groups_sha256", digest).drop("groups")
