"""Hashed words and word windows of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than space and the controls 0x09-0x0D.
Every word gets a 64-bit hash that depends on its bytes alone, so equal words
have equal hashes in every task. Hashes come from random odd multipliers per
byte position, generated from a fixed seed; two different words collide with a
chance near 2**-54.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20  # text bytes hashed at once; bounds the scratch arrays

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(count: int, seed: int = 0) -> np.ndarray:
    """The first ``count`` odd random multipliers of a seeded sequence."""
    steps = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * _GOLDEN) | np.uint64(1)


_BYTE_VALUES = multipliers(256, seed=1)
_BYTE_VALUES[_IS_SPACE] = 0
_LOWERED = _BYTE_VALUES.copy()
_LOWERED[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]


@dataclass
class Words:
    """The words of a text column: row ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.

    ``starts`` and ``ends`` are byte positions in ``data``, the column's UTF-8 bytes.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def rows(self) -> np.ndarray:
        """The row number of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes stand between words."""
    return _IS_SPACE[data]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and where each row begins and the last one ends; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[rows[0] : rows[-1]], rows - rows[0]


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text column begins and ends, from the bytes and rows that :func:`utf8` gives."""
    inside = np.append(~_IS_SPACE[data], False)
    first, last = inside.copy(), inside[:-1] & ~inside[1:]
    first[1:] &= ~inside[:-1]
    first[rows[:-1]] = inside[rows[:-1]]
    filled = rows[1:][np.diff(rows) > 0] - 1
    last[filled] = inside[filled]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _cuts(data: np.ndarray) -> list[int]:
    # Piece ends, each moved on to the next space so that no word is cut.
    cuts, at = [0], 0
    while at < len(data):
        at = min(at + PIECE_BYTES, len(data))
        while at < len(data):
            spaces = np.flatnonzero(_IS_SPACE[data[at : at + 4096]])
            if len(spaces):
                at += int(spaces[0])
                break
            at = min(at + 4096, len(data))
        cuts.append(at)
    return cuts


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split every text of ``column`` into hashed words; NULL counts as an empty text.

    ``lower`` folds the letters A-Z before hashing.
    """
    data, rows = utf8(column)
    values = _LOWERED if lower else _BYTE_VALUES
    hashes, starts, ends = [], [], []
    table = multipliers(1024, seed=2)
    for low, high in zip(cuts := _cuts(data), cuts[1:], strict=False):
        piece = data[low:high]
        inside = ~_IS_SPACE[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        breaks = rows[np.searchsorted(rows, low) : np.searchsorted(rows, high)] - low
        first[breaks] = inside[breaks]
        begin = np.flatnonzero(first)
        if not len(begin):
            continue
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[breaks[breaks > 0] - 1] = inside[breaks[breaks > 0] - 1]
        lengths = np.diff(np.append(begin, len(piece)))
        if lengths.max() > len(table):
            table = multipliers(int(lengths.max()), seed=2)
        place = np.arange(begin[0], len(piece)) - np.repeat(begin, lengths)
        hashes.append(mix(np.add.reduceat(values[piece[begin[0] :]] * table[place], begin - begin[0])))
        starts.append(begin + low)
        ends.append(np.flatnonzero(last) + low + 1)
    empty = np.zeros(0, np.int64)
    starts = np.concatenate(starts) if starts else empty
    return Words(
        np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
        np.searchsorted(starts, rows),
        starts,
        np.concatenate(ends) if ends else empty,
        data,
    )


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive words; runs may cross rows (see ``window_rows``)."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for place, factor in enumerate(multipliers(size, seed=3)):
        total += hashes[place : place + count] * factor
    return mix(total)


def within_rows(words: Words, size: int) -> np.ndarray:
    """Which runs of ``size`` words lie within one row."""
    rows = words.rows()
    count = max(0, len(rows) - size + 1)
    return rows[:count] == rows[size - 1 : size - 1 + count]
