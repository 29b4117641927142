"""Sorted key tables too large to broadcast: written by tasks, memory-mapped by workers.

Tasks count hashed keys over the whole corpus. Each Arrow batch first sums its
own keys, so a key that a third of all rows share reaches the shuffle once per
batch. Every shard of the key range then becomes one sorted file in the shared
checkpoint folder, which survives the loss of an executor.
"""

from __future__ import annotations

import mmap
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.session import checkpoint_dir

BATCH_BYTES = 8 << 20  # text handled at once inside a task
SHARD_BYTES = 16 << 20  # text per shard of a key table

# From Python 3.13 on, a mapped file needs no open file. Before, it does, and workers may open about 1,000.
_UNTRACKED = {"trackfd": False} if sys.version_info >= (3, 13) else {}
MAPPED_SHARDS = 4_000 if _UNTRACKED else 50  # shards of a table that a worker keeps mapped


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of text, whole rows only."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for low, high in zip(cuts, cuts[1:], strict=False):
        if high > low:
            yield batch.slice(low, high - low)


def shard_bits(documents: DataFrame, column: str = "text") -> int:
    """Bits of a key that name its shard, so that shards keep one size as the text grows."""
    size = documents.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(3, int(np.ceil(np.log2(max(1, size / SHARD_BYTES)))))


def pack(sorted_keys: np.ndarray) -> bytes:
    """Sorted keys as byte planes of their differences, which Spark's shuffle then compresses."""
    steps = np.diff(sorted_keys, prepend=np.zeros(1, sorted_keys.dtype))
    return steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def unpack(blob: bytes, dtype: type = np.uint64) -> np.ndarray:
    """The keys given to :func:`pack`."""
    planes = np.frombuffer(blob, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)


def by_shard(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that sorted ``keys`` fall in, and where each begins and ends."""
    shards = (keys >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(shards, prepend=-1))
    return shards[first], np.append(first, len(keys))


def packed_counts(keys: np.ndarray, bits: int, kind: int = 0) -> pa.RecordBatch:
    """Count ``keys`` and pack them, one row per shard, for :func:`write_counts`."""
    unique, counts = np.unique(keys, return_counts=True)
    shards, cuts = by_shard(unique, bits)
    spans = list(zip(cuts, cuts[1:], strict=False))
    return pa.RecordBatch.from_pydict({
        "kind": pa.array(np.full(len(shards), kind, np.int32)),
        "shard": pa.array(shards),
        "keys": pa.array([pack(unique[a:b]) for a, b in spans], pa.binary()),
        "counts": pa.array([counts[a:b].astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in spans], pa.binary()),
    })


COUNTS_SCHEMA = "kind int, shard long, keys binary, counts binary"


def merge_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sum the packed counts of one shard: sorted keys and their totals."""
    keys = np.concatenate([unpack(x.as_buffer()) for x in table["keys"]])
    counts = np.concatenate([
        np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T).view("<u8").ravel()
        for x in table["counts"]
    ])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def new_folder(spark: SparkSession) -> str:
    """A new folder name inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables-{uuid.uuid4().hex}"


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write one array; a repeated attempt replaces the file with equal content."""
    store, root = _filesystem(folder)
    store.create_dir(root, recursive=True)
    draft = f"{root}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).data)
    store.move(draft, f"{root}/{name}")


def map_array(folder: str, name: str, dtype: type) -> np.ndarray:
    """Memory-map a saved array; a shard that nobody wrote is empty.

    A store that cannot be mapped is read through an unnamed local file, which
    goes when the worker ends.
    """
    store, root = _filesystem(folder)
    info = store.get_file_info(f"{root}/{name}")
    if info.type == fs.FileType.NotFound or not info.size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        with open(f"{root}/{name}", "rb") as local:
            return _mapped(local.fileno(), dtype)
    with tempfile.TemporaryFile() as local, store.open_input_stream(f"{root}/{name}") as source:
        while block := source.read(1 << 22):
            local.write(block)
        local.flush()
        return _mapped(local.fileno(), dtype)


def _mapped(file: int, dtype: type) -> np.ndarray:
    return np.frombuffer(mmap.mmap(file, 0, access=mmap.ACCESS_READ, **_UNTRACKED), dtype)


class KeyTable:
    """Look up values by 64-bit key in a folder of sorted shards."""

    def __init__(self, folder: str, bits: int, name: str = "0", dtype: type = np.uint32):
        self.folder, self.bits, self.name, self.dtype = folder, bits, name, dtype
        self._open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def write(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        save_array(self.folder, f"{self.name}-{shard}.keys", keys.astype(np.uint64))
        save_array(self.folder, f"{self.name}-{shard}.values", values.astype(self.dtype, copy=False))

    def get(self, keys: np.ndarray, default: int = 0) -> np.ndarray:
        """The value of every key, ``default`` for those not in the table."""
        order = np.argsort(keys)
        wanted = keys[order]
        found = np.zeros(len(keys), self.dtype)
        if default:
            found[:] = default
        shards, cuts = by_shard(wanted, self.bits)
        for shard, low, high in zip(shards.tolist(), cuts, cuts[1:], strict=False):
            if shard not in self._open:
                if len(self._open) >= MAPPED_SHARDS:
                    del self._open[next(iter(self._open))]
                self._open[shard] = (
                    map_array(self.folder, f"{self.name}-{shard}.keys", np.uint64),
                    map_array(self.folder, f"{self.name}-{shard}.values", self.dtype),
                )
            have, values = self._open[shard]
            if len(have):
                at = np.minimum(np.searchsorted(have, wanted[low:high]), len(have) - 1)
                hit = have[at] == wanted[low:high]
                found[low:high][hit] = values[at[hit]]
        result = np.empty_like(found)
        result[order] = found
        return result


def write_counts(packed: DataFrame, table: KeyTable, least: int = 1) -> None:
    """Sum packed counts per shard and save the keys counted at least ``least`` times."""

    def save(group: pa.Table) -> pa.Table:
        keys, counts = merge_counts(group)
        kept = counts >= least
        shard = group["shard"][0].as_py()
        table.write(shard, keys[kept], np.minimum(counts[kept], np.iinfo(table.dtype).max))
        return pa.table({"shard": [shard], "saved": [int(kept.sum())]})

    packed.groupBy("shard").applyInArrow(save, "shard long, saved long").agg(F.sum("saved")).collect()


def map_text(
    documents: DataFrame, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str, size: int = BATCH_BYTES
) -> DataFrame:
    """Run ``work`` over parts of every batch that hold about ``size`` bytes of the text column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, size=size):
                yield from work(part)

    return documents.mapInArrow(run, schema)
