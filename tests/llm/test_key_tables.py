"""Key tables of many shards: lookups must not depend on how many files a worker may open."""

from __future__ import annotations

import resource

import numpy as np
import pytest

from tripgraph.llm import shared


@pytest.fixture
def few_files():
    soft, hard = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (256, hard))
    yield
    resource.setrlimit(resource.RLIMIT_NOFILE, (soft, hard))


@pytest.mark.parametrize("mapped", [shared.MAPPED_SHARDS, 50])
def test_two_thousand_shards(tmp_path, few_files, monkeypatch, mapped):
    monkeypatch.setattr(shared, "MAPPED_SHARDS", mapped)
    keys = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 40_000, np.uint64) * np.uint64(2))
    values = np.arange(1, len(keys) + 1, dtype=np.uint32)
    table = shared.KeyTable(str(tmp_path), 11)
    shards, cuts = shared.by_shard(keys, 11)
    assert len(shards) > 2_000
    for shard, low, high in zip(shards.tolist(), cuts, cuts[1:], strict=False):
        table.write(shard, keys[low:high], values[low:high])
    for _ in range(2):
        mixed = np.random.default_rng(2).permutation(len(keys))
        assert (table.get(keys[mixed]) == values[mixed]).all()
        assert not table.get(keys + np.uint64(1)).any()
