"""Balanced shards against the plain rule of longest processing time."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import pytest

from obligo.llm import sharding


def plain_loads(sizes, shards):
    heap = [0] * shards
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, heap[0] + size)
    return sorted(heap)


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_cells_dealt_together_like_one_by_one(shards):
    pick = random.Random(shards)
    for _ in range(50):
        cells = sorted(((pick.randint(1, 50), pick.choice([1, 2, 5, 40, 900])) for _ in range(12)), reverse=True)
        loads = [0] * shards
        for (size, count), (used, ends) in zip(cells, sharding.deal(cells, shards), strict=True):
            assert ends[-1] == count
            for shard, start, end in zip(used, [0, *ends], ends):
                loads[shard] += size * (end - start)
        assert sorted(loads) == plain_loads([size for size, count in cells for _ in range(count)], shards)


def check(rows, found, shards):
    """Slots without gaps, equal texts together; returns the bytes of each shard."""
    texts = defaultdict(set)
    for (i, text), r in zip(rows, found, strict=True):
        data = (text or "").encode()
        assert (r.doc_id, r.size, r.text_crc32) == (i, len(data) + 1, zlib.crc32(data))
        texts[text or ""].add(r.shard)
    assert all(len(s) == 1 for s in texts.values())
    loads = []
    for shard in range(shards):
        own = sorted((r.slot, -1 if r.doc_id is None else r.doc_id) for r in found if r.shard == shard)
        assert [slot for slot, _ in own] == list(range(len(own)))
        assert [i for _, i in own] == sorted(i for _, i in own)
        loads.append(sum(r.size for r in found if r.shard == shard))
    return loads


@pytest.mark.parametrize("cell", [sharding.CELL_GROUPS, 7])
def test_shards_match_plain_rule(spark, monkeypatch, cell):
    monkeypatch.setattr(sharding, "CELL_GROUPS", cell)
    pick = random.Random(4)
    # Invented texts; one is repeated in a fifth of the rows.
    texts = ["copied " * 3 if i % 5 == 0 else "x" * pick.randint(0, 60) + str(i % 300) for i in range(600)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, None), (7, ""), (None, "last"), (None, "last")]
    key = lambda r: (-1 if r[0] is None else r[0], zlib.crc32((r[1] or "").encode()))
    found = sharding.assign_shards(spark.createDataFrame([(*r, 1, "k") for r in rows],
                                                         "doc_id long, text string, shard int, key string"), 4)
    assert found.columns == ["doc_id", "size", "text_crc32", "shard", "slot"]
    loads = check(sorted(rows, key=key), sorted(found.collect(), key=lambda r: (
        -1 if r.doc_id is None else r.doc_id, r.text_crc32)), 4)
    sizes = Counter()
    for _, text in rows:
        sizes[text or ""] += len(text or "") + 1
    assert sorted(loads) == plain_loads(sizes.values(), 4)


def test_odd_documents(spark, odd_docs, no_docs):
    found = sharding.assign_shards(odd_docs, 8).collect()
    assert len(found) == odd_docs.count()
    assert sorted(r.slot for r in found if r.shard == found[0].shard)[0] == 0
    assert sharding.assign_shards(no_docs, 8).count() == 0
