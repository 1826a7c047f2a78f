"""SimHash groups against a plain fingerprint and an all-pairs comparison of small tables."""

import re

import numpy as np
import pytest
import xxhash

from obligo.llm import simhash
from obligo.llm.components import connected_components


def plain_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(patterns):
    """Sets of patterns connected by differences of at most two bits."""
    left, groups = set(patterns), []
    while left:
        group, open_ = set(), [left.pop()]
        while open_:
            x = open_.pop()
            group.add(x)
            near = {y for y in left if (x ^ y).bit_count() <= 2}
            left -= near
            open_ += near
        groups.append(frozenset(group))
    return set(groups)


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprints_and_groups_of_odd_documents(odd_docs, no_docs):
    rows = odd_docs.collect()
    want = {}
    for r in rows:
        want.setdefault(signed(plain_fingerprint(r.text)), []).append(r.doc_id)
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == len(rows)
    assert sorted((r.fingerprint, str(r.doc_id)) for r in found) == sorted((f, str(i)) for f, ids in want.items() for i in ids)
    least = {f: min(i for g in [group] for x in g for i in want[signed(x)] if i is not None) if any(
        i is not None for x in group for i in want[signed(x)]) else None
        for group in plain_groups([f % (1 << 64) for f in want]) for f in map(signed, group)}
    assert all(r.component_id == least[r.fingerprint] for r in found)
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("node_limit", [simhash.NODE_LIMIT, 64])
def test_links_connect_what_all_pairs_connect(spark, node_limit):
    rng = np.random.default_rng(node_limit)
    seeds = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = np.array([(1 << int(i)) | (1 << int(j)) for i, j in rng.integers(0, 64, (40, 2))], np.uint64)
    patterns = {int(x) for x in np.concatenate([seeds, *(seeds ^ f for f in flips), rng.integers(0, 1 << 63, 99, dtype=np.uint64)])}
    df = spark.createDataFrame([(signed(x),) for x in patterns], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.near_links(df, 2, node_limit)).collect()}
    groups = {}
    for x in patterns:
        groups.setdefault(roots.get(signed(x), signed(x)), set()).add(x)
    assert {frozenset(g) for g in groups.values()} == plain_groups(patterns)


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1002), (1002, 1001), (5000, 5000)],
                                  "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert all(roots[i] == 0 for i in range(1, 301)) and roots[1002] == roots[1001] == 1000


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.keep_one_of_each(odd_docs)
    groups = {r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert kept.columns == odd_docs.columns
    assert sorted(map(str, groups)) == sorted(str(r.doc_id) for r in kept.collect())
    assert simhash.keep_one_of_each(no_docs).count() == 0
