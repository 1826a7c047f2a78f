"""Exact top-k search against all products, with small pages and blocks."""

import numpy as np
import pytest

from obligo.llm import metric_tree

SCHEMA = "vec_id long, embedding array<float>, label int, score long"


def plain_top(rows, k):
    """Every fifth id's best others by integer products."""
    kept = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            kept[i] = min(kept.get(i, v), v)
    width = max(map(len, kept.values()))
    whole = {i: [int(np.floor(256 * x)) for x in np.float32(v).astype(float)] + [0] * (width - len(v)) for i, v in kept.items()}
    out = set()
    for q in whole:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("case", ["spread", "copies"])
def test_matches_all_products(spark, monkeypatch, case):
    for name, value in (("PAGE_ROWS", 60), ("LEAF_ROWS", 8), ("CELLS", 9), ("BLOCK_QUERIES", 30)):
        monkeypatch.setattr(metric_tree, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    points = (centres[rng.integers(0, 6, 500)] + 0.2 * rng.normal(size=(500, 12))).astype(np.float32)
    if case == "copies":
        points[100:350] = points[0]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(1000, None), (1005, [float("nan")] * 12), (1010, [None] * 12), (None, rows[0][1]), (1015, []),
             (1020, [1.0, 2.0]), (1025, [1e6] * 12), (5, rows[5][1])]
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], SCHEMA)
    found = metric_tree.top_k(df, lambda i: i % 5 == 0, k=4)
    assert set(map(tuple, found.collect())) == plain_top(rows, 4)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.5], 1, 2), (1, [0.5, 0.5], 1, 2)], SCHEMA)
    assert list(map(tuple, metric_tree.top_k(two, lambda i: i % 5 == 0).collect())) == [(0, 1, 1, 49152)]
    assert metric_tree.top_k(two.where("vec_id > 5"), lambda i: i % 5 == 0).count() == 0
    assert metric_tree.top_k(two, lambda i: i > 5).count() == 0
