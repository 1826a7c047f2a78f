"""Hard negatives against all products, and the matrix product against NumPy's."""

import numpy as np
import pytest

from obligo.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score long, rank int"


def plain_negatives(rows, every, positives, kept):
    """Every anchor's hard negatives by plain integer products."""
    sound = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v):
            sound[i] = min(sound.get(i, (label, v)), (label, v))
    width = max(len(v) for _, v in sound.values())
    whole = {i: [int(np.floor(256 * x)) for x in np.float32(v).astype(float)] + [0] * (width - len(v))
             for i, (_, v) in sound.items()}
    out = set()
    for a in whole:
        if a % every:
            continue
        ranked = sorted((-min(2 ** 63 - 1, sum(x * y for x, y in zip(whole[a], v, strict=True))), i)
                        for i, v in whole.items() if i != a)
        own = [(i, -s) for s, i in ranked if sound[i][0] == sound[a][0]][:positives]
        for p, score in own:
            inside = [(i, -s) for s, i in ranked if sound[i][0] != sound[a][0] and 30 * score <= -100 * s <= 90 * score]
            out |= {(a, p, rank, i, score, s) for rank, (i, s) in enumerate(inside[:kept], 1)}
    return out


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (37, 65, 41), (64, 64, 64), (33, 130, 90)])
def test_strassen_equals_plain_product(monkeypatch, shape):
    monkeypatch.setattr(negatives, "SMALL_SIDE", 4)
    rng = np.random.default_rng(1)
    for most in (100, 2 ** 28):
        a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
        assert (negatives.strassen(a, b) == a @ b).all()
        assert (negatives.strassen(a.astype(object), b.astype(object)) == a @ b).all()


@pytest.mark.parametrize("case", ["spread", "copies"])
def test_matches_all_products(spark, monkeypatch, case):
    for name, value in (("BLOCK_ANCHORS", 20), ("TILE_ROWS", 37), ("SMALL_SIDE", 4)):
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 12))
    label = rng.integers(0, 4, 400)
    points = (centres[label] + 0.8 * rng.normal(size=(400, 12))).astype(np.float32)
    if case == "copies":
        points[100:240] = points[0]
    rows = [(i, [float(x) for x in p], int(n)) for i, (p, n) in enumerate(zip(points, label, strict=True))]
    rows += [(1000, None, 1), (1010, [float("nan")] * 12, 1), (1020, [None] * 12, 1), (1030, rows[3][1], None),
             (None, rows[0][1], 1), (1040, [], 2), (1050, [1.0, 2.0], 2), (1060, [1e17] * 3, 2), (1070, [1e6] * 12, 9),
             (10, rows[5][1], 3), rows[20]]
    df = spark.createDataFrame([(*r, 7, 8) for r in rows], SCHEMA)
    found = negatives.mine_negatives(df, lambda i: i % 10 == 0, positives=3, negatives=4)
    expected = plain_negatives(rows, 10, 3, 4)
    assert set(map(tuple, found.collect())) == expected and len(expected) > 200


def test_nothing_to_mine(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.5], 1, 7, 8), (1, [0.5, 0.5], 2, 7, 8)], SCHEMA)
    for df in (rows, rows.where("vec_id > 5"), rows.where("vec_id = 1")):
        assert negatives.mine_negatives(df, lambda i: i % 10 == 0).count() == 0
