"""Whitening and hard negatives against brute force, on made-up vectors."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from twinbook.llm import hard_negatives, whitening

SCHEMA = "vec_id long, label int, embedding array<float>, score string, n string"


def table(spark, rows, parts=3):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(parts)


def made(count, width, seed=1):
    random = np.random.default_rng(seed)
    return [(i, int(random.integers(3)), [float(x) for x in random.normal(0, 0.3, width).astype(np.float32)])
            for i in range(count)]


ODD = [(None, 1, [0.5] * 5), (900, None, [0.5] * 5), (901, 1, None), (902, 1, [0.1, None, 0.2, 0.3, 0.4]),
       (903, 1, [0.1, float("nan"), 0.2, 0.3, 0.4]), (904, 1, [float("-inf")] * 5)]


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 40), (64, 64, 64), (51, 20, 130)])
def test_strassen_products_are_exact(shape):
    random = np.random.default_rng(3)
    a = random.integers(-2 ** 28, 2 ** 28, (shape[0], shape[1]))
    b = random.integers(-2 ** 28, 2 ** 28, (shape[1], shape[2]))
    assert (hard_negatives.product(a, b) == a @ b).all()


def mined_by_hand(rows, every, positives=5, negatives=10):
    rows = {(k, l, tuple(np.floor(256 * np.array(v, float)).astype(int))) for k, l, v in rows}
    out = set()
    for k, label, x in rows:
        if k % every:
            continue
        score = {(q, m): int(np.dot(x, y)) for q, m, y in rows}
        best = sorted((-s, q) for (q, m), s in score.items() if m == label and q != k)[:positives]
        for against, p in best:
            fits = sorted((-s, q) for (q, m), s in score.items()
                          if m != label and -30 * against <= 100 * s <= -90 * against)[:negatives]
            out |= {(k, p, i + 1, q, -against, -s) for i, (s, q) in enumerate(fits)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE", (2, 7))            # heaps meet many tiles and blocks
    monkeypatch.setattr(hard_negatives, "ANCHORS", 5)
    rows = made(150, 5)
    rows += [(200 + i, 2, rows[3][2]) for i in range(12)]          # ties
    repeated = rows + rows[:40] + ODD                              # repeated rows count once
    found = hard_negatives.mine(table(spark, repeated), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == mined_by_hand(rows, 10)


def test_hard_negatives_of_few_or_no_rows(spark):
    none = hard_negatives.mine(table(spark, ODD), F.col("vec_id") >= 0)
    assert none.collect() == [] and none.columns[:4] == ["anchor_id", "positive_id", "rank", "negative_id"]
    assert hard_negatives.mine(table(spark, []), F.col("vec_id") >= 0).collect() == []
    few = table(spark, [(1, 0, [1.0, 0.0]), (2, 0, [1.0]), (3, 1, [0.5, 9.0]), (4, 1, [0.95]), (5, 1, [])])
    assert [(r.positive_id, r.negative_id, r.positive_score, r.negative_score)
            for r in hard_negatives.mine(few, F.col("vec_id") == 1).collect()] == [(2, 3, 65536, 32768)]


def test_entries_too_large_for_exact_scores_are_an_error(spark):
    rows = table(spark, [(1, 0, [1e30]), (2, 0, [1.0])])
    with pytest.raises(Exception, match="too large to compute with exactly"):
        hard_negatives.mine(rows, F.col("vec_id") == 2).collect()


def test_sums_of_products_equal_integer_products():
    random = np.random.default_rng(5)
    for count, top in ((1, 5), (64, 1), (200, 10 ** 6), (70, 2 ** 40)):
        values = random.integers(-top, top + 1, (count, 4))
        exact = values.astype(object)
        assert (whitening.products(values) == exact.T @ exact).all()


def test_whitening_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 50)
    rows = made(300, 5)
    rows += rows[:30]                                              # repeated rows count each time
    wrong = ODD[2:] + [(905, 1, [0.5] * 4), (906, 1, [])]
    out = whitening.whiten(table(spark, rows + wrong), origin=1_000_000, components=4).collect()
    x = np.floor(64 * np.array([v for _, _, v in rows], float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    assert {r.n for r in out} == {n} and len(out) == n
    expected = sorted((k, int(s)) for (k, _, _), s in zip(rows, ((n * x - total) ** 2).sum(axis=1)))
    assert sorted((r.vec_id, int(r.deviation)) for r in out) == expected
    white = np.array([r.whitened for r in out])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9 > out[0].identity_error
    spread = np.linalg.eigvalsh(np.cov((x - 1_000_000).T, bias=True))[::-1]
    assert np.allclose(out[0].explained, (spread / spread.sum())[:4], rtol=1e-9)


def test_whitening_leaves_out_directions_without_spread(spark):
    rows = [(i, 0, [i / 4, i / 2, 3.0]) for i in range(8)]
    out = whitening.whiten(table(spark, rows)).collect()
    assert all(len(r.whitened) == 1 and abs(r.explained[0] - 1) < 1e-12 for r in out)
    same = whitening.whiten(table(spark, rows[:1] * 3)).collect()
    assert [(r.n, int(r.deviation), r.whitened) for r in same] == [(3, 0, [])] * 3
    assert whitening.whiten(table(spark, [])).collect() == []
