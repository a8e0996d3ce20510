"""Mined negatives are those that comparing all rows gives, and packed products are exact."""

import math

import numpy as np
import pytest

from paystar.llm import negatives


def brute(rows, positives, few):
    best = {}
    for i, v, label, _ in rows:
        if None not in (i, v, label) and all(c is not None and math.isfinite(c) for c in v):
            v = [math.floor(256 * c) for c in v]
            best[i] = min(best.get(i, (v, label)), (v, label))
    out = []
    for a, (v, label) in best.items():
        if a % 10 == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, kind == label) for i, (w, kind) in best.items() if i != a)
            for p, positive, _ in [s for s in scored if s[2]][:positives]:
                close = [(n, i) for n, i, same in scored if not same and 80 * -p <= 100 * -n <= 100 * -p][:few]
                out += [(a, positive, r, i, -p, -n) for r, (n, i) in enumerate(close, 1)]
    return sorted(out)


@pytest.mark.parametrize("most", [1, 100, 5000, 10**7, 2**30])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(most)
    a, b = rng.integers(-most, most + 1, (7, 5)), rng.integers(-most, most + 1, (11, 5))
    longest = int(max((a * a).sum(1).max(), (b * b).sum(1).max()))
    packed = negatives.Packed(b, longest)
    assert (packed.scores(a) == a @ b.T).all()
    assert packed.per > 1 or most > 100


def test_matches_brute_force(spark, rng, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 120)
    monkeypatch.setattr(negatives, "SCORES", 500)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, .1) for c in rng.choice(centres)], rng.randrange(3), "x") for i in range(500)]
    rows += [(500 + i, rows[3][1], i % 2, None) for i in range(40)]  # copies: many ties
    rows += [(900, None, 1, None), (910, [1.0, None], 1, ""), (920, [math.nan] * 6, 1, ""), (930, [math.inf] * 6, 1, ""), (None, [1.0] * 6, 1, ""), (935, [1.0] * 6, None, ""),
             (940, [0.5], 1, ""), (950, [], 1, ""), (960, [0.0] * 6, 2, ""), (970, [-9.0] * 6, 7, ""), (10, [9.0] * 6, 1, ""), (10, [9.0] * 6, 1, "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank string")
    for positives, few in ((5, 5), (2, 1)):
        got = sorted(map(tuple, negatives.hard_negatives(df, "vec_id % 10 = 0", positives, few).collect()))
        assert got == brute(rows, positives, few) and got
    assert negatives.hard_negatives(df.limit(0), "vec_id % 10 = 0").count() == 0
    assert negatives.hard_negatives(df.where("vec_id < 10"), "vec_id % 10 = 0").count() == len(brute(rows[:10], 5, 5))
