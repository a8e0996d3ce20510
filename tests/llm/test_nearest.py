"""The search returns what comparing every query with every row returns."""

import math

import pytest

from paystar.llm import nearest


def brute(rows, k):
    best = {}
    for i, v, _ in rows:
        if i is not None and v is not None and all(c is not None and math.isfinite(c) for c in v):
            v = [math.floor(1024 * c) for c in v]
            best[i] = min(best.get(i, v), v)
    out = []
    for q in best:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(best[q], v)), i) for i, v in best.items() if i != q)[:k]
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_matches_brute_force(spark, rng, monkeypatch, share):
    monkeypatch.setattr(nearest, "SHARE", share)
    monkeypatch.setattr(nearest, "SHARED_QUERIES", 20)
    monkeypatch.setattr(nearest, "SCORES", 2000)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 150)
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, .1) for c in rng.choice(centres)], "x") for i in range(500)]
    rows += [(500 + i, rows[3][1], None) for i in range(40)]
    rows += [(900, None, None), (910, [1.0, None], ""), (920, [math.nan] * 6, ""), (930, [math.inf] * 6, ""), (None, [1.0] * 6, ""),
             (940, [0.5], ""), (950, [], ""), (960, [0.0] * 6, ""), (10, [9.0] * 6, ""), (10, [9.0] * 6, "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    for k in (10, 1):
        assert sorted(map(tuple, nearest.top_products(df, "vec_id % 10 = 0", k).collect())) == brute(rows, k)
    few = rows[:4]
    assert sorted(map(tuple, nearest.top_products(spark.createDataFrame(few, df.schema), "vec_id % 10 = 0").collect())) == brute(few, 10)
    assert nearest.top_products(df.limit(0), "vec_id % 10 = 0").count() == 0
