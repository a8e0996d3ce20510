"""Bucket limits are optimal and batches keep every document once within the budget."""

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from paystar.llm.packing import best_limits, pack, word_count


def test_limits_waste_least(rng):
    for buckets in (1, 2, 3, 9):
        tops = np.array(sorted(rng.sample(range(90), 7)))
        counts = np.array([rng.randrange(1, 50) for _ in tops])
        waste = lambda limits: sum(int(n) * min(x for x in limits if x >= t) for t, n in zip(tops, counts))
        best = min(waste([*c, tops[-1]]) for k in range(min(buckets, 7)) for c in combinations(tops[:-1], k))
        found = best_limits(tops, counts, buckets)
        assert len(found) <= buckets and waste(found) == best


def test_batches(spark, rng):
    texts = [None, "", " a", "a b\nc"] + ["w " * rng.randrange(400) for _ in range(300)] + ["w " * 50] * 200 + ["long " * 20_000]
    docs = spark.createDataFrame([(i % 400, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, batch string")
    rows = pack(docs, word_count(F.col("text")), buckets=5, batch_tokens=1000).collect()
    assert sorted((r.document.doc_id, r.document.text or "") for r in rows) == sorted((i % 400, t or "") for i, t in enumerate(texts))
    assert all(r.n_tokens == len((r.document.text or "").split()) <= r.padded_tokens for r in rows)
    batches = {}
    for r in rows:
        batches.setdefault((r.padded_tokens, r.batch), []).append(r.slot)
    assert len({p for p, _ in batches}) <= 5
    for (padded, number), slots in batches.items():
        fit = max(1, 1000 // max(padded, 1))
        assert sorted(slots) == list(range(len(slots))) and len(slots) <= fit
        assert len(slots) == fit or (padded, number + 1) not in batches
    assert pack(docs.limit(0), F.lit(None)).count() == 0
