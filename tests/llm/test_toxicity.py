"""Gradients are right, and a model learns made-up insults from labels of whole texts."""

import numpy as np
from pyspark.sql import functions as F

from paystar.llm.recurrent import WIDTH, Network, window_starts
from paystar.llm.toxicity import learn, score_toxicity


def test_gradients():
    rng = np.random.default_rng(1)
    net = Network.fresh({})
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    x = rng.standard_normal((5, 3, 6 * WIDTH)).astype(np.float32)
    real = np.array([[1, 1, 1], [1, 1, 1], [1, 0, 1], [1, 0, 1], [1, 0, 0]], np.float32)[..., None]
    grads, d_x = net.gradients(x, real, lambda z: np.ones_like(z))
    for place, analytic in [(net.weights[k], grads[k]) for k in ("out", "attend", "ahead", "back")] + [(x, d_x)]:
        for at in rng.integers(0, place.size, 12):
            old, move = place.flat[at], 1e-2
            place.flat[at] = old + move
            up = net.forward(x, real).sum()
            place.flat[at] = old - move
            down = net.forward(x, real).sum()
            place.flat[at] = old
            assert abs((up - down) / (2 * move) - analytic.flat[at]) < 5e-3


def test_windows_cover_every_word():
    for n in range(300):
        starts = window_starts(n)
        assert {i for s in starts for i in range(s, min(n, s + 64))} == set(range(n))


def test_learns_and_handles_odd_rows(spark, rng):
    vocab, rude = [f"w{i}" for i in range(400)], ["blorp", "snarg"]  # made-up words
    def text(toxic):
        words = [rng.choice(vocab) for _ in range(rng.randrange(5, 400))]
        for _ in range(1 + len(words) // 80 if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(rude).title()
        return " ".join(words)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0), "s") for i in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    net = learn(df.where("doc_id < 900").unionAll(df.limit(1).withColumn("toxic", F.lit(None).cast("int"))))
    got = score_toxicity(df.where("doc_id >= 900"), net).collect()
    assert np.mean([(r.score >= 0.5) == r.document.toxic for r in got]) > 0.97
    odd = spark.createDataFrame([(None, None, None, None), (1, "", 0, None), (1, "w1 " * 50_000 + "blorp", 1, "")] * 2, df.schema)
    scores = [r.score for r in score_toxicity(odd, net).orderBy("score").collect()]
    assert len(scores) == 6 and all(s < 0.5 for s in scores[:4]) and all(s >= 0.5 for s in scores[4:])
    assert learn(df.limit(0)) is None and score_toxicity(df.limit(0), net).count() == 0 and score_toxicity(odd, None).count() == 6


def test_copies_count_once(spark):
    texts = spark.createDataFrame([(f"w{i} w{i + 1} " + "blorp" * (i % 2), i % 2) for i in range(60)], "text string, toxic int")  # made-up words
    first = texts.orderBy(F.xxhash64(F.col("text").cast("binary"))).limit(1)
    copies = first.crossJoin(spark.range(100)).select("text", "toxic")
    assert learn(texts.unionAll(copies), most=60) is not None
