"""Probabilities sum to one, match the plain formulas and beat word counts on held-out text."""

import math
from collections import Counter

import numpy as np
import pytest

from paystar.llm import language
from paystar.llm.language import END, Language


def made_up(rng, n):
    """Texts in two invented languages, each with frequent and rare words."""
    common = [[f"a{i}" for i in range(20)], [f"b{i}" for i in range(20)]]
    out = []
    for i in range(n):
        words = [rng.choice(common[i % 2]) if rng.random() < 0.6 else f"W{rng.randrange(300)}" + "xy"[i % 2] * 2 for _ in range(rng.randrange(3, 120))]
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("held", [200_000, 50])
def test_scores(spark, rng, monkeypatch, held):
    monkeypatch.setattr(language, "FREQUENT", 30)
    monkeypatch.setattr(language, "HELD", held)
    texts = made_up(rng, 3000)
    docs = lambda rows: spark.createDataFrame([(i, t, None) for i, t in enumerate(rows)], "doc_id long, text string, score string")
    lm = Language(docs(texts))
    uses = Counter(w for t in texts for w in [*t.lower().encode().split(), END])
    total, kinds = sum(uses.values()), len(uses)
    assert (lm.tokens, lm.distinct) == (total, kinds)

    fresh = [*made_up(rng, 300), "", None, "unseen a1 É", "a1 " * 30_000, "a1", "a1"]
    got = lm.score(docs(fresh)).collect()
    assert len(got) == len(fresh)
    for r in got:
        tokens = [*(r.document.text or "").lower().encode().split(), END]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(uses[t] > 0 for t in tokens))
        plain = sum(math.log10((uses[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)
        assert math.isclose(r.base_score, plain, rel_tol=1e-9)
    ordinary = [r for r in got if r.document.doc_id < 300]
    assert sum(r.score for r in ordinary) > 0.97 * sum(r.base_score for r in ordinary)

    # One-word texts, for all words and one unseen word per ending, times their END's probability.
    one = lm.score(docs([w.decode() for w in uses if w != END] + [""])).collect()
    m, z = lm.model, lm.model.normalisers()
    ahead = m.ahead()
    end = lambda c: (ahead[0][c] + ahead[1][0]) @ m.target[0] + m.bias[0] - z[0, c]
    mass = sum(10 ** r.score / (math.exp(end(language.class_ids([r.document.text.lower().encode()], m.frequent)[0])) if r.document.text else 1) for r in one)
    start = np.exp((ahead[0][0] + ahead[1][0]) @ m.target.T + m.bias - z[0, 0])
    unseen = sum(start[len(m.frequent) + c] * 0.5 / 10 ** lm.shares[c] for c in range(language.ENDINGS))
    assert abs(mass + unseen - 1) < 1e-3


def test_empty(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    lm = Language(docs.limit(0))
    assert lm.tokens == 0 and lm.score(docs).first().n_known == 0 and lm.score(docs.limit(0)).count() == 0
