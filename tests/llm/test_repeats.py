"""Passage removal agrees with a brute-force search over all windows."""

import re
from collections import Counter

from paystar.llm.repeats import remove_repeats

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def brute(texts, window):
    words = [SPACE.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        hit = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                hit.update(range(i, i + window))
        out.append((len(w), len(hit), " ".join(x for i, x in enumerate(w) if i not in hit)))
    return out


def corpus(rng, window):
    vocab = [f"w{i}é" for i in range(40)] + ["the", "of", " x"]
    fresh = lambda n: [rng.choice(vocab) + str(rng.randrange(99)) for _ in range(n)]
    shared = [fresh(n) for n in (window - 1, window, window + 5, 3 * window, 9 * window)]
    texts = [None, "", " \t\n", "one", " ".join(["same"] * 3 * window), " ".join(["same"] * window)]
    for i in range(60):
        parts = [fresh(rng.randrange(2 * window))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage))
            parts += [passage[cut:] if rng.random() < 0.3 else passage, fresh(rng.randrange(window))]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    return texts + texts[10:20] + ["x" * 200_000 + " end"]


def test_matches_brute_force(spark, rng):
    for window in (35, 5):
        texts = corpus(rng, window)
        docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
        got = {r.document.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs.repartition(5), window=window).collect()}
        assert [got[i] for i in range(len(texts))] == brute(texts, window)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (None, text), (3, "short"), (3, "short")], "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(1, 0), (1, 0), (40, 40), (40, 40)]
    assert remove_repeats(docs.limit(0)).count() == 0
