"""Fingerprints and groups agree with their plain definitions."""

import re

import xxhash
from pyspark.sql import functions as F

from paystar.operators.components import connected_components
from paystar.llm.simhash import _linked, fingerprint, near_duplicates


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def groups(marks):
    """Smallest index reachable by steps of three bits or fewer, by brute force."""
    root = list(range(len(marks)))
    for i, a in enumerate(marks):
        for j in range(i):
            if ((a ^ marks[j]) & (1 << 64) - 1).bit_count() <= 3:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_fingerprint_definition(rng):
    for text in ["", " \n", "One", "One tWo", "É é a b c", "the the the the the", " ".join(rng.choice("abcdefg") for _ in range(300))]:
        assert fingerprint(text.encode()) == plain(text)


def test_links_connect_exactly_the_close_marks(spark, rng):
    marks = [0, -1, 7, 1 << 63, 15]
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 6)):
            for b in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 5])):
                base ^= 1 << b
            marks.append(base)
    marks = sorted({m - (1 << 64) if m >> 63 == 1 else m for m in marks})
    df = spark.createDataFrame([(m,) for m in marks], "mark long")
    root = {r.u: r.root for r in connected_components(_linked(df)).collect()}
    assert [root.get(m, m) for m in marks] == [marks[r] for r in groups(marks)]


def test_groups_of_odd_rows(spark, rng):
    texts = [None, "", "a", "A", "b c", " ".join(rng.choice("abcdefghij") for _ in range(500)), "x" * 100_000]
    texts += [texts[5] + " k", texts[5].upper(), "b  c"]
    rows = [(i, t, "z") for i, t in enumerate(texts)] + [(5, texts[5], None), (None, "a", None), (None, "q q", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string")
    got = near_duplicates(docs)
    expected = groups([plain(t) for _, t, _ in rows])
    names = [min((rows[j][0] for j, r in enumerate(expected) if r == e and rows[j][0] is not None), default=None) for e in expected]
    want = sorted(((r[0], plain(r[1]), n) for r, n in zip(rows, names)), key=str)
    assert sorted((tuple(r) for r in got.collect()), key=str) == want
    assert near_duplicates(docs.where(F.lit(False))).count() == 0
