"""Hits agree with a brute-force search for every window of every item."""

import re

from paystar.llm.decontaminate import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, size=10):
    doc, hit, ids = words(text), set(), set()
    for i, item in items:
        w = words(item)
        n = min(size, len(w))
        for s in range(len(w) - n + 1) if w else ():
            for p in range(len(doc) - n + 1):
                if doc[p:p + n] == w[s:s + n]:
                    hit.update(range(p, p + n))
                    ids.add(i)
    return len(doc), len(hit), sorted(str(i) for i in ids if i is not None)


def test_matches_brute_force(spark, rng):
    vocab = ["the", "of", "É", "é", "a1", "Über", "B", "naïve", "日本"] + [f"w{i}" for i in range(60)]
    make = lambda n: [rng.choice(vocab) for _ in range(n)]
    items = [(i, " ".join(make(rng.randrange(1, 40)))) for i in range(25)]
    items += [(100, None), (101, "?!"), (None, " ".join(make(12))), (7, "The-of the-of THE of the of the of the of the"), (102, items[3][1])]
    docs = [None, "", "...", "W1", "the of " * 30, "x" * 100_000]
    for _ in range(60):
        cut = words(rng.choice(items)[1])
        a = rng.randrange(len(cut) + 1)
        docs.append("; ".join(make(rng.randrange(30)) + cut[a if rng.random() < .4 else 0:] + make(rng.randrange(9))))
    table = spark.createDataFrame([(i, d, None) for i, d in enumerate(docs + docs[8:11])], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.document.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(table, bench).collect()}
    assert [got[i] for i in range(len(docs) + 3)] == [brute(d, items) for d in docs + docs[8:11]]
    assert all(r.n_hit == 0 for r in find_contamination(table, bench.limit(0)).collect())
    assert find_contamination(table.limit(0), bench).count() == 0
    assert find_contamination(table.unionAll(table), bench).count() == 2 * len(got)
