"""Roots and proofs agree with a tree built level by level in one place."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from paystar.llm import manifest as M


def h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes, width):
    """The root, and each node's siblings level by level."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        up, joined = [], []
        for a in range(0, len(nodes), width):
            run = nodes[a:a + width]
            for i in range(len(run)):
                for leaf in groups[a + i]:
                    paths[leaf] += run[:i] + run[i + 1:]
            up.append(h(run))
            joined.append(sum(groups[a:a + width], []))
        nodes, groups = up, joined
    return nodes[0], paths


@pytest.mark.parametrize("width, climb", [(16, 3), (2, 2), (3, 1)])
def test_matches_whole_tree(spark, width, climb):
    sizes = {None: 3, "": 1, "big": 150, "é": 17, "z": 16}
    rows = [(i * 7 % 1000, s, f"text {i} \n", None if i % 3 else 5, "x") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(None, "z", None, None, None), (4, "z", "", 0, ""), (4, "z", "", 0, "")]
    df = spark.createDataFrame(rows, "id long, source string, text string, size int, proof string")
    got = M.prove(df.withColumn("leaf", M.digest("id", "source", "text", "size")), "source", "id", width=width, climb=climb)
    got = got.select("row.*", "subroot", "root", F.col(got.columns[-1]).alias("path"), M.folded(F.col("row.leaf"), got.columns[-1]).alias("folded"), M.proof_digest(got.columns[-1]).alias("all")).collect()
    leaf = lambda *values: h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    trees = {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted((-1 if r[0] is None else r[0], leaf(r[0], r[1], r[2], r[3])) for r in rows if r[1] == source)
        trees[source] = [d for _, d in mine], *tree([d for _, d in mine], width)
    root, above = tree([t[1] for t in trees.values()], width)
    want = sorted((d, top, root, h(path + over)) for (leaves, top, paths), over in zip(trees.values(), above) for d, path in zip(leaves, paths))
    assert sorted((r.leaf, r.subroot, r.root, r["all"]) for r in got) == want
    assert all(r.folded == r.root for r in got)


def test_changed_row_and_small_tables(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "a", "y")], "id long, source string, leaf string")
    rows = M.prove(df, "source", "id").select(M.folded(F.lit("other")).alias("wrong"), M.folded(F.col("row.leaf")).alias("right"), "root").collect()
    assert all(r.right == r.root != r.wrong for r in rows) and rows[0].root == h("xy")
    alone = M.prove(df.limit(1), "source", "id").collect()[0]
    assert (alone.subroot, alone.root, alone.proof) == ("x", "x", [])
    assert M.prove(df.limit(0), "source", "id").count() == 0
