"""Rows numbered on writing have dense numbers in order, whatever the groups' sizes."""

import random

from pyspark.sql import functions as F

from paystar.operators.stored import numbered


def test_numbers_follow_order_within_groups(spark):
    draw = random.Random(3)
    # One group holds most rows; one is null.
    rows = [(draw.choice(["a"] * 8 + ["b", None]), draw.randrange(10**6), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "kind string, value int, id int").repartition(7)
    got = numbered(df, "n", ["value", "id"], ["kind"], "size").collect()
    want = {}
    for kind in ("a", "b", None):
        mine = sorted((v, i) for k, v, i in rows if k == kind)
        want.update({i: (n, len(mine)) for n, (_, i) in enumerate(mine, 1)})
    assert len(got) == len(rows) and {r.id: (r.n, r["size"]) for r in got} == want


def test_numbers_without_order_and_nulls_last(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (1,)], "x int")
    assert sorted(r.n for r in numbered(df.repartition(3), "n").collect()) == [1, 2, 3, 4]
    assert {r.n: r.x for r in numbered(df, "n", [F.col("x").asc_nulls_last()]).collect()} == {1: 1, 2: 1, 3: 3, 4: None}
    assert numbered(df.limit(0), "n", ["x"]).count() == 0
