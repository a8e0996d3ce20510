"""Keyed deduplication, commonest value per key, calendars, ranks.

All of them aggregate before they shuffle, so a key that holds a large share of
the rows is reduced map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.session import shuffle_partitions


def keep_one(df: DataFrame, keys: list[str], order: str, last: bool = True) -> DataFrame:
    """One row per key: the row with the largest (``last``) or smallest ``order``.

    NULL keys form one group. Implemented as ``max_by``/``min_by`` over a struct of
    the row, which aggregates partially before the shuffle, so a hot key costs
    one row per task instead of its whole group.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    pick = F.max_by(row, F.col(order)) if last else F.min_by(row, F.col(order))
    return (df.groupBy(*keys).agg(pick.alias("_row"))
            .select(*[F.col(k) for k in keys], "_row.*")
            .select(*df.columns))


def range_bucket(df: DataFrame, x: Column, buckets: int) -> Column:
    """Bucket 0..``buckets``-1 of ``x`` by equal-depth cut points; NULL is ``buckets``.

    The cut points are approximate quantiles of ``x`` over ``df`` from one
    distributed sketch, held in a scalar subquery (``buckets`` - 1 numbers,
    computed once per execution). The bucket is the count of cut points below
    ``x``, so it never decreases as ``x`` grows and equal values share a bucket.
    A few dozen cut points are sorted per row, which suits dimension-sized inputs.
    """
    if buckets <= 1:
        return F.when(x.isNull(), F.lit(buckets)).otherwise(F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(x, probs, 10 * buckets).alias("c")).scalar()
    # x's first position in the sorted cuts-plus-x is one past the cuts below it.
    below = F.coalesce(F.array_position(F.sort_array(F.concat(cuts, F.array(x))), x) - 1,
                       F.lit(0))
    return F.when(x.isNull(), F.lit(buckets)).otherwise(below)


def commonest(counted: DataFrame, key: str, attrs: list[str], count_name: str) -> DataFrame:
    """The commonest ``attrs`` tuple per ``key``, with its count, from counts per (key, attrs).

    Ties go to the smallest values, NULLs last, compared by code point. A hot key has one row
    per distinct tuple here.
    """
    rank = F.struct(
        (-F.col(count_name)).alias("c"),
        *[x for a in attrs for x in (F.col(a).isNull().alias(f"{a}_null"),
                                     F.coalesce(F.col(a).cast("string"), F.lit("")).alias(a))],
    )
    best = F.min_by(F.struct(*[F.col(a) for a in attrs], F.col(count_name)), rank)
    return counted.groupBy(key).agg(best.alias("_best")).select(key, "_best.*")


def calendar(lo: Column, hi: Column, source: DataFrame) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` (both included), with a 1-based position.

    ``lo`` and ``hi`` are aggregates over ``source``; no day exists when either
    is NULL.
    """
    bounds = source.agg(lo.alias("lo"), hi.alias("hi"))
    return (bounds.where(F.col("lo").isNotNull() & F.col("hi").isNotNull())
            .select(F.posexplode(F.sequence("lo", "hi")).alias("pos", "full_date")))


def value_ranks(df: DataFrame, value: str, name: str, descending: bool = False,
                buckets: int | None = None) -> DataFrame:
    """SQL ``rank()`` per distinct ``value`` of ``df``: a (``value``, ``name``) table.

    ``rank(v) = 1 + rows whose value sorts before v``. Rows are first counted per
    distinct value (partial aggregation, so a value held by a third of the rows
    is one row), and the running totals over the distinct values are built from
    monotone value buckets. NULL values rank last.
    """
    buckets = buckets or shuffle_partitions(df.sparkSession)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    x = F.col(value).cast("double")
    if descending:
        x = -x
    bucket = range_bucket(counts, x, buckets)
    tagged = counts.withColumn("_bucket", bucket.cast("int"))
    sizes = tagged.groupBy("_bucket").agg(F.sum("_n").alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    before = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(F.broadcast(offsets), "_bucket")
            .select(F.col(value),
                    (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_n").over(before), F.lit(0)))
                    .alias(name)))
