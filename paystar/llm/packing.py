"""Batches of documents with little padding.

A histogram of all lengths decides, by dynamic programming, which padded lengths waste
the fewest tokens. Its cells are exact for short texts and narrow ranges for longer ones, so
the limits are near-optimal. Inside each bucket documents are numbered and cut into batches that
stay within a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.session import shuffle_partitions

BUCKETS = 16
BATCH_TOKENS = 1 << 16
#: Histogram cells hold one length up to this value and 1/64 of a power of two beyond.
FINE = 128


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x09-\x0D\x20]+"), "")).cast("long")


def best_limits(tops: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper limits of at most ``buckets`` groups of neighbouring cells with the least padding.

    ``tops`` are the cells' largest lengths in rising order, ``counts`` their documents.
    """
    total = np.concatenate(([0], np.cumsum(counts, dtype=np.float64)))
    n = len(tops)
    best, cuts = np.concatenate(([0.0], np.full(n, np.inf))), []
    for _ in range(min(buckets, n)):
        # Padded tokens if cells i..j-1 share the limit tops[j-1]; real tokens are the same for all.
        step, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        step[0] = 0.0
        for j in range(1, n + 1):
            cost = best[:j] + (total[j] - total[:j]) * tops[j - 1]
            cut[j] = cost.argmin()
            step[j] = cost[cut[j]]
        best = step
        cuts.append(cut)
    limits, j = [], n
    for cut in reversed(cuts):
        if j:
            limits.append(int(tops[j - 1]))
            j = int(cut[j])
    return limits[::-1]


def pack(docs: DataFrame, length: Column, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Put every document into a batch of similar lengths.

    ``length`` gives a row's tokens; null counts as 0. Returns ``document`` (a struct of all
    input columns), ``n_tokens``, ``padded_tokens`` (the bucket's limit), ``batch`` (its
    number inside the bucket) and ``slot`` (the place in the batch). Every batch but a
    bucket's last is full: as many documents as fit in ``batch_tokens`` after padding, at
    least one, so a longer document forms a batch of its own, whole. Equal rows each get
    their own slot. An empty table gives an empty result.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
    octave = F.greatest(F.length(F.bin("n_tokens")) - len(f"{FINE - 1:b}"), F.lit(0))
    cells = rows.select("n_tokens", octave.alias("octave")).groupBy(
        "octave", F.floor(F.col("n_tokens") / F.pow(F.lit(2.0), "octave")).alias("cell"))
    histogram = cells.agg(F.max("n_tokens").alias("top"), F.count(F.lit(1)).alias("n")).orderBy("top").collect()
    limits = best_limits(np.array([r.top for r in histogram], np.int64), np.array([r.n for r in histogram]), buckets)

    limit = F.array(*[F.lit(x).cast("long") for x in limits]).cast("array<bigint>")
    # Neither key is ever null, or the join below would filter on them and count each text's tokens again.
    padded = F.array_min(F.filter(limit, lambda x: x >= F.col("n_tokens")))
    rows = rows.withColumn("padded_tokens", F.coalesce(padded, F.lit(limits[-1] if limits else 0).cast("long")))
    # Numbers are dealt within parts of a bucket, then moved past the earlier parts.
    hashable = [F.col(f"document.`{c}`") for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"]
    rows = rows.withColumn("spread", F.xxhash64("n_tokens", *hashable))
    rows = rows.withColumn("part", F.coalesce(F.pmod("spread", F.lit(shuffle_partitions(docs.sparkSession))), F.lit(0)))
    sizes = rows.groupBy("padded_tokens", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("padded_tokens").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("padded_tokens", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("padded_tokens", "part").orderBy("n_tokens", "spread")
    fit = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_tokens", F.lit(1))), F.lit(1))
    number = F.col("offset") + F.col("within") - 1
    return (rows.withColumn("within", F.row_number().over(inside)).join(offsets, ["padded_tokens", "part"])
            .select("document", "n_tokens", "padded_tokens", F.floor(number / fit).alias("batch"),
                    F.pmod(number, fit).cast("int").alias("slot")))


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """The training batch of every document, by its number of words."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    packed = pack(docs.select("doc_id", word_count(F.col("text")).alias("words")), F.col("words"))
    return packed.select("document.doc_id", "n_tokens", "padded_tokens", "batch", "slot")
