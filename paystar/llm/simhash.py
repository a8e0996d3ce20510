"""Near-duplicate documents by 64-bit similarity fingerprints.

Fingerprints that differ in up to three bits are found by meeting in the middle: one
fingerprint of a pair reaches a common variant by flipping at most one bit, the other by
flipping at most two. Two of any three bits lie in the same half of the fingerprint, so
the second set needs only pairs of bits within a half. Every meeting at a variant thus
proves a distance of three or less, and linking all who meet there to the smallest of them
connects the same groups as all their pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.components import connected_components
from paystar.operators.stored import stored

SHINGLE_WORDS = 3
SEED = 42
#: Bits that may differ between linked fingerprints; the variants below are made for it.
MAX_BITS = 3


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: each bit is the majority of that bit over all shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)])
    ones = np.zeros(64, np.int64)
    table = np.frombuffer(hashes, np.uint8).reshape(n, 8)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(table[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py() or b"", shingle) for t in batch.column("body")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks, pa.int64())], names=["id", "mark"])
    return run


def _flips(masks: list[int]) -> Column:
    return F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])


def _linked(marks: DataFrame) -> DataFrame:
    """Links u, v that connect all of the distinct ``mark`` values within MAX_BITS of each other."""
    one = [0] + [1 << b for b in range(64)]
    two = [1 << a | 1 << b for half in (range(32), range(32, 64)) for a, b in combinations(half, 2)]

    # The sizes that Spark estimates leave out what explode() adds, so these joins ask for a
    # sort-merge join instead of a broadcast.
    # Of three differing bits, one half of the fingerprint has at most one. So only marks with a
    # half within one bit of another mark's half can have a link; the rest need no variants.
    halves = marks.select("mark", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.shiftrightunsigned("mark", 32).alias("half")),
        F.struct(F.lit(1).alias("side"), F.col("mark").bitwiseAND(0xFFFFFFFF).alias("half")))).alias("h")).select("mark", "h.*")
    owners = halves.groupBy("side", "half").agg(F.count(F.lit(1)).alias("n"))
    near = halves.select("mark", "side", F.col("half").alias("own"), F.explode(_flips([0] + [1 << b for b in range(32)])).alias("flip")).select(
        "mark", "side", "flip", F.col("own").bitwiseXOR(F.col("flip")).alias("half"))
    alive = stored(near.join(owners.hint("merge"), ["side", "half"]).where("flip != 0 or n > 1").select("mark").distinct(), "near-marks")

    variant = F.col("mark").bitwiseXOR(F.col("flip")).alias("variant")
    hubs = (alive.select("mark", F.explode(_flips(one)).alias("flip")).select("mark", variant)
            .groupBy("variant").agg(F.min("mark").alias("hub")))
    return (alive.select("mark", F.explode(_flips(one + two)).alias("flip")).select("mark", variant)
            .join(hubs.hint("merge"), "variant").where("mark != hub").select(F.col("mark").alias("u"), F.col("hub").alias("v")))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most three bits.

    Texts are lower-cased (A-Z only) and split at ASCII white space into word shingles; a
    text with fewer words is one shingle, and one without words has fingerprint zero, which
    links like any other. Returns one row per input row: ``id``, ``mark`` (the fingerprint as
    a signed long) and ``component`` (the smallest id in its group; null if all are null).
    Rows with equal ids are fingerprinted one by one. An empty table gives an empty result.
    """
    marked = stored(docs.select(F.col(f"`{id}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("body"))
                    .mapInArrow(_fingerprints(shingle), f"id {docs.schema[id].dataType.simpleString()}, mark long"), "fingerprints")
    classes = marked.groupBy("mark").agg(F.min("id").alias("first"))
    roots = connected_components(_linked(classes.select("mark"))).select(F.col("u").alias("mark"), "root")
    named = stored(classes.join(roots, "mark", "left").select("mark", "first", F.coalesce("root", "mark").alias("root")), "classes")
    first = named.groupBy("root").agg(F.min("first").alias("component"))
    return marked.join(named.join(first, "root").select("mark", "component"), "mark").select("id", "mark", "component")


def keep_one(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` less near duplicates: of each group the smallest id stays.

    Rows without an id stay only where their group has no other; of rows with equal id and
    text one stays.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(f"`{text}`").alias("body"),
                       F.xxhash64(f"`{id}`", f"`{text}`").alias("key"), F.col(f"`{id}`").alias("id"))
    named = rows.select(F.struct(F.col("id").isNull().alias("none"), "id", "key").alias("id"), "body")
    kept = near_duplicates(named, text="body", id="id").where("id = component").select(F.col("id.key").alias("key")).distinct()
    return rows.join(kept, "key", "left_semi").groupBy("key").agg(F.first("document").alias("document")).select("document.*")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
