"""Hard negatives for contrastive training: close rows with another label.

Scores are exact integer inner products. Several candidates share one number: their scaled
components stand in separate fields of one wide integer (Kronecker substitution), so one
multiplication with an anchor's component serves all of them. A further component adds half
a field to every score, so no field is negative and none borrows from its neighbour.

The data is dealt once into blocks, one for each task; the anchors stream past every block.
No task holds more than its block and one batch of anchors, however many anchors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.operators.stored import stored

#: Rows of a block at most, on average, and at least while there are few.
BLOCK_ROWS = 1 << 16
SMALL_BLOCK_ROWS = 1 << 12
#: Whole numbers below this are exact as floating-point numbers.
EXACT = 1 << 53
#: Scores that are unpacked at a time.
SCORES = 1 << 22


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; components beyond a shorter vector's end are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


class Packed:
    """Candidates whose components share wide integers, a few candidates in each."""

    def __init__(self, vectors: np.ndarray, longest: int):
        """``longest``: the largest inner product of a vector with itself, anchors included."""
        self.n, self.half = len(vectors), longest + 1
        self.field = 2 * self.half
        self.per = 1
        while self.field ** (self.per + 1) < EXACT:
            self.per += 1
        self.vectors = vectors
        if self.field < EXACT:
            padded = np.zeros((-(-self.n // self.per) * self.per, vectors.shape[1] + 1), np.int64)
            padded[:self.n, :-1], padded[:, -1] = vectors, self.half
            weights = self.field ** np.arange(self.per, dtype=np.int64)
            self.wide = np.tensordot(padded.reshape(-1, self.per, padded.shape[1]), weights, (1, 0)).T.astype(np.float64)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products, a row for each anchor."""
        if self.field >= EXACT:  # too large to share a number; whole numbers of 64 bits stay exact
            return anchors @ self.vectors.T
        rest = (np.column_stack((anchors, np.ones(len(anchors)))).astype(np.float64) @ self.wide).astype(np.int64)
        out = np.empty((*rest.shape, self.per), np.int64)
        for i in range(self.per - 1):
            higher = rest // self.field
            out[..., i] = rest - higher * self.field
            rest = higher
        out[..., -1] = rest
        return out.reshape(len(anchors), -1)[:, :self.n] - self.half


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest allowed scores, the earlier place first among equals."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def _past_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, size: int, longest: int, find: Callable, result: str) -> DataFrame:
    """Run ``find`` for every anchor against every block of ``rows``.

    ``find(anchor row, scores, ids, labels)`` yields result rows. Both tables have the columns
    id, label, v and wanted (array of long).
    """
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, packed = [], None
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            split = int(np.searchsorted(asks, True))
            if split:
                part = batch.slice(0, split)
                held.append((part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("v"), size)))
            if split == len(batch) or not held:
                continue
            if packed is None:
                ids, labels, vectors = (np.concatenate(c) for c in zip(*held))
                order = np.argsort(ids)
                ids, labels, packed = ids[order], labels[order], Packed(vectors[order], longest)
            asking = batch.slice(split)
            step = max(1, SCORES // len(ids))
            for a in range(0, len(asking), step):
                part = asking.slice(a, step)
                scores, found = packed.scores(matrix(part.column("v"), size)), []
                for i, row in enumerate(part.select(["id", "label", "wanted"]).to_pylist()):
                    found += find(row, scores[i], ids, labels)
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=result.replace(" long", "").split(", "))

    everywhere = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "id", "label", "v", "wanted")
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "label", "v", "wanted")
    return (dealt.unionByName(everywhere).repartitionById(blocks, "block").sortWithinPartitions("asks")
            .select("asks", "id", "label", "v", "wanted").mapInArrow(solve, result))


def _ranked(found: DataFrame, within: list[str], score: str, id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*within).orderBy(F.desc(score), id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column | str, positives: int = 5, negatives: int = 5, least: int = 80, scale: int = 256,
                   id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its closest rows of the same label: the closest rows of other labels.

    Components become floor(scale * x), and a row's score is its integer inner product with
    the anchor; ties go to smaller ids. An anchor's positives are its ``positives`` best other
    rows of its label. A positive's negatives are the ``negatives`` best rows of other labels
    that score no more than it and at least ``least`` percent of it; closer ones may be
    unlabelled positives. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; a positive without negatives has no row.

    ``is_anchor`` is a condition on the rows. Ids and labels are whole numbers. Rows with a null
    id, label or vector, or a null or non-finite component, take no part. Shorter vectors count
    as 0 beyond their end. Rows with the same id count once, with their smallest vector. An
    empty table gives an empty result. Scores must fit in 63 bits.
    """
    x = F.col("v")
    clean = (vectors.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("v"),
                            F.coalesce(F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor, F.lit(False)).alias("anchor"))
             .where(F.col("id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
             .withColumn("v", F.transform(x, lambda c: F.floor(c * scale))))
    rows = stored(clean.groupBy("id").agg(F.min(F.struct("v", "label")).alias("row"), F.max("anchor").alias("anchor"))
                  .select("id", "row.label", "row.v", "anchor", F.lit(None).cast("array<long>").alias("wanted")), "labelled-vectors")
    facts = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("size"),
                     F.max(F.aggregate("v", F.lit(0).cast("long"), lambda s, c: s + c * c)).alias("longest")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-facts.n // BLOCK_ROWS), min(cores, facts.n // SMALL_BLOCK_ROWS))
    shape = (blocks, facts.size or 0, facts.longest or 0)

    def closest(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        top = best(scores, (labels == anchor["label"]) & (ids != anchor["id"]), positives)
        return list(zip([anchor["id"]] * len(top), ids[top].tolist(), scores[top].tolist()))

    def closest_of_others(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        found, other = [], labels != anchor["label"]
        for limit in set(anchor["wanted"]):
            # least * limit <= 100 * score, without leaving 64 bits
            top = best(scores, other & (scores <= limit) & (scores >= -(-least * limit // 100)), negatives)
            found += zip([anchor["id"]] * len(top), [limit] * len(top), ids[top].tolist(), scores[top].tolist())
        return found

    anchors = rows.where("anchor")
    near = _past_blocks(rows, anchors, *shape, closest, "anchor_id long, positive_id long, positive_score long")
    near = stored(_ranked(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    wanted = near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("wanted"))
    asking = anchors.drop("wanted").join(wanted, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    far = _past_blocks(rows, asking, *shape, closest_of_others, "anchor_id long, positive_score long, negative_id long, negative_score long")
    chosen = _ranked(far, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(chosen, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
