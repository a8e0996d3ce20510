"""Toxicity scores of documents from a recurrent network over all their overlapping windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystar.llm.recurrent import Network, Scorer, train
from paystar.llm.words import chunks

#: Labelled texts to learn from at most, and their bytes in all, which bounds the memory of training.
TRAINING_DOCS = 6000
TRAINING_BYTES = 32 << 20


def learn(docs: DataFrame, labels: DataFrame | None = None, key: str = "doc_id", text: str = "text", label: str = "toxic",
          most: int = TRAINING_DOCS, most_bytes: int = TRAINING_BYTES) -> Network | None:
    """Train on at most ``most`` distinct labelled texts (label 0 or 1) of ``most_bytes`` together, picked by their hash.

    Labels stand in ``docs`` or, by ``key``, in a table of their own. All windows of the picked
    texts take part; a text that no longer fits makes room for later ones. Copies count once.
    Null labels are left out and null texts are empty. Without texts of both labels there is no
    model. Only hashes meet the labels, so texts aren't shuffled.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    marks = [F.xxhash64(body).alias("h"), F.octet_length(body).alias("size")]
    toxic = F.col(f"`{label}`").cast("int").alias("toxic")
    if labels is None:
        marked = docs.select(*marks, toxic)
    else:
        marked = docs.select(F.col(f"`{key}`").alias("key"), *marks).join(labels.select(F.col(f"`{key}`").alias("key"), toxic), "key")
    picked, left = [], most_bytes
    for r in marked.where("toxic in (0, 1)").select("h", "toxic", "size").distinct().orderBy("h", "toxic").limit(most).collect():
        if r.size <= left:
            picked.append((r.h, r.toxic))
            left -= r.size
    if len({toxic for _, toxic in picked}) < 2:
        return None
    wanted = F.broadcast(docs.sparkSession.createDataFrame(picked, "h long, toxic int"))
    found = docs.select(body.alias("body"), marks[0]).join(wanted, "h").groupBy("h", "toxic").agg(F.first("body").alias("body")).orderBy("h", "toxic").toArrow()
    same: dict[bytes, bytes] = {}
    texts = [[same.setdefault(w, w) for w in t.as_py().lower().split()] for t in found.column("body")]
    return train(texts, found.column("toxic").to_numpy())


def _scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            texts, worst = batch.column("body").to_pylist(), []
            for a, b in chunks(texts):
                logits, first = scorer.logits([t.lower().split() for t in texts[a:b]])
                worst.append(np.maximum.reduceat(logits, first))
            score = 1 / (1 + np.exp(-np.concatenate(worst).astype(np.float64))) if worst else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(score)], names=["document", "score"])
    return run


def score_toxicity(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """Score every whole text: ``document`` (a struct of all input columns) and ``score``, 0 to 1.

    A text is as toxic as the worst of its windows of WINDOW_WORDS words, which overlap by half. A null or empty text is one empty window. Without a model every score is
    0. Repeated rows each get their score; an empty table gives an empty result.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("body"))
    if network is None:
        return rows.select("document", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return rows.mapInArrow(_scores(shared), StructType(rows.select("document").schema.fields + StructType.fromDDL("score double").fields))


def held_out() -> Column:
    """Every fifth document by checksum, kept out of learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def learn_from_labels(spark: SparkSession, source: str) -> Network | None:
    """The model of a folder's labelled documents, less the held-out ones."""
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", "toxic").where(~held_out())
    return learn(spark.read.parquet(f"{source}/documents.parquet"), labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """The toxicity of every document, with its fold."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, learn_from_labels(spark, source)).select("document.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
