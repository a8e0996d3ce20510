"""From raw documents to training batches, one stage after another.

Each stage takes the documents that the one before it kept, so a stage can be run again from
its predecessor's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.decontaminate import find_contamination
from paystar.llm.packing import pack, word_count
from paystar.llm.repeats import remove_repeats
from paystar.llm.simhash import keep_one
from paystar.operators.stored import stored
from paystar.llm.toxicity import learn_from_labels, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep documents that score below one half with a model of the folder's labels."""
    return score_toxicity(docs, learn_from_labels(spark, source)).where("score < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut passages of 35 or more words that recur; the other texts stay as they are.

    Every document stays, if need be with an empty text. A null text becomes empty.
    """
    cut = remove_repeats(docs, tidy=False)
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return cut.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep documents without a passage of the folder's benchmark items."""
    found = find_contamination(docs, spark.read.parquet(f"{source}/benchmark.parquet"))
    return found.where("n_hit = 0").select("document.*")


def pack_batches(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents with their batch; input columns of the added names give way."""
    added = ["n_tokens", "padded_tokens", "batch", "slot"]
    return pack(docs, word_count(F.col("text"))).select(*[f"document.`{c}`" for c in docs.columns if c not in added], *added)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
