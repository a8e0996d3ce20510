"""Removal of passages that occur more than once in a corpus.

The corpus is cut into blocks at content-defined anchors and indexed by anchor. Every
document is compared with the blocks that its own anchors name, which are all the
blocks that can hold one of its windows. Blocks that recur whole are found by one hash;
where a copy begins or ends, a block recurs only in part, and only there single windows
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystar.operators.stored import stored
from paystar.llm.words import Sequences, Words, chunks

ANCHOR_WORDS = 8
WINDOW = 35
#: A place packs a block's first word and its number of windows into one long.
SPAN = 1 << 20


def _blocks(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """First word, windows, anchor hash and content hash of each reference block.

    A window belongs to the smallest hash among its runs of ANCHOR_WORDS words, the first
    of equal ones; neighbouring windows with the same anchor form a block. The anchor
    depends on the window's words only, so equal windows always meet in one index entry.
    """
    size = min(ANCHOR_WORDS, window)
    none = np.zeros(0, np.int64)
    n = len(words.lengths)
    if n < window:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    seq = Sequences(words.hashes())
    grams = seq.of(np.arange(n - size + 1), size)
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, reach = window - size + 1, 1
    while reach * 2 <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < span:
        low = np.minimum(low[: len(low) - (span - reach)], low[span - reach:])
    starts = np.flatnonzero(words.text_of[: n - window + 1] == words.text_of[window - 1:])
    if not len(starts):
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    anchor = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1))))
    count = np.diff(np.concatenate((new, [len(starts)])))
    first = starts[new]
    return first, count, grams[anchor[new]], seq.of(first, count + window - 1)


def _index_batches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.column("body").to_pylist(), batch.column("key").to_numpy()
            for a, b in chunks(texts):
                words = Words(texts[a:b])
                first, count, anchor, content = _blocks(words, window)
                text = words.text_of[first] if len(first) else first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[a:b][text]), pa.array((first - words.first[text]) * SPAN + count),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    names=["key", "place", "anchor", "content"])
    return run


def _window_batches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys, asked = (batch.column(c).to_pylist() for c in ("body", "key", "asked"))
            for a, b in chunks(texts):
                words = Words(texts[a:b])
                seq = Sequences(words.hashes())
                place = np.array([x["place"] for row in asked[a:b] for x in row], np.int64)
                text = np.repeat(np.arange(b - a), [len(row) for row in asked[a:b]])
                anchor = np.array([x["anchor"] for row in asked[a:b] for x in row], np.int64)
                single = np.array([x["single"] for row in asked[a:b] for x in row], bool)
                count = place % SPAN
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat(place // SPAN, count) + within
                text = np.repeat(text, count)
                found = seq.of(start + words.first[text], window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(keys[a:b], np.int64)[text]), pa.array(start * SPAN + 1),
                     pa.array(np.repeat(anchor, count)), pa.array(found.view(np.int64)),
                     pa.array(np.repeat(single, count))],
                    names=["key", "place", "anchor", "words", "single"])
    return run


def _cut_batches(window: int, tidy: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed, spans = [], [], [], []
            for body, places in zip(batch.column("body").to_pylist(), batch.column("places").to_pylist(), strict=True):
                words, found = body.split(), []
                n_words.append(len(words))
                for place in sorted(places or ()):
                    start = place // SPAN
                    end = start + place % SPAN + window - 1
                    if found and start <= found[-1][1]:
                        found[-1][1] = max(end, found[-1][1])
                    else:
                        found.append([start, end])
                n_removed.append(sum(end - start for start, end in found))
                for start, end in reversed(found):
                    del words[start:end]
                kept.append(b" ".join(words) if found or tidy else body)
                spans.append([{"start": start, "end": end} for start, end in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["document", "kept", "n_words", "n_removed", "spans"])
    return run


def remove_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW, tidy: bool = True) -> DataFrame:
    """Cut every word covered by a run of ``window`` words that also starts elsewhere.

    Words are runs of characters other than ASCII white space, compared unchanged. All
    copies go, the first included; windows are judged on the input, not on what is left.
    Returns ``document`` (a struct of the other input columns), ``kept_text`` (the kept
    words joined by one space; without ``tidy`` a text that loses nothing is unchanged), ``n_words``, ``n_removed`` and ``spans`` (the duplicate
    word ranges, end exclusive). A null text has no words; a text shorter than the window
    stays whole; rows repeated in every column count as copies of each other; an empty
    table gives an empty result.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    base = docs.select(
        F.struct(*others, F.lit(None).cast("string").alias("__none")).alias("document"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("body"),
    )
    hashable = [F.col(f"document.`{c}`") for c, kind in docs.dtypes if c != text and "map<" not in kind and kind != "variant"]
    base = base.withColumn("key", F.xxhash64("body", *hashable))
    blocks = stored(base.select("key", "body").mapInArrow(
        _index_batches(window), "key long, place long, anchor long, content long"), "reference-blocks")

    # Stored, so that the join below may split an anchor that very many blocks share.
    index = stored(blocks.groupBy("anchor")
                   .agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
                   .where("n > 1").select("anchor", "mixed"), "recurring-anchors")
    met = stored(blocks.join(index, "anchor"), "recurring-blocks")
    # Blocks met in several forms: one row for each form, and a place to read it from.
    forms = stored(met.where("mixed").groupBy("anchor", "content")
                   .agg((F.count(F.lit(1)) == 1).alias("single"), F.min(F.struct("key", "place")).alias("at")), "block-forms")
    whole = met.where("not mixed").select("key", "place").unionByName(
        met.where("mixed").join(forms.where("not single").select("anchor", "content"), ["anchor", "content"])
        .select("key", "place"))

    asked = forms.groupBy(F.col("at.key").alias("key")).agg(
        F.collect_set(F.struct(F.col("at.place").alias("place"), "anchor", "single")).alias("asked"))
    edges = stored(base.join(asked, "key").select("document", "key", "body", "asked").mapInArrow(
        _window_batches(window), "key long, place long, anchor long, words long, single boolean"), "boundary-windows")
    at = F.struct("key", "place")
    twice = (edges.groupBy("anchor", "words").agg((F.min(at) != F.max(at)).alias("twice"))
             .where("twice").select("anchor", "words"))
    partial = edges.where("single").join(twice, ["anchor", "words"]).select("key", "place")

    places = whole.unionByName(partial).groupBy("key").agg(F.collect_set("place").alias("places"))
    schema = StructType(base.select("document").schema.fields + StructType.fromDDL(
        "kept binary, n_words long, n_removed long, spans array<struct<start:long,end:long>>").fields)
    cut = (base.join(places, "key", "left").select("document", "key", "body", "places")
           .mapInArrow(_cut_batches(window, tidy), schema))
    return cut.select(F.col("document").dropFields("__none").alias("document") if others else "document",
                      F.col("kept").cast("string").alias("kept_text"), "n_words", "n_removed", "spans")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document once passages of 35 or more recurring words are cut."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "document.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
