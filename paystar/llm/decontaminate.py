"""Benchmark passages inside documents, by a prefix-filtered set join.

A window of an item can only occur where all of its words do, so one word is its necessary
prefix: the one that is rarest in the corpus. Documents meet items on these few words. Each
meeting fixes an alignment of the whole item, and only there, within the document's bounds,
the item's windows are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.operators.stored import stored

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case A-Z, then split at ASCII characters that are neither letters nor digits."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(low, F.lit("")), BETWEEN_WORDS), "")


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Mark the words of documents that lie in a run of ``window`` consecutive item words.

    An item with fewer words, but not none, is one window. Returns one row per document:
    ``document`` (a struct of all input columns), ``n_words``, ``n_hit`` (words inside any
    occurrence) and ``items`` (ids of the items found, sorted as strings). Null texts have no
    words. An item without an id still marks words but isn't listed; items with equal words
    are found together. Empty tables give empty results or no hits.
    """
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       F.col(f"`{text}`").alias("body"))
    hashable = [F.col(f"document.`{f.name}`") for f in docs.schema["document"].dataType.fields
                if "map<" not in f.dataType.simpleString() and f.dataType.simpleString() != "variant"]
    docs = docs.withColumn("key", F.xxhash64(*hashable))
    items = stored(items.select(F.col(f"`{item_id}`").cast("string").alias("id"), words_of(F.col(f"`{item_text}`")).alias("item"))
                   .where(F.size("item") > 0).groupBy("item").agg(F.collect_set("id").alias("ids"))
                   .withColumn("item_key", F.xxhash64("item")), "items")

    spots = items.select("item_key", F.size("item").alias("n"), F.posexplode("item").alias("at", "word"))
    vocabulary = stored(spots.select("word").distinct(), "item-words")
    found = stored(docs.select(F.explode(words_of(F.col("body"))).alias("word")).join(vocabulary, "word")
                   .groupBy("word").agg(F.count(F.lit(1)).alias("uses")), "word-uses")
    ahead = Window.partitionBy("item_key").orderBy("at").rowsBetween(0, window - 1)
    prefixes = stored(spots.join(found, "word", "left")
                      .withColumn("rarest", F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "at")).over(ahead))
                      .where((F.col("at") == 0) | (F.col("at") <= F.col("n") - window)).where("rarest.uses > 0")
                      .select("item_key", "rarest.word", F.col("rarest.at").alias("at")).distinct(), "prefixes")

    met = (docs.select("key", F.posexplode(words_of(F.col("body"))).alias("pos", "word")).join(prefixes, "word")
           .select("key", "item_key", (F.col("pos") - F.col("at")).alias("shift")).distinct())
    aligned = stored(met.join(items, "item_key").groupBy("key").agg(
        F.collect_list(F.struct("shift", "item", "ids")).alias("aligned")), "alignments")

    # starts: where, in an aligned item, a window equals the document's words at its place.
    size = f"least({window}, size(a.item))"
    starts = (f"filter(sequence(0, size(a.item) - {size}), s -> a.shift + s >= 0 and a.shift + s + {size} <= size(w)"
              f" and slice(w, a.shift + s + 1, {size}) = slice(a.item, s + 1, {size}))")
    hits = f"filter(transform(aligned, a -> struct(a.ids as ids, a.shift as shift, {size} as size, {starts} as starts)), h -> size(h.starts) > 0)"
    # Bound to w, a text is split once even where a caller's filter on the result moves below these columns.
    hits = f"transform(array(words), w -> {hits})[0]"
    covered = "flatten(transform(hits, h -> flatten(transform(h.starts, s -> sequence(h.shift + s, h.shift + s + h.size - 1)))))"
    return (docs.join(aligned, "key", "left")
            .select("document", "aligned", words_of(F.col("body")).alias("words"))
            .select("document", F.size("words").cast("long").alias("n_words"),
                    F.when(F.col("aligned").isNotNull(), F.expr(hits)).alias("hits"))
            .select("document", "n_words",
                    F.coalesce(F.expr(f"size(array_distinct({covered}))"), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.expr("array_sort(array_distinct(flatten(hits.ids)))"), F.array().cast("array<string>")).alias("items")))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """How much of every document repeats ten or more consecutive words of benchmark items."""
    found = find_contamination(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"),
                               spark.read.parquet(f"{source}/benchmark.parquet"))
    return found.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
