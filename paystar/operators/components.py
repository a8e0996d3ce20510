"""Connected components of a graph of links, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.operators.stored import stored


def _pairs(df: DataFrame) -> DataFrame:
    return df.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node ``u`` of ``links`` (long columns u, v) to ``root``, the smallest node it reaches.

    Alternates two steps until the links no longer change: hang each node's larger
    neighbours on its smallest one, then its smaller neighbours likewise. What remains is
    one star for each component. Steps grow with the logarithm of the graph's size, and no
    node's neighbours are ever gathered in one place. Links from a node to itself are
    ignored; nodes without other links don't appear.
    """
    stars = stored(_pairs(links), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        stars = _pairs(both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        stars = stored(stars, "large-star")
        low = stars.groupBy("u").agg(F.min("v").alias("m"))
        stars = stored(_pairs(stars.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                              .unionByName(low.withColumnRenamed("m", "v"))), "small-star")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.groupBy("u").agg(F.min("v").alias("root")).unionByName(
                stars.select(F.col("v").alias("u"), F.col("v").alias("root")).distinct())
        state = now
