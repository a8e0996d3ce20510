"""Merchant categories that the same customers buy from more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_affinity(transactions: DataFrame) -> DataFrame:
    """Per pair of categories: the customers of each, of both, and the lift (1: no link).

    Each customer's sales are first reduced to the set of categories bought from, which the
    code list bounds; pairs are made within these sets and counted before they are shuffled.
    """
    sold = transactions.where("amount > 0 and client_id is not null and mcc is not null")
    sets = sold.groupBy("client_id").agg(F.array_sort(F.collect_set("mcc")).alias("codes"))
    # A code with itself counts its customers, so one pass gives all three numbers.
    pairs = F.flatten(F.transform("codes", lambda a, i: F.transform(F.slice("codes", i + 1, F.size("codes")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counts = sets.select(F.explode(pairs).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))
    single = lambda side: counts.where("a = b").select(F.col("a").alias(f"mcc_{side}"), F.col("n").alias(f"customers_{side}"))
    lift = F.col("n").cast("double") * sets.agg(F.count(F.lit(1))).scalar() / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return (counts.where("a < b").select(F.col("a").alias("mcc_a"), F.col("b").alias("mcc_b"), "n").join(single("a"), "mcc_a").join(single("b"), "mcc_b")
            .select("mcc_a", "mcc_b", "customers_a", "customers_b", F.col("n").alias("customers_both"), lift.alias("lift")))
