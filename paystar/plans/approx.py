"""Cheap estimates at full scale: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions import measures as M
from paystar.plans import clean


def approx_distinct_customers_per_merchant(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers and cards per merchant.

    The sketches merge partially before the shuffle, so a merchant holding a
    tenth of all rows costs one sketch per task.
    """
    return (transactions.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.approx_count_distinct("client_id", rsd).alias("est_customers"),
                 F.approx_count_distinct("card_id", rsd).alias("est_cards"))
            .orderBy("merchant_id"))


QUANTILES = [0.5, 0.9, 0.99]


def approx_amount_quantiles_by_category(transactions: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile sale amount per category code, by nearest rank.

    Sales are first counted per amount, so the running totals that find the ranks cover a
    code's distinct amounts, not its rows.
    """
    sales = (transactions.where((F.col("amount") > 0) & F.col("mcc").isNotNull())
             .groupBy("mcc", "amount").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("mcc")
    so_far = w.orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sales.select("mcc", "amount", F.sum("n").over(w).alias("sales"),
                          F.sum("n").over(so_far).alias("rank"))

    def nearest(q: float) -> F.Column:
        rank = F.greatest(F.lit(1), F.round(F.col("sales") * F.lit(q)))
        return F.min(F.when(F.col("rank") >= rank, F.col("amount"))).cast("decimal(18,2)")

    return (ranked.groupBy("mcc", "sales")
            .agg(*[nearest(q).alias(f"p{round(100 * q)}") for q in QUANTILES])
            .orderBy("mcc"))


def approx_heavy_merchants(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all transactions, in one scan.

    Per-merchant counts are combined map-side (each task emits one partial
    count per merchant it saw), and the total comes from the same aggregate,
    so the table is read once.
    """
    per = transactions.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("est_transactions"))
    total = per.agg(F.sum("est_transactions")).scalar()
    return (per.where(F.col("merchant_id").isNotNull()
                      & (F.col("est_transactions") >= F.lit(share) * total))
            .select("merchant_id", "est_transactions",
                    M.pct(F.col("est_transactions"), total).alias("share_pct"))
            .orderBy(F.col("est_transactions").desc(), "merchant_id"))


_UNIT = float(2 ** 53)


def stratified_sample_by_month(raw_transactions: DataFrame, fraction: float = 0.01,
                               seed: int = 42, bins: int = 1000) -> DataFrame:
    """Reproducible sample of clean transactions with ``fraction`` of each month.

    Every raw row gets a uniform number ``u`` from a seeded hash of its content
    and load metadata, so the same seed on the same input picks the same rows
    under any partitioning (identical raw rows share ``u``). A month of ``n`` rows gives
    its ``fraction * n`` rows with the smallest ``u``; a seeded draw rounds that number up
    or down, so rows of small months have the same chance as others. A histogram of ``u``
    finds the cell where a month's sample ends, and only rows up to there are ranked.
    """
    cols = [F.col(c) for c in raw_transactions.columns]

    def uniform(*values: F.Column) -> F.Column:
        return F.xxhash64(F.lit(seed), *values).bitwiseAND(F.lit(2 ** 53 - 1)) / F.lit(_UNIT)

    tagged = raw_transactions.where(F.col("id").isNotNull()).withColumn("_u", uniform(*cols))
    typed = (tagged.select(*clean.transaction_columns(), "_u").where(F.col("date").isNotNull())
             .withColumn("_ym", F.year("date") * 12 + F.month("date")))
    # Narrow cells where samples usually end, wide ones beyond, which only small months reach.
    top = 2.0 * fraction
    typed = typed.withColumn("_bin", F.when(F.col("_u") < top, F.floor(F.col("_u") / F.lit(top / bins)))
                             .otherwise(bins + F.floor(F.col("_u") * bins)))
    month = Window.partitionBy("_ym")
    wanted = F.floor(F.sum("_c").over(month) * F.lit(fraction) + uniform(F.col("_ym")))
    earlier = F.sum("_c").over(month.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1))
    ends = (typed.groupBy("_ym", "_bin").agg(F.count(F.lit(1)).alias("_c"))
            .select("_ym", "_bin", (wanted - F.coalesce(earlier, F.lit(0))).alias("_left"))
            .where(F.col("_left") > 0)
            .groupBy("_ym").agg(F.max("_bin").alias("_end"), F.max_by("_left", "_bin").alias("_left")))
    within = F.row_number().over(Window.partitionBy("_ym", "_bin").orderBy("_u"))
    return (typed.join(F.broadcast(ends), "_ym").where(F.col("_bin") <= F.col("_end"))
            .withColumn("_within", within)
            .where((F.col("_bin") < F.col("_end")) | (F.col("_within") <= F.col("_left")))
            .select(*clean.CLEAN_COLUMNS))
