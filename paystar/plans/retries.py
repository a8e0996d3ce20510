"""What becomes of failed card payments: how often they are tried again, and with what result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions import measures as M
from paystar.functions import numbers as N


def retry_recovery(attempts: DataFrame, window_hours: int = 24) -> DataFrame:
    """Per error: failed attempts, those tried again, those that then succeeded, and how soon.

    A retry has the same card, merchant and amount and comes later, by ``window_hours`` at
    most. Attempts of the same instant are counted first. Each payment's instants are then
    dealt into spans as long as the window: the next attempt stands in an attempt's own span
    or is the first of the span after it, so nothing is paired and a busy payment is spread
    over its spans.
    """
    span = window_hours * 3_600_000_000
    keys = ["card", "merchant", "amount"]
    known = F.col("card").isNotNull() & F.col("merchant").isNotNull() & F.col("amount").isNotNull()
    a = attempts.select(N.strict(F.col("card_id"), "int", "card_id").alias("card"), N.strict(F.col("merchant_id"), "int", "merchant_id").alias("merchant"),
                        N.parse_amount(F.col("amount")).alias("amount"), F.unix_micros(F.col("attempted_at").cast("timestamp")).alias("t"), "errors")
    moments = a.where(known).groupBy(*keys, "t", "errors").agg(F.count(F.lit(1)).alias("n")).withColumn("span", F.floor(F.col("t") / span))
    fine = F.when(F.col("errors").isNull(), F.col("t"))
    later = Window.partitionBy(*keys, "span").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1)
    firsts = moments.groupBy(*keys, (F.col("span") - 1).alias("span")).agg(F.min("t").alias("first"), F.min(fine).alias("first_fine"))
    near = moments.withColumn("next", F.min("t").over(later)).withColumn("next_fine", F.min(fine).over(later)).where("errors is not null")
    wait = lambda own, after: F.coalesce(own, after) - F.col("t")
    found = near.join(firsts, [*keys, "span"], "left").select(
        "errors", "n", wait(F.col("next"), F.col("first")).alias("again"), wait(F.col("next_fine"), F.col("first_fine")).alias("wait"))
    alone = a.where(~known & F.col("errors").isNotNull()).select("errors", F.lit(1).cast("long").alias("n"), F.lit(None).cast("long").alias("again"), F.lit(None).cast("long").alias("wait"))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    recovered = F.col("wait") <= span
    return (found.unionAll(alone).groupBy("errors")
            .agg(F.sum("n").alias("failed_attempts"), total(F.col("again") <= span).alias("retried"), total(recovered).alias("recovered"),
                 F.sum(F.when(recovered, (F.col("wait") * F.col("n")).cast("decimal(38,0)"))).alias("waited"))
            .select("errors", "failed_attempts", "retried", "recovered", M.pct(F.col("recovered"), F.col("failed_attempts")).alias("recovery_pct"),
                    (F.col("waited").cast("double") / F.nullif(F.col("recovered"), F.lit(0)) / 1e6).alias("avg_recovery_seconds")))
