"""Streaming jobs: continuous cleaning, monthly figures, risk alerts, daily revenue.

Every job reads a folder where raw transaction extract files land (the
all-text schema of ``txn_extract``), processes new files in arrival order and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off without losing or repeating rows. ``trigger`` is passed to
``DataStreamWriter.trigger``; the default processes what has landed and stops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions import measures as M
from paystar.plans import clean
from paystar.sources.schemas import raw_schema


def landing_stream(spark: SparkSession, landing_glob: str, files_per_batch: int = 1) -> DataFrame:
    """Raw transaction rows from files landing under ``landing_glob``, oldest file first."""
    return (spark.readStream.schema(raw_schema("transactions"))
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False)
            .parquet(landing_glob))


def _clean(raw: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    cols = clean.transaction_columns()
    if keep_loaded_at:
        cols = cols + [F.col("loaded_at")]
    return raw.where(F.col("id").isNotNull()).select(*cols)


def _run(writer, trigger: dict | None) -> None:
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_transactions(spark: SparkSession, landing_glob: str, table_dir: str,
                              checkpoint: str, trigger: dict | None = None,
                              files_per_batch: int = 1) -> None:
    """Append every landed row, cleaned as in the batch job, to the clean table.

    The Parquet file sink commits each batch to its own log, so together with
    the checkpoint a restarted job neither loses nor duplicates rows.
    """
    raw = landing_stream(spark, landing_glob, files_per_batch)
    writer = (_clean(raw).writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint))
    _run(writer, trigger)


def stream_finance_monthly(spark: SparkSession, landing_glob: str, table_dir: str,
                           checkpoint: str, trigger: dict | None = None,
                           files_per_batch: int = 1) -> None:
    """Monthly revenue and refund figures kept current as rows land.

    A stateful aggregation per (year, month) of the sale date; a late row
    updates its own month however late it is. After each batch the full result
    replaces the table.
    """
    rows = (_clean(landing_stream(spark, landing_glob, files_per_batch))
            .where(F.col("date").isNotNull())
            .withColumn("is_refund", F.coalesce(F.col("amount") < 0, F.lit(False))))
    monthly = rows.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        M.n().alias("total_transactions"), M.gross().alias("gross_revenue"),
        M.refunded().alias("total_refund_amount"), M.net().alias("net_revenue"),
        M.refunds().alias("refund_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("refund_rate_pct",
                          M.pct(F.col("refund_count"), F.col("total_transactions")))
         .write.mode("overwrite").parquet(table_dir))

    writer = (monthly.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    _run(writer, trigger)


def dark_web_cards(cards: DataFrame) -> DataFrame:
    """Per card id: true when any clean card row with that id is on the dark web."""
    return cards.groupBy(F.col("id").alias("card_id")).agg(
        F.coalesce(F.max(F.col("card_on_dark_web").cast("int")), F.lit(0)).cast("boolean")
        .alias("_dark"))


def stream_risk_alerts(spark: SparkSession, landing_glob: str, cards: DataFrame, table_dir: str,
                       checkpoint: str, trigger: dict | None = None,
                       files_per_batch: int = 1) -> None:
    """One alert per landed row on a dark-web card or carrying an error.

    The card flags are a static table joined to the stream (one row per card
    id, so the join never multiplies rows); it grows with the card base, so
    the optimizer chooses broadcast or shuffle from its measured size. Alerts
    are appended exactly once.
    """
    rows = _clean(landing_stream(spark, landing_glob, files_per_batch), keep_loaded_at=True)
    flagged = rows.join(dark_web_cards(cards), "card_id", "left")
    dark = F.coalesce(F.col("_dark"), F.lit(False))
    reason = (F.when(dark, F.lit("Dark Web Card"))
              .when(F.col("errors") != "N/A", F.lit("Transaction Error")))
    alerts = (flagged.withColumn("dark_web", dark).withColumn("reason", reason)
              .where(F.col("reason").isNotNull())
              .select("id", "date", "card_id", "merchant_id", "amount", "errors", "dark_web",
                      "reason", "loaded_at"))
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint))
    _run(writer, trigger)


def stream_daily_revenue(spark: SparkSession, landing_glob: str, state_dir: str,
                         checkpoint: str, allowance_days: int = 7,
                         trigger: dict | None = None, files_per_batch: int = 1) -> None:
    """Daily revenue that closes each day after ``allowance_days`` and diverts later rows.

    A row is late when its date is more than ``allowance_days`` before the
    largest date among rows loaded strictly earlier. The state is the first
    load time of each sale date seen so far (one row per calendar day); a row
    dated ``d`` and loaded at ``t`` is late exactly when some date after
    ``d + allowance_days`` was first loaded before ``t``. Each batch writes its
    own partitions (day arrivals, on-time day totals, late rows) keyed by batch
    id, so a replayed batch overwrites its own output and nothing doubles.
    """
    rows = (_clean(landing_stream(spark, landing_glob, files_per_batch), keep_loaded_at=True)
            .where(F.col("date").isNotNull()))
    arrivals_dir = os.path.join(state_dir, "day_first_loaded")
    totals_dir = os.path.join(state_dir, "on_time_days")
    late_dir = os.path.join(state_dir, "late_rows")

    def process(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        mine = b.groupBy("date").agg(F.min("loaded_at").alias("first_loaded_at"))
        part = f"batch_id={batch_id}"
        mine.write.mode("overwrite").parquet(os.path.join(arrivals_dir, part))
        seen = (spark.read.parquet(arrivals_dir).where(F.col("batch_id") <= batch_id)
                .groupBy("date").agg(F.min("first_loaded_at").alias("first_loaded_at")))
        # Dense calendar of the days seen, bounded by the date span.
        span = seen.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
        suffix = Window.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
        earliest_after = (days.join(seen, "date", "left")
                          .withColumn("_first_at_or_after", F.min("first_loaded_at").over(suffix))
                          .select(F.date_sub("date", allowance_days + 1).alias("date"),
                                  "_first_at_or_after"))
        tagged = (b.join(F.broadcast(earliest_after), "date", "left")
                  .withColumn("_late", F.coalesce(F.col("_first_at_or_after") < F.col("loaded_at"),
                                                  F.lit(False))))
        (tagged.where(F.col("_late")).drop("_late", "_first_at_or_after")
         .write.mode("overwrite").parquet(os.path.join(late_dir, part)))
        (tagged.where(~F.col("_late")).groupBy("date")
         .agg(F.count(F.lit(1)).alias("transactions"),
              M.net_or_zero().alias("net_revenue"))
         .write.mode("overwrite").parquet(os.path.join(totals_dir, part)))
        b.unpersist()

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    _run(writer, trigger)


def daily_revenue_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per date: on-time transactions and net revenue, and late rows diverted."""
    zero = F.lit(0).cast(M.SUM)
    on_time = (spark.read.parquet(os.path.join(state_dir, "on_time_days")).groupBy("date")
               .agg(F.sum("transactions").alias("transactions"),
                    F.sum("net_revenue").cast(M.SUM).alias("net_revenue")))
    late_path = os.path.join(state_dir, "late_rows")
    late = (spark.read.parquet(late_path).groupBy("date").agg(F.count(F.lit(1)).alias("late_rows")))
    return (on_time.join(late, "date", "full")
            .select("date",
                    F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
                    F.coalesce("net_revenue", zero).alias("net_revenue"),
                    F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"))
            .orderBy("date"))
