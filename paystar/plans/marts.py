"""Star schema -> the finance, customer and merchant marts.

Each mart is an aggregate over the fact joined to the dimensions it needs.
Partial aggregation runs before every shuffle, so hot merchants or customers
cost one row per task, not their whole group. Results are returned sorted as
published, with the grain as tie-break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions import measures as M


def _errored() -> F.Column:
    return F.col("errors") != "N/A"


COUNTS = ["total_transactions", "refund_count", "_sale_count"]
SUMS = ["gross_revenue", "total_refund_amount", "net_revenue"]


def summary(rows: DataFrame, *keys: str) -> DataFrame:
    """The shared measures for each group of ``keys``, from fact rows or from finer summaries.

    Summaries of separate loads add up: their union, summarised again, equals the summary of
    all rows. A merchant with a large share of the rows meets its dimension as a few rows.
    With ``full_date`` among the columns, the first and last day are kept too.
    """
    if _summed(rows):
        measures = [F.sum(c).cast("bigint").alias(c) for c in COUNTS] + [F.sum(c).cast(M.SUM).alias(c) for c in SUMS]
        first, last = "first_transaction_date", "last_transaction_date"
    else:
        sales = F.count(F.when(~F.col("is_refund"), F.col("amount")))
        measures = [M.n().alias("total_transactions"), M.refunds().alias("refund_count"), sales.alias("_sale_count"),
                    M.gross().alias("gross_revenue"), M.refunded().alias("total_refund_amount"), M.net().alias("net_revenue")]
        first = last = "full_date"
    if first in rows.columns:
        measures += [F.min(first).alias("first_transaction_date"), F.max(last).alias("last_transaction_date")]
    return rows.groupBy(*keys).agg(*measures)


def _summed(rows: DataFrame) -> bool:
    return "_sale_count" in rows.columns


def _avg_sale() -> F.Column:
    return M.exact_mean(F.col("gross_revenue"), F.col("_sale_count")).alias("avg_transaction_amount")


def with_day(fact: DataFrame, d_date: DataFrame) -> DataFrame:
    """Fact rows with their day, and whether they have one."""
    return fact.join(d_date.select("date_key", "full_date"), "date_key", "left").withColumn("dated", F.col("full_date").isNotNull())


def summaries(fact: DataFrame, d_date: DataFrame) -> dict[str, DataFrame]:
    """What to keep of the fact so that marts can follow later loads without reading it again.

    Each mart function takes the summary in place of the fact.
    """
    return {"by_day": summary(fact, "mcc_key", "date_key"),
            "by_merchant": summary(fact, "merchant_key", "mcc_key", "errors"),
            "by_customer": summary(with_day(fact, d_date), "customer_key", "use_chip", "dated")}


def finance_monthly(fact: DataFrame, d_date: DataFrame) -> DataFrame:
    """Revenue and refund rate by calendar month."""
    dates = d_date.select("date_key", "year", "month", "month_name")
    return (summary(summary(fact, "date_key").join(dates, "date_key"), "year", "month", "month_name")
            .select("year", "month", "month_name", "total_transactions", "gross_revenue",
                    "total_refund_amount", "net_revenue", "refund_count",
                    M.pct(F.col("refund_count"), F.col("total_transactions")).alias("refund_rate_pct"))
            .orderBy("year", "month"))


def finance_by_state(fact: DataFrame, d_merchant: DataFrame) -> DataFrame:
    """Revenue by the merchant's dimension state, 'N/A' excluded, with share of total."""
    merchants = d_merchant.select("merchant_key", "merchant_state").where(F.col("merchant_state") != "N/A")
    by_state = summary(summary(fact, "merchant_key").join(merchants, "merchant_key"), "merchant_state")
    # One row per state: the window over the whole (small) aggregate is bounded.
    total = F.sum("net_revenue").over(Window.partitionBy())
    return (by_state.select("merchant_state", "total_transactions", "gross_revenue", "net_revenue", "refund_count",
                            M.pct(F.col("net_revenue"), total).alias("pct_of_total_revenue"))
            .orderBy(F.col("net_revenue").desc_nulls_first(), "merchant_state"))


def finance_by_category(fact: DataFrame, d_mcc: DataFrame) -> DataFrame:
    """Spending per category code with the average sale."""
    codes = d_mcc.select("mcc_key", "mcc_code", F.col("description").alias("category"))
    return (summary(summary(fact, "mcc_key").join(codes, "mcc_key"), "mcc_code", "category")
            .select("mcc_code", "category", "total_transactions", "gross_revenue", "net_revenue", _avg_sale())
            .orderBy(F.col("net_revenue").desc_nulls_first(), "mcc_code"))


LTV_ATTRS = ["gender", "current_age", "employment_status", "education_level", "yearly_income",
             "total_debt", "credit_score"]


def customer_ltv(fact: DataFrame, d_customer: DataFrame, d_date: DataFrame) -> DataFrame:
    """Lifetime value per customer; idle customers are absent."""
    rows = fact if _summed(fact) else with_day(fact, d_date)
    per_key = summary(rows.where(F.col("customer_key").isNotNull() & F.col("dated")), "customer_key")
    customers = d_customer.select("customer_key", "customer_id", *LTV_ATTRS)
    return (per_key.join(customers, "customer_key")
            .select("customer_id", *LTV_ATTRS, "total_transactions", F.col("gross_revenue").alias("lifetime_spend"),
                    F.col("total_refund_amount").alias("total_refunded"), _avg_sale(),
                    "first_transaction_date", "last_transaction_date")
            .orderBy(F.col("lifetime_spend").desc_nulls_first(), "customer_id"))


def customer_channel(fact: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Online against in-store counts, net spend and shares per customer."""
    online = F.col("use_chip") == "Online"
    store = F.col("use_chip") == "In-Store"
    zero = F.lit(0).cast(M.SUM)
    rows = lambda channel: F.coalesce(F.sum(F.when(channel, F.col("total_transactions"))), F.lit(0))
    spend = lambda channel: F.coalesce(F.sum(F.when(channel, F.col("net_revenue"))), zero).cast(M.SUM)
    per_key = (summary(fact.where(F.col("customer_key").isNotNull()), "customer_key", "use_chip")
               .groupBy("customer_key")
               .agg(rows(online).alias("online_transactions"), rows(store).alias("instore_transactions"),
                    spend(online).alias("online_spend"), spend(store).alias("instore_spend"),
                    F.sum("total_transactions").alias("_rows")))
    customers = d_customer.select("customer_key", "customer_id")
    return (per_key.join(customers, "customer_key")
            .select("customer_id", "online_transactions", "instore_transactions", "online_spend",
                    "instore_spend",
                    M.pct(F.col("online_transactions"), F.col("_rows")).alias("online_pct"),
                    M.pct(F.col("instore_transactions"), F.col("_rows")).alias("instore_pct"))
            .orderBy(F.col("online_pct").desc_nulls_first(), "customer_id"))


def customer_cards(d_customer: DataFrame, d_card: DataFrame) -> DataFrame:
    """Card holdings per customer; customers without cards get zero counts."""
    per_owner = (d_card.where(F.col("client_id").isNotNull())
                 .groupBy(F.col("client_id").alias("customer_id"))
                 .agg(F.count(F.lit(1)).alias("total_cards"),
                      F.count_if(F.col("has_chip")).alias("cards_with_chip"),
                      F.count_if(F.col("card_on_dark_web")).alias("dark_web_cards"),
                      M.exact_mean(F.sum("credit_limit"), F.count("credit_limit"))
                      .alias("avg_credit_limit"),
                      F.sum("credit_limit").cast(M.SUM).alias("total_credit_limit"),
                      F.count_if(F.col("card_type") == "Credit").alias("credit_cards"),
                      F.count_if(F.col("card_type") == "Debit").alias("debit_cards"),
                      F.count_if(F.col("card_type") == "Debit (Prepaid)").alias("prepaid_cards")))
    counts = ["total_cards", "cards_with_chip", "dark_web_cards", "credit_cards", "debit_cards",
              "prepaid_cards"]
    out = d_customer.select("customer_id").join(per_owner, "customer_id", "left")
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return (out.select("customer_id", "total_cards", "cards_with_chip", "dark_web_cards",
                       "avg_credit_limit", "total_credit_limit", "credit_cards", "debit_cards",
                       "prepaid_cards")
            .orderBy(F.col("total_cards").desc_nulls_first(), "customer_id"))


def customer_spend_stats(fact: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of sale amounts per customer key."""
    return (fact.where(~F.col("is_refund"))
            .groupBy("customer_key")
            .agg(F.count("amount").alias("sales"),
                 F.avg(F.col("amount").cast("double")).alias("avg_amount"),
                 F.stddev_samp(F.col("amount").cast("double")).alias("std_amount")))


def suspicious_transactions(fact: DataFrame, d_date: DataFrame, d_card: DataFrame,
                            d_customer: DataFrame) -> DataFrame:
    """Transactions on dark-web cards, with errors, or above mean + 3 sample deviations.

    The first reason that applies is reported. Statistics come from the
    customer's own sales, so they are aggregated first and joined back.
    """
    stats = (fact.where(~F.col("is_refund") & F.col("customer_key").isNotNull())
             .groupBy("customer_key")
             # The exact sum gives the same mean in whatever order rows are read.
             .agg(F.try_divide(F.sum("amount").cast("double"), F.count("amount")).alias("customer_avg_amount"),
                  F.stddev_samp(F.col("amount")).alias("_std")))
    dates = F.broadcast(d_date.select("date_key", "full_date"))
    cards = d_card.select("card_key", "card_on_dark_web")
    customers = d_customer.select("customer_key", "customer_id")
    joined = (fact.join(dates, "date_key").join(cards, "card_key")
              .join(customers, "customer_key").join(stats, "customer_key"))
    outlier = F.col("amount").cast("double") > (
        F.col("customer_avg_amount") + F.lit(3.0) * F.col("_std"))
    reason = (F.when(F.col("card_on_dark_web"), F.lit("Dark Web Card"))
              .when(_errored(), F.lit("Transaction Error"))
              .when(outlier, F.lit("High Value Outlier")))
    return (joined.withColumn("flag_reason", reason)
            .where(F.col("flag_reason").isNotNull())
            .select("transaction_id", "customer_id", "card_key", "full_date", "amount",
                    "customer_avg_amount", "use_chip", "errors", "card_on_dark_web", "flag_reason")
            .orderBy(F.col("full_date").desc_nulls_first(), "transaction_id", "card_key"))


def merchant_performance(fact: DataFrame, d_merchant: DataFrame, d_mcc: DataFrame) -> DataFrame:
    """Per merchant and category description; unknown codes form a NULL category."""
    merchants = d_merchant.select("merchant_key", "merchant_id", "merchant_city", "merchant_state")
    codes = d_mcc.select("mcc_key", F.col("description").alias("category"))
    named = summary(fact, "merchant_key", "mcc_key").join(merchants, "merchant_key").join(codes, "mcc_key", "left")
    return (summary(named, "merchant_id", "merchant_city", "merchant_state", "category")
            .select("merchant_id", "merchant_city", "merchant_state", "category", "total_transactions",
                    "gross_revenue", "net_revenue", "refund_count", _avg_sale())
            .orderBy(F.col("total_transactions").desc_nulls_first(), "merchant_id",
                     F.col("category").asc_nulls_last()))


def industry_growth(fact: DataFrame, d_mcc: DataFrame, d_date: DataFrame) -> DataFrame:
    """Year-over-year net revenue growth per category code."""
    codes = d_mcc.select("mcc_key", "mcc_code", F.col("description").alias("category"))
    years = summary(fact, "mcc_key", "date_key").join(codes, "mcc_key").join(d_date.select("date_key", "year"), "date_key")
    yearly = summary(years, "mcc_code", "category", "year").select("mcc_code", "category", "year", "total_transactions", "net_revenue")
    # Partitioned by code: one row per (code, year), bounded by the calendar span.
    w = Window.partitionBy("mcc_code").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("net_revenue").over(w))
    return (yearly.withColumn("prior_year_revenue", prior.cast(M.SUM))
            .withColumn("yoy_growth_pct",
                        M.pct(F.col("net_revenue") - F.col("prior_year_revenue"),
                              F.col("prior_year_revenue")))
            .orderBy(F.col("yoy_growth_pct").desc_nulls_last(), "mcc_code", "year"))


def merchant_errors(fact: DataFrame, d_merchant: DataFrame) -> DataFrame:
    """Merchants with at least one errored row: count, rate and distinct error strings."""
    merchants = d_merchant.select("merchant_key", "merchant_id", "merchant_city", "merchant_state")
    err = _errored()
    per_key = (summary(fact, "merchant_key", "errors").groupBy("merchant_key")
               .agg(F.sum("total_transactions").alias("total_transactions"),
                    F.coalesce(F.sum(F.when(err, F.col("total_transactions"))), F.lit(0)).alias("error_count"),
                    F.array_join(F.array_sort(F.collect_set(F.when(err, F.col("errors")))), ", ")
                    .alias("error_types"))
               .where(F.col("error_count") > 0))
    return (per_key.join(merchants, "merchant_key")
            .select("merchant_id", "merchant_city", "merchant_state", "total_transactions",
                    "error_count",
                    M.pct(F.col("error_count"), F.col("total_transactions")).alias("error_rate_pct"),
                    "error_types")
            .orderBy(F.col("error_rate_pct").desc_nulls_first(), "merchant_id"))


def revenue_by_geography(fact: DataFrame, d_merchant: DataFrame) -> DataFrame:
    """Revenue by the merchant's dimension state and city, 'N/A' states excluded."""
    merchants = d_merchant.select("merchant_key", "merchant_state", "merchant_city").where(F.col("merchant_state") != "N/A")
    return (summary(summary(fact, "merchant_key").join(merchants, "merchant_key"), "merchant_state", "merchant_city")
            .select("merchant_state", "merchant_city", "total_transactions", "gross_revenue", "net_revenue",
                    _avg_sale(), "refund_count")
            .orderBy(F.col("net_revenue").desc_nulls_first(), "merchant_state",
                     F.col("merchant_city").asc_nulls_last()))
