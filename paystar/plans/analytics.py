"""Business analyses over the star schema and the clean transactions.

Calendar trends, channel and card mixes, customer value, cohorts and merchant
scorecards. Every query aggregates before it joins or windows wherever the
grain allows, so windows only ever run over per-customer, per-merchant or
per-month aggregates whose size is bounded by the calendar span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions import measures as M
from paystar.plans.clean import transaction_columns
from paystar.operators.tables import value_ranks
from paystar.plans import marts
from paystar.session import checkpoint_dir


def _finance():
    return [M.n().alias("total_transactions"), M.gross().alias("gross_revenue"),
            M.refunded().alias("total_refund_amount"), M.net().alias("net_revenue"),
            M.refunds().alias("refund_count")]


def daily_revenue(fact: DataFrame, d_date: DataFrame) -> DataFrame:
    """Every calendar day, idle days with zeros."""
    per_day = fact.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(*_finance())
    zero = F.lit(0).cast(M.SUM)
    out = d_date.select("date_key", "full_date").join(per_day, "date_key", "left")
    return out.select(
        "full_date",
        F.coalesce("total_transactions", F.lit(0).cast("bigint")).alias("total_transactions"),
        F.coalesce("gross_revenue", zero).alias("gross_revenue"),
        F.coalesce("total_refund_amount", zero).alias("total_refund_amount"),
        F.coalesce("net_revenue", zero).alias("net_revenue"),
        F.coalesce("refund_count", F.lit(0).cast("bigint")).alias("refund_count"),
    ).orderBy("full_date")


def weekday_revenue(fact: DataFrame, d_date: DataFrame) -> DataFrame:
    """Revenue and average daily volume per ISO weekday (Monday 1) that has transactions.

    ``calendar_days`` counts all days of the calendar with that weekday, idle ones too.
    """
    names = ["day_of_week", "day_name", "is_weekend"]
    sales = (fact.join(d_date.select("date_key", *names), "date_key").groupBy(*names)
             .agg(M.n().alias("total_transactions"), M.net().alias("net_revenue")))
    days = d_date.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("calendar_days"))
    return (sales.join(days, "day_of_week")
            .withColumn("avg_daily_transactions",
                        M.exact_mean(F.col("total_transactions"), F.col("calendar_days")))
            .orderBy("day_of_week"))


def monthly_channel_mix(fact: DataFrame, d_date: DataFrame) -> DataFrame:
    """Transactions and net revenue per month and channel, with the channel's share."""
    dates = F.broadcast(d_date.select("date_key", "year", "month"))
    per = (fact.join(dates, "date_key").groupBy("year", "month", "use_chip")
           .agg(M.n().alias("total_transactions"), M.net_or_zero().alias("net_revenue")))
    month_rows = F.sum("total_transactions").over(Window.partitionBy("year", "month"))
    return (per.withColumn("share_pct", M.pct(F.col("total_transactions"), month_rows))
            .orderBy("year", "month", "use_chip"))


def card_brand_spend(fact: DataFrame, d_card: DataFrame) -> DataFrame:
    """Spending and refunds by card brand and type."""
    cards = d_card.select("card_key", "card_brand", "card_type")
    return (fact.join(cards, "card_key").groupBy("card_brand", "card_type")
            .agg(M.n().alias("total_transactions"), M.gross().alias("gross_revenue"),
                 M.net().alias("net_revenue"), M.refunds().alias("refund_count"),
                 F.count_distinct("card_key").alias("cards"),
                 M.avg_sale().alias("avg_transaction_amount"))
            .orderBy(F.col("gross_revenue").desc(), "card_brand", "card_type"))


def spend_by_demographic(fact: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Spending by gender, employment status and education level."""
    people = d_customer.select("customer_key", "gender", "employment_status", "education_level")
    per = (fact.join(people, "customer_key")
           .groupBy("gender", "employment_status", "education_level")
           .agg(F.count_distinct("customer_key").alias("customers"),
                M.n().alias("total_transactions"), M.gross().alias("gross_revenue"),
                M.net().alias("net_revenue")))
    return (per.withColumn("spend_per_customer",
                           M.exact_mean(F.col("gross_revenue"), F.col("customers")))
            .orderBy(F.col("gross_revenue").desc(), "gender", "employment_status",
                     "education_level"))


def issuer_bank_portfolio(d_card: DataFrame) -> DataFrame:
    """Cards, owners, limits, risk mix and dark-web exposure per issuing bank."""
    risk = F.col("issuer_risk_rating")
    per = (d_card.groupBy("issuer_bank_name")
           .agg(F.count(F.lit(1)).alias("cards"),
                F.count_distinct("client_id").alias("customers"),
                F.sum("credit_limit").cast(M.SUM).alias("total_credit_limit"),
                F.count_if(risk == "High").alias("high_risk_cards"),
                F.count_if(risk == "Medium").alias("medium_risk_cards"),
                F.count_if(risk == "Low").alias("low_risk_cards"),
                F.count_if(F.col("card_on_dark_web")).alias("dark_web_cards")))
    return (per.withColumn("dark_web_pct", M.pct(F.col("dark_web_cards"), F.col("cards")))
            .orderBy(F.col("cards").desc(), F.col("issuer_bank_name").asc_nulls_last()))


def dark_web_exposure(fact: DataFrame, d_card: DataFrame, d_customer: DataFrame,
                      d_date: DataFrame) -> DataFrame:
    """Per customer: spending on cards reported on the dark web."""
    exposed = d_card.where(F.col("card_on_dark_web")).select("card_key")
    customers = d_customer.select("customer_key", "customer_id")
    dates = F.broadcast(d_date.select("date_key", "full_date"))
    rows = (fact.join(exposed, "card_key").join(customers, "customer_key")
            .join(dates, "date_key", "left"))
    return (rows.groupBy("customer_id")
            .agg(F.count_distinct("card_key").alias("exposed_cards"),
                 M.n().alias("total_transactions"), M.gross().alias("gross_revenue"),
                 F.count_if(F.col("errors") != "N/A").alias("error_transactions"),
                 F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"))
            .orderBy(F.col("gross_revenue").desc(), "customer_id"))


def _quintile(rank: str, n) -> F.Column:
    return (F.lit(5) - F.floor(F.lit(5) * (F.col(rank) - 1) / n)).cast("int")


def customer_rfm(fact: DataFrame, d_customer: DataFrame, d_date: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value with 1..5 quintile scores."""
    dates = F.broadcast(d_date.select("date_key", "full_date"))
    rows = (fact.join(dates, "date_key")
            .join(d_customer.select("customer_key", "customer_id"), "customer_key"))
    per = rows.groupBy("customer_id").agg(
        F.max("full_date").alias("_last"),
        F.count_if(~F.col("is_refund")).alias("frequency"),
        M.gross().alias("monetary"))
    ref_date = rows.agg(F.max("full_date")).scalar()
    per = per.withColumn("recency_days", F.datediff(ref_date, F.col("_last")).cast("int"))
    # One row per customer, written once to the shared checkpoint folder: the three
    # rankings then read it instead of re-planning the warehouse below it.
    checkpoint_dir(per.sparkSession)
    per = per.checkpoint()
    n = per.agg(F.count(F.lit(1))).scalar()
    # Each score ranks the distinct values once and joins back by value, so the
    # per-customer plan is referenced a fixed number of times.
    r = value_ranks(per, "recency_days", "_r")
    f = value_ranks(per, "frequency", "_f", descending=True)
    m = value_ranks(per, "monetary", "_m", descending=True)
    ranked = per.join(r, "recency_days").join(f, "frequency").join(m, "monetary")
    return ranked.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _quintile("_r", n).alias("r_score"), _quintile("_f", n).alias("f_score"),
        _quintile("_m", n).alias("m_score"))


def customer_cohorts(fact: DataFrame, d_date: DataFrame) -> DataFrame:
    """Monthly cohorts by first transaction month, tracked by months since then."""
    dates = F.broadcast(d_date.select("date_key", "year", "month"))
    monthly = (fact.where(F.col("customer_key").isNotNull()).join(dates, "date_key")
               .groupBy("customer_key", "year", "month")
               .agg(M.net_or_zero().alias("_net")))
    idx = F.col("year") * 12 + (F.col("month") - 1)
    # One row per customer and active month: bounded by the calendar span.
    first = F.min(idx).over(Window.partitionBy("customer_key"))
    tagged = monthly.withColumn("_first", first).withColumn("months_since", idx - F.col("_first"))
    cohort_year = (F.floor(F.col("_first") / 12)).cast("int")
    cohort_month = (F.col("_first") % 12 + 1).cast("int")
    active = (tagged.groupBy(cohort_year.alias("cohort_year"), cohort_month.alias("cohort_month"),
                             F.col("months_since").cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"),
                   F.sum("_net").cast(M.SUM).alias("net_revenue")))
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_year", "cohort_month"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_year", "cohort_month", "months_since", "cohort_size",
                    "active_customers", "net_revenue",
                    M.pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"))
            .orderBy("cohort_year", "cohort_month", "months_since"))


def monthly_active_customers(transactions: DataFrame) -> DataFrame:
    """Exact distinct customers, cards and merchants per month."""
    t = transactions.where(F.col("date").isNotNull())
    return (t.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count_distinct("client_id").alias("active_customers"),
                 F.count_distinct("card_id").alias("active_cards"),
                 F.count_distinct("merchant_id").alias("active_merchants"),
                 F.count(F.lit(1)).alias("total_transactions"))
            .orderBy("year", "month"))


def customer_retention_monthly(transactions: DataFrame) -> DataFrame:
    """Share of a month's active customers active again the next calendar month."""
    t = transactions.where(F.col("date").isNotNull() & F.col("client_id").isNotNull())
    active = t.select("client_id", (F.year("date") * 12 + F.month("date") - 1).alias("m")).distinct()
    nxt = active.select("client_id", (F.col("m") - 1).alias("m"), F.lit(True).alias("_again"))
    last_month = active.agg(F.max("m")).scalar()
    per = (active.join(nxt, ["client_id", "m"], "left")
           .where(F.col("m") < last_month)
           .groupBy("m").agg(F.count(F.lit(1)).alias("active_customers"),
                             F.count_if(F.col("_again")).alias("retained")))
    return (per.select((F.floor(F.col("m") / 12)).cast("int").alias("year"),
                       (F.col("m") % 12 + 1).cast("int").alias("month"),
                       "active_customers", "retained",
                       M.pct(F.col("retained"), F.col("active_customers")).alias("retention_pct"))
            .orderBy("year", "month"))


def revenue_rollup_state_month(fact: DataFrame, d_merchant: DataFrame,
                               d_date: DataFrame) -> DataFrame:
    """Net revenue by state and year, with per-state, per-year and grand totals."""
    merchants = d_merchant.select("merchant_key", "merchant_state")
    dates = F.broadcast(d_date.select("date_key", "year"))
    rows = fact.join(merchants, "merchant_key").join(dates, "date_key")
    cube = rows.cube("merchant_state", "year").agg(
        F.grouping_id().alias("_g"), M.n().alias("total_transactions"),
        M.net().alias("net_revenue"))
    level = (F.when(F.col("_g") == 0, "state_year").when(F.col("_g") == 1, "state")
             .when(F.col("_g") == 2, "year").otherwise("total"))
    return (cube.select(level.alias("level"), "merchant_state", "year", "total_transactions",
                        "net_revenue")
            .orderBy("level", F.col("merchant_state").asc_nulls_last(), F.col("year").asc_nulls_last()))


def customer_360(fact: DataFrame, d_customer: DataFrame, d_card: DataFrame,
                 d_date: DataFrame) -> DataFrame:
    """One wide row per customer: value, channel mix, card holdings, flags."""
    ltv = marts.customer_ltv(fact, d_customer, d_date).select(
        "customer_id", "total_transactions", "lifetime_spend", "first_transaction_date",
        "last_transaction_date")
    channel = marts.customer_channel(fact, d_customer).select(
        "customer_id", "online_pct", "instore_pct")
    cards = marts.customer_cards(d_customer, d_card).select(
        "customer_id", "total_cards", "dark_web_cards")
    flagged = (marts.suspicious_transactions(fact, d_date, d_card, d_customer)
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("flagged_transactions")))
    return (d_customer.select("customer_id")
            .join(ltv, "customer_id", "left").join(channel, "customer_id", "left")
            .join(cards, "customer_id", "left").join(flagged, "customer_id", "left")
            .withColumn("flagged_transactions",
                        F.coalesce("flagged_transactions", F.lit(0).cast("bigint")))
            .select("customer_id", "total_transactions", "lifetime_spend",
                    "first_transaction_date", "last_transaction_date", "online_pct",
                    "instore_pct", "total_cards", "dark_web_cards", "flagged_transactions")
            .orderBy("customer_id"))


def merchant_scorecard(fact: DataFrame, d_merchant: DataFrame) -> DataFrame:
    """Volume, revenue, refunds, errors and reach per merchant."""
    merchants = d_merchant.select("merchant_key", "merchant_id", "merchant_city", "merchant_state")
    per = (fact.join(merchants, "merchant_key")
           .groupBy("merchant_id", "merchant_city", "merchant_state")
           .agg(M.n().alias("total_transactions"), M.net().alias("net_revenue"),
                M.refunds().alias("refund_count"),
                F.count_if(F.col("errors") != "N/A").alias("error_count"),
                F.count_distinct("customer_key").alias("customers"),
                F.count_distinct("mcc_key").alias("categories"),
                F.count_if(F.col("use_chip") == "Online").alias("_online")))
    return (per.withColumn("online_share_pct", M.pct(F.col("_online"), F.col("total_transactions")))
            .drop("_online")
            .orderBy(F.col("total_transactions").desc(), "merchant_id"))


def category_share_by_state(fact: DataFrame, d_merchant: DataFrame, d_mcc: DataFrame) -> DataFrame:
    """Each category's share of net revenue within each merchant state."""
    merchants = d_merchant.select("merchant_key", "merchant_state")
    codes = F.broadcast(d_mcc.select("mcc_key", "mcc_code", F.col("description").alias("category")))
    per = (fact.join(merchants, "merchant_key").join(codes, "mcc_key")
           .where(F.col("merchant_state") != "N/A")
           .groupBy("merchant_state", "mcc_code", "category")
           .agg(M.net().alias("net_revenue")))
    state_total = F.sum("net_revenue").over(Window.partitionBy("merchant_state"))
    return (per.withColumn("share_pct", M.pct(F.col("net_revenue"), state_total))
            .orderBy("merchant_state", F.col("net_revenue").desc(), "mcc_code"))


def card_expiry_schedule(d_card: DataFrame) -> DataFrame:
    """Cards and credit limits per expiry month."""
    known = F.col("expires") != "Unknown"
    return (d_card.groupBy("expires")
            .agg(F.count(F.lit(1)).alias("cards"),
                 F.count_if(F.col("has_chip")).alias("with_chip"),
                 F.count_if(F.col("card_on_dark_web")).alias("dark_web"),
                 F.sum("credit_limit").cast(M.SUM).alias("total_credit_limit"))
            .select("expires",
                    F.when(known, F.substring("expires", 4, 4).cast("int")).alias("expiry_year"),
                    F.when(known, F.substring("expires", 1, 2).cast("int")).alias("expiry_month"),
                    "cards", "with_chip", "dark_web", "total_credit_limit")
            .orderBy(F.col("expiry_year").asc_nulls_last(), "expiry_month"))


def merchant_monthly_trend(fact: DataFrame, d_merchant: DataFrame, d_date: DataFrame) -> DataFrame:
    """Net revenue per merchant and month with the change from its previous active month."""
    merchants = d_merchant.select("merchant_key", "merchant_id")
    dates = F.broadcast(d_date.select("date_key", "year", "month"))
    per = (fact.join(merchants, "merchant_key").join(dates, "date_key")
           .groupBy("merchant_id", "year", "month")
           .agg(M.n().alias("total_transactions"), M.net().alias("net_revenue")))
    # At most one row per merchant and calendar month.
    w = Window.partitionBy("merchant_id").orderBy("year", "month")
    prev = F.lag("net_revenue").over(w)
    return (per.withColumn("prev_net_revenue", prev)
            .withColumn("change", (F.col("net_revenue") - F.col("prev_net_revenue")).cast(M.SUM))
            .orderBy("merchant_id", "year", "month"))


def top_merchants_per_state(fact: DataFrame, d_merchant: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the highest net revenue in each merchant state ('N/A' excluded).

    Ties are broken by merchant id. The window runs over per-merchant aggregates
    and keeps only the top ``k`` per state while sorting.
    """
    merchants = d_merchant.select("merchant_key", "merchant_id", "merchant_city", "merchant_state")
    per = (fact.join(merchants, "merchant_key").where(F.col("merchant_state") != "N/A")
           .groupBy("merchant_state", "merchant_id", "merchant_city")
           .agg(M.n().alias("total_transactions"), M.net().alias("net_revenue")))
    w = Window.partitionBy("merchant_state").orderBy(F.col("net_revenue").desc(), "merchant_id")
    return (per.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("merchant_state", "rank", "merchant_id", "merchant_city",
                    "total_transactions", "net_revenue")
            .orderBy("merchant_state", "rank"))


def top_customers_by_spend(fact: DataFrame, d_customer: DataFrame, d_date: DataFrame,
                           k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest lifetime spend and their share of all spend.

    Lifetime spend is as in the lifetime-value mart; ties go to the smaller
    customer id. The share is of the spend of all customers in that mart.
    """
    ltv = marts.customer_ltv(fact, d_customer, d_date).select("customer_id", "lifetime_spend")
    total = ltv.agg(F.sum("lifetime_spend")).scalar()
    top = ltv.orderBy(F.col("lifetime_spend").desc(), "customer_id").limit(k)
    w = Window.orderBy(F.col("lifetime_spend").desc(), "customer_id")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (top.select(F.row_number().over(w).alias("rank"), "customer_id", "lifetime_spend",
                       M.pct(F.col("lifetime_spend"), total).alias("spend_share_pct"),
                       F.sum("lifetime_spend").over(so_far).cast(M.SUM).alias("cumulative_spend"))
            .orderBy("rank"))


def rolling_30d_customer_spend(transactions: DataFrame) -> DataFrame:
    """Trailing 30-calendar-day gross spend per customer on each day they transact."""
    t = transactions.where(F.col("client_id").isNotNull() & F.col("date").isNotNull())
    zero = F.lit(0).cast(M.SUM)
    daily = t.groupBy("client_id", "date").agg(
        F.count(F.lit(1)).alias("day_transactions"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), zero).cast(M.SUM)
        .alias("day_gross"))
    # One row per customer and active day: bounded by the calendar span.
    w = Window.partitionBy("client_id").orderBy(F.unix_date("date")).rangeBetween(-29, 0)
    return (daily.withColumn("rolling_30d_transactions", F.sum("day_transactions").over(w))
            .withColumn("rolling_30d_gross", F.sum("day_gross").over(w).cast(M.SUM))
            .select("client_id", "date", "day_transactions", "day_gross",
                    "rolling_30d_transactions", "rolling_30d_gross")
            .orderBy("client_id", "date"))


def refund_rate_by_merchant(fact: DataFrame, d_merchant: DataFrame) -> DataFrame:
    """Refund count, refunded value and refund rates per merchant."""
    merchants = d_merchant.select("merchant_key", "merchant_id")
    per = (fact.join(merchants, "merchant_key").groupBy("merchant_id")
           .agg(M.n().alias("total_transactions"), M.gross().alias("gross_revenue"),
                M.refunded().alias("total_refund_amount"), M.refunds().alias("refund_count")))
    return (per.withColumn("refund_rate_pct", M.pct(F.col("refund_count"), F.col("total_transactions")))
            .withColumn("refund_value_pct",
                        M.pct(F.col("total_refund_amount"), F.col("gross_revenue")))
            .orderBy(F.col("refund_rate_pct").desc(), "merchant_id"))


MASKED_CARD_COLUMNS = ["card_key", "card_id", "client_id", "card_brand", "card_type", "card_last4",
                       "expires", "has_chip", "credit_limit", "card_on_dark_web",
                       "issuer_bank_name", "issuer_risk_rating"]


def masked_card_dimension(d_card: DataFrame) -> DataFrame:
    """The card dimension for analysts: last four digits only, no CVV."""
    return (d_card.withColumn("card_last4", F.right(F.col("card_number"), F.lit(4)))
            .select(*MASKED_CARD_COLUMNS))


def credit_utilisation(transactions: DataFrame, holdings: DataFrame) -> DataFrame:
    """Each customer's net spending per month against the total credit limit of their cards.

    ``holdings`` is the card-holdings mart. Refunds reduce the spending. Customers whose cards
    have no limit get NULL instead of a share and are never over it.
    """
    monthly = (transactions.where(F.col("date").isNotNull())
               .groupBy(F.col("client_id").alias("customer_id"), F.year("date").alias("year"), F.month("date").alias("month"))
               .agg(M.net_or_zero().alias("net_spend")))
    spend, limit = F.col("net_spend"), F.col("total_credit_limit")
    return (monthly.join(holdings.select("customer_id", "total_credit_limit"), "customer_id")
            .select("customer_id", "year", "month", "net_spend", "total_credit_limit", M.pct(spend, limit).alias("utilisation_pct"),
                    F.coalesce(spend > limit, F.lit(False)).alias("over_limit"))
            .orderBy("customer_id", "year", "month"))


def revenue_restatement(raw: DataFrame, close_days: int = 5) -> DataFrame:
    """Each month's revenue as first reported against all rows loaded by now.

    The first report holds what was loaded before ``close_days`` days of the next month had
    passed. Late and re-sent rows count each time, as they do in the warehouse.
    """
    rows = raw.where(F.col("id").isNotNull()).select(*transaction_columns(), "loaded_at").where(F.col("date").isNotNull())
    closed = F.date_add(F.add_months(F.trunc("date", "month"), 1), close_days).cast(raw.schema["loaded_at"].dataType)
    early = F.coalesce(F.col("loaded_at") < closed, F.lit(False))
    zero = F.lit(0).cast(M.SUM)
    first, now = F.col("reported_net_revenue"), F.col("current_net_revenue")
    return (rows.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count_if(early).alias("reported_transactions"),
                 F.coalesce(F.sum(F.when(early, F.col("amount"))), zero).cast(M.SUM).alias("reported_net_revenue"),
                 M.n().alias("current_transactions"), M.net_or_zero().alias("current_net_revenue"))
            .withColumn("restated_net_revenue", (now - first).cast(M.SUM))
            .withColumn("restated_pct", M.pct(F.col("restated_net_revenue"), F.abs(first)))
            .orderBy("year", "month"))
