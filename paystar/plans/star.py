"""Clean tables -> star schema: five dimensions and the transaction fact.

The date and category dimensions are bounded (a calendar span and a fixed code
list) and are broadcast explicitly. Customer, card and merchant dimensions grow
with the data, so their join strategy is left to the optimizer, which
broadcasts them only while their measured size is under the threshold and
otherwise sort-merges, with skew splitting for hot merchants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions.dates import day_name, iso_weekday, month_name
from paystar.operators.stored import numbered
from paystar.operators.tables import calendar, commonest


def dim_date(transactions: DataFrame) -> DataFrame:
    """Every day from the first to the last transaction day, idle days included."""
    days = calendar(F.min("date"), F.max("date"), transactions.select("date"))
    d = F.col("full_date")
    return days.select(
        (F.col("pos") + 1).cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.weekofyear(d).alias("week_number"),
        F.dayofmonth(d).alias("day"),
        iso_weekday(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def _keyed(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """A dimension with a dense key in the order of its natural key, NULLs last. Stored when called."""
    return numbered(rows, key, [F.col(c).asc_nulls_last() for c in order], name=key)


CUSTOMER_COLUMNS = [
    "gender", "birth_year", "birth_month", "current_age", "retirement_age", "address",
    "latitude", "longitude", "per_capita_income", "yearly_income", "total_debt",
    "credit_score", "num_credit_cards", "employment_status", "education_level",
]


def dim_customer(users: DataFrame) -> DataFrame:
    """Clean users with a dense key in customer id order."""
    keyed = _keyed(users.withColumnRenamed("id", "customer_id"), "customer_key", "customer_id")
    return keyed.select(F.col("customer_key").cast("int"), "customer_id", *CUSTOMER_COLUMNS)


CARD_COLUMNS = [
    "client_id", "card_brand", "card_type", "card_number", "expires", "cvv", "has_chip",
    "num_cards_issued", "credit_limit", "acct_open_date", "year_pin_last_changed",
    "card_on_dark_web", "issuer_bank_name", "issuer_bank_state", "issuer_bank_type",
    "issuer_risk_rating",
]


def dim_card(cards: DataFrame) -> DataFrame:
    """Clean cards with a dense key in (card id, card number) order; number and CVV in clear."""
    keyed = _keyed(cards.withColumnRenamed("id", "card_id"), "card_key", "card_id", "card_number")
    return keyed.select(F.col("card_key").cast("int"), "card_id", *CARD_COLUMNS)


PLACE = ["merchant_city", "merchant_state"]


def merchant_places(transactions: DataFrame) -> DataFrame:
    """How many rows put each merchant at each place; counts of separate loads add up."""
    return (transactions.where(F.col("merchant_id").isNotNull())
            .groupBy("merchant_id", *PLACE).agg(F.count(F.lit(1)).alias("chosen_rows")))


def merchant_locations(transactions: DataFrame) -> DataFrame:
    """Each merchant's commonest (city, state) pair, with the rows carrying it."""
    return commonest(merchant_places(transactions), "merchant_id", PLACE, "chosen_rows")


def dim_merchant(transactions: DataFrame) -> DataFrame:
    """Merchants derived from the transactions, keyed in merchant id order."""
    located = merchant_locations(transactions).drop("chosen_rows")
    keyed = _keyed(located, "merchant_key", "merchant_id")
    return keyed.select(F.col("merchant_key").cast("int"), "merchant_id", "merchant_city",
                        "merchant_state")


def dim_mcc(mcc: DataFrame) -> DataFrame:
    """Clean category codes keyed in code order; ``updated_by`` is not carried."""
    keyed = _keyed(mcc.withColumnRenamed("code", "mcc_code"), "mcc_key", "mcc_code")
    return keyed.select(F.col("mcc_key").cast("int"), "mcc_code", "description")


def is_refund(amount) -> F.Column:
    """``amount < 0``; zero and NULL are not refunds."""
    return F.coalesce(amount < 0, F.lit(False))


def fact_rows(transactions: DataFrame, d_date: DataFrame, d_customer: DataFrame,
              d_card: DataFrame, d_merchant: DataFrame, d_mcc: DataFrame) -> DataFrame:
    """Clean transactions with natural keys swapped for surrogate keys; no row is lost.

    Every lookup is a left join, so unmatched or NULL keys give a NULL key. A card
    id with several numbers matches each of them, multiplying its rows.
    """
    t = transactions.alias("t")
    dates = F.broadcast(d_date.select(F.col("full_date").alias("_d"), "date_key"))
    customers = d_customer.select(F.col("customer_id").alias("_c"), "customer_key")
    cards = d_card.select(F.col("card_id").alias("_k"), "card_key")
    merchants = d_merchant.select(F.col("merchant_id").alias("_m"), "merchant_key")
    codes = F.broadcast(d_mcc.select(F.col("mcc_code").alias("_x"), "mcc_key"))
    joined = (t.join(dates, F.col("t.date") == F.col("_d"), "left")
              .join(codes, F.col("t.mcc") == F.col("_x"), "left")
              .join(customers, F.col("t.client_id") == F.col("_c"), "left")
              .join(cards, F.col("t.card_id") == F.col("_k"), "left")
              .join(merchants, F.col("t.merchant_id") == F.col("_m"), "left"))
    return joined.select(
        F.col("t.id").alias("transaction_id"),
        "date_key", "customer_key", "card_key", "merchant_key", "mcc_key",
        F.col("t.amount").alias("amount"),
        is_refund(F.col("t.amount")).alias("is_refund"),
        F.col("t.use_chip").alias("use_chip"),
        F.col("t.zip").alias("zip"),
        F.col("t.errors").alias("errors"),
    )


FACT_COLUMNS = ["transaction_key", "transaction_id", "date_key", "customer_key", "card_key",
                "merchant_key", "mcc_key", "amount", "is_refund", "use_chip", "zip", "errors"]


def with_transaction_key(fact: DataFrame) -> DataFrame:
    """Add a unique, dense 1..N ``transaction_key`` in no business order. Stored when called.

    The joins behind the fact run once and its rows aren't shuffled again.
    """
    return numbered(fact, "transaction_key", name="fact").select(*FACT_COLUMNS)
