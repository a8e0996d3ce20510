"""Raw extracts -> clean tables (transactions, users, cards, merchant categories).

Transactions are typed in one narrow pass with no shuffle and no deduplication.
Users, cards and categories keep one row per key, chosen by source order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.functions import numbers as N
from paystar.functions import text as X
from paystar.functions import vocab as V
from paystar.functions.dates import month_year, to_day
from paystar.operators.tables import keep_one

IN_STORE_SPELLINGS = ["Swipe Transaction", "Chip Transaction", "Chip Card Transaction"]
ONLINE_SPELLING = "Online Transaction"


def channel(c: Column) -> Column:
    """Exact spellings -> 'In-Store' or 'Online'; anything else, NULL included -> 'Unknown'."""
    return (F.when(c.isin(*IN_STORE_SPELLINGS), F.lit("In-Store"))
            .when(c == ONLINE_SPELLING, F.lit("Online"))
            .otherwise(F.lit("Unknown")))


def clean_city(c: Column) -> Column:
    """'ONLINE' in any case -> 'N/A', else spaces trimmed; tested before trimming."""
    return F.when(F.upper(c) == "ONLINE", F.lit("N/A")).otherwise(F.trim(c))


def clean_zip(c: Column) -> Column:
    """NULL -> 'N/A', else the text before the first '.'."""
    return F.coalesce(F.split_part(c, F.lit("."), F.lit(1)), F.lit("N/A"))


CLEAN_COLUMNS = ["id", "date", "client_id", "card_id", "amount", "use_chip", "merchant_id",
                 "merchant_city", "merchant_state", "zip", "mcc", "errors"]


def transaction_columns(date_format: str | None = None) -> list[Column]:
    """Typed, standardised transaction columns, in table order."""
    return [
        N.strict(F.col("id"), "bigint", "id").alias("id"),
        to_day(F.col("date"), date_format).alias("date"),
        N.strict(F.col("client_id"), "int", "client_id").alias("client_id"),
        N.strict(F.col("card_id"), "int", "card_id").alias("card_id"),
        N.parse_amount(F.col("amount")).alias("amount"),
        channel(F.col("use_chip")).alias("use_chip"),
        N.strict(F.col("merchant_id"), "int", "merchant_id").alias("merchant_id"),
        clean_city(F.col("merchant_city")).alias("merchant_city"),
        F.coalesce(F.col("merchant_state"), F.lit("N/A")).alias("merchant_state"),
        clean_zip(F.col("zip")).alias("zip"),
        N.strict(F.col("mcc"), "int", "mcc").alias("mcc"),
        F.coalesce(F.col("errors"), F.lit("N/A")).alias("errors"),
    ]


def clean_transactions(raw: DataFrame, date_format: str | None = None) -> DataFrame:
    """One typed row per raw row with an id; repeats stay. Bad keys, dates or amounts fail."""
    return raw.where(F.col("id").isNotNull()).select(*transaction_columns(date_format))


def current_age(birth_year: Column, birth_month: Column, as_of: Column) -> Column:
    """Age at ``as_of``: year difference, less 1 before the birth month; NULL if unknown."""
    return F.year(as_of) - birth_year - (F.month(as_of) < birth_month).cast("int")


def as_of_column(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def clean_users(raw: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per integer holder id, the row with the largest ``src_row`` winning."""
    keyed = (raw.where(F.col("id").isNotNull())
             .withColumn("id", N.strict(F.col("id"), "int", "holder id")))
    latest = keep_one(keyed, ["id"], "src_row", last=True)
    by = N.lenient_int(F.col("birth_year"))
    bm = N.lenient_int(F.col("birth_month"))
    score = N.lenient_int(F.col("credit_score"))
    return latest.select(
        F.col("id"),
        current_age(by, bm, as_of_column(as_of)).alias("current_age"),
        N.lenient_int(F.col("retirement_age")).alias("retirement_age"),
        by.alias("birth_year"),
        bm.alias("birth_month"),
        X.strip(F.col("gender")).alias("gender"),
        X.title_upper_words(F.col("address")).alias("address"),
        N.lenient_decimal(F.col("latitude")).try_cast(N.MONEY).alias("latitude"),
        N.lenient_decimal(F.col("longitude")).try_cast(N.MONEY).alias("longitude"),
        N.parse_money(F.col("per_capita_income")).alias("per_capita_income"),
        N.parse_money(F.col("yearly_income")).alias("yearly_income"),
        N.parse_money(F.col("total_debt")).alias("total_debt"),
        N.null_outside(score, 300, 850).alias("credit_score"),
        N.non_negative_count(F.col("num_credit_cards")).alias("num_credit_cards"),
        V.canonicalize(X.strip(F.col("employment_status")), V.EMPLOYMENT_STATUS)
        .alias("employment_status"),
        V.canonicalize(X.collapse_whitespace(F.col("education_level")), V.EDUCATION_LEVEL)
        .alias("education_level"),
    )


def clean_cards(raw: DataFrame) -> DataFrame:
    """One row per cleaned card number (NULL numbers one group), latest ``src_row`` winning."""
    typed = (raw.withColumn("id", N.truncated_int(F.col("id")))
             .where(F.col("id").isNotNull())
             .withColumn("client_id", N.truncated_int(F.col("client_id")))
             .withColumn("card_number", N.integer_text(F.col("card_number"))))
    latest = keep_one(typed, ["card_number"], "src_row", last=True)
    return latest.select(
        F.col("id"),
        F.col("client_id"),
        F.coalesce(V.canonicalize(X.delete_whitespace(F.col("card_brand")), V.CARD_BRAND),
                   F.lit("Unknown")).alias("card_brand"),
        F.coalesce(V.canonicalize(X.delete_whitespace(F.col("card_type")), V.CARD_TYPE),
                   F.lit("Unknown")).alias("card_type"),
        F.col("card_number"),
        month_year(F.col("expires")).alias("expires"),
        N.pad_code(F.col("cvv")).alias("cvv"),
        N.yes_no(F.col("has_chip")).alias("has_chip"),
        N.lenient_int(F.col("num_cards_issued")).alias("num_cards_issued"),
        N.parse_credit_limit(F.col("credit_limit")).alias("credit_limit"),
        month_year(F.col("acct_open_date")).alias("acct_open_date"),
        N.lenient_int(F.col("year_pin_last_changed")).alias("year_pin_last_changed"),
        N.yes_no(F.col("card_on_dark_web")).alias("card_on_dark_web"),
        V.canonicalize(X.strip(F.col("issuer_bank_name")), V.ISSUER_BANK_NAME)
        .alias("issuer_bank_name"),
        V.canonicalize(X.strip(F.col("issuer_bank_state")), V.ISSUER_BANK_STATE)
        .alias("issuer_bank_state"),
        V.canonicalize(X.strip(F.col("issuer_bank_type")), V.ISSUER_BANK_TYPE)
        .alias("issuer_bank_type"),
        V.canonicalize(X.strip(F.col("issuer_risk_rating")), V.ISSUER_RISK_RATING)
        .alias("issuer_risk_rating"),
    )


def mcc_code(c: Column) -> Column:
    """Remove every '"', then every 'MCC' in any case, stripping after each step."""
    return X.strip(F.regexp_replace(X.strip(F.translate(c, '"', "")), "(?i)mcc", ""))


def numeric_mcc(raw: DataFrame) -> DataFrame:
    """Rows whose cleaned code is all digits (footers and NULLs drop out)."""
    return (raw.withColumn("code", mcc_code(F.col("code")))
            .where(F.col("code").rlike("^[0-9]+$"))
            .withColumn("code", N.strict(F.col("code"), "int", "mcc code")))


def title_description(c: Column) -> Column:
    """Strip, title-case after every non-letter, then "'S " -> "'s "."""
    return F.replace(X.title_case(X.strip(c)), F.lit("'S "), F.lit("'s "))


def clean_mcc(raw: DataFrame) -> DataFrame:
    """Numeric codes, the first row per code in source order, titled descriptions."""
    first = keep_one(numeric_mcc(raw).select("code", "description", "updated_by", "src_row"),
                     ["code"], "src_row", last=False)
    return first.select(
        F.col("code"),
        title_description(F.col("description")).alias("description"),
        F.col("updated_by"),
    )
