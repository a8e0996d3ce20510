"""Data-quality audits: landing, row counts per layer, profiles, duplicates, orphans.

These queries expose what the cleaning rules drop, default or multiply, so the
warehouse can be trusted and its dirt tracked over time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.functions import numbers as N
from paystar.functions import text as X
from paystar.functions.dates import month_year
from paystar.functions.vocab import VOCABULARIES, canonicalize
from paystar.operators.stored import stored
from paystar.plans import clean
from paystar.sources.schemas import BUSINESS_COLUMNS, ENTITIES, EXTRACT_NAMES

ENTITY_TABLE = {e: EXTRACT_NAMES[e] for e in ENTITIES}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count_row(df: DataFrame, **labels) -> DataFrame:
    sel = [F.lit(v).alias(k) for k, v in labels.items()]
    return df.agg(F.count(F.lit(1)).alias("rows")).select(*sel, "rows")


def landed_counts(raws: dict[str, DataFrame]) -> DataFrame:
    """One row per extract: entity and the rows landed."""
    return _union([_count_row(raws[e], entity=e) for e in ENTITIES])


def layer_row_audit(w) -> DataFrame:
    """Row counts of every stage from raw extracts to the fact."""
    parts = [_count_row(w.raw(e), stage="raw", entity=e) for e in ENTITIES]
    parts += [_count_row(getattr(w, e), stage="clean", entity=e) for e in ENTITIES]
    parts.append(_count_row(clean.numeric_mcc(w.raw("mcc")), stage="mcc_numeric",
                            entity="mcc"))
    for entity, dim in [("date", w.dim_date), ("customer", w.dim_customer), ("card", w.dim_card),
                        ("merchant", w.dim_merchant), ("mcc", w.dim_mcc)]:
        parts.append(_count_row(dim, stage="dimension", entity=entity))
    parts.append(_count_row(w.fact, stage="fact", entity="transactions"))
    return _union(parts)


PLACEHOLDERS = ["n/a", "unknown", "none"]


#: Rows whose values are counted together before they are sent on, and values or ids for each later task.
COUNTED_ROWS = 100_000
TASK_VALUES = 2_000_000
TASK_IDS = 500_000


def value_counts(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each column's values with their number of rows, for about ``rows`` rows at a time.

    The inner function travels to the tasks whole, so they needn't have this package.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            held += [batch] if batch is not None else []
            if held and (batch is None or sum(b.num_rows for b in held) >= rows):
                for i, column in enumerate(pa.Table.from_batches(held).columns):
                    values, counts = column.value_counts().flatten()
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), i, np.int32)), values, counts], names=["column", "v", "n"])
                held = []
    return count


def null_profile(raws: dict[str, DataFrame]) -> DataFrame:
    """Missing-value spellings per column of every raw extract.

    Tasks count equal values of a limited number of rows, and the number of tasks that add
    these counts up follows the extract's size, so none has to hold more in a larger extract.
    """
    frames = []
    for entity in ENTITIES:
        df = raws[entity]
        cols = df.columns
        counts = df.select(*[F.col(c).cast("string") for c in cols]).mapInArrow(value_counts(COUNTED_ROWS), "column int, v string, n long")
        v, n = F.col("v"), F.col("n")
        rows_with = lambda condition: F.sum(F.when(condition, n).otherwise(0))
        values = (counts.repartition(1 + df.count() * len(cols) // TASK_VALUES, "column", "v")
                  .groupBy("column", "v").agg(F.sum("n").alias("n")))
        prof = values.groupBy("column").agg(
            F.sum("n").alias("rows"),
            rows_with(v.isNull()).alias("nulls"),
            rows_with(X.strip(v) == "").alias("empty"),
            rows_with(F.lower(X.strip(v)).isin(*PLACEHOLDERS)).alias("placeholder"),
            F.count(v).alias("distinct_values"))
        name = F.array(*map(F.lit, cols))[F.col("column")]
        frames.append(prof.select(F.lit(ENTITY_TABLE[entity]).alias("table_name"), name.alias("column_name"),
                                  "rows", "nulls", "empty", "placeholder", "distinct_values"))
    return _union(frames).orderBy("table_name", "column_name")


def _parse_rules(entity: str):
    """(column, failed, rejected) predicates over raw text, per typed column.

    ``failed`` marks non-NULL text that does not parse and falls back to NULL,
    0 or 'Unknown'; ``rejected`` marks text mapped away by an explicit rule.
    """
    c = F.col
    if entity == "users":
        def num(col):
            return c(col).isNotNull() & N.lenient_int(c(col)).isNull()

        def money_fail(col):
            s = F.translate(X.strip(c(col)), "$,", "")
            last = F.lower(F.substring(s, -1, 1))
            body = F.when(last.isin("k", "m"), s.substr(F.lit(1), F.length(s) - 1)).otherwise(s)
            return c(col).isNotNull() & N.lenient_decimal(body).isNull()

        score = N.lenient_int(c("credit_score"))
        count = N.lenient_decimal(c("num_credit_cards"))
        return [
            ("birth_year", num("birth_year"), F.lit(False)),
            ("birth_month", num("birth_month"), F.lit(False)),
            ("retirement_age", num("retirement_age"), F.lit(False)),
            ("credit_score", num("credit_score"), score.isNotNull() & ~score.between(300, 850)),
            ("num_credit_cards", c("num_credit_cards").isNotNull() & count.isNull(),
             count.isNotNull() & (count < 0)),
            ("latitude", c("latitude").isNotNull() & N.lenient_decimal(c("latitude")).isNull(),
             F.lit(False)),
            ("longitude", c("longitude").isNotNull() & N.lenient_decimal(c("longitude")).isNull(),
             F.lit(False)),
            ("per_capita_income", money_fail("per_capita_income"), F.lit(False)),
            ("yearly_income", money_fail("yearly_income"), F.lit(False)),
            ("total_debt", money_fail("total_debt"), F.lit(False)),
        ]
    s = F.translate(X.strip(c("credit_limit")), "$,", "")
    low = F.lower(s)
    sentinel = low.isin(*N.CREDIT_LIMIT_SENTINELS)
    limit = N.parse_credit_limit(c("credit_limit"))

    def yes_no_fail(col):
        return c(col).isNotNull() & N.yes_no(c(col)).isNull()

    def date_fail(col):
        return c(col).isNotNull() & (month_year(c(col)) == "Unknown")

    cvv = F.nullif(c("cvv"), F.lit(""))
    return [
        ("credit_limit", c("credit_limit").isNotNull() & ~sentinel & limit.isNull(),
         c("credit_limit").isNotNull() & sentinel),
        ("expires", date_fail("expires"), F.lit(False)),
        ("acct_open_date", date_fail("acct_open_date"), F.lit(False)),
        ("year_pin_last_changed", c("year_pin_last_changed").isNotNull()
         & N.lenient_int(c("year_pin_last_changed")).isNull(), F.lit(False)),
        ("has_chip", yes_no_fail("has_chip"), F.lit(False)),
        ("card_on_dark_web", yes_no_fail("card_on_dark_web"), F.lit(False)),
        ("cvv", cvv.isNotNull() & cvv.try_cast("decimal(38,6)").isNull(), F.lit(False)),
    ]


def column_parse_failures(raws: dict[str, DataFrame]) -> DataFrame:
    """Per typed column: raw NULLs, unparsable values and values rejected by a rule."""
    frames = []
    for entity in ["users", "cards"]:
        rules = _parse_rules(entity)
        aggs = [F.count(F.lit(1)).alias("total")]
        for col, failed, rejected in rules:
            aggs += [F.count_if(F.col(col).isNull()).alias(f"{col}__null"),
                     F.count_if(failed).alias(f"{col}__failed"),
                     F.count_if(rejected).alias(f"{col}__rejected")]
        wide = raws[entity].agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.col(f"{col}__null").alias("null_values"),
                     F.col(f"{col}__failed").alias("failed"),
                     F.col(f"{col}__rejected").alias("rejected"))
            for col, _, _ in rules]))
        frames.append(wide.select(F.lit(entity).alias("entity"), "total", rows.alias("r"))
                      .select("entity", "r.column_name", "total", "r.null_values", "r.failed",
                              "r.rejected"))
    return _union(frames).orderBy("entity", "column_name")


def _not_int(col: str, type_name: str = "int") -> F.Column:
    return F.col(col).isNotNull() & F.col(col).try_cast(type_name).isNull()


def quarantine_reason() -> F.Column:
    """First reason a raw transaction cannot be used, or NULL when it can."""
    keys = ["client_id", "card_id", "merchant_id", "mcc"]
    amount = F.translate(F.col("amount"), "$,", "")
    return (F.when(F.col("id").isNull(), F.lit("missing_id"))
            .when(_not_int("id", "bigint"), F.lit("bad_id"))
            .when(reduce(lambda a, b: a | b, [_not_int(k) for k in keys]), F.lit("bad_key"))
            .when(_not_int("date", "timestamp_ntz"), F.lit("bad_date"))
            .when(F.col("amount").isNotNull() & amount.try_cast("decimal(18,2)").isNull(),
                  F.lit("bad_amount")))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined raw rows with their reason); together they hold every raw row."""
    tagged = raw.withColumn("reason", quarantine_reason())
    quarantine = tagged.where(F.col("reason").isNotNull())
    usable = tagged.where(F.col("reason").isNull()).drop("reason")
    return clean.clean_transactions(usable), quarantine


_BUSINESS_TXN = BUSINESS_COLUMNS["transactions"]


def duplicate_transaction_ids(raw: DataFrame) -> DataFrame:
    """Ids on two or more raw rows: exact repeats and re-sends against reused ids.

    Ids alone are counted first, in as many tasks as the extract needs; contents are compared
    only for those that repeat.
    """
    content = F.struct(*[F.col(c) for c in _BUSINESS_TXN])
    keyed = raw.where(F.col("id").isNotNull()).withColumn("_id", N.strict(F.col("id"), "bigint", "id"))
    repeated = (keyed.select("_id").repartition(1 + raw.count() // TASK_IDS, "_id")
                .groupBy("_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_id"))
    # Stored, so that the planner knows how few they are before it would send whole rows around.
    return (keyed.join(stored(repeated, "repeated-ids"), "_id")
            .groupBy(F.col("_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct(content).alias("distinct_contents"),
                 F.count_distinct("src_file").alias("files"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .select("id", "occurrences", "distinct_contents",
                    (F.col("distinct_contents") == 1).alias("same_content"), "files",
                    "first_loaded_at", "last_loaded_at")
            .orderBy("id"))


_USER_ATTRS = BUSINESS_COLUMNS["users"][1:]


def duplicate_holder_versions(raw: DataFrame) -> DataFrame:
    """Holders delivered several times: versions, winner and changed attributes."""
    keyed = (raw.where(F.col("id").isNotNull())
             .withColumn("id", N.strict(F.col("id"), "int", "holder id")))
    aggs = [F.count(F.lit(1)).alias("versions"),
            F.count_distinct(F.struct(*[F.col(c) for c in _USER_ATTRS])).alias("distinct_versions"),
            F.max("src_row").alias("winning_src_row")]
    # A column changed when its values (NULL counted as a value) are not all equal.
    for c in _USER_ATTRS:
        aggs.append((F.count_distinct(F.col(c))
                     + F.max(F.col(c).isNull().cast("int"))).alias(f"_{c}"))
    per = keyed.groupBy("id").agg(*aggs).where(F.col("versions") >= 2)
    changed = F.filter(F.array(*[F.when(F.col(f"_{c}") > 1, F.lit(c)) for c in _USER_ATTRS]),
                       lambda x: x.isNotNull())
    return per.select("id", "versions", "distinct_versions", "winning_src_row",
                      F.array_sort(changed).alias("changed_columns")).orderBy("id")


def shared_card_numbers(raw: DataFrame) -> DataFrame:
    """Card numbers delivered under more than one card id."""
    typed = (raw.withColumn("_id", N.truncated_int(F.col("id")))
             .where(F.col("_id").isNotNull())
             .withColumn("_number", N.integer_text(F.col("card_number")))
             .where(F.col("_number").isNotNull()))
    return (typed.groupBy(F.col("_number").alias("card_number"))
            .agg(F.array_sort(F.collect_set("_id")).alias("card_ids"),
                 F.max_by("_id", "src_row").alias("kept_card_id"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("card_ids") >= 2)
            .orderBy("card_number"))


def card_id_fanout(transactions: DataFrame, d_card: DataFrame) -> DataFrame:
    """Card ids on several card-dimension rows, and the fact rows that adds."""
    multi = (d_card.groupBy("card_id").agg(F.count(F.lit(1)).alias("card_keys"))
             .where(F.col("card_keys") >= 2))
    used = transactions.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("transactions"))
    return (multi.join(used, "card_id", "left")
            .withColumn("transactions", F.coalesce("transactions", F.lit(0).cast("bigint")))
            .withColumn("extra_fact_rows", F.col("transactions") * (F.col("card_keys") - 1))
            .select("card_id", "card_keys", "transactions", "extra_fact_rows")
            .orderBy("card_id"))


def orphan_transactions(w) -> DataFrame:
    """Per lookup: NULL natural keys, unmatched rows and unmatched distinct keys."""
    t = w.transactions
    lookups = [("customer", "client_id", w.dim_customer.select(F.col("customer_id").alias("_k"))),
               ("card", "card_id", w.dim_card.select(F.col("card_id").alias("_k")).distinct()),
               ("merchant", "merchant_id", w.dim_merchant.select(F.col("merchant_id").alias("_k"))),
               ("mcc", "mcc", w.dim_mcc.select(F.col("mcc_code").alias("_k"))),
               ("date", "date", w.dim_date.select(F.col("full_date").alias("_k")))]
    frames = []
    for name, key, dim in lookups:
        # Count per key value first, so a hot key is one row before the lookup.
        per_key = t.groupBy(F.col(key).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        matched = per_key.join(dim.withColumn("_hit", F.lit(True)),
                               F.col("_v") == F.col("_k"), "left")
        miss = F.col("_v").isNotNull() & F.col("_hit").isNull()
        frames.append(matched.agg(
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
            .alias("null_keys"),
            F.coalesce(F.sum(F.when(miss, F.col("_n"))), F.lit(0)).cast("bigint")
            .alias("unmatched_rows"),
            F.count_if(miss).alias("unmatched_keys"),
        ).select(F.lit(name).alias("lookup"), "null_keys", "unmatched_rows", "unmatched_keys"))
    return _union(frames)


def merchant_location_conflicts(transactions: DataFrame) -> DataFrame:
    """Merchants seen at several (city, state) pairs, with the chosen pair's share."""
    from paystar.plans.star import merchant_locations

    rows = transactions.where(F.col("merchant_id").isNotNull())
    pairs = rows.groupBy("merchant_id", "merchant_city", "merchant_state").agg(
        F.count(F.lit(1)).alias("_n"))
    per = pairs.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("locations"),
                                           F.sum("_n").alias("_all"))
    chosen = merchant_locations(transactions)
    return (per.where(F.col("locations") >= 2).join(chosen, "merchant_id")
            .select("merchant_id", "locations", F.col("merchant_city").alias("chosen_city"),
                    F.col("merchant_state").alias("chosen_state"), "chosen_rows",
                    (F.col("_all") - F.col("chosen_rows")).alias("other_rows"))
            .orderBy("merchant_id"))


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """How late rows arrive after their sale day, per month of loading.

    A row is a re-send when the same business content was loaded earlier; the
    earliest load per content is found by aggregation and joined back, so a
    content group never has to sit in one window partition.
    """
    rows = raw.where(F.col("date").isNotNull())
    # Renamed keys keep the two sides of this self-join apart.
    first = (raw.groupBy(*[F.col(c).alias(f"_k_{c}") for c in _BUSINESS_TXN])
             .agg(F.min("loaded_at").alias("_first")))
    joined = rows.join(first, [rows[c].eqNullSafe(first[f"_k_{c}"]) for c in _BUSINESS_TXN])
    joined = joined.select(*[rows[c] for c in _BUSINESS_TXN], rows["loaded_at"], "_first")
    lag = F.datediff(F.to_date("loaded_at"), F.to_date(F.col("date").try_cast("timestamp_ntz")))
    return (joined.withColumn("lag_days", lag)
            .groupBy(F.year("loaded_at").alias("load_year"), F.month("loaded_at").alias("load_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag_days") <= 1).alias("on_time"),
                 F.count_if(F.col("lag_days").between(2, 30)).alias("late_2_to_30"),
                 F.count_if(F.col("lag_days") > 30).alias("late_over_30"),
                 F.max("lag_days").cast("int").alias("max_lag_days"),
                 F.count_if(F.col("loaded_at") > F.col("_first")).alias("resent"))
            .orderBy("load_year", "load_month"))


def vocabulary_mapping_counts(raws: dict[str, DataFrame]) -> DataFrame:
    """How each raw spelling of a vocabulary column maps, and how many rows carry it.

    One row per (column, raw value), counted over all extract rows before deduplication:
    the canonical value that the cleaning rules give, and whether the spelling was
    ``matched`` by an alias or a canonical value rather than passed through.
    """
    rules = {
        "users": {"employment_status": X.strip, "education_level": X.collapse_whitespace},
        "cards": {"card_brand": X.delete_whitespace, "card_type": X.delete_whitespace,
                  **dict.fromkeys(["issuer_bank_name", "issuer_bank_state", "issuer_bank_type",
                                   "issuer_risk_rating"], X.strip)},
    }
    frames = []
    for entity, columns in rules.items():
        for name, tidy in columns.items():
            words = VOCABULARIES[name]
            value = tidy(F.col("raw_value"))
            mapped = canonicalize(value, words)
            if name in ("card_brand", "card_type"):
                mapped = F.coalesce(mapped, F.lit("Unknown"))
            known = sorted({*words, *(alias for aliases in words.values() for alias in aliases)})
            frames.append(raws[entity].groupBy(F.col(name).alias("raw_value"))
                          .agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(name).alias("column_name"), "raw_value",
                                  mapped.alias("canonical_value"),
                                  F.coalesce(value.isin(known), F.lit(False)).alias("matched"), "rows"))
    return _union(frames).orderBy("column_name", F.col("rows").desc(),
                                  F.col("raw_value").asc_nulls_first())


def mart_reconciliation(w) -> DataFrame:
    """Named consistency checks between the marts, the fact and the clean rows."""
    from paystar.plans import marts

    dec = "decimal(38,2)"
    fact = w.fact
    fm = marts.finance_monthly(fact, w.dim_date)
    cat = marts.finance_by_category(fact, w.dim_mcc)
    geo = marts.revenue_by_geography(fact, w.dim_merchant)
    state = marts.finance_by_state(fact, w.dim_merchant)
    perf = marts.merchant_performance(fact, w.dim_merchant, w.dim_mcc)
    fanout = card_id_fanout(w.transactions, w.dim_card)

    def one(df, expr):
        return df.agg(F.coalesce(expr, F.lit(0)).cast(dec).alias("v")).select("v")

    dated = fact.join(F.broadcast(w.dim_date.select("date_key")), "date_key")
    coded = fact.join(F.broadcast(w.dim_mcc.select("mcc_key")), "mcc_key")
    with_merchant = fact.join(w.dim_merchant.select("merchant_key"), "merchant_key")
    checks = [
        ("monthly_net", one(dated, F.sum("amount")), one(fm, F.sum("net_revenue"))),
        ("monthly_rows", one(dated, F.count(F.lit(1))), one(fm, F.sum("total_transactions"))),
        ("monthly_gross_minus_refund", one(fm, F.sum("net_revenue")),
         one(fm, F.sum(F.col("gross_revenue") - F.col("total_refund_amount")))),
        ("category_net", one(coded, F.sum("amount")), one(cat, F.sum("net_revenue"))),
        ("geography_vs_state_net", one(state, F.sum("net_revenue")),
         one(geo, F.sum("net_revenue"))),
        ("merchant_rows", one(with_merchant, F.count(F.lit(1))),
         one(perf, F.sum("total_transactions"))),
        ("fact_rows", one(w.transactions, F.count(F.lit(1))).select(
            (F.col("v") + one(fanout, F.sum("extra_fact_rows")).scalar()).cast(dec).alias("v")),
         one(fact, F.count(F.lit(1)))),
    ]
    frames = [exp.select(F.lit(name).alias("check_name"), F.col("v").alias("expected"),
                         act.select("v").scalar().alias("actual"))
              for name, exp, act in checks]
    return (_union(frames)
            .withColumn("passed", F.col("actual") == F.col("expected")))


def transaction_date_bounds(transactions: DataFrame) -> DataFrame:
    """First and last transaction day, the days they span, and rows with and without a date."""
    return transactions.agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        (F.datediff(F.max("date"), F.min("date")) + 1).cast("int").alias("days"),
        F.count("date").alias("dated_rows"), F.count_if(F.col("date").isNull()).alias("undated_rows"))
