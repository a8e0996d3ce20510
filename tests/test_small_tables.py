"""Analyses over a few hand-made rows with the results written out."""

import datetime as dt
import re
from decimal import Decimal

import pyarrow as pa

from builders import card, mcc, raw_frame, txn, user
from paystar.plans import quality
from paystar.plans.analytics import weekday_revenue
from paystar.plans.approx import approx_amount_quantiles_by_category, stratified_sample_by_month
from paystar.plans.clean import clean_transactions
from paystar.plans.quality import transaction_date_bounds, vocabulary_mapping_counts
from paystar.sources.schemas import raw_schema


def test_vocabulary_matches(spark):
    users = spark.createDataFrame([(" Retired ", "High  School"), ("Retired", "Night Class"), (None, "High School")],
                                  "employment_status string, education_level string")
    cards = spark.createDataFrame([(None, None, None, None, None, None)], ", ".join(f"{c} string" for c in [
        "card_brand", "card_type", "issuer_bank_name", "issuer_bank_state", "issuer_bank_type", "issuer_risk_rating"]))
    df = vocabulary_mapping_counts({"users": users, "cards": cards})
    assert df.columns == ["column_name", "raw_value", "canonical_value", "matched", "rows"]
    got = {(r.column_name, r.raw_value): (r.canonical_value, r.matched, r["rows"]) for r in df.collect()}
    assert got["employment_status", " Retired "] == got["employment_status", "Retired"] == ("Retired", True, 1)
    assert got["education_level", "High  School"] == ("High School", True, 1)
    assert got["education_level", "Night Class"] == ("Night Class", False, 1)
    assert got["employment_status", None] == (None, False, 1)
    assert got["card_brand", None] == ("Unknown", False, 1)


def test_date_bounds(spark):
    df = spark.createDataFrame([(dt.date(2019, 1, 1),), (dt.date(2019, 1, 5),), (None,)], "date date")
    assert tuple(transaction_date_bounds(df).first()) == (dt.date(2019, 1, 1), dt.date(2019, 1, 5), 5, 2, 1)
    assert tuple(transaction_date_bounds(df.limit(0)).first()) == (None, None, None, 0, 0)


def test_weekdays_count_idle_calendar_days(spark):
    days = spark.createDataFrame([(1, 1, "Monday", False), (2, 1, "Monday", False), (3, 1, "Monday", False), (4, 6, "Saturday", True)],
                                 "date_key int, day_of_week int, day_name string, is_weekend boolean")
    fact = spark.createDataFrame([(1, Decimal("2.50")), (1, Decimal("-1.00")), (None, Decimal("9.00"))], "date_key int, amount decimal(18,2)")
    assert [tuple(r) for r in weekday_revenue(fact, days).collect()] == [(1, "Monday", False, 2, Decimal("1.50"), 3, Decimal("0.67"))]


def test_quantiles_are_nearest_ranks(spark):
    rows = [("a", Decimal(i)) for i in range(1, 2001)] + [("b", Decimal(7))] + [("b", Decimal(-1))]
    df = spark.createDataFrame(rows, "mcc string, amount decimal(18,2)")
    got = {r.mcc: (r.sales, r.p50, r.p90, r.p99) for r in approx_amount_quantiles_by_category(df).collect()}
    assert got == {"a": (2000, 1000, 1800, 1980), "b": (1, 7, 7, 7)}


def test_small_months_are_sampled_too(spark):
    schema = raw_schema("transactions")
    rows = [txn(str(100 * m + i), date=f"{2010 + m // 12}-{m % 12 + 1:02d}-0{i + 1} 10:00:00") for m in range(60) for i in range(4)]
    df = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
    months = [(r.date.year, r.date.month) for r in stratified_sample_by_month(df, 0.1).collect()]
    assert len(months) == len(set(months))
    assert 10 <= len(months) <= 40  # 24 expected


def test_null_profile_counts_values_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_VALUES", 5)
    raws = {"transactions": raw_frame(spark, "transactions", [txn("1", errors=" "), txn("2", errors="N/a "), txn("2", errors=None), txn("3", errors="x")]),
            "users": raw_frame(spark, "users", [user("1")]), "cards": raw_frame(spark, "cards", [card("1", "1", "4")]), "mcc": raw_frame(spark, "mcc", [mcc("1")])}
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.null_profile(raws).collect()}
    assert len(got) == sum(len(df.columns) for df in raws.values())
    assert got["txn_extract", "id"] == (4, 0, 0, 0, 3)
    assert got["txn_extract", "errors"] == (4, 1, 1, 1, 3)

    read = []
    batches = (read.append(i) or pa.RecordBatch.from_pydict({"a": ["x", None]}) for i in range(10))
    first = next(quality.value_counts(4)(batches))
    assert len(read) == 2 and sorted(first["n"].to_pylist()) == [2, 2]


def test_contents_are_compared_only_for_repeated_ids(spark, capsys):
    rows = [txn("1"), txn("2"), txn("02"), txn("3"), txn("3"), txn(None), txn(None)]
    found = quality.duplicate_transaction_ids(raw_frame(spark, "transactions", rows))
    assert [(r.id, r.occurrences, r.distinct_contents, r.same_content, r.files) for r in found.collect()] == [(2, 2, 2, False, 1), (3, 2, 1, True, 1)]
    found.explain()
    plan = capsys.readouterr().out
    assert -1 < plan.index("Expand") < plan.index("Join")
