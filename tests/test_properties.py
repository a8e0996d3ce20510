"""Queries without exact SQL, checked against brute force, bounds or invariants."""

import math
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from settings import AS_OF, data_root
from oracle import duck
from paystar import Warehouse
from paystar import queries as q
from paystar.plans import reference_sql as R


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_root(), "sf0.01")


def exact(source, sql):
    return duck(source, R.with_warehouse(sql), AS_OF)[1]


def test_distinct_estimates_within_tolerance(spark, source):
    truth = {r[0]: r[1:] for r in exact(source, """
        SELECT merchant_id, count(*), count(DISTINCT client_id), count(DISTINCT card_id)
        FROM clean_transactions WHERE merchant_id IS NOT NULL GROUP BY merchant_id""")}
    got = q.approx_distinct_customers_per_merchant(spark, source).collect()
    assert len(got) == len(truth)
    for r in got:
        n, cust, cards = truth[r.merchant_id]
        assert r.transactions == n
        for est, real in [(r.est_customers, cust), (r.est_cards, cards)]:
            assert abs(est - real) <= (1 if real < 20 else 0.05 * real)


def test_quantiles_within_rank_tolerance(spark, source):
    amounts = defaultdict(list)
    for m, a in exact(source, "SELECT mcc, amount FROM clean_transactions "
                              "WHERE amount > 0 AND mcc IS NOT NULL"):
        amounts[m].append(a)
    for r in q.approx_amount_quantiles_by_category(spark, source).collect():
        xs = sorted(amounts[r.mcc])
        n = len(xs)
        assert r.sales == n
        for qq, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in xs
            lo, hi = xs.index(v) + 1, n - xs[::-1].index(v)
            # Ranks are whole numbers, so half a rank is the least error any
            # method can promise when q * n falls between two ranks.
            slack = max(0.01 * n, 0.5)
            assert lo - slack <= qq * n <= hi + slack


def test_heavy_merchants(spark, source):
    counts = dict(exact(source, "SELECT merchant_id, count(*) FROM clean_transactions GROUP BY ALL"))
    total = sum(counts.values())
    got = {r.merchant_id: r for r in q.approx_heavy_merchants(spark, source).collect()}
    for m, c in counts.items():
        if m is None:
            continue
        if c >= 0.01 * total:
            assert m in got and abs(got[m].est_transactions - c) <= 0.001 * total
        if c < 0.009 * total:
            assert m not in got


def test_stratified_sample_bounds_and_reproducible(spark, source):
    sizes = {(y, m): n for y, m, n in exact(source, """
        SELECT year(date), month(date), count(*) FROM clean_transactions
        WHERE date IS NOT NULL GROUP BY ALL""")}
    a = q.stratified_sample_by_month(spark, source, 0.05, 11)
    per = defaultdict(int)
    rows = a.collect()
    for r in rows:
        per[(r.date.year, r.date.month)] += 1
    f = 0.05
    for key, n in sizes.items():
        assert abs(per.get(key, 0) - f * n) <= 3 * math.sqrt(n * f * (1 - f)) + 1
    again = q.stratified_sample_by_month(spark, source, 0.05, 11).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again), key=repr)


def test_kmeans_is_a_fixed_point(spark, source):
    rows = q.customer_segments_kmeans(spark, source).collect()
    feats = ["f1", "f2", "f3", "f4"]
    segs = defaultdict(list)
    for r in rows:
        segs[r.segment].append([r[f] for f in feats])
    assert sorted(segs) == [0, 1, 2, 3, 4]
    centres = {s: [sum(p[i] for p in ps) / len(ps) for i in range(4)] for s, ps in segs.items()}
    for r in rows:
        p = [r[f] for f in feats]
        d = {s: math.dist(p, c) for s, c in centres.items()}
        assert d[r.segment] <= min(d.values()) + 1e-6
        assert abs(d[r.segment] - r.distance) <= 1e-6
    for i, f in enumerate(feats):
        col = [r[f] for r in rows]
        mu = sum(col) / len(col)
        assert abs(mu) < 1e-9


def test_error_model_beats_nothing_worse_than_base_rate(spark, source):
    rows = q.error_propensity_model(spark, source).collect()
    assert rows and sum(r.transactions for r in rows) > 0
    r = rows[0]
    assert 0.0 <= r.holdout_auc <= 1.0
    assert r.model_log_loss <= r.base_log_loss * 1.10


def test_forecast_extends_every_code_three_months(spark, source):
    rows = q.monthly_revenue_forecast(spark, source).collect()
    codes = {r[0] for r in exact(source, "SELECT DISTINCT mcc FROM clean_transactions "
                                         "WHERE mcc IS NOT NULL AND date IS NOT NULL")}
    per = defaultdict(list)
    for r in rows:
        per[r.mcc].append((r.year, r.month))
    assert set(per) == codes and all(len(v) == 3 for v in per.values())


def test_mart_reconciliation_passes(spark, source):
    assert all(r.passed for r in q.mart_reconciliation(spark, source).collect())


def test_fact_keys_dense_and_rows_follow_fanout(spark, source):
    w = Warehouse(spark, source)
    fact = w.fact_transactions
    stats = fact.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("transaction_key").alias("d"),
                     F.min("transaction_key").alias("lo"), F.max("transaction_key").alias("hi")).first()
    assert stats.n == stats.d == stats.hi and stats.lo == 1
    extra = q.card_id_fanout(spark, source).agg(F.sum("extra_fact_rows")).first()[0] or 0
    assert stats.n == w.transactions.count() + extra


def test_vocabulary_counts_cover_every_row(spark, source):
    got = q.vocabulary_mapping_counts(spark, source)
    per = {r[0]: r[1] for r in got.groupBy("column_name").agg(F.sum("rows")).collect()}
    con = duckdb.connect()
    users = con.execute(f"SELECT count(*) FROM '{source}/user_extract.parquet'").fetchall()[0][0]
    cards = con.execute(f"SELECT count(*) FROM '{source}/card_extract.parquet'").fetchall()[0][0]
    assert per["employment_status"] == users and per["card_brand"] == cards
