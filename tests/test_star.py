"""Star schema and mart scenarios on small hand-built extracts."""

import datetime as dt
from decimal import Decimal

from builders import card, mcc, raw_frame, txn, user, write_extracts
from settings import AS_OF
from paystar import Warehouse
from paystar.plans import analytics as A


def build(spark, tmp_dir, transactions, users=None, cards=None, codes=None):
    folder = write_extracts(spark, tmp_dir, transactions,
                            users or [user("1")], cards or [card("10", "1", "4000000000000010")],
                            codes or [mcc("5411")])
    return Warehouse(spark, folder, as_of=AS_OF)


def test_calendar_spans_idle_days(spark, tmp_dir):
    w = build(spark, tmp_dir, [txn("1", date="2020-12-31 08:00:00"),
                               txn("2", date="2021-01-03 09:00:00")])
    rows = w.dim_date.orderBy("date_key").collect()
    assert [r.date_key for r in rows] == [1, 2, 3, 4]
    last = rows[-1]
    assert (last.year, last.week_number, last.day_of_week, last.day_name, last.is_weekend) == \
        (2021, 53, 7, "Sunday", True)


def test_commonest_location_tie_break(spark, tmp_dir):
    rows = [txn(str(i), city=c, state=s) for i, (c, s) in
            enumerate([("B", "X"), ("B", "X"), ("A", "Y"), ("A", "Y"), ("C", "Z")])]
    d = build(spark, tmp_dir, rows).dim_merchant.collect()
    assert [(r.merchant_city, r.merchant_state) for r in d] == [("A", "Y")]


def test_fact_keeps_orphans_and_null_amounts(spark, tmp_dir):
    w = build(spark, tmp_dir, [txn("1", client="999", amount=None)])
    f = w.fact.collect()
    assert len(f) == 1 and f[0].customer_key is None and f[0].is_refund is False


def test_shared_card_id_doubles_fact_rows(spark, tmp_dir):
    cards = [card("10", "1", "4000000000000010"), card("10", "1", "4000000000000011")]
    w = build(spark, tmp_dir, [txn("1"), txn("2")], cards=cards)
    assert w.fact.count() == 4
    keys = [r.transaction_key for r in w.fact_transactions.collect()]
    assert sorted(keys) == [1, 2, 3, 4]


def test_finance_monthly_measures(spark, tmp_dir):
    w = build(spark, tmp_dir, [txn("1", amount="$100.00"), txn("2", amount="$50.00"),
                               txn("3", amount="$-30.00")])
    r = w.finance_monthly().collect()[0]
    assert (r.total_transactions, r.gross_revenue, r.total_refund_amount, r.net_revenue,
            r.refund_count, r.refund_rate_pct) == \
        (3, Decimal("150.00"), Decimal("30.00"), Decimal("120.00"), 1, Decimal("33.33"))


def test_state_share_excludes_online(spark, tmp_dir):
    rows = [txn("1", merchant="1", state="A", amount="$75.00"),
            txn("2", merchant="2", state="B", amount="$25.00"),
            txn("3", merchant="3", city="ONLINE", state=None, amount="$900.00")]
    got = {r.merchant_state: r.pct_of_total_revenue
           for r in build(spark, tmp_dir, rows).finance_by_state().collect()}
    assert got == {"A": Decimal("75.00"), "B": Decimal("25.00")}


def test_refund_only_group_has_no_average(spark, tmp_dir):
    r = build(spark, tmp_dir, [txn("1", amount="$-20.00")]).finance_by_category().collect()[0]
    assert r.gross_revenue == Decimal("0.00") and r.avg_transaction_amount is None


def test_channel_shares(spark, tmp_dir):
    rows = [txn("1", chip="Online Transaction", amount="$10.00"),
            txn("2", chip="Online Transaction", amount="$-4.00"),
            txn("3", amount="$5.00"), txn("4", chip="tap", amount="$1.00")]
    r = build(spark, tmp_dir, rows).customer_channel().collect()[0]
    assert (r.online_spend, r.online_pct, r.instore_spend, r.instore_pct) == \
        (Decimal("6.00"), Decimal("50.00"), Decimal("5.00"), Decimal("25.00"))


def test_card_holdings(spark, tmp_dir):
    users = [user("1"), user("2")]
    cards = [card("10", "2", "4000000000000010", credit_limit="100"),
             card("11", "2", "4000000000000011", credit_limit="0"),
             card("12", "2", "4000000000000012", credit_limit="N/A")]
    got = {r.customer_id: r for r in build(spark, tmp_dir, [txn("1")], users, cards)
           .customer_cards().collect()}
    assert (got[1].total_cards, got[1].avg_credit_limit, got[1].total_credit_limit) == (0, None, None)
    assert (got[2].total_cards, got[2].avg_credit_limit, got[2].total_credit_limit) == \
        (3, Decimal("50.00"), Decimal("100.00"))


def test_outlier_needs_enough_sales(spark, tmp_dir):
    def scenario(n):
        rows = [txn(str(i), amount="$10.00") for i in range(n)] + [txn("999", amount="$1,000.00")]
        flags = build(spark, tmp_dir, rows).suspicious_transactions().collect()
        return [(r.transaction_id, r.flag_reason) for r in flags]

    assert scenario(10) == [(999, "High Value Outlier")]
    assert scenario(9) == []


def test_dark_web_wins_over_error(spark, tmp_dir):
    cards = [card("10", "1", "4000000000000010", card_on_dark_web="Yes")]
    rows = [txn("1", errors="Wrong PIN"), txn("2", client="2", card="20", amount="$-5.00",
                                           errors="Wrong PIN")]
    users = [user("1"), user("2")]
    flags = build(spark, tmp_dir, rows, users, cards + [card("20", "2", "4000000000000020")]) \
        .suspicious_transactions().collect()
    assert [(r.transaction_id, r.flag_reason) for r in flags] == [(1, "Dark Web Card")]


def test_merchant_category_merge_and_unknown_code(spark, tmp_dir):
    codes = [mcc("5411", "food"), mcc("5412", "food")]
    rows = [txn("1", mcc="5411"), txn("2", mcc="5412"), txn("3", mcc="9999")]
    got = {r.category: r.total_transactions
           for r in build(spark, tmp_dir, rows, codes=codes).merchant_performance().collect()}
    assert got == {"Food": 2, None: 1}


def test_growth_needs_the_previous_year(spark, tmp_dir):
    rows = [txn("1", date="2018-05-01 00:00:00", amount="$100.00"),
            txn("2", date="2019-05-01 00:00:00", amount="$150.00"),
            txn("3", date="2021-05-01 00:00:00", amount="$300.00")]
    got = {r.year: r.yoy_growth_pct for r in build(spark, tmp_dir, rows).industry_growth().collect()}
    assert got == {2018: None, 2019: Decimal("50.00"), 2021: None}


def test_error_types_are_whole_strings(spark, tmp_dir):
    rows = [txn("1", errors="B"), txn("2", errors="A"), txn("3", errors="A,B"),
            txn("4", errors="A"), txn("5")]
    r = build(spark, tmp_dir, rows).merchant_errors().collect()[0]
    assert (r.error_count, r.error_rate_pct, r.error_types) == (4, Decimal("80.00"), "A, A,B, B")


def test_daily_revenue_fills_idle_days(spark, tmp_dir):
    w = build(spark, tmp_dir, [txn("1", date="2020-01-01 00:00:00"),
                               txn("2", date="2020-01-03 00:00:00")])
    got = [(r.full_date, r.total_transactions, r.net_revenue)
           for r in A.daily_revenue(w.fact, w.dim_date).collect()]
    assert got[1] == (dt.date(2020, 1, 2), 0, Decimal("0.00"))


def test_dense_keys_do_not_depend_on_partitioning(spark, tmp_dir):
    users = [user(str(i)) for i in range(40, 0, -1)]
    w = build(spark, tmp_dir, [txn("1")], users=users)
    a = sorted((r.customer_id, r.customer_key) for r in w.dim_customer.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        w2 = Warehouse(spark, w.source_dir, as_of=AS_OF)
        b = sorted((r.customer_id, r.customer_key) for r in w2.dim_customer.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b == [(i, i) for i in range(1, 41)]


def test_users_latest_row_wins(spark, tmp_dir):
    users = [user("7", gender="Male", src_row=2), user("8", src_row=3),
             user("07", gender="Female", src_row=4)]
    w = build(spark, tmp_dir, [txn("1")], users=users)
    got = {r.id: r.gender for r in w.users.collect()}
    assert got == {7: "Female", 8: "Female"}


def test_age_as_of(spark, tmp_dir):
    users = [user("1", birth_year="1990", birth_month="6"), user("2", birth_year="1990",
                                                                 birth_month="7"),
             user("3", birth_year="1990", birth_month=None)]
    got = {r.id: r.current_age for r in build(spark, tmp_dir, [txn("1")], users=users).users.collect()}
    assert got == {1: 35, 2: 34, 3: None}


def test_cards_latest_per_number_and_null_numbers_collapse(spark, tmp_dir):
    cards = [card("1", "1", "4000000000000010", src_row=2), card("2", "1", "4000000000000010.0",
                                                               src_row=3),
             card("3", "1", None, src_row=4), card("4", "1", "", src_row=5)]
    got = sorted((r.id, r.card_number) for r in build(spark, tmp_dir, [txn("1")], cards=cards)
                 .cards.collect())
    assert got == [(2, "4000000000000010"), (4, None)]


def test_range_buckets_balance_outlier_ids(spark):
    from pyspark.sql import functions as F

    from paystar.operators.stored import numbered
    from paystar.operators.tables import range_bucket

    # Made-up ids: a dense run, one far outlier, repeats and NULLs.
    ids = list(range(1, 1001)) + [10 ** 12, 500, 500, None, None]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    sizes = {r[0]: r[1] for r in df.groupBy(range_bucket(df, F.col("id").cast("double"), 8))
             .count().collect()}
    assert sizes.pop(8) == 2
    assert len(sizes) == 8 and max(sizes.values()) <= 2 * 1003 / 8
    keyed = numbered(df, "k", [F.col("id").asc_nulls_last()]).collect()
    assert sorted(r.k for r in keyed) == list(range(1, len(ids) + 1))
    expect = sorted(ids, key=lambda v: (v is None, v or 0))
    assert [r.id for r in sorted(keyed, key=lambda r: r.k)] == expect


def test_restatement_splits_rows_at_month_close(spark):
    # Made-up loads: one in time, one an instant too late, one re-sent, one without a load time.
    close = dt.datetime(2020, 2, 6)
    rows = [txn("1", loaded_at=close - dt.timedelta(seconds=1)), txn("2", loaded_at=close, amount="$-4.00"), txn("1", loaded_at=close),
            txn("3", loaded_at=None), txn("4", date="2020-03-05 10:00:00", loaded_at=dt.datetime(2021, 1, 1)), txn("5", date=None), txn(None)]
    got = [tuple(r) for r in A.revenue_restatement(raw_frame(spark, "transactions", rows)).collect()]
    d = Decimal
    assert got == [(2020, 1, 1, d("10.00"), 4, d("26.00"), d("16.00"), d("160.00")), (2020, 3, 0, d("0.00"), 1, d("10.00"), d("10.00"), None)]
