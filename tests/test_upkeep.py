"""Stored warehouses survive failures, and later deliveries lead to what a full build gives."""

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import card, mcc, raw_frame, txn, user, write_extracts
from paystar import Warehouse
from paystar.operators.stored import stored
from paystar.plans import clean, incremental, marts
from paystar.sources.store import TableStore
from settings import AS_OF


def content(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def source(spark, tmp_dir):
    # Made-up holders, cards and sales; holder 3 has two cards, and one bad row goes to the quarantine.
    sales = [txn(str(i), client=str(i % 4), card=str(10 + i % 5), merchant=str(i % 3), date=f"2020-01-{i % 27 + 1:02d} 10:00:00") for i in range(60)]
    sales += [txn("x1"), txn("61", client="1", card="13")]
    return write_extracts(spark, os.path.join(tmp_dir, "source"), sales, [user(str(i), address=f"{i} Secret Lane") for i in range(4)],
                          [card(str(10 + i), str(min(i, 3)), f"40000000000000{i}0") for i in range(5)], [mcc("5411")])


def test_failed_build_keeps_old_tables_and_loads_add_once(spark, source, tmp_dir, monkeypatch):
    target = os.path.join(tmp_dir, "warehouse")
    w = Warehouse(spark, source, AS_OF)
    counts = w.build(target)
    assert [layer for layer, _, _ in counts] == ["raw"] * 4 + ["clean"] * 4 + ["star"] * 6 + ["mart"] * 11
    store = TableStore(spark, target)
    before = store.current()
    old = {t: content(store.open(p).drop("transaction_key")) for t, p in before.items()}

    def fail(*args):
        raise OSError("disk full")  # made up for the test
    monkeypatch.setattr(marts, "customer_ltv", fail)
    with pytest.raises(OSError):
        w.build(target)
    assert store.current() == before
    monkeypatch.undo()
    assert w.build(target) == counts
    after = store.current()
    assert {t: content(store.open(p).drop("transaction_key")) for t, p in after.items()} == old
    assert all(after[t][0].path != before[t][0].path for t in before)
    assert len(glob.glob(os.path.join(target, "tables", "raw", "users", "*"))) == 2  # the failed build's table was used
    assert store.read("quality/quarantine").select("id", "reason").collect() == [("x1", "bad_id")]

    late = raw_frame(spark, "transactions", [txn("70", merchant="9", date="2020-02-03 09:00:00", src_file="late.csv"), txn("71", src_file="late.csv")])
    added = [{r.table_name: r.rows_added for r in incremental.incremental_fact_load(spark, target, late).collect()} for _ in range(2)]
    assert added[0] == {"dim_date": 7, "dim_merchant": 1, "fact_transactions": 2} and set(added[1].values()) == {0}
    keys = [r.transaction_key for r in store.read("star/fact_transactions").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_refreshed_marts_equal_a_full_build(spark, source, tmp_dir):
    # Made-up later sales move merchant 1 to another city, repeat rows and add errors, days and a merchant.
    more = [txn(str(100 + i), client=str(i % 5), card="12", merchant="1", city="Peoria", date=f"2021-03-{i % 9 + 1:02d} 10:00:00",
                amount="$-5.00" if i % 3 else "$900.25", errors="Bad PIN" if i % 4 == 0 else None, loaded_at=dt.datetime(2021, 4, 1)) for i in range(40)]
    more += [txn("150", merchant="77", client=None, mcc="9999", loaded_at=dt.datetime(2021, 4, 1))] * 2
    everything = Warehouse(spark, source).raw("transactions").unionByName(raw_frame(spark, "transactions", more)).where("id != 'x1'")
    early = F.col("loaded_at") < F.lit(dt.datetime(2020, 1, 2) + dt.timedelta(minutes=30))
    target = os.path.join(tmp_dir, "grown")
    Warehouse(spark, source, AS_OF, tables={"raw_transactions": everything.where(early)}).build(target)
    store, full = TableStore(spark, target), Warehouse(spark, source, AS_OF, tables={"raw_transactions": everything})
    full._given["fact"] = stored(full.fact, "fact")
    rows = lambda df: Counter(map(repr, df.collect()))
    before, wanted = ({m: rows(made(m)) for m in Warehouse.MARTS} for made in (lambda m: store.read(f"mart/{m}"), lambda m: full.rows_of("mart", m)))
    for again in range(2):
        incremental.incremental_fact_load(spark, target, everything.where(~early))
        got = {r.mart_name: r[1:] for r in incremental.refresh_marts(spark, target).collect()}
        if not again:
            assert {m: rows(store.read(f"mart/{m}")) for m in wanted} == wanted
        assert got == {m: (wanted[m].total(), (wanted[m] - before[m]).total(), (before[m] - wanted[m]).total()) for m in wanted}
        before = wanted


@pytest.mark.parametrize("cutoff", [0, 17, 100])
def test_merged_deliveries_equal_a_full_clean(spark, tmp_dir, cutoff):
    users = raw_frame(spark, "users", [user(str(i % 9) if i % 7 else None, address=f"Street {i}", src_row=i) for i in range(30)])
    cards = raw_frame(spark, "cards", [card(str(i), "1", f"400000000000{i % 8:04d}" if i % 5 else None, src_row=i) for i in range(30)])
    store = TableStore(spark, os.path.join(tmp_dir, "store"))
    early, late = F.col("src_row") <= cutoff, F.col("src_row") > cutoff
    incremental.keep_in_buckets(store, "users", clean.clean_users(users.where(early), AS_OF), "id", 8)
    incremental.keep_in_buckets(store, "cards", clean.clean_cards(cards.where(early)), "card_number", 8)
    for _ in range(2):  # the second time changes nothing
        incremental.merge_holders(store, users.where(late), AS_OF)
        incremental.merge_cards(store, cards.where(late))
        assert content(store.read("users")) == content(clean.clean_users(users, AS_OF))
        assert content(store.read("cards")) == content(clean.clean_cards(cards))


def test_merge_writes_only_touched_buckets(spark, tmp_dir):
    store = TableStore(spark, os.path.join(tmp_dir, "store"))
    incremental.keep_in_buckets(store, "t", spark.range(200).withColumn("x", F.lit(0)), "id", 16)
    old = {p.bucket: p.path for p in store.current()["t"]}
    assert incremental.merge(store, "t", spark.createDataFrame([(7, 1)], "id long, x int"), "id") == 1
    assert sum(p.path != old[p.bucket] for p in store.current()["t"]) == 1
    assert store.read("t").agg(F.count("id"), F.sum("x")).first() == (200, 1)


def test_erased_holder_is_in_no_file(spark, source, tmp_dir):
    target = os.path.join(tmp_dir, "warehouse")
    store = TableStore(spark, target)
    before = {(layer, t): n for layer, t, n in Warehouse(spark, source, AS_OF).build(target, store)}
    monthly = content(store.read("mart/finance_monthly"))
    for _ in range(2):
        after = {(layer, t): n for layer, t, n in incremental.erase_cardholders(spark, target, [3, 99], AS_OF, store)}
        assert after["raw", "users"] == before["raw", "users"] - 1 and after["raw", "cards"] == before["raw", "cards"] - 2
        assert after["star", "fact_transactions"] == before["star", "fact_transactions"] and content(store.read("mart/finance_monthly")) == monthly
        rest = store.read("clean/transactions").where("client_id = 3 or card_id in (13, 14)").count()
        kept = store.read("clean/transactions").where("client_id is not null").count()
        assert rest == 0 and kept > 0
    folders = glob.glob(os.path.join(target, "tables", "*", "*", "*"))
    for path in folders:
        text = F.to_json(F.struct("*"))
        assert spark.read.parquet(path).where(text.contains("3 Secret Lane") | text.contains("4000000000000030")).count() == 0, path
