"""Keeping a stored warehouse up to date: merge new deliveries instead of rebuilding, and erase cardholders.

Holder and card deliveries are merged into clean tables in key buckets; only buckets with a
delivered key are written anew. New transactions are appended to the fact with surrogate
keys that continue after the existing ones; the calendar and the merchants grow, and every
existing key stays valid. Each load adds its own sums to the stored summaries, from which the
marts are made again without reading earlier transactions.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions.numbers import truncated_int
from paystar.operators.stored import numbered, passing, stored
from paystar.operators.tables import commonest
from paystar.plans import clean, marts, star
from paystar.plans.warehouse import Warehouse
from paystar.sources.store import TableStore, bucket_of

log = logging.getLogger("paystar")
BUCKETS = 64


def keep_in_buckets(store: TableStore, table: str, rows: DataFrame, key: str, buckets: int = BUCKETS) -> None:
    """Store a table with one row per ``key`` so that ``merge`` can replace single rows."""
    store.publish(store.write_buckets(table, rows, F.col(key), buckets))


def merge(store: TableStore, table: str, delivery: DataFrame, key: str) -> int:
    """Replace or insert the delivery's rows by ``key`` (null is a key too); the buckets written.

    The other buckets stay as they are. Merging the same delivery again gives the same table.
    """
    with passing(store.spark):
        fresh = stored(delivery, "delivery")
        parts = store.current()[table]
        hit = {r[0] for r in fresh.select(bucket_of(F.col(key), parts[0].buckets)).distinct().collect()}
        if not hit:
            return 0
        old = [p for p in parts if p.bucket in hit]
        if old:
            new_key = fresh.select(F.col(key).alias("_key"))
            kept = store.open(old).join(new_key, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
            fresh = kept.unionByName(fresh)
        store.publish([], added=store.write_buckets(table, fresh, F.col(key), parts[0].buckets))
    return len(hit)


def merge_holders(store: TableStore, delivery: DataFrame, as_of=None, table: str = "users") -> int:
    """Merge raw holder rows into the clean users by id; the delivery's latest row of an id wins."""
    return merge(store, table, clean.clean_users(delivery, as_of), "id")


def merge_cards(store: TableStore, delivery: DataFrame, table: str = "cards") -> int:
    """Merge raw card rows into the clean cards by card number; the delivery's latest row of a number wins."""
    return merge(store, table, clean.clean_cards(delivery), "card_number")


def _continue_keys(new_rows: DataFrame, existing: DataFrame, key: str, order: list[str | Column], kind: str = "int") -> DataFrame:
    """Dense keys for ``new_rows`` after the largest key of ``existing``."""
    start = existing.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    return numbered(new_rows, "_k", order, name=key).withColumn(key, (F.col("_k") + start).cast(kind)).select(*existing.columns)


def new_days(d_date: DataFrame, transactions: DataFrame) -> DataFrame:
    """Calendar rows for days of ``transactions`` outside the existing calendar.

    The calendar grows to cover the new dates with every day in between; new
    days get keys after the existing ones, in date order.
    """
    bounds = d_date.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    span = transactions.agg(F.min("date").alias("a"), F.max("date").alias("b"))
    lo = F.least(bounds.select("lo").scalar(), span.select("a").scalar())
    hi = F.greatest(bounds.select("hi").scalar(), span.select("b").scalar())
    wanted = d_date.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("full_date"))
    missing = wanted.join(d_date.select("full_date"), "full_date", "left_anti")
    base = star.dim_date(missing.select(F.col("full_date").alias("date"))).join(missing, "full_date")
    return _continue_keys(base.drop("date_key"), d_date, "date_key", ["full_date"])


def grown_merchants(d_merchant: DataFrame, places: DataFrame) -> DataFrame:
    """All merchants at their commonest place by now; new ones get keys after the existing ones.

    ``places`` may hold the counts of several loads.
    """
    counted = places.groupBy("merchant_id", *star.PLACE).agg(F.sum("chosen_rows").alias("chosen_rows"))
    located = commonest(counted, "merchant_id", star.PLACE, "chosen_rows").drop("chosen_rows")
    fresh = located.join(d_merchant, "merchant_id", "left_anti")
    known = located.join(d_merchant.select("merchant_id", "merchant_key"), "merchant_id").select(*d_merchant.columns)
    return known.unionByName(_continue_keys(fresh, d_merchant, "merchant_key", ["merchant_id"]))


def incremental_fact_load(spark: SparkSession, warehouse_dir: str, new_raw: DataFrame) -> DataFrame:
    """Append newly loaded transactions to a warehouse built by ``Warehouse.build``; rows added per table.

    The new raw rows, calendar days, merchants, fact rows and summaries become current together;
    existing keys are untouched, and a merchant's place follows all its rows. Rows of a source
    file and load time that the warehouse already has are left out, so repeating a load adds
    nothing. ``refresh_marts`` then brings the marts up to date.
    """
    store, w = TableStore(spark, warehouse_dir), Warehouse.from_built(spark, warehouse_dir)
    tables, now = ["dim_date", "dim_merchant", "fact_transactions"], store.current()
    with passing(spark):
        known = w.raw("transactions").select(F.col("src_file").alias("_file"), F.col("loaded_at").alias("_time")).distinct()
        same = F.col("src_file").eqNullSafe(F.col("_file")) & F.col("loaded_at").eqNullSafe(F.col("_time"))
        raw = stored(new_raw.join(known, same, "left_anti"), "new-load")
        if raw.isEmpty():
            return spark.createDataFrame([(t, 0) for t in tables], "table_name string, rows_added bigint")
        added = {name: store.add(name, rows) for name, rows in (("raw/transactions", raw), ("clean/transactions", clean.clean_transactions(raw)))}
        txns = store.open([added["clean/transactions"]])
        added["star/dim_date"] = store.add("star/dim_date", new_days(w.dim_date, txns))
        added["summary/places"] = store.add("summary/places", star.merchant_places(txns))
        everything = lambda name: store.open([*now[name], added[name]])
        merchants = store.write("star/dim_merchant", grown_merchants(w.dim_merchant, everything("summary/places")))
        d_date = everything("star/dim_date")
        rows = star.fact_rows(txns, d_date, w.dim_customer, w.dim_card, store.open(merchants), w.dim_mcc)
        fact = store.add("star/fact_transactions", _continue_keys(rows, w.fact_transactions, "transaction_key", [], "bigint"))
        sums = [store.add(f"summary/{name}", rows) for name, rows in marts.summaries(store.open([fact]), d_date).items()]
        store.publish(merchants, added=[*added.values(), fact, *sums])
    more = merchants[0].rows - sum(p.rows for p in now["star/dim_merchant"])
    return spark.createDataFrame(list(zip(tables, [added["star/dim_date"].rows, more, fact.rows])), "table_name string, rows_added bigint")


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: how many rows ``new`` has, has more than ``old``, and lacks.

    Equal rows pair off one to one, NULL equal to NULL, so repeated rows count each time.
    """
    both = old.select("*", F.lit(0).alias("_new"), F.lit(-1).alias("_more")).unionByName(new.select("*", F.lit(1).alias("_new"), F.lit(1).alias("_more")))
    kinds = both.groupBy(*old.columns).agg(F.sum("_new").alias("_new"), F.sum("_more").alias("_more"))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("bigint")
    return kinds.agg(total(F.col("_new")).alias("rows"), total(F.greatest("_more", F.lit(0))).alias("added_rows"),
                     total(F.greatest(-F.col("_more"), F.lit(0))).alias("removed_rows"))


def refresh_marts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Bring the stored marts up to date with the fact; rows, added and removed rows of each.

    Marts are made from the summaries, which hold every load's sums. Only the suspicious
    transactions read the fact, since each new sale moves its customer's mean. All marts become
    current together. Without a new load nothing changes.
    """
    store, w = TableStore(spark, warehouse_dir), Warehouse.from_built(spark, warehouse_dir)
    old, parts = store.current(), []
    with passing(spark):
        for name in w.MARTS:
            parts += store.write(f"mart/{name}", w.rows_of("mart", name))
    store.publish(parts)
    changes = [changed_rows(store.open(old[p.table]), store.open([p])).select(F.lit(p.table.split("/")[1]).alias("mart_name"), "*") for p in parts]
    return reduce(DataFrame.unionByName, changes)


def erase_cardholders(spark: SparkSession, warehouse_dir: str, customer_ids: list[int], as_of=None, store: TableStore | None = None) -> list[tuple[str, str, int]]:
    """Erase holders and their cards from every stored layer; (layer, table, rows) afterwards.

    Their transactions stay without holder and card, so revenue doesn't change. Ids are
    compared as whole numbers. All layers are made again from the changed raw tables and
    become current together; earlier versions written by ``store`` are then emptied, and
    those of earlier runs are named in the log for removal. Ids without rows change nothing.
    """
    store = store or TableStore(spark, warehouse_dir)
    job = f"erase {sorted(customer_ids)}"
    raw = {e: store.read(f"raw/{e}") for e in ("transactions", "users", "cards", "mcc")}
    listed = lambda c: F.coalesce(truncated_int(F.col(c)).isin(list(customer_ids)), F.lit(False))
    gone = raw["cards"].where(listed("client_id")).select(truncated_int(F.col("id")).alias("_card")).where("_card is not null").distinct()
    if raw["users"].where(listed("id")).isEmpty() and gone.isEmpty() and raw["transactions"].where(listed("client_id")).isEmpty():
        rows = store.current()
        return [(layer, table, sum(p.rows for p in rows[f"{layer}/{table}"])) for layer, table, _ in Warehouse(spark, warehouse_dir).steps() if layer in Warehouse.LAYERS]
    hit = listed("client_id") | F.col("_card").isNotNull()
    names = raw["transactions"].columns
    without = [F.when(~hit, F.col(c)).alias(c) if c in ("client_id", "card_id") else F.col(c) for c in names]
    changed = {"transactions": raw["transactions"].join(gone, truncated_int(F.col("card_id")) == F.col("_card"), "left").select(*without),
               "users": raw["users"].where(~listed("id")), "cards": raw["cards"].where(~listed("client_id")), "mcc": raw["mcc"]}
    finished = store.finished(job)
    for entity, rows in changed.items():
        if f"raw/{entity}" not in finished:
            store.write(f"raw/{entity}", rows, job)
    counts = Warehouse(spark, warehouse_dir, as_of).build(warehouse_dir, store, job)
    for path in store.empty_old_versions():
        log.warning("%s still holds an earlier version; remove it", path)
    return counts
