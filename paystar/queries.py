"""Named jobs: each takes a Spark session and the folder of raw extracts.

Every function reads the four extracts in ``source_dir`` (or a subset), builds
the layers it needs lazily and returns its result as a DataFrame. Jobs that
publish tables write them under ``target_dir`` when given, else under a new
folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.plans import analytics as A
from paystar.plans import approx as P
from paystar.plans import affinity, incremental, models, publish, retries
from paystar.plans import quality as Q
from paystar.plans.warehouse import Warehouse
from paystar.session import scratch_dir
from paystar.sources.schemas import ENTITIES
from paystar.sources.store import TableStore

AsOf = dt.date | str | None


_PLANS: dict[tuple, tuple] = {}


def _w(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> Warehouse:
    """The warehouse over ``source_dir`` for this session, planned once while its files stay the same.

    Planning takes longer than many results, and the dimensions' keys are stored with it.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(os.path.join(source_dir, "*_extract.parquet"))
    now = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, id(spark), source_dir, str(as_of))
    if key not in _PLANS or _PLANS[key][0] != now or not _PLANS[key][1].still_stored():
        _PLANS[key] = now, Warehouse(spark, source_dir, as_of=as_of)
    return _PLANS[key][1]


def _raws(w: Warehouse) -> dict[str, DataFrame]:
    return {e: w.raw(e) for e in ENTITIES}


# Landing and cleaning
def ingest_raw_extracts(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Land the four extracts unchanged as all-text raw tables; rows landed per entity."""
    return publish.land_raw(spark, source_dir, target_dir or scratch_dir(spark, "raw"), fmt)


def load_csv_extracts(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Land the four extracts from CSV files; every landed record with its place in the file."""
    target = target_dir or scratch_dir(spark, "raw")
    publish.land_raw(spark, source_dir, target, "csv")
    return publish.landed_records(TableStore(spark, target))


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).transactions


def clean_users(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return _w(spark, source_dir, as_of).users


def clean_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).cards


def clean_mcc(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).mcc


def quarantine_transactions(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the quarantine and the clean table of all other rows; the quarantined rows."""
    store = TableStore(spark, target_dir or scratch_dir(spark, "transactions"))
    publish.publish_quarantine(store, _w(spark, source_dir).raw("transactions"))
    return store.read("quarantine")


# Star schema
def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).dim_date


def dim_customer(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return _w(spark, source_dir, as_of).dim_customer


def dim_card(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).dim_card


def dim_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).dim_merchant


def dim_mcc(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).dim_mcc


def fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).fact_transactions


def transaction_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.transaction_date_bounds(_w(spark, source_dir).transactions)


def masked_card_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.masked_card_dimension(_w(spark, source_dir).dim_card)


def warehouse_build_all(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                        as_of: AsOf = None) -> DataFrame:
    """Build every layer into ``target_dir``; returns (layer, table_name, rows)."""
    counts = Warehouse(spark, source_dir, as_of).build(target_dir or scratch_dir(spark, "warehouse"))
    return spark.createDataFrame(counts, "layer string, table_name string, rows long")


def erase_cardholders(spark: SparkSession, source_dir: str, customer_ids: tuple[int, ...] = (3, 7), target_dir: str | None = None,
                      as_of: AsOf = None) -> DataFrame:
    """Build a warehouse, then erase holders and their cards from all of it; (layer, table_name, rows) afterwards."""
    target = target_dir or scratch_dir(spark, "warehouse")
    store = TableStore(spark, target)
    Warehouse(spark, source_dir, as_of).build(target, store)
    counts = incremental.erase_cardholders(spark, target, list(customer_ids), as_of, store)
    return spark.createDataFrame(counts, "layer string, table_name string, rows long")


def transactions_partitioned_export(spark: SparkSession, source_dir: str,
                                    target_dir: str | None = None) -> DataFrame:
    """Clean transactions written partitioned by year and month; rows per partition."""
    return publish.export_partitioned(spark, _w(spark, source_dir).transactions,
                              target_dir or scratch_dir(spark, "transactions-by-month"))


# Marts
def finance_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).finance_monthly()


def finance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).finance_by_state()


def finance_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).finance_by_category()


def customer_ltv(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    return _w(spark, source_dir, as_of).customer_ltv()


def customer_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).customer_channel()


def customer_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).customer_cards()


def customer_spend_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).customer_spend_stats()


def suspicious_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).suspicious_transactions()


def merchant_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).merchant_performance()


def industry_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).industry_growth()


def merchant_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).merchant_errors()


def revenue_by_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    return _w(spark, source_dir).revenue_by_geography()


# Analyses
def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.daily_revenue(w.fact, w.dim_date)


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.weekday_revenue(w.fact, w.dim_date)


def monthly_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.monthly_channel_mix(w.fact, w.dim_date)


def card_brand_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.card_brand_spend(w.fact, w.dim_card)


def spend_by_demographic(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = _w(spark, source_dir, as_of)
    return A.spend_by_demographic(w.fact, w.dim_customer)


def issuer_bank_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.issuer_bank_portfolio(_w(spark, source_dir).dim_card)


def dark_web_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.dark_web_exposure(w.fact, w.dim_card, w.dim_customer, w.dim_date)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.customer_rfm(w.fact, w.dim_customer, w.dim_date)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.customer_cohorts(w.fact, w.dim_date)


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_active_customers(_w(spark, source_dir).transactions)


def customer_retention_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_retention_monthly(_w(spark, source_dir).transactions)


def revenue_rollup_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.revenue_rollup_state_month(w.fact, w.dim_merchant, w.dim_date)


def customer_360(spark: SparkSession, source_dir: str, as_of: AsOf = None) -> DataFrame:
    w = _w(spark, source_dir, as_of)
    return A.customer_360(w.fact, w.dim_customer, w.dim_card, w.dim_date)


def merchant_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.merchant_scorecard(w.fact, w.dim_merchant)


def category_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.category_share_by_state(w.fact, w.dim_merchant, w.dim_mcc)


def card_expiry_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.card_expiry_schedule(_w(spark, source_dir).dim_card)


def merchant_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.merchant_monthly_trend(w.fact, w.dim_merchant, w.dim_date)


def top_merchants_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.top_merchants_per_state(w.fact, w.dim_merchant)


def top_customers_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.top_customers_by_spend(w.fact, w.dim_customer, w.dim_date)


def rolling_30d_customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.rolling_30d_customer_spend(_w(spark, source_dir).transactions)


def refund_rate_by_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.refund_rate_by_merchant(w.fact, w.dim_merchant)


def category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return affinity.category_affinity(_w(spark, source_dir).transactions)


def credit_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return A.credit_utilisation(w.transactions, w.customer_cards())


def revenue_restatement(spark: SparkSession, source_dir: str, close_days: int = 5) -> DataFrame:
    return A.revenue_restatement(_w(spark, source_dir).raw("transactions"), close_days)


# Quality and audit
def layer_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.layer_row_audit(_w(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.null_profile(_raws(_w(spark, source_dir)))


def column_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.column_parse_failures(_raws(_w(spark, source_dir)))


def vocabulary_mapping_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.vocabulary_mapping_counts(_raws(_w(spark, source_dir)))


def duplicate_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_transaction_ids(_w(spark, source_dir).raw("transactions"))


def duplicate_holder_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_holder_versions(_w(spark, source_dir).raw("users"))


def shared_card_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.shared_card_numbers(_w(spark, source_dir).raw("cards"))


def card_id_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return Q.card_id_fanout(w.transactions, w.dim_card)


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.orphan_transactions(_w(spark, source_dir))


def merchant_location_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.merchant_location_conflicts(_w(spark, source_dir).transactions)


def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.mart_reconciliation(_w(spark, source_dir))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.late_arrival_profile(_w(spark, source_dir).raw("transactions"))


def retry_recovery(spark: SparkSession, source_dir: str, window_hours: int = 24) -> DataFrame:
    return retries.retry_recovery(spark.read.parquet(os.path.join(source_dir, "auth_log.parquet")), window_hours)


# Estimates and samples
def approx_distinct_customers_per_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.approx_distinct_customers_per_merchant(_w(spark, source_dir).transactions)


def approx_amount_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.approx_amount_quantiles_by_category(_w(spark, source_dir).transactions)


def approx_heavy_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.approx_heavy_merchants(_w(spark, source_dir).transactions)


def stratified_sample_by_month(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    return P.stratified_sample_by_month(_w(spark, source_dir).raw("transactions"), fraction, seed)


# Models
def customer_segments_kmeans(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    w = _w(spark, source_dir)
    return models.kmeans_segments(models.segment_features(w.fact, w.dim_customer, w.dim_date), k)


def error_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.error_propensity_model(_w(spark, source_dir).transactions)


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _w(spark, source_dir)
    return models.monthly_revenue_forecast(w.transactions, w.mcc)
