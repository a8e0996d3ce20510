"""The warehouse as a set of lazy layers over one source folder of raw extracts.

``Warehouse(spark, source_dir)`` exposes every table of every layer as a
DataFrame plan: raw extracts, clean tables, dimensions, the fact and the marts.
Only the dimensions' keys are stored when first asked for; all else runs when a result is
written or collected. ``build`` writes all layers in order, each read back from its files
before the next one uses it, and publishes them together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paystar.operators.stored import passing, stored_by
from paystar.plans import clean, marts, quality, star
from paystar.sources.extracts import read_extract
from paystar.sources.schemas import ENTITIES
from paystar.sources.store import TableStore


class Warehouse:
    """Lazy layers of the card-payment warehouse.

    ``source_dir`` holds the four raw extracts; ``as_of`` fixes the day ages are
    computed for (today when omitted).
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 as_of: dt.date | str | None = None, fmt: str = "parquet",
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.fmt = fmt
        self._given = dict(tables or {})
        self._folders: list[str] = []

    def _table(self, name: str, build) -> DataFrame:
        if name not in self._given:
            self._given[name], folders = stored_by(build)
            self._folders += folders
        return self._given[name]

    def still_stored(self) -> bool:
        """Whether the dimensions' files are still there."""
        try:
            return not self._folders or bool(self.spark.read.schema("x int").parquet(*self._folders).columns)
        except AnalysisException:
            return False

    # raw layer
    def raw(self, entity: str) -> DataFrame:
        return self._table(f"raw_{entity}", lambda: read_extract(
            self.spark, self.source_dir, entity, self.fmt))

    # clean layer
    @property
    def transactions(self) -> DataFrame:
        return self._table("transactions", lambda: clean.clean_transactions(self.raw("transactions")))

    @property
    def users(self) -> DataFrame:
        return self._table("users", lambda: clean.clean_users(self.raw("users"), self.as_of))

    @property
    def cards(self) -> DataFrame:
        return self._table("cards", lambda: clean.clean_cards(self.raw("cards")))

    @property
    def mcc(self) -> DataFrame:
        return self._table("mcc", lambda: clean.clean_mcc(self.raw("mcc")))

    # star schema
    @property
    def dim_date(self) -> DataFrame:
        return self._table("dim_date", lambda: star.dim_date(self.transactions))

    @property
    def dim_customer(self) -> DataFrame:
        return self._table("dim_customer", lambda: star.dim_customer(self.users))

    @property
    def dim_card(self) -> DataFrame:
        return self._table("dim_card", lambda: star.dim_card(self.cards))

    @property
    def dim_merchant(self) -> DataFrame:
        return self._table("dim_merchant", lambda: star.dim_merchant(self.transactions))

    @property
    def dim_mcc(self) -> DataFrame:
        return self._table("dim_mcc", lambda: star.dim_mcc(self.mcc))

    @property
    def fact(self) -> DataFrame:
        """Fact rows without ``transaction_key``, which no mart reads."""
        return self._table("fact", lambda: star.fact_rows(
            self.transactions, self.dim_date, self.dim_customer, self.dim_card,
            self.dim_merchant, self.dim_mcc))

    @property
    def fact_transactions(self) -> DataFrame:
        """The stored fact, with its dense ``transaction_key``."""
        return self._table("fact_transactions", lambda: star.with_transaction_key(self.fact))

    def _summed(self, name: str) -> DataFrame:
        """A stored summary of the fact, or the fact itself."""
        return self._given[name] if name in self._given else self.fact

    def _summary(self, name: str) -> DataFrame:
        return star.merchant_places(self.transactions) if name == "places" else marts.summaries(self.fact, self.dim_date)[name]

    # marts
    def finance_monthly(self) -> DataFrame:
        return marts.finance_monthly(self._summed("by_day"), self.dim_date)

    def finance_by_state(self) -> DataFrame:
        return marts.finance_by_state(self._summed("by_merchant"), self.dim_merchant)

    def finance_by_category(self) -> DataFrame:
        return marts.finance_by_category(self._summed("by_day"), self.dim_mcc)

    def customer_ltv(self) -> DataFrame:
        return marts.customer_ltv(self._summed("by_customer"), self.dim_customer, self.dim_date)

    def customer_channel(self) -> DataFrame:
        return marts.customer_channel(self._summed("by_customer"), self.dim_customer)

    def customer_cards(self) -> DataFrame:
        return marts.customer_cards(self.dim_customer, self.dim_card)

    def customer_spend_stats(self) -> DataFrame:
        return marts.customer_spend_stats(self.fact)

    def suspicious_transactions(self) -> DataFrame:
        return marts.suspicious_transactions(self.fact, self.dim_date, self.dim_card,
                                             self.dim_customer)

    def merchant_performance(self) -> DataFrame:
        return marts.merchant_performance(self._summed("by_merchant"), self.dim_merchant, self.dim_mcc)

    def industry_growth(self) -> DataFrame:
        return marts.industry_growth(self._summed("by_day"), self.dim_mcc, self.dim_date)

    def merchant_errors(self) -> DataFrame:
        return marts.merchant_errors(self._summed("by_merchant"), self.dim_merchant)

    def revenue_by_geography(self) -> DataFrame:
        return marts.revenue_by_geography(self._summed("by_merchant"), self.dim_merchant)

    MARTS = ["finance_monthly", "finance_by_state", "finance_by_category", "customer_ltv",
             "customer_channel", "customer_cards", "suspicious_transactions",
             "merchant_performance", "industry_growth", "merchant_errors",
             "revenue_by_geography"]
    SUMMARIES = ["places", "by_day", "by_merchant", "by_customer"]
    DIMENSIONS = ["dim_date", "dim_customer", "dim_card", "dim_merchant", "dim_mcc"]

    #: The layers for readers; the quarantine and the summaries serve upkeep.
    LAYERS = ["raw", "clean", "star", "mart"]

    def rows_of(self, layer: str, table: str) -> DataFrame:
        """A table of a layer as a plan."""
        if layer in ("raw", "summary"):
            return self.raw(table) if layer == "raw" else self._summary(table)
        made = getattr(self, table)
        return made() if callable(made) else made

    def steps(self) -> list[tuple[str, str, str]]:
        """(layer, table, name within this object) of every table, in the order of building."""
        return ([("raw", e, f"raw_{e}") for e in ENTITIES] + [("quality", "quarantine", "quarantine")] + [("clean", e, e) for e in ENTITIES]
                + [("star", t, t) for t in [*self.DIMENSIONS, "fact_transactions"]]
                + [("summary", t, t) for t in self.SUMMARIES] + [("mart", t, t) for t in self.MARTS])

    @property
    def quarantine(self) -> DataFrame:
        """Raw transactions that can't be used, with the reason."""
        return self._table("quarantine", lambda: quality.split_quarantine(self.raw("transactions"))[1])

    def build(self, target_dir: str, store: TableStore | None = None, job: str | None = None) -> list[tuple[str, str, int]]:
        """Write every layer, raw to marts, and make all tables current together; return row counts.

        Unusable transactions go to the quarantine before the others are cleaned. If the build
        fails, the earlier tables stay current, and the next build for the same day continues
        with the first table that isn't finished: also one written before under the same ``job``.
        """
        store = store or TableStore(self.spark, target_dir)
        day = str(self.as_of or dt.date.today())
        job = job or f"build {self.source_dir} {day}"
        finished = store.finished(job)
        work, counts, parts = Warehouse(self.spark, self.source_dir, day, self.fmt, self._raw_given()), [], []
        for layer, table, name in self.steps():
            full = f"{layer}/{table}"
            if full in finished:
                written = finished[full]
            else:
                with passing(self.spark):
                    written = store.write(full, work.rows_of(layer, table), job)
            parts += written
            work._given[name] = store.open(written)
            if name == "quarantine":
                work._given["transactions"] = quality.split_quarantine(work.raw("transactions"))[0]
            elif name == "fact_transactions":
                work._given["fact"] = work._given[name].drop("transaction_key")
            if layer in self.LAYERS:
                counts.append((layer, table, written[0].rows))
        store.publish(parts, job)
        return counts

    def _raw_given(self) -> dict[str, DataFrame]:
        return {name: df for name, df in self._given.items() if name.startswith("raw_")}

    @classmethod
    def from_built(cls, spark: SparkSession, target_dir: str,
                   as_of: dt.date | str | None = None) -> "Warehouse":
        """A warehouse over tables written by ``build``."""
        store = TableStore(spark, target_dir)
        built = cls(spark, target_dir, as_of)
        tables = store.current()
        built._given = {name: store.open(tables[f"{layer}/{table}"]) for layer, table, name in built.steps() if layer != "mart"}
        built._given["fact"] = built._given["fact_transactions"].drop("transaction_key")
        return built
