"""Jobs that publish tables: raw landing, clean tables with their quarantine, masked cards, exports.

New versions are written beside the earlier ones and become current together, so a job that
fails leaves the earlier tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.plans import quality
from paystar.sources.extracts import read_extract
from paystar.sources.schemas import BUSINESS_COLUMNS, ENTITIES
from paystar.sources.store import TableStore


def publish_tables(store: TableStore, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Write tables and make them current together; the rows of each."""
    parts = [p for name, df in tables.items() for p in store.write(name, df)]
    store.publish(parts)
    return {p.table: p.rows for p in parts}


def land_raw(spark: SparkSession, source_dir: str, target_dir: str, fmt: str = "parquet") -> DataFrame:
    """Land each extract unchanged (all text plus its order columns) in ``target_dir``; rows per entity.

    Files that don't match the declared layout fail the job.
    """
    rows = publish_tables(TableStore(spark, target_dir), {e: read_extract(spark, source_dir, e, fmt) for e in ENTITIES})
    return spark.createDataFrame(list(rows.items()), "entity string, rows long")


def landed_records(store: TableStore) -> DataFrame:
    """All landed rows as (entity, source_position, fields), with no position for transactions."""
    parts = []
    for entity in ENTITIES:
        place = F.lit(None) if entity == "transactions" else F.col("src_row")
        parts.append(store.read(entity).select(F.lit(entity).alias("entity"), place.cast("long").alias("source_position"),
                                               F.array(*BUSINESS_COLUMNS[entity]).alias("fields")))
    return parts[0].unionAll(parts[1]).unionAll(parts[2]).unionAll(parts[3])


def publish_quarantine(store: TableStore, raw: DataFrame) -> dict[str, int]:
    """Write unusable raw transactions with their reason, and the clean table of all others; rows of both."""
    usable, quarantine = quality.split_quarantine(raw)
    return publish_tables(store, {"quarantine": quarantine, "transactions": usable})


def export_partitioned(spark: SparkSession, transactions: DataFrame, target_dir: str) -> DataFrame:
    """Write clean transactions partitioned by transaction year and month.

    Rows are rebalanced by month first: tasks follow the size of the data, so a large month
    is written by several tasks and small months don't leave one file per task. Readers
    filtering on year and month then prune folders. Returns rows per written partition.
    """
    out = (transactions.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
           .hint("rebalance", "year", "month"))
    out.write.mode("overwrite").partitionBy("year", "month").parquet(target_dir)
    back = spark.read.parquet(target_dir)
    return (back.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))
