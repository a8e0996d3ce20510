"""Read raw extracts from a source folder (Parquet or CSV) with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paystar.sources.csv_records import csv_records
from paystar.sources.schemas import BUSINESS_COLUMNS, EXTRACT_NAMES, raw_schema


def extract_path(source_dir: str, entity: str, fmt: str = "parquet") -> str:
    return os.path.join(source_dir, f"{EXTRACT_NAMES[entity]}.{fmt}")


def read_extract(spark: SparkSession, source_dir: str, entity: str,
                 fmt: str = "parquet") -> DataFrame:
    """Read one extract with its all-text schema; no type inference.

    A Parquet file must have exactly the declared columns and types. CSV files hold the
    business columns, bound by position; quoted values may hold line breaks, quoted empty
    text stays apart from an empty field (NULL), and ragged rows fail. Their order columns
    come from the file: the place of a row, or for transactions the file's name and time.
    """
    path = extract_path(source_dir, entity, fmt)
    if fmt == "parquet":
        schema = raw_schema(entity)
        check_layout(spark.read.parquet(path).schema, schema, path)
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return with_file_order(read_csv(spark, path, raw_schema(entity, with_order=False)), entity)
    raise ValueError(f"unknown extract format {fmt!r}")


def check_layout(found: StructType, expected: StructType, path: str) -> None:
    """Raise ValueError unless both schemas have the same columns and types, in any order."""
    have = {(f.name, f.dataType.simpleString()) for f in found}
    want = {(f.name, f.dataType.simpleString()) for f in expected}
    if have != want:
        raise ValueError(f"{path} does not match its schema: missing {sorted(want - have)}, "
                         f"unexpected {sorted(have - want)}")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Strict CSV load: header skipped, text columns by position, then the record's place and file.

    A record with another number of fields than ``schema`` fails the job.
    """
    fields = F.col("fields")
    return csv_records(spark, path, len(schema)).select(*[fields[i].alias(c) for i, c in enumerate(schema.names)], "position", "file_name", "modified")


def with_file_order(rows: DataFrame, entity: str) -> DataFrame:
    """Name the order columns of ``entity`` after where a record stood."""
    order = (F.col("file_name").alias("src_file"), F.col("modified").cast("timestamp_ntz").alias("loaded_at")) if entity == "transactions" else (F.col("position").alias("src_row"),)
    return rows.select(*BUSINESS_COLUMNS[entity], *order)
