"""CSV files whose quoted values may hold line breaks, read by many tasks in file order.

A task that starts in the middle of a file can't tell whether it is inside quotes. So every
part of a file first counts its quotes; the running total then says for each part whether it
begins inside a value, and how many records come before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from paystar.operators.stored import stored

#: A comma and a field: quoted, with inner quotes doubled, or without any quote.
FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_fields(record: Column, width: int) -> Column:
    """The values of a record of ``width`` fields; any other number, or a stray quote, fails the job.

    An empty field is null and a quoted empty one is ''. Nothing is trimmed.
    """
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(0))
    length = F.aggregate(found, F.lit(0), lambda n, f: n + F.char_length(f))
    body = lambda f: F.substring(f, 3, F.char_length(f) - 3)
    values = F.transform(found, lambda f: F.when(F.startswith(f, F.lit(',"')), F.replace(body(f), F.lit('""'), F.lit('"')))
                         .when(f != ",", F.substring(f, 2, F.char_length(f))))
    whole = (F.size(found) == width) & (length == F.char_length(record) + 1)
    return F.when(whole, values).otherwise(F.raise_error(F.concat(F.lit(f"not a record of {width} fields: "), F.left(record, F.lit(200)))))


def line_numbers() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the lines of each part of a file as a task reads them, in order.

    ``outside`` tells whether a line follows an even number of the part's quotes. Were the part
    to begin outside quotes, these lines would begin a record; else all the others. ``begun`` and
    ``within`` count the lines of either kind up to this one.
    The inner function travels to the tasks whole, so they needn't have this package.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, quotes, begun, within = None, 0, 0, 0
        for batch in batches:
            files, blocks = batch["file"], batch["block"]
            new = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(blocks[1:], blocks[:-1]))
            cuts = [0, *(np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1).tolist(), batch.num_rows]
            for start, end in pairwise(cuts):
                if start == end:
                    continue
                if part != (files[start], blocks[start]):
                    part, quotes, begun, within = (files[start], blocks[start]), 0, 0, 0
                rows = batch.slice(start, end - start)
                total = quotes + np.cumsum(rows["quotes"].to_numpy(), dtype=np.int64)
                outside = np.concatenate(([quotes], total[:-1])) % 2 == 0
                here, others = begun + np.cumsum(outside), within + np.cumsum(~outside)
                quotes, begun, within = int(total[-1]), int(here[-1]), int(others[-1])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(here), pa.array(others), pa.array(outside)],
                                                 names=[*rows.schema.names, "begun", "within", "outside"])
    return number


def csv_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Every record of a CSV file, or of a folder of files in name order, each with a header.

    Returns position (1 for the first record after the header, counted through all files),
    fields (text), file_name and modified (the file's time). Quotes are doubled inside quoted
    values; lines end in ``\\n`` or ``\\r\\n``. An unclosed quote or a record with another number
    of fields than ``width`` fails the job.
    """
    meta = F.col("_metadata")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", meta["file_path"].alias("file"), meta["file_name"].alias("file_name"), meta["file_modification_time"].alias("modified"),
        meta["file_block_start"].alias("block"), (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))).alias("quotes"))
    schema = StructType([*lines.schema, *[StructField(c, LongType()) for c in ("begun", "within")], StructField("outside", BooleanType())])
    lines = stored(lines.mapInArrow(line_numbers(), schema), "csv-lines", compression="zstd")

    # One row for each part of a file that a task read.
    parts = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.max("begun").alias("begun"), F.max("within").alias("within"))
    in_file, before = Window.partitionBy("file"), lambda w: w.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "block", "begun", "within", (F.coalesce(F.sum("quotes").over(before(in_file)), F.lit(0)) % 2 == 1).alias("inside"),
                         (F.sum("quotes").over(in_file) % 2 == 1).alias("open"), F.dense_rank().over(Window.orderBy("file")).alias("headers"))
    starts = F.when(F.col("inside"), F.col("within")).otherwise(F.col("begun"))
    parts = parts.withColumn("records", F.coalesce(F.sum(starts).over(before(Window.partitionBy())), F.lit(0)))
    parts = parts.select("file", "block", "inside", "records", "headers", "open", (F.min("records").over(in_file) + 1).alias("header"))

    placed = lines.join(F.broadcast(parts), ["file", "block"])
    record = F.col("records") + F.when(F.col("inside"), F.col("within")).otherwise(F.col("begun"))
    checked = F.when(F.col("open"), F.raise_error(F.concat(F.lit("unclosed quote in "), F.col("file")))).otherwise(record)
    placed = placed.withColumn("record", checked).where(F.col("record") != F.col("header"))
    shared = ["record", "headers", "file_name", "modified"]
    alone = (F.col("outside") != F.col("inside")) & (F.col("quotes") % 2 == 0)
    broken = (placed.where(~alone).groupBy(*shared).agg(F.array_sort(F.collect_list(F.struct("block", (F.col("begun") + F.col("within")).alias("line"), "value"))).alias("pieces"))
              .select(*shared, F.array_join("pieces.value", "\n").alias("value")))
    records = placed.where(alone).select(*shared, "value").unionByName(broken)
    text = F.when(F.endswith("value", F.lit("\r")), F.left("value", F.char_length("value") - 1)).otherwise(F.col("value"))
    return records.select((F.col("record") - F.col("headers")).alias("position"), split_fields(text, width).alias("fields"), "file_name", "modified")
