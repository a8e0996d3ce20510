"""Tables written to the cluster's shared folder: cut points of a job, and rows numbered as they are written."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.session import scratch_dir


_folders: list[str] = []


def emptied(spark: SparkSession, path: str) -> None:
    """Replace a table that this run wrote by one without rows."""
    spark.createDataFrame([], spark.read.parquet(path).schema).write.mode("overwrite").parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[None]:
    """What is ``stored`` inside holds no rows afterwards; results must have been written elsewhere."""
    first = len(_folders)
    yield
    for path in _folders[first:]:
        emptied(spark, path)
    del _folders[first:]


def stored_by(make: Callable[[], DataFrame]) -> tuple[DataFrame, list[str]]:
    """A table and the folders that making it has stored."""
    first = len(_folders)
    return make(), _folders[first:]


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new shared folder, with the writer's ``options``, and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its unfinished tasks and nothing is computed twice.
    """
    path = scratch_dir(df.sparkSession, name)
    _folders.append(path)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, number: str, order: Sequence[str | Column] = (), within: Sequence[str] = (),
             size: str | None = None, name: str = "numbered") -> DataFrame:
    """Store ``df`` once and number the rows of each ``within`` group 1..N in ``order``.

    Rows are written with their place in their part of the table; the parts are then counted,
    and reading adds the rows of earlier parts. ``df`` is evaluated once, no group has to fit
    in one task, and what is summed up over all parts has one row for each part and group.
    Without ``order`` nothing is shuffled and the numbers follow the parts. ``size`` names a
    column for the group's number of rows.
    """
    keys = [*within, *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if order else df
    rows = stored(placed.withColumn("_at", F.monotonically_increasing_id()), name).withColumn("_part", F.shiftrightunsigned("_at", 33))
    group = Window.partitionBy(*within)
    before = F.coalesce(F.sum("_rows").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = (rows.groupBy("_part", *within).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
            .select(F.col("_part").alias("_p"), *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(within)], (before - F.col("_first") + 1).alias("_shift"),
                    *([F.sum("_rows").over(group).alias(size)] if size else [])))
    same = F.col("_part") == F.col("_p")
    for i, c in enumerate(within):
        same &= F.col(f"`{c}`").eqNullSafe(F.col(f"_{i}"))
    joined = rows.join(runs if within else F.broadcast(runs), same)
    return joined.select(*[f"`{c}`" for c in df.columns], (F.col("_at") + F.col("_shift")).alias(number), *([size] if size else []))
