"""Stored tables with versions, replaced together by one final write.

A new version of a table goes to a folder of its own; nothing is overwritten. A journal of
small files says which folders make up each table. Readers follow the last published entry,
so a job that fails half-way leaves every table as it was, and the tables it had finished
are still there for its next attempt. One writer at a time.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.stored import emptied

log = logging.getLogger("paystar")


class Part(NamedTuple):
    """A folder with rows of a table: all of them, or those of one of its ``buckets``."""

    table: str
    path: str
    rows: int
    bucket: int = 0
    buckets: int = 1


JOURNAL = "entry long, job string, published boolean, table string, path string, rows long, bucket int, buckets int"


class TableStore:
    """The tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        #: Folders written by this object, with their tables.
        self.written: dict[str, str] = {}
        self._last = 0

    def _journal(self) -> list:
        try:
            return self.spark.read.schema(JOURNAL).json(os.path.join(self.root, "journal")).orderBy("entry").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _note(self, job: str, published: bool, parts: list[Part]) -> None:
        """Add one file to the journal; it appears whole or not at all."""
        self._last = (self._last or max((r.entry for r in self._journal()), default=0)) + 1
        rows = [(self._last, job, published, *p) for p in parts]
        self.spark.createDataFrame(rows, JOURNAL).coalesce(1).write.mode("append").json(os.path.join(self.root, "journal"))

    def current(self) -> dict[str, list[Part]]:
        """The published parts of every table."""
        return self._tables([r for r in self._journal() if r.published])

    def finished(self, job: str) -> dict[str, list[Part]]:
        """What an unpublished ``job`` has written since the last publication."""
        journal = self._journal()
        last = max((r.entry for r in journal if r.published), default=0)
        found: dict[str, list[Part]] = {}
        for r in journal:
            if r.entry > last and r.job == job:
                found.update(self._tables([x for x in journal if x.entry == r.entry]))
        return found

    @staticmethod
    def _tables(rows: list) -> dict[str, list[Part]]:
        last, found = max((r.entry for r in rows), default=0), {}
        for r in rows:
            if r.entry == last:
                found.setdefault(r.table, []).append(Part(*r[3:]))
        return found

    def open(self, parts: list[Part]) -> DataFrame:
        return self.spark.read.parquet(*[p.path for p in parts])

    def read(self, table: str) -> DataFrame:
        return self.open(self.current()[table])

    def write(self, table: str, df: DataFrame, job: str = "") -> list[Part]:
        """Write a new version of a table; ``publish`` makes it current."""
        path = self._folder(table)
        df.write.parquet(path)
        parts = [Part(table, path, self.spark.read.parquet(path).count())]
        self._note(job, False, parts)
        log.info("wrote %s rows of %s", parts[0].rows, table)
        return parts

    def write_buckets(self, table: str, df: DataFrame, key: Column, buckets: int, job: str = "") -> list[Part]:
        """Write a table, or some of its buckets, with each bucket of ``key`` in a folder of its own."""
        path = self._folder(table)
        rows = df.withColumn("_bucket", bucket_of(key, buckets))
        rows.repartition("_bucket").write.partitionBy("_bucket").parquet(path)
        sizes = self.spark.read.schema(rows.schema).parquet(path).groupBy("_bucket").count().collect()
        parts = [Part(table, os.path.join(path, f"_bucket={r[0]}"), r[1], r[0], buckets) for r in sizes]
        if not parts:  # keeps the columns of an empty table
            df.limit(0).write.parquet(os.path.join(path, "_bucket=0"))
            parts = [Part(table, os.path.join(path, "_bucket=0"), 0, 0, buckets)]
        self._note(job, False, parts)
        return parts

    def _folder(self, table: str) -> str:
        path = os.path.join(self.root, "tables", table, uuid.uuid4().hex[:12])
        self.written[path] = table
        return path

    def publish(self, whole: list[Part], job: str = "", added: Iterable[Part] = ()) -> None:
        """Make parts current, all at once: ``whole`` tables, and buckets ``added`` to a table or replaced in it."""
        tables, added = self.current(), list(added)
        tables.update({table: [p for p in whole if p.table == table] for table in {p.table for p in whole}})
        for table in {p.table for p in added}:
            buckets = {p.bucket: p for p in [*tables.get(table, []), *added] if p.table == table}
            tables[table] = list(buckets.values())
        self._note(job, True, [p for parts in tables.values() for p in parts])

    def add(self, table: str, df: DataFrame) -> Part:
        """Write further rows of a published table; publish them as ``added``."""
        path, parts = self._folder(table), self.current()[table]
        df.write.parquet(path)
        return Part(table, path, self.spark.read.parquet(path).count(), max(p.bucket for p in parts) + 1, parts[0].buckets)

    def empty_old_versions(self) -> list[str]:
        """Leave no rows in folders that this object wrote and that are no longer current.

        Returns the other folders that aren't current: those of earlier runs, which are for
        the owner of the storage to remove.
        """
        journal, now = {r.path for r in self._journal()}, {p.path for parts in self.current().values() for p in parts}
        old = journal - now
        mine = {p for p in old if any(p.startswith(w) for w in self.written)}
        for path in mine:
            emptied(self.spark, path)
        return sorted(old - mine)


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
