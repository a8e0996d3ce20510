"""Exact top-k search by inner product as a Voronoi kNN join.

One more component makes all data vectors equally long, which turns the largest inner
products into the smallest distances. Queries are grouped by their nearest pivot. From the
smallest distances between data and pivots follows how far a group's k-th neighbour can be
at most, and only data within that bound of the group's pivot is replicated to it. Groups
that need most of the data anyway share one copy of it. Each group is solved in blocks of
bounded size, and the blocks' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.operators.stored import stored

GROUP_QUERIES = 1024
LEAST_PIVOTS = 8
BLOCK_ROWS = 65_536
#: Groups that may need more than this share of the data are put together.
SHARE = 0.5
#: Queries that share a copy of all data.
SHARED_QUERIES = 65_536
BATCH_ROWS = 10_000
#: Scores held at a time.
SCORES = 5_000_000
#: Distances are rounded; bounds give way by this share, so no true neighbour is lost.
SLACK = 1e-6


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows; components beyond a shorter vector's end are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _distances(x: np.ndarray, extra: np.ndarray, pivots: np.ndarray, pivot_extra: np.ndarray) -> np.ndarray:
    x, pivots = np.column_stack((x, extra)).astype(np.float64), np.column_stack((pivots, pivot_extra)).astype(np.float64)
    square = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


class Cells:
    """Pivots and the geometry that queries and data share."""

    def __init__(self, pivots: np.ndarray, longest: int):
        self.pivots, self.longest = pivots, longest
        self.extra = self.lift(pivots)

    def lift(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (x.astype(np.float64) ** 2).sum(1), 0))

    def of_data(self, x: np.ndarray) -> np.ndarray:
        return _distances(x, self.lift(x), self.pivots, self.extra)

    def of_queries(self, x: np.ndarray) -> np.ndarray:
        return _distances(x, np.zeros(len(x)), self.pivots, self.extra)


def _summaries(cells: Cells, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each batch and cell: the k+1 smallest data distances, all query distances' largest and count."""
        for batch in batches:
            x, query = _matrix(batch.column("v"), cells.pivots.shape[1]), batch.column("query").to_numpy(zero_copy_only=False)
            rows = []
            data, asked = cells.of_data(x), cells.of_queries(x[query])
            for cell in range(len(cells.pivots)):
                near = np.sort(data[data.argmin(1) == cell, cell])[: k + 1]
                rows += [(cell, False, d, 1) for d in near]
                mine = asked[asked.argmin(1) == cell, cell] if len(asked) else asked
                if len(mine):
                    rows.append((cell, True, mine.max(), len(mine)))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.bool_(), pa.float64(), pa.int64()))], names=["cell", "query", "distance", "n"])
    return run


def _reached(cells: Cells, reach: np.ndarray):
    """How many vectors each group may need."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(reach), np.int64)
        for batch in batches:
            total += (cells.of_data(_matrix(batch.column("v"), cells.pivots.shape[1])) <= reach).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(reach), dtype=np.int32)), pa.array(total)], names=["cell", "n"])
    return run


def _dealt(cells: Cells, reach: np.ndarray, wide: np.ndarray, parts: np.ndarray, blocks: int):
    """Send each query to all blocks of its group, and each vector to its block in the groups that may need it.

    Queries of ``wide`` groups form one more group, the last, which gets every vector.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column("id").to_numpy(), batch.column("v")
            x, query = _matrix(column, cells.pivots.shape[1]), batch.column("query").to_numpy(zero_copy_only=False)
            spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            needed = (cells.of_data(x) <= reach) & ~wide
            row, cell = np.nonzero(np.column_stack((needed, np.full(len(x), wide.any()))))
            copies = parts[cell]
            part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            row, cell = np.repeat(row, copies), np.repeat(cell, copies)
            asking = np.flatnonzero(query)
            home = cells.of_queries(x[asking]).argmin(1) if len(asking) else asking
            home = np.repeat(np.where(wide[home], len(wide), home), blocks)
            q_row, q_block = np.repeat(asking, blocks), np.tile(np.arange(blocks), len(asking))
            rows = np.concatenate((row, q_row))
            arrays = [np.concatenate((cell, home)), np.concatenate((part, (spread[q_row] % parts[home].astype(np.uint64)).astype(np.int64))),
                      np.concatenate(((spread[row] % np.uint64(blocks)).astype(np.int64), q_block)), np.arange(len(rows)) >= len(row), ids[rows]]
            for a in range(0, len(rows), BATCH_ROWS):
                yield pa.RecordBatch.from_arrays([*(pa.array(c[a:a + BATCH_ROWS]) for c in arrays), column.take(pa.array(rows[a:a + BATCH_ROWS]))],
                                                 names=["cell", "part", "block", "query", "id", "v"])
    return run


def best_rows(queries: np.ndarray, data: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Query id, id and score of each query's k best others; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    data, ids, found = data[order], ids[order], []
    largest = max(np.abs(queries).max(initial=0), np.abs(data).max(initial=0))
    exact = np.float64 if float(largest) ** 2 * data.shape[1] < 2**53 else np.int64
    step = max(1, min(256, SCORES // max(1, len(data))))
    for a in range(0, len(queries), step):
        scores = (queries[a:a + step].astype(exact) @ data.T.astype(exact)).astype(np.int64)
        for me, row in zip(query_ids[a:a + step].tolist(), scores, strict=True):
            least = np.partition(row, -k - 1)[-k - 1] if len(row) > k + 1 else row.min(initial=0)
            top = np.flatnonzero((row >= least) & (ids != me))
            top = top[np.argsort(-row[top], kind="stable")[:k]]
            found += zip([me] * len(top), ids[top].tolist(), row[top].tolist())
    return found


def top_products(vectors: DataFrame, is_query: str, k: int = 10, id: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each query row.

    Components become floor(scale * x). ``is_query`` is a SQL condition on the rows. Returns
    query_id, rank (from 1), vec_id and score; ties go to smaller ids; a query with fewer
    others gets all. Null ids and vectors that are null or hold null or non-finite components
    take no part. Shorter vectors count as 0 beyond their end. Rows with the same id count
    once, with their smallest vector. An empty table gives an empty result.
    """
    x = F.col("v")
    clean = (vectors.select(F.col(f"`{id}`").cast("long").alias("id"), F.expr(is_query).alias("query"), F.col(f"`{vector}`").cast("array<double>").alias("v"))
             .where(F.col("id").isNotNull() & x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
             .select("id", F.coalesce("query", F.lit(False)).alias("query"), F.transform(x, lambda c: F.floor(c * scale)).alias("v")))
    rows = stored(clean.groupBy("id").agg(F.max("query").alias("query"), F.min("v").alias("v")), "vectors")
    facts = rows.agg(F.max(F.size("v")).alias("size"), F.count_if("query").alias("queries"), F.count(F.lit(1)).alias("n"),
                     F.max(F.aggregate("v", F.lit(0).cast("long"), lambda s, c: s + c * c)).alias("longest")).first()
    result = "query_id long, vec_id long, score long"
    if not facts.queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    wanted = max(LEAST_PIVOTS, facts.queries // GROUP_QUERIES)
    chosen = rows.orderBy(F.xxhash64("id")).limit(wanted).select("v").collect()
    cells = Cells(np.array([[*r.v, *[0] * (facts.size - len(r.v))] for r in chosen], np.int64).reshape(len(chosen), facts.size), facts.longest)

    nearest = Window.partitionBy("cell", "query").orderBy("distance")
    summary = rows.mapInArrow(_summaries(cells, k), "cell int, query boolean, distance double, n long")
    groups = {r.cell: r for r in summary.where("query").groupBy("cell").agg(F.max("distance").alias("radius"), F.sum("n").alias("n")).collect()}
    near = summary.where("not query").withColumn("r", F.row_number().over(nearest)).where(F.col("r") <= k + 1).collect()
    others, within = np.array([r.cell for r in near], np.int64), np.array([r.distance for r in near])
    reach, parts = np.full(len(cells.pivots), -1.0), np.ones(len(cells.pivots) + 1, np.int64)
    for cell, group in groups.items():
        between = _distances(cells.pivots[cell:cell + 1], cells.extra[cell:cell + 1], cells.pivots, cells.extra)[0]
        ways = np.sort(between[others] + within)
        # A query, its pivot, the other pivot, a vector: k+1 of these ways bound the k-th neighbour.
        bound = group.radius + ways[k] if len(ways) > k else np.inf
        reach[cell] = (bound + group.radius) * (1 + SLACK) + 1
        parts[cell] = -(-group.n // (4 * GROUP_QUERIES))
    reached = {r.cell: r.n for r in rows.mapInArrow(_reached(cells, reach), "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    wide = np.array([reached[c] > SHARE * facts.n for c in range(len(reach))])
    parts[-1] = max(1, -(-sum(g.n for c, g in groups.items() if wide[c]) // SHARED_QUERIES))

    def solve(table: pa.Table) -> pa.Table:
        x, query, ids = _matrix(table.column("v").combine_chunks(), facts_size), table.column("query").to_numpy(), table.column("id").to_numpy()
        found = best_rows(x[query], x[~query], ids[query], ids[~query], k)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], names=["query_id", "vec_id", "score"])

    facts_size = facts.size
    best = (rows.mapInArrow(_dealt(cells, reach, wide, parts, -(-facts.n // BLOCK_ROWS)), "cell long, part long, block long, query boolean, id long, v array<long>")
            .groupBy("cell", "part", "block").applyInArrow(solve, result))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_products(spark.read.parquet(f"{source}/embeddings.parquet"), "vec_id % 100 = 0")
