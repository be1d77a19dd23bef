"""Exact search for the vectors with the largest inner products.

Candidates are grouped by length. In each group, a query's current k-th best score gives the
cosine that a candidate must reach there. Above 1 the group holds nothing for the query. A high
cosine confines the candidate's coordinate along the query's strongest axis, so few vectors are
multiplied; otherwise the vectors that are too short are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.llm.staging import staged

# Queries that are answered by one pass over the table; they are shipped to every task.
QUERY_BLOCK = 4096
# Vectors in one group of similar length.
BUCKET = 2048
# From this local cosine on, pruning by coordinate pays.
COORDINATE_COSINE = 0.9
_SLACK = 1e-9


def _finite(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


class _Best:
    """The k best products of each query so far, and the score that the next must reach."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors**2).sum(axis=1))
        self.least = np.full(len(ids), -np.inf)
        self.rows = self.found = np.zeros(0, dtype=np.int64)
        self.scores = np.zeros(0)

    def add(self, rows: np.ndarray, found: np.ndarray, scores: np.ndarray) -> None:
        other = self.ids[rows] != found
        rows, found, scores = (np.concatenate([a, b[other]]) for a, b in ((self.rows, rows), (self.found, found), (self.scores, scores)))
        order = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = rank == self.k - 1
        self.least[rows[last]] = np.maximum(self.least[rows[last]], scores[last])
        self.rows, self.found, self.scores = (a[rank < self.k] for a in (rows, found, scores))

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with one group, given from the longest vector to the shortest."""
        lengths = np.sqrt((vectors**2).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            needed = np.nan_to_num(self.least / self.lengths, nan=-np.inf, posinf=np.inf) * (1 - np.sign(self.least) * _SLACK)
            cosine = np.nan_to_num(needed / lengths[0], nan=-np.inf, posinf=np.inf)
        needed[self.lengths == 0] = cosine[self.lengths == 0] = -np.inf
        by_coordinate = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1))
        by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
        if len(by_length):
            reach = int(np.searchsorted(-lengths, -needed[by_length].min(), side="right"))
            products = self.vectors[by_length] @ vectors[:reach].T
            row, column = np.nonzero(products >= self.least[by_length][:, None])
            self.add(by_length[row], ids[column], products[row, column])
        if len(by_coordinate):
            unit = vectors / np.maximum(lengths, 1e-300)[:, None]
            axis = np.abs(self.vectors[by_coordinate]).argmax(axis=1)
            sorted_by = {a: np.argsort(unit[:, a], kind="stable") for a in np.unique(axis)}
            parts = []
            for q, a in zip(by_coordinate, axis, strict=True):
                order, along, c = sorted_by[a], self.vectors[q, a] / self.lengths[q], cosine[q]
                spread = np.sqrt(max(0.0, 1 - along**2) * max(0.0, 1 - c**2)) + 1e-7
                low = -2 if -along >= c else along * c - spread
                high = 2 if along >= c else along * c + spread
                ends = np.searchsorted(unit[order, a], [low, high])
                near = order[ends[0] : ends[1]]
                products = vectors[near] @ self.vectors[q]
                enough = products >= self.least[q]
                parts.append((np.full(int(enough.sum()), q), ids[near[enough]], products[enough]))
            self.add(*(np.concatenate(p) for p in zip(*parts, strict=True)))


def _query_blocks(queries: DataFrame, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scaled vectors of at most QUERY_BLOCK queries of equal dimension at a time."""
    waiting: dict[int, list] = {}
    for row in queries.toLocalIterator():
        block = waiting.setdefault(len(row[1]), [])
        block.append(row)
        if len(block) == QUERY_BLOCK:
            yield _scaled(waiting.pop(len(row[1])), scale)
    for block in waiting.values():
        yield _scaled(block, scale)


def _scaled(rows: list, scale: float) -> tuple[np.ndarray, np.ndarray]:
    return np.array([r[0] for r in rows], dtype=np.int64), np.floor(np.array([r[1] for r in rows], dtype=np.float64) * scale)


def _search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, scale: float) -> DataFrame:
    seed = _Best(ids, queries, k)
    for at in range(0, len(ids), BUCKET):  # the queries are candidates too and give first thresholds
        seed.search(*_by_length(ids[at : at + BUCKET], queries[at : at + BUCKET]))
    shipped = vectors.sparkSession.sparkContext.broadcast((ids, queries, seed.least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, least = shipped.value
        best = _Best(ids, queries, k)
        best.least = least.copy()
        for batch in batches:
            column = batch.column("vector")
            fits = np.flatnonzero(column.value_lengths().to_numpy(zero_copy_only=False) == queries.shape[1])
            found = batch.column("vec_id").to_numpy()[fits]
            values = column.take(pa.array(fits)).flatten().to_numpy().astype(np.float64).reshape(len(fits), queries.shape[1])
            found, values = _by_length(found, np.floor(values * scale))
            for at in range(0, len(found), BUCKET):
                best.search(found[at : at + BUCKET], values[at : at + BUCKET])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[best.rows]), pa.array(best.found), pa.array(best.scores.astype(np.int64))], names=["query_id", "vec_id", "score"]
        )

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def _by_length(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-(vectors**2).sum(axis=1), kind="stable")
    return ids[order], vectors[order]


def top_products(vectors: DataFrame, is_query: Column, vector: str = "embedding", k: int = 5, scale: float = 256.0) -> DataFrame:
    """The `k` other vectors with the largest inner product for each row where `is_query` holds.

    `vectors` needs `vec_id` (long) and the array column `vector`. Components become
    floor(scale * x), so scores are whole numbers; they must stay below 2**53. Columns:
    `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the smaller `vec_id`, and a query
    with fewer than `k` others has as many rows. Rows without id, and vectors that are null or
    hold null or non-finite components, take no part; vectors of different dimension aren't
    compared. A repeated row counts as often as it occurs, but never for its own id.

    Queries are answered in blocks of bounded size, each in one pass over the table in which
    every task keeps only `k` rows per query.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & _finite(vector))
    candidates = usable.select("vec_id", F.col(vector).cast("array<double>").alias("vector"))
    queries = usable.where(is_query).select("vec_id", F.col(vector).cast("array<double>").alias("vector")).dropDuplicates(["vec_id"])
    found = None
    for ids, block in _query_blocks(queries, scale):
        part = staged(_search_block(candidates, ids, block, k, scale), "top-products")
        found = part if found is None else found.union(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
