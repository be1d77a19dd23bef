"""Past months that resemble each economy's current month: a search over a partitioned index.

Every matrix row lies in the cell of its nearest centre and, there, in a ring of similar distance from the
centre. By the triangle inequality a ring's distances give a lower bound for the distance between a
searched month and everything in the ring. Two nearby rings give a first k-th best distance; then only the
rings that could hold something clearly better are read. Blocks of rows and of searched months
meet in tasks of bounded size, and each returns its k best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PERIOD
from regimeframe.sources.tables import materialize

CELLS = 256
RINGS = 8
# Rows and searched months that meet in one task.
BLOCK = 20_000
# Months whose distances are held at once. A searched month may visit every ring, so its rows multiply by their number.
STEP = 64
_SLACK = 1e-9


def _points(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _steps(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2.0 * a @ b.T
    return np.sqrt(np.maximum(squares, 0.0))


def _centres(rows: DataFrame, cells: int) -> np.ndarray:
    """At most about ``cells`` different points, chosen by their hash; one for 50 different points at least."""
    mark = F.xxhash64("point")
    different = rows.agg(F.approx_count_distinct(mark)).first()[0]
    step = max(1, different // max(1, min(cells, different // 50)))
    chosen = rows.where(F.pmod(mark, F.lit(step)) == 0).select("point").distinct().limit(2 * cells).collect()
    return np.array([row.point for row in chosen or rows.select("point").take(1)])


def _with_cells(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Each row with its nearest centre and the distance to it."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches, 16 * STEP):
            apart = _distances(_points(batch.column("point"), centres.shape[1]), centres)
            nearest = apart.argmin(axis=1)
            extra = [pa.array(nearest, pa.int32()), pa.array(apart[np.arange(len(nearest)), nearest], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "cell", "apart"])

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    return rows.mapInArrow(assign, f"{fields}, cell int, apart double")


def _visitor(
    centres: np.ndarray, rings: list, choose: Callable[[np.ndarray, float], np.ndarray]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeats each searched month for the rings that ``choose`` picks by their lower bounds, a few months at a time."""
    cell, ring = (np.array([r[name] for r in rings], dtype=np.int32) for name in ("cell", "ring"))
    low, high = (np.array([r[name] for r in rings]) for name in ("low", "high"))
    first = np.array([r["first"] for r in rings], dtype="datetime64[D]")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches, STEP):
            apart = _distances(_points(batch.column("point"), centres.shape[1]), centres)[:, cell]
            bounds = np.maximum(np.maximum(apart - high, low - apart), 0.0) - _SLACK
            until = batch.column("until").to_numpy(zero_copy_only=False).astype("datetime64[D]")
            bounds[first[None, :] > until[:, None]] = np.inf
            known = batch.column("reached").to_numpy(zero_copy_only=False)
            picked = [choose(row, reached) for row, reached in zip(bounds, known, strict=True)]
            rows = np.repeat(np.arange(len(picked)), [len(p) for p in picked])
            places = np.concatenate([np.zeros(0, dtype=np.int64), *picked]).astype(np.int64)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(cell[places]), pa.array(ring[places])], [*batch.schema.names, "cell", "ring"]
            )

    return visit


def _visits(searched: DataFrame, centres: np.ndarray, rings: list, choose: Callable[[np.ndarray, float], np.ndarray]) -> DataFrame:
    """The rings to read for each searched month."""
    visit = _visitor(centres, rings, choose)
    return searched.mapInArrow(visit, f"{ENTITY} long, {PERIOD} date, until date, point array<double>, reached double, cell int, ring int")


def _nearest(visits: DataFrame, index: DataFrame, k: int, size: int) -> DataFrame:
    """The k nearest rows for each searched month among the rings it visits."""
    keys = ["cell", "ring"]

    def parts(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    # At most one row for each ring of the index.
    split = parts(index, "row_parts").join(parts(visits, "visit_parts"), keys)

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        spread = table.join(split, keys).withColumn(own, F.pmod(F.xxhash64(ENTITY, PERIOD), F.col(f"{own}s")).cast("int"))
        return spread.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("row_parts", "visit_parts")

    def search(rows: pa.Table, visits: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(visits):
            points, wanted = _points(rows["point"], size), _points(visits["point"], size)
            days = rows[PERIOD].to_numpy().astype("datetime64[D]")
            until = visits["until"].to_numpy().astype("datetime64[D]")
            for start in range(0, len(wanted), STEP):
                some = slice(start, start + STEP)
                apart = np.where(days[None, :] <= until[some, None], _distances(wanted[some], points), np.inf)
                best = np.argpartition(apart, k - 1, axis=1)[:, :k] if len(points) > k else np.tile(np.arange(len(points)), (len(apart), 1))
                visit, place = np.nonzero(np.isfinite(np.take_along_axis(apart, best, axis=1)))
                found.append((visit + start, best[visit, place]))
        visit, row = (np.concatenate([np.zeros(0, dtype=np.int64), *side]) for side in (zip(*found, strict=True) if found else ((), ())))
        exact = np.sqrt(((_points(visits["point"], size)[visit] - _points(rows["point"], size)[row]) ** 2).sum(axis=1))
        matched = rows.select([ENTITY, PERIOD, "regime"]).take(pa.array(row))
        columns = [*visits.select([ENTITY, PERIOD]).take(pa.array(visit)).columns, *matched.columns, pa.array(exact)]
        return pa.Table.from_arrays(columns, [ENTITY, PERIOD, "match_entity_id", "match_period", "match_regime", "distance"])

    # Each block of rows meets each block of visits to its ring once.
    groups = [*keys, "row_part", "visit_part"]
    pairs = dealt(index, "row_part", "visit_part").groupBy(*groups).cogroup(dealt(visits, "visit_part", "row_part").groupBy(*groups))
    schema = f"{ENTITY} long, {PERIOD} date, match_entity_id long, match_period date, match_regime string, distance double"
    order = Window.partitionBy(ENTITY).orderBy("distance", "match_entity_id", "match_period")
    return pairs.applyInArrow(search, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def regime_analogues(
    matrix: DataFrame, features: Sequence[str], k: int = 10, months_back: int = 12, tolerance: float = 1.1, cells: int = CELLS
) -> DataFrame:
    """The ``k`` months of any economy that lie closest to each economy's latest matrix row.

    Only months at least ``months_back`` before it count. Distances are Euclidean over the scaled
    ``features``. The distance at each rank is at most ``tolerance`` times that of an exhaustive search; 1.0 makes the search exact.
    """
    rows = materialize(matrix.select(ENTITY, PERIOD, "regime", F.array(*features).alias("point")))
    size = len(features)
    if rows.isEmpty():
        centres = np.zeros((1, size))
    else:
        centres = _centres(rows, cells)
    placed = materialize(_with_cells(rows, centres))
    edges = placed.agg(F.percentile_approx("apart", [n / RINGS for n in range(1, RINGS)])).first()[0] or []
    ring = sum((F.col("apart") > edge).cast("int") for edge in edges) if edges else F.lit(0)
    index = placed.withColumn("ring", ring)
    rings = index.groupBy("cell", "ring").agg(F.min("apart").alias("low"), F.max("apart").alias("high"), F.min(PERIOD).alias("first")).collect()

    latest = rows.groupBy(ENTITY).agg(F.max_by(F.struct(PERIOD, "point"), PERIOD).alias("row")).select(ENTITY, "row.*")
    searched = latest.select(ENTITY, PERIOD, F.add_months(PERIOD, -months_back).alias("until"), "point")

    def closest(bounds: np.ndarray, _: float) -> np.ndarray:
        order = np.argsort(bounds, kind="stable")[:2]
        return order[np.isfinite(bounds[order])]

    def promising(bounds: np.ndarray, reached: float) -> np.ndarray:
        return np.flatnonzero(bounds * tolerance < reached)

    start = _visits(searched.withColumn("reached", F.lit(float("inf"))), centres, rings, closest)
    first = _nearest(start, index, k, size).where(F.col("rank") == k).select(ENTITY, F.col("distance").alias("reached"))
    bounded = searched.join(first, ENTITY, "left").fillna(float("inf"), ["reached"])
    found = _nearest(materialize(_visits(bounded, centres, rings, promising)), index, k, size)
    return found.select(ENTITY, "rank", PERIOD, "match_entity_id", "match_period", "match_regime", "distance")
