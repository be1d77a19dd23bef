"""Similar months against an exhaustive search, and the matrix without one feature's data."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pytest
from regimeframe.operators import analogues
from regimeframe.operators.prepare import present_features
from tests.helpers import month

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows():
    """Made-up months of 40 economies, a third of them in the same place."""
    rng = np.random.default_rng(5)
    found = []
    for entity in range(40):
        place = rng.normal(size=3)
        for at in range(rng.integers(1, 60)):
            place = place + 0.3 * rng.normal(size=3)
            found.append((entity, month(at), "Reflation", *map(float, place if entity % 3 else (0.5, 0.5, 0.5))))
    return found


@pytest.mark.parametrize("tolerance", [1.0, 1.1])
def test_distances_stay_within_the_tolerance(spark, rows, monkeypatch, tolerance):
    monkeypatch.setattr(analogues, "BLOCK", 50)
    matrix = spark.createDataFrame(rows, "entity_id long, period date, regime string, a double, b double, c double")
    found = {}
    for row in analogues.regime_analogues(matrix, FEATURES, k=7, tolerance=tolerance, cells=20).collect():
        found.setdefault(row.entity_id, []).append(row)
    points = np.array([row[3:] for row in rows])
    for entity in range(40):
        period, point = max((row[1], row[3:]) for row in rows if row[0] == entity)
        old = np.array([row[1] <= dt.date(period.year - 1, period.month, 1) for row in rows])
        exact = np.sort(np.sqrt(((points[old] - np.array(point)) ** 2).sum(axis=1)))[:7]
        got = sorted(found.get(entity, []), key=lambda row: row.rank)
        assert [row.rank for row in got] == list(range(1, len(exact) + 1))
        assert len({(row.match_entity_id, row.match_period) for row in got}) == len(got)
        assert all(row.period == period and row.match_period <= dt.date(period.year - 1, period.month, 1) for row in got)
        distances = np.array([row.distance for row in got])
        assert (distances <= exact * tolerance + 1e-9).all() and (distances >= exact - 1e-9).all()


def test_months_that_visit_every_ring_leave_in_small_batches():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(50, 3))
    rings = [{"cell": c, "ring": r, "low": 0.0, "high": 9.0, "first": dt.date(1990, 1, 1)} for c in range(50) for r in range(8)]
    n = 3_000
    columns = {
        "entity_id": pa.array(np.arange(n)), "period": pa.array([month(0)] * n), "until": pa.array([month(0)] * n),
        "point": pa.array(list(rng.normal(size=(n, 3)))), "reached": pa.array(np.full(n, np.inf)),
    }
    visit = analogues._visitor(centres, rings, lambda bounds, _: np.flatnonzero(np.isfinite(bounds)))
    sizes = [len(batch) for batch in visit(iter([pa.RecordBatch.from_pydict(columns)]))]
    assert sum(sizes) == n * len(rings) and max(sizes) <= 100 * len(rings)
