"""Largest inner products against a comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from regimeframe.llm import top_products as search
from regimeframe.llm.top_products import top_products


def expected(vectors, k=5):
    ids = np.array([i for i, _ in vectors])
    whole = np.floor(256 * np.array([v for _, v in vectors], dtype=np.float64))
    rows = set()
    for i, v in zip(ids, whole, strict=True):
        if i % 50 == 0:
            scores = whole @ v
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            rows |= {(int(i), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(order, 1)}
    return rows


@pytest.mark.parametrize("spread", [0.0, 0.02, 1.0])
def test_equal_to_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(search, "BUCKET", 64)
    monkeypatch.setattr(search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 6))
    values = centres[rng.integers(20, size=900)] + spread * rng.normal(size=(900, 6))
    values *= rng.choice([0.1, 1, 5], size=(900, 1))
    vectors = [(k, v.tolist()) for k, v in enumerate(values)] + [(900, [0.0] * 6)]
    docs = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(4)
    assert {tuple(r) for r in top_products(docs, F.col("vec_id") % 50 == 0).collect()} == expected(vectors)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0, 1.0]), (6, [1.0]), (None, [9.0, 9.0]), (50, [])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    assert [tuple(r) for r in top_products(docs, F.col("vec_id") % 50 == 0).collect()] == [(0, 1, 5, 3 * 256 * 256)]
    assert top_products(docs.limit(0), F.col("vec_id") % 50 == 0).collect() == []
