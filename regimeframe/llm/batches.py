"""Bounded steps through Arrow batches, and bounded samples of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_steps(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose rows have about `most` in total, or one row if it has more."""
    step = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(step)) + 1), len(sizes)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def hashed_sample(rows: DataFrame, key: str, expected: int) -> DataFrame:
    """About `expected` rows, chosen by a hash of `key`; all rows if there are fewer."""
    share = min(1.0, expected / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(share * 1_000_000))
