"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "series_catalog",
    "asset_views",
    "known_periods",
    "economies",
    "observations",
    "market_bars",
    "model_scores",
    "stored_briefings",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalise(value):
    """Plain, comparable Python values: Rows and dicts to tuples, instants to naive UTC."""
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, float)):
        return float(value)
    return value


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        if a == b:
            return True
        return rel > 0 and abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return _close(float(a), float(b), rel)
    return a == b


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def compare(spark_df, sql: str, root: str, rel: float = 0.0) -> str | None:
    """None when the two results hold the same rows (any order); otherwise a short difference."""
    cols, expected = duckdb_rows(sql, root)
    got_cols = spark_df.columns
    if list(cols) != list(got_cols):
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = sorted((normalise(tuple(r)) for r in spark_df.collect()), key=_key)
    want = sorted((normalise(tuple(r)) for r in expected), key=_key)
    if len(got) != len(want):
        return f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        if not _close(g, w, rel):
            return f"first differing row:\n  spark {g}\n  sql   {w}"
    return None
