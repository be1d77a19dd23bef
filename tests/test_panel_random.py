"""Random deliveries against a brute-force monthly panel written in plain Python."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regimeframe.config import OBSERVATION_COLUMNS
from regimeframe.operators.align import monthly_panel
from regimeframe.sources.schemas import OBSERVATIONS
from tests.helpers import CATALOG_ROWS, catalog

SERIES = [r[0] for r in CATALOG_ROWS if r[3] in ("macro", "market")] + ["DISCONTINUED_X"]
NAME = {r[0]: r[1] for r in CATALOG_ROWS}
START = dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc)

instants = st.builds(
    lambda month, offset: dt.datetime(1989, 11, 1, tzinfo=dt.timezone.utc)
    + dt.timedelta(days=30.4375 * month)
    + dt.timedelta(seconds=offset),
    st.integers(0, 40),
    st.sampled_from([0, 1, 86_399, 86_400 * 27, -1]),
)
values = st.one_of(st.none(), st.just(math.nan), st.floats(-50, 50, allow_nan=False).map(lambda v: round(v, 3)))
deliveries = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(SERIES), instants, values), min_size=1, max_size=60
)


def month_of(ts: dt.datetime) -> dt.date:
    u = ts.astimezone(dt.timezone.utc)
    return dt.date(u.year, u.month, 1)


def next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)


def brute_force_panel(rows):
    best = {}
    for entity, series, ts, value, seq in rows:
        if series not in NAME or ts < START or value is None or math.isnan(value):
            continue
        key = (entity, NAME[series], month_of(ts))
        if key not in best or (ts, seq) > best[key][0]:
            best[key] = ((ts, seq), value)
    out = []
    for entity in sorted({k[0] for k in best}):
        months = [k[2] for k in best if k[0] == entity]
        m, last = min(months), max(months)
        while m <= last:
            out.append((entity, m, *[best.get((entity, c, m), (None, None))[1] for c in OBSERVATION_COLUMNS]))
            m = next_month(m)
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(deliveries, st.integers(0, 5))
def test_panel_matches_brute_force(spark, draws, repeats):
    rows = [(e, s, ts, v, seq) for seq, (e, s, ts, v) in enumerate(draws, start=1)]
    # Repeated deliveries keep their seq; a revision reuses the timestamp with a new seq.
    rows += rows[:repeats]
    if rows:
        e, s, ts, _, _ = rows[0]
        rows.append((e, s, ts, 7.5, len(draws) + 10))
    frame = spark.createDataFrame(
        [(e, s, ts, v, "stats_api", ts, seq, None) for e, s, ts, v, seq in rows], OBSERVATIONS
    ).repartition(3)
    frame = frame.withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
    got = sorted(tuple(r) for r in monthly_panel(frame, None, catalog(spark)).collect())
    assert got == brute_force_panel(rows)
