"""Smoothed market levels against a plain loop, and days that stay as they were."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from regimeframe.operators.momentum import market_momentum
from tests.helpers import catalog, observations, utc


def levels_by_loop(ticks, half_life):
    """Level after the last tick of each day, one tick after another."""
    found, level, before = {}, None, None
    for at, value in sorted(ticks):
        kept = 0 if before is None else 0.5 ** ((at - before) / dt.timedelta(days=half_life))
        level = value if before is None else kept * level + (1 - kept) * value
        found[at.date()], before = level, at
    return found


@pytest.fixture(scope="module")
def ticks():
    """Made-up ticks: busy days, single ticks and a silence of years."""
    draw = random.Random(5)
    times = {utc(2001, 1, 1) + dt.timedelta(seconds=draw.randrange(40 * 86_400)) for _ in range(300)}
    times |= {utc(2009, 6, 1, 23, 59), utc(2009, 6, 2), utc(2025, 1, 1)}
    return [(at, draw.uniform(-3, 3)) for at in times]


def test_levels_equal_a_plain_loop(spark, ticks):
    rows = [(1, "SPR_3M10Y", at, value, seq) for seq, (at, value) in enumerate(ticks, 10)]
    revised = (1, "SPR_3M10Y", ticks[0][0], 99.0, 1)
    other_kind = (1, "CPI_ALL", utc(2001, 1, 1), 100.0, 2)
    table = observations(spark, [*rows, rows[0], revised, other_kind])
    result = {row.day: row for row in market_momentum(table, catalog(spark)).collect()}
    for name, half_life in (("fast", 7), ("slow", 90)):
        expected = levels_by_loop(ticks, half_life)
        assert {day: row[name] for day, row in result.items()} == pytest.approx(expected, rel=1e-9, abs=1e-12)
    assert sum(row.n_ticks for row in result.values()) == len(ticks)


def test_later_observations_change_no_earlier_day(spark, ticks):
    table = observations(spark, [(1, "BEI_5Y", at, value, seq) for seq, (at, value) in enumerate(ticks)])
    cut = dt.date(2001, 1, 20)
    early = market_momentum(table.where(F.col("obs_ts") < F.lit(utc(2001, 1, 20))), catalog(spark)).collect()
    whole = market_momentum(table, catalog(spark)).where(F.col("day") < F.lit(cut)).collect()
    assert sorted(early) == sorted(whole)
