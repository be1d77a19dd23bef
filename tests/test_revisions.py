"""First and current regime calls against a panel rebuilt for every refresh in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest

from regimeframe.operators import revisions
from regimeframe.operators.audit import latest_seen
from regimeframe.operators.revisions import call_revisions
from regimeframe.plans.regimes import regime_call_revisions
from regimeframe.sources.schemas import OBSERVATIONS
from tests.helpers import CATALOG_ROWS, catalog, month, utc

NAMES = {series: name for series, name, _f, kind, *_ in CATALOG_ROWS if kind in ("macro", "market")}


def number(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def label(cells: dict, at: int) -> str:
    """The rule label of a month from a panel of one economy, (name, month) to value."""

    def carried(back: int) -> float | None:
        return next((cells["cpi_index", m][1] for m in range(at - back, at - back - 500, -1) if ("cpi_index", m) in cells), None)

    def value(name: str, back: int = 0) -> float | None:
        return cells.get((name, at - back), (None, None))[1]

    level, base, gdp, spread = carried(0), carried(12), value("gdp_yoy"), value("spread_3m10y")
    hot = level is not None and bool(base) and (level / base - 1.0) * 100.0 > 2.5
    now, before = value("unemployment"), value("unemployment", 3)
    if spread is not None and spread < -0.3 and None not in (now, before) and now - before > 0.3:
        return "Deflation"
    if gdp is not None and gdp > 0:
        return "Reflation" if hot else "Goldilocks"
    return "Stagflation" if hot else "Deflation"


def rebuilt(rows: list[tuple]) -> dict:
    """(entity, month) to first refresh, first and current label, from (entity, name, obs_ts, value, loaded_at, seq)."""
    found = {}
    for entity in {row[0] for row in rows}:
        own = sorted((number(loaded) + 1, ts, seq, name, value) for e, name, ts, value, loaded, seq in rows if e == entity)
        cells, first, place = {}, {}, 0
        while place < len(own):
            refresh = own[place][0]
            while place < len(own) and own[place][0] == refresh:
                _, ts, seq, name, value = own[place]
                key = name, number(ts)
                cells[key] = max(cells.get(key, ((ts, seq), value)), ((ts, seq), value))
                place += 1
            months = [m for _, m in cells]
            for m in range(min(months), max(months) + 1):
                if m not in first:
                    first[m] = refresh, label(cells, m)
        found |= {(entity, m): (*call, label(cells, m)) for m, call in first.items()}
    return found


def compare(result, rows: list[tuple]) -> None:
    got = {(r.entity_id, number(r.period)): (number(r.first_refresh), r.first_regime, r.current_regime, r.changed) for r in result.collect()}
    assert got == {key: (*call, call[1] != call[2]) for key, call in rebuilt(rows).items()}


@pytest.mark.parametrize("seed", range(3))
def test_random_deliveries(spark, seed):
    rng = random.Random(seed)
    rows = []
    for seq in range(1, 900):
        entity, place = rng.randint(1, 6), rng.randint(0, 45)
        # Live rows arrive within weeks, a few much later, and early history in one bulk load.
        delay = rng.choice([5, 20, 40, 40, 700]) if place > 20 else 900 - 30 * place + rng.choice([0, 0, 0, 400])
        ts = dt.datetime.combine(month(place), dt.time(), dt.timezone.utc)
        series = rng.choice(["CPI_ALL", "CPI_ALL", "UNEMP_RATE", "GDP_REAL_YOY", "SPR_3M10Y", "BEI_5Y"])
        value = 100 + place * 0.3 * rng.random() if series == "CPI_ALL" else round(rng.uniform(-1, 1), 1)
        rows.append((entity, series, ts, value, "stats_api", ts + dt.timedelta(days=delay), seq, None))
    # A load at the very start of a month belongs to the next refresh.
    rows.append((9, "GDP_REAL_YOY", utc(2001, 1, 1), 1.0, "stats_api", utc(2001, 3, 1), 1_000, None))
    result = call_revisions(spark.createDataFrame(rows + rows[:50], OBSERVATIONS), catalog(spark))
    compare(result, [(e, NAMES[s], ts, value, loaded, seq) for e, s, ts, value, _, loaded, seq, _ in rows])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_tables(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    few = "entity_id in (select distinct entity_id from observations order by 1 limit 6)"
    con = duckdb.connect()
    con.sql("set timezone = 'UTC'")
    for name in ("observations", "series_catalog"):
        con.sql(f"create view {name} as select * from '{root}/{name}.parquet'")
    rows = con.sql(
        f"""select entity_id, name, obs_ts, value, loaded_at, seq from observations join series_catalog using (series_id)
        where kind in ('macro', 'market') and not isnan(value) and obs_ts >= '1990-01-01' and {few}"""
    ).fetchall()
    entities = {row[0] for row in rows}
    result = regime_call_revisions(spark, root)
    compare(result.where(result.entity_id.isin(list(entities))), rows)


def test_partitions_follow_the_number_of_events(spark, monkeypatch):
    monkeypatch.setattr(revisions, "TASK_EVENTS", 50)
    events = spark.range(1_001).selectExpr("id % 90 as entity_id", "id")
    dealt = revisions.dealt_by_entity(events)
    parts = [{row.entity_id for row in part} for part in dealt.rdd.glom().collect()]
    assert len(parts) == 21 and sum(map(len, parts)) == 90


def test_rows_are_repeated_for_spans_after_their_shuffle(spark):
    asks = spark.createDataFrame(
        [(1, dt.date(2020, 3, 1), "v1", utc(2020, 4, 1), utc(2020, 4, 1), 2643, "gdp_yoy")],
        "entity_id long, period date, model_version string, scored_at timestamp, at timestamp, number int, name string",
    )
    offers = spark.createDataFrame(
        [(1, "gdp_yoy", utc(2020, 4, day), (utc(2020, 2, 1), seq, 1.0), 2641) for day, seq in ((1, 5), (1, 7), (2, 9))],
        "entity_id long, name string, at timestamp, seen struct<obs_ts: timestamp, seq: long, value: double>, number int",
    )
    found = latest_seen(asks, offers, 3)
    assert [row.seen.seq for row in found.collect()] == [7]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
