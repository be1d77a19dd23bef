"""Small hand-built inputs for the operator tests."""

from __future__ import annotations

import datetime as dt
import random

from regimeframe.config import PANEL_COLUMNS

# The series ids, names, frequencies and kinds of the landed catalog; units and descriptions are made up.
CATALOG_ROWS = [
    ("CPI_ALL", "cpi_index", "M", "macro", "index level", "prices"),
    ("CPI_CORE", "core_cpi_index", "M", "macro", "index level", "core prices"),
    ("PCE_PRICE", "pce_index", "M", "macro", "index level", "deflator"),
    ("UNEMP_RATE", "unemployment", "M", "macro", "percent", "unemployment"),
    ("GDP_REAL_YOY", "gdp_yoy", "Q", "macro", "percent", "growth"),
    ("REC_PROB", "recession_prob", "M", "macro", "percent", "recession probability"),
    ("SPR_3M10Y", "spread_3m10y", "D", "market", "pp", "curve"),
    ("SPR_2Y10Y", "spread_2y10y", "D", "market", "pp", "curve"),
    ("BEI_5Y", "breakeven_5y", "D", "market", "percent", "breakeven"),
    ("YLD_3M", "y_3m", "M", "yield", "percent", "bill"),
    ("YLD_5Y", "y_5y", "M", "yield", "percent", "note"),
    ("YLD_10Y", "y_10y", "M", "yield", "percent", "note"),
    ("YLD_30Y", "y_30y", "M", "yield", "percent", "bond"),
]


def catalog(spark):
    from regimeframe.sources.schemas import SERIES_CATALOG

    return spark.createDataFrame(CATALOG_ROWS, SERIES_CATALOG)


def month(i: int, start: dt.date = dt.date(2000, 1, 1)) -> dt.date:
    y, m = divmod(start.month - 1 + i, 12)
    return dt.date(start.year + y, m + 1, 1)


def panel(spark, entity_values: dict[int, list[dict]], shuffle: bool = True, start: dt.date = dt.date(2000, 1, 1)):
    """A gap-free monthly panel from per-entity lists of column values (missing keys are null)."""
    rows = []
    for entity, values in entity_values.items():
        for i, v in enumerate(values):
            rows.append((entity, month(i, start), *[v.get(c) for c in PANEL_COLUMNS]))
    if shuffle:
        random.Random(3).shuffle(rows)
    schema = "entity_id bigint, period date, " + ", ".join(f"{c} double" for c in PANEL_COLUMNS)
    return spark.createDataFrame(rows, schema).repartition(3)


def observations(spark, rows):
    """Observation rows (entity, series_id, obs_ts, value, seq); other columns filled in."""
    from regimeframe.sources.schemas import OBSERVATIONS

    full = [
        (e, s, ts, v, "stats_api", ts + dt.timedelta(days=1), seq, None) for e, s, ts, v, seq in rows
    ]
    return spark.createDataFrame(full, OBSERVATIONS)


def utc(y, m, d, hh=0, mm=0):
    return dt.datetime(y, m, d, hh, mm, tzinfo=dt.timezone.utc)


__all__ = ["catalog", "month", "observations", "panel", "utc"]
