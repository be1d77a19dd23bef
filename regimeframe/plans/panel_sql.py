"""Reference SQL (DuckDB dialect) for the panel jobs, used by the test suite as an oracle.

The tables are registered as views under their own names. Statements are built from shared
common table expressions that restate the panel definition independently of the Spark code.
"""

from __future__ import annotations

OBSERVATION_COLUMNS = (
    "spread_3m10y", "spread_2y10y", "cpi_index", "core_cpi_index", "pce_index",
    "unemployment", "gdp_yoy", "breakeven_5y", "recession_prob",
)
YIELD_COLUMNS = ("y_3m", "y_5y", "y_10y", "y_30y")

RUN = "PARTITION BY entity_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def r(expr: str, digits: int) -> str:
    """Round to the decimal nearest the exact binary value (C printf), normalising -0.0."""
    return f"(CAST(printf('%.{digits}f', {expr}) AS DOUBLE) + 0.0)"


def panel_ctes(obs_filter: str = "TRUE", yields: bool = True) -> str:
    """CTEs valid, cells, calendar, yields and panel; ``obs_filter`` restricts observations (alias o)."""
    pivot = ",\n        ".join(f"max(value) FILTER (WHERE name = '{c}') AS {c}" for c in OBSERVATION_COLUMNS)
    ypivot = ",\n        ".join(f"max(close) FILTER (WHERE name = '{c}') AS {c}" for c in YIELD_COLUMNS)
    cols = ", ".join(f"c.{c}" for c in OBSERVATION_COLUMNS)
    ycols = (", " + ", ".join(f"y.{c}" for c in YIELD_COLUMNS)) if yields else ""
    yjoin = "LEFT JOIN yields y ON y.entity_id = k.entity_id AND y.period = k.period" if yields else ""
    return f"""
names AS (
    SELECT series_id, name FROM series_catalog WHERE kind IN ('macro', 'market')
),
valid AS (
    SELECT o.entity_id, n.name, timezone('UTC', o.obs_ts) AS ts, o.value, o.seq
    FROM observations o JOIN names n ON o.series_id = n.series_id
    WHERE o.value IS NOT NULL AND NOT isnan(o.value)
      AND o.obs_ts >= TIMESTAMPTZ '1990-01-01 00:00:00+00' AND ({obs_filter})
),
ranked AS (
    SELECT entity_id, name, CAST(date_trunc('month', ts) AS DATE) AS period, value,
           row_number() OVER (PARTITION BY entity_id, name, date_trunc('month', ts)
                              ORDER BY ts DESC, seq DESC) AS rn
    FROM valid
),
cells AS (
    SELECT entity_id, period,
        {pivot}
    FROM ranked WHERE rn = 1 GROUP BY entity_id, period
),
calendar AS (
    SELECT entity_id, CAST(unnest(generate_series(CAST(min(period) AS TIMESTAMP),
                                                  CAST(max(period) AS TIMESTAMP),
                                                  INTERVAL 1 MONTH)) AS DATE) AS period
    FROM cells GROUP BY entity_id
),
bar_ranked AS (
    SELECT b.entity_id, c.name, CAST(date_trunc('month', timezone('UTC', b.bar_ts)) AS DATE) AS period,
           b.close,
           row_number() OVER (PARTITION BY b.entity_id, c.name, date_trunc('month', timezone('UTC', b.bar_ts))
                              ORDER BY b.bar_ts DESC, b.seq DESC) AS rn
    FROM market_bars b JOIN series_catalog c ON b.ticker = c.series_id AND c.kind = 'yield'
    WHERE b.close IS NOT NULL AND NOT isnan(b.close)
      AND b.bar_ts >= TIMESTAMPTZ '2021-04-01 00:00:00+00'
),
yields AS (
    SELECT entity_id, period,
        {ypivot}
    FROM bar_ranked WHERE rn = 1 GROUP BY entity_id, period
),
panel AS (
    SELECT k.entity_id, k.period, {cols}{ycols}
    FROM calendar k
    LEFT JOIN cells c ON c.entity_id = k.entity_id AND c.period = k.period
    {yjoin}
)"""


ENRICHED_CTES = f"""
filled_levels AS (
    SELECT *,
        last_value(cpi_index IGNORE NULLS) OVER ({RUN}) AS f_cpi,
        last_value(core_cpi_index IGNORE NULLS) OVER ({RUN}) AS f_core,
        last_value(pce_index IGNORE NULLS) OVER ({RUN}) AS f_pce
    FROM panel
),
rates AS (
    SELECT *,
        (f_cpi / nullif(lag(f_cpi, 12) OVER w, 0) - 1) * CAST(100 AS DOUBLE) AS cpi_yoy,
        (f_core / nullif(lag(f_core, 12) OVER w, 0) - 1) * CAST(100 AS DOUBLE) AS core_cpi_yoy,
        (f_pce / nullif(lag(f_pce, 12) OVER w, 0) - 1) * CAST(100 AS DOUBLE) AS pce_yoy,
        unemployment - lag(unemployment, 3) OVER w AS unemp_delta,
        CASE WHEN spread_3m10y < 0 THEN 1 ELSE 0 END AS inversion_flag,
        row_number() OVER w AS rn
    FROM filled_levels
    WINDOW w AS (PARTITION BY entity_id ORDER BY period)
),
enriched AS (
    SELECT entity_id, period, spread_3m10y, spread_2y10y, cpi_yoy, core_cpi_yoy, pce_yoy,
        unemployment, gdp_yoy, breakeven_5y, recession_prob, y_3m, y_5y, y_10y, y_30y, unemp_delta,
        lag(spread_3m10y, 1) OVER w AS spread_3m10y_lag1,
        lag(spread_3m10y, 3) OVER w AS spread_3m10y_lag3,
        lag(spread_2y10y, 1) OVER w AS spread_2y10y_lag1,
        lag(spread_2y10y, 3) OVER w AS spread_2y10y_lag3,
        lag(cpi_yoy, 1) OVER w AS cpi_yoy_lag1,
        lag(cpi_yoy, 3) OVER w AS cpi_yoy_lag3,
        lag(core_cpi_yoy, 1) OVER w AS core_cpi_yoy_lag1,
        lag(core_cpi_yoy, 3) OVER w AS core_cpi_yoy_lag3,
        lag(breakeven_5y, 1) OVER w AS breakeven_5y_lag1,
        lag(breakeven_5y, 3) OVER w AS breakeven_5y_lag3,
        lag(gdp_yoy, 1) OVER w AS gdp_yoy_lag1,
        lag(gdp_yoy, 3) OVER w AS gdp_yoy_lag3,
        cpi_yoy - breakeven_5y AS breakeven_gap,
        inversion_flag,
        CAST(rn - coalesce(max(CASE WHEN inversion_flag = 0 THEN rn END) OVER ({RUN}), 0) AS INTEGER)
            AS inversion_duration,
        CASE
            WHEN coalesce(spread_3m10y < CAST(-0.3 AS DOUBLE), false)
                 AND coalesce(unemp_delta > CAST(0.3 AS DOUBLE), false) THEN 'Deflation'
            WHEN coalesce(gdp_yoy > 0, false) AND NOT coalesce(cpi_yoy > CAST(2.5 AS DOUBLE), false)
                THEN 'Goldilocks'
            WHEN coalesce(gdp_yoy > 0, false) AND coalesce(cpi_yoy > CAST(2.5 AS DOUBLE), false)
                THEN 'Reflation'
            WHEN NOT coalesce(gdp_yoy > 0, false) AND coalesce(cpi_yoy > CAST(2.5 AS DOUBLE), false)
                THEN 'Stagflation'
            ELSE 'Deflation'
        END AS regime
    FROM rates
    WINDOW w AS (PARTITION BY entity_id ORDER BY period)
)"""

# Base CTEs of every statement over the enriched panel.
PANEL_CTES = panel_ctes()
ENRICHED = "WITH" + PANEL_CTES + "," + ENRICHED_CTES

MONTHLY_PANEL_SQL = "WITH" + PANEL_CTES + "\nSELECT * FROM panel"

ENRICHED_PANEL_SQL = ENRICHED + "\nSELECT * FROM enriched"

CURRENT_REGIME_SLICE_SQL = (
    ENRICHED
    + """
SELECT entity_id, period, regime, cpi_yoy, gdp_yoy, inversion_duration
FROM enriched
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY period DESC) = 1
"""
)
