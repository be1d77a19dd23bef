"""Reference SQL (DuckDB dialect) for the dashboard panels and the indicator snapshot."""

from regimeframe.plans.panel_sql import ENRICHED, RUN, r

_LATEST = (
    "y_3m", "y_5y", "y_10y", "y_30y", "spread_3m10y", "spread_2y10y", "gdp_yoy", "unemployment",
    "cpi_yoy", "core_cpi_yoy", "pce_yoy", "breakeven_5y", "recession_prob",
)

SUMMARY = (
    ENRICHED
    + f""",
win AS (
    SELECT *,
        last_value(spread_3m10y IGNORE NULLS) OVER ({RUN}) AS fs,
        last_value(unemployment IGNORE NULLS) OVER ({RUN}) AS fu
    FROM enriched
),
win2 AS (
    SELECT *,
        sum(CASE WHEN fs < 0 THEN 1 ELSE 0 END) OVER (PARTITION BY entity_id ORDER BY period
            ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS inv24,
        fu - lag(fu, 3) OVER (PARTITION BY entity_id ORDER BY period) AS uchg,
        row_number() OVER (PARTITION BY entity_id ORDER BY period DESC) AS rdesc
    FROM win
),
summary AS (
    SELECT entity_id, max(period) AS period, count(*) AS n_months,
        """
    + ",\n        ".join(f"arg_max({c}, period) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _LATEST)
    + """,
        max(inv24) FILTER (WHERE rdesc = 1) AS inversion_months,
        max(uchg) FILTER (WHERE rdesc = 1) AS unemp_change,
        max(regime) FILTER (WHERE rdesc = 1) AS current_regime
    FROM win2 GROUP BY entity_id
)"""
)

_CURVE = (
    ", ".join(f"{r(c, 3)} AS {c}" for c in ("y_3m", "y_5y", "y_10y", "y_30y"))
    + f", {r('spread_3m10y', 2)} AS spread_3m10y, {r('spread_2y10y', 2)} AS spread_2y10y"
    + f", coalesce({r('spread_3m10y', 2)} < 0, false) AS inversion_alert"
    + ", CAST(inversion_months AS INTEGER) AS inversion_months"
)
_GROWTH = (
    f"{r('gdp_yoy', 2)} AS gdp_yoy, {r('unemployment', 1)} AS unemployment, {r('unemp_change', 2)} AS unemp_change, "
    f"CASE WHEN gdp_yoy IS NULL THEN NULL WHEN {r('gdp_yoy', 2)} > 0 THEN 'Expansion' ELSE 'Contraction' END AS growth_signal"
)
_INFLATION = (
    f"{r('cpi_yoy', 2)} AS cpi_yoy, {r('core_cpi_yoy', 2)} AS core_cpi_yoy, {r('pce_yoy', 2)} AS pce_yoy, "
    f"{r('breakeven_5y', 2)} AS breakeven_5y, {r(r('cpi_yoy', 2) + ' - ' + r('breakeven_5y', 2), 2)} AS breakeven_gap, "
    f"CASE WHEN cpi_yoy IS NULL THEN NULL WHEN {r('cpi_yoy', 2)} > CAST(2.5 AS DOUBLE) THEN 'High' ELSE 'Low' END AS inflation_signal"
)
_RECESSION = (
    f"{r('recession_prob', 1)} AS recession_prob, "
    f"CASE WHEN recession_prob IS NULL THEN NULL WHEN {r('recession_prob', 1)} < 15 THEN 'Low' "
    f"WHEN {r('recession_prob', 1)} < 30 THEN 'Elevated' ELSE 'High' END AS risk_level"
)
_TIMELINE = "current_regime, strftime(period, '%B %Y') AS current_month"

YIELD_CURVE_PANEL_SQL = SUMMARY + f"\nSELECT entity_id, period, {_CURVE} FROM summary"
GROWTH_PANEL_SQL = SUMMARY + f"\nSELECT entity_id, period, {_GROWTH} FROM summary"
INFLATION_PANEL_SQL = SUMMARY + f"\nSELECT entity_id, period, {_INFLATION} FROM summary"
RECESSION_PANEL_SQL = SUMMARY + f"\nSELECT entity_id, period, {_RECESSION} FROM summary"
REGIME_TIMELINE_SQL = SUMMARY + f"\nSELECT entity_id, period, {_TIMELINE}, CAST(n_months AS BIGINT) AS n_months FROM summary"

# The latest stored briefing per entity and its three alert flags.
ALERT_CTES = """
lb AS (
    SELECT * FROM stored_briefings
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY regime_date DESC) = 1
),
al AS (
    SELECT entity_id, regime_date, dominant,
        coalesce(indicators.spread_3m10y, 0) AS spread, coalesce(indicators.recession_prob, 0) AS rec,
        coalesce(indicators.unemployment, 0) AS unemp, coalesce(indicators.cpi_yoy, 0) AS cpi,
        coalesce(indicators.breakeven_gap, 0) AS gap, coalesce(indicators.breakeven_5y, 0) AS be,
        coalesce(indicators.spread_3m10y, 0) > 0.5 AND coalesce(indicators.recession_prob, 0) > 25 AS a1,
        coalesce(dominant = 'Deflation', false) AND coalesce(indicators.unemployment, 0) < 5.0 AS a2,
        abs(coalesce(indicators.breakeven_gap, 0)) > 1.0 AS a3
    FROM lb
)"""

ALL_PANELS_SQL = (
    SUMMARY
    + ","
    + ALERT_CTES
    + f"""
SELECT s.entity_id, s.period, {_CURVE}, {_GROWTH}, {_INFLATION}, {_RECESSION}, {_TIMELINE},
       CAST(coalesce(CAST(a.a1 AS INTEGER) + CAST(a.a2 AS INTEGER) + CAST(a.a3 AS INTEGER), 0) AS INTEGER) AS alert_count
FROM summary s LEFT JOIN al a ON a.entity_id = s.entity_id
"""
)

_SNAPSHOT = ("spread_3m10y", "spread_2y10y", "cpi_yoy", "core_cpi_yoy", "breakeven_5y", "unemployment", "gdp_yoy", "recession_prob")

INDICATOR_SNAPSHOT_SQL = (
    ENRICHED
    + """,
snap AS (
    SELECT entity_id, max(period) AS period,
        """
    + ",\n        ".join(
        f"arg_max({c}, period) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in (*_SNAPSHOT, "breakeven_gap", "inversion_flag", "inversion_duration")
    )
    + """
    FROM enriched GROUP BY entity_id
)
SELECT entity_id, strftime(period, '%B %Y') AS date, """
    + ", ".join(f"coalesce({r(c, 2)}, CAST(0 AS DOUBLE)) AS {c}" for c in _SNAPSHOT)
    + ", CAST(inversion_flag AS INTEGER) AS inversion_flag, CAST(inversion_duration AS INTEGER) AS inversion_duration, "
    + f"coalesce({r('breakeven_gap', 2)}, CAST(0 AS DOUBLE)) AS breakeven_gap FROM snap"
)

HEADLINE_CARDS_SQL = f"""
WITH panels AS ({ALL_PANELS_SQL})
SELECT entity_id, period, unnest([1, 2, 3, 4, 5, 6]) AS ordinal,
       unnest(['Regime', 'Real GDP growth', 'Inflation', 'Unemployment', '3-month/10-year spread', 'Recession probability']) AS card,
       unnest([upper(current_regime), printf('%.2f%%', gdp_yoy), printf('%.2f%%', cpi_yoy), printf('%.1f%%', unemployment),
               printf('%.2f%%', spread_3m10y), printf('%.1f%%', recession_prob)]) AS reading,
       unnest([NULL, NULL, NULL, printf('%+.2f points', unemp_change), NULL, NULL]) AS change
FROM panels
"""
