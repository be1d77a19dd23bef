"""Reference SQL (DuckDB dialect) for the window, regime and profile reports."""

from regimeframe.plans.panel_sql import ENRICHED, PANEL_CTES, RUN

_PANEL = "WITH" + PANEL_CTES
_VALUE_COLUMNS = (
    "spread_3m10y", "spread_2y10y", "cpi_index", "core_cpi_index", "pce_index", "unemployment",
    "gdp_yoy", "breakeven_5y", "recession_prob", "y_3m", "y_5y", "y_10y", "y_30y",
)
_LAGGED = ("spread_3m10y", "spread_2y10y", "cpi_yoy", "core_cpi_yoy", "breakeven_5y", "gdp_yoy")

YOY_CHANGE_SQL = ENRICHED + "\nSELECT entity_id, period, cpi_yoy, core_cpi_yoy, pce_yoy FROM rates"

PERIOD_DIFF_SQL = ENRICHED + "\nSELECT entity_id, period, unemp_delta FROM rates"

ADD_LAGS_SQL = (
    ENRICHED
    + "\nSELECT entity_id, period, "
    + ", ".join(f"{c}_lag{n}" for c in _LAGGED for n in (1, 3))
    + " FROM enriched"
)

INVERSION_DURATION_SQL = ENRICHED + "\nSELECT entity_id, period, inversion_flag, inversion_duration FROM enriched"

INVERSION_MONTHS_SQL = (
    _PANEL
    + f""",
f AS (SELECT entity_id, period, last_value(spread_3m10y IGNORE NULLS) OVER ({RUN}) AS fs FROM panel)
SELECT entity_id, period,
       CAST(sum(CASE WHEN fs < 0 THEN 1 ELSE 0 END) OVER (PARTITION BY entity_id ORDER BY period
            ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS INTEGER) AS inverted_24
FROM f
"""
)

FORWARD_FILL_SQL = (
    _PANEL
    + "\nSELECT entity_id, period, "
    + ", ".join(f"last_value({c} IGNORE NULLS) OVER ({RUN}) AS {c}" for c in _VALUE_COLUMNS)
    + " FROM panel"
)

LABEL_REGIMES_SQL = ENRICHED + "\nSELECT entity_id, period, regime FROM enriched"

LABEL_REGIMES_CARRIED_GROWTH_SQL = (
    ENRICHED
    + f""",
carried AS (SELECT *, last_value(gdp_yoy IGNORE NULLS) OVER ({RUN}) AS gdp_c FROM enriched)
SELECT entity_id, period,
    CASE
        WHEN coalesce(spread_3m10y < CAST(-0.3 AS DOUBLE), false)
             AND coalesce(unemp_delta > CAST(0.3 AS DOUBLE), false) THEN 'Deflation'
        WHEN coalesce(gdp_c > 0, false) AND NOT coalesce(cpi_yoy > CAST(2.5 AS DOUBLE), false) THEN 'Goldilocks'
        WHEN coalesce(gdp_c > 0, false) AND coalesce(cpi_yoy > CAST(2.5 AS DOUBLE), false) THEN 'Reflation'
        WHEN NOT coalesce(gdp_c > 0, false) AND coalesce(cpi_yoy > CAST(2.5 AS DOUBLE), false) THEN 'Stagflation'
        ELSE 'Deflation'
    END AS regime
FROM carried
"""
)

REGIME_DISTRIBUTION_SQL = (
    ENRICHED
    + """
SELECT regime, CAST(count(*) AS BIGINT) AS n_months,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, regime) AS INTEGER) AS rank
FROM enriched GROUP BY regime
"""
)

REGIME_MEMBERS_SQL = (
    ENRICHED
    + """
SELECT entity_id, regime, list_sort(list(DISTINCT period)) AS months,
       CAST(count(DISTINCT period) AS INTEGER) AS n_months
FROM enriched GROUP BY entity_id, regime
"""
)

CURRENT_REGIME_DISTRIBUTION_SQL = (
    ENRICHED
    + """,
cur AS (
    SELECT entity_id, period, regime FROM enriched
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY period DESC) = 1
)
SELECT regime, CAST(count(*) AS BIGINT) AS n_entities,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share,
       max(period) AS latest_period
FROM cur GROUP BY regime
"""
)

REGIME_BY_ECONOMY_KIND_SQL = (
    ENRICHED
    + """,
g AS (
    SELECT x.kind, x.region, e.regime, count(*) AS n
    FROM enriched e JOIN economies x ON x.entity_id = e.entity_id
    GROUP BY x.kind, x.region, e.regime
)
SELECT kind, region, regime, CAST(n AS BIGINT) AS n_months,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY kind, region) AS DOUBLE) AS share
FROM g
"""
)

_UNPIVOT = "UNPIVOT panel ON " + ", ".join(_VALUE_COLUMNS) + " INTO NAME column_name VALUE value"

LATEST_VALID_SQL = (
    _PANEL
    + f""",
last AS (SELECT entity_id, max(period) AS last_period FROM panel GROUP BY entity_id),
long AS (SELECT entity_id, period, column_name, value FROM ({_UNPIVOT}))
SELECT l.entity_id, l.column_name, max(l.period) AS period, arg_max(l.value, l.period) AS value,
       CAST(date_diff('month', max(l.period), any_value(t.last_period)) AS INTEGER) AS lag_months
FROM long l JOIN last t ON t.entity_id = l.entity_id
GROUP BY l.entity_id, l.column_name
"""
)

TAIL_ROWS_SQL = (
    _PANEL
    + """,
t AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY period DESC) AS rn,
           count(*) OVER (PARTITION BY entity_id) AS n
    FROM panel
)
SELECT entity_id, period, CAST(least(n, 6) - rn + 1 AS INTEGER) AS position,
       spread_3m10y, cpi_index, unemployment, gdp_yoy, recession_prob
FROM t WHERE rn <= 6
"""
)


def _missing_by_entity() -> str:
    parts = []
    for c in _VALUE_COLUMNS:
        parts.append(
            f"""SELECT entity_id, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - count({c}) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE last_seen IS NULL OR period > last_seen) AS BIGINT) AS trailing_missing
FROM (SELECT entity_id, period, {c},
             max(CASE WHEN {c} IS NOT NULL THEN period END) OVER (PARTITION BY entity_id) AS last_seen
      FROM panel)
GROUP BY entity_id"""
        )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_BY_ENTITY_SQL = _PANEL + ",\nm AS (\n" + _missing_by_entity() + "\n)\nSELECT * FROM m"

NULL_PROFILE_SQL = (
    _PANEL
    + ",\nm AS (\n"
    + _missing_by_entity()
    + """
)
SELECT column_name, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_missing) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE n_missing = n_rows) AS BIGINT) AS n_entities_all_missing
FROM m GROUP BY column_name
"""
)

_HISTORY = (("spread_3m10y", 5), ("spread_2y10y", 5), ("gdp_yoy", 10), ("cpi_yoy", 10), ("core_cpi_yoy", 10), ("recession_prob", 10))

TRAILING_HISTORY_SQL = (
    ENRICHED
    + ",\nf AS (\n    SELECT entity_id, period, max(period) OVER (PARTITION BY entity_id) AS last_period, "
    + ", ".join(f"last_value({c} IGNORE NULLS) OVER ({RUN}) AS {c}" for c, _ in _HISTORY)
    + "\n    FROM enriched\n)\n"
    + "\nUNION ALL\n".join(
        f"SELECT entity_id, '{c}' AS series, period, {c} AS value FROM f "
        f"WHERE {c} IS NOT NULL AND period >= CAST(last_period - INTERVAL {years} YEAR AS DATE)"
        for c, years in _HISTORY
    )
)


REGIME_TRANSITIONS_SQL = (
    ENRICHED
    + """,
pairs AS (
    SELECT lag(regime) OVER (PARTITION BY entity_id ORDER BY period) AS from_regime, regime AS to_regime
    FROM enriched
),
c AS (SELECT from_regime, to_regime, count(*) AS n FROM pairs WHERE from_regime IS NOT NULL GROUP BY ALL)
SELECT from_regime, to_regime, CAST(n AS BIGINT) AS n_transitions,
       CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY from_regime) AS DOUBLE) AS share
FROM c
"""
)

REGIME_SPELLS_SQL = (
    ENRICHED
    + f""",
marked AS (
    SELECT entity_id, period, regime,
           CASE WHEN lag(regime) OVER (PARTITION BY entity_id ORDER BY period) IS DISTINCT FROM regime THEN 1 ELSE 0 END AS st
    FROM enriched
),
numbered AS (SELECT *, CAST(sum(st) OVER ({RUN}) AS INTEGER) AS spell FROM marked)
SELECT entity_id, spell, any_value(regime) AS regime, min(period) AS start_period, max(period) AS end_period,
       CAST(count(*) AS INTEGER) AS n_months
FROM numbered GROUP BY entity_id, spell
"""
)

REGIME_SYNCHRONY_SQL = f"""
WITH labels AS ({LABEL_REGIMES_CARRIED_GROWTH_SQL}),
shares AS (
    SELECT *, coalesce((count(*) OVER (PARTITION BY period, regime) - 1) / nullif(count(*) OVER (PARTITION BY period) - 1, 0), 0) AS share,
           lag(regime) OVER ({RUN}) IS DISTINCT FROM regime AS starts
    FROM labels
),
spells AS (SELECT *, count(*) FILTER (starts) OVER ({RUN}) AS spell FROM shares)
SELECT entity_id, any_value(regime) AS regime, min(period) AS first_month, max(period) AS last_month,
       CAST(count(*) AS INTEGER) AS n_months, arg_min(share, period) AS share_start, avg(share) AS share_mean,
       max(share) AS share_peak, (list(period ORDER BY share DESC, period))[1] AS peak_month
FROM spells GROUP BY entity_id, spell
"""

REGIME_MIX_LEVELS_SQL = (
    ENRICHED
    + """
SELECT x.kind, x.region, x.currency,
       concat_ws(',', CASE WHEN grouping(x.kind) = 1 THEN 'kind' END, CASE WHEN grouping(x.region) = 1 THEN 'region' END,
                 CASE WHEN grouping(x.currency) = 1 THEN 'currency' END) AS totalled,
       sum(e.economies)::BIGINT AS n_economies, sum(e.deflation)::BIGINT AS deflation, sum(e.goldilocks)::BIGINT AS goldilocks,
       sum(e.reflation)::BIGINT AS reflation, sum(e.stagflation)::BIGINT AS stagflation
FROM (
    SELECT entity_id, 1 AS economies, count(*) FILTER (regime = 'Deflation') AS deflation,
           count(*) FILTER (regime = 'Goldilocks') AS goldilocks, count(*) FILTER (regime = 'Reflation') AS reflation,
           count(*) FILTER (regime = 'Stagflation') AS stagflation
    FROM enriched GROUP BY entity_id
) e JOIN economies x ON x.entity_id = e.entity_id
GROUP BY CUBE (x.kind, x.region, x.currency)
"""
)

THRESHOLD_SENSITIVITY_SQL = (
    ENRICHED
    + """,
grid AS (
    SELECT i AS inflation_threshold, g AS growth_threshold
    FROM unnest([1.5, 2.0, 2.5, 3.0, 3.5]::DOUBLE[]) a(i), unnest([-1.0, -0.5, 0.0, 0.5, 1.0]::DOUBLE[]) b(g)
),
called AS (
    SELECT inflation_threshold, growth_threshold, regime AS usual,
           period = max(period) OVER (PARTITION BY entity_id) AS is_current,
           CASE
               WHEN coalesce(spread_3m10y < CAST(-0.3 AS DOUBLE) AND unemp_delta > CAST(0.3 AS DOUBLE), false) THEN 'Deflation'
               WHEN coalesce(gdp_yoy > growth_threshold, false)
                   THEN CASE WHEN coalesce(cpi_yoy > inflation_threshold, false) THEN 'Reflation' ELSE 'Goldilocks' END
               WHEN coalesce(cpi_yoy > inflation_threshold, false) THEN 'Stagflation'
               ELSE 'Deflation'
           END AS label
    FROM enriched, grid
)
SELECT inflation_threshold, growth_threshold, count(*) FILTER (label = 'Deflation') AS deflation,
       count(*) FILTER (label = 'Goldilocks') AS goldilocks, count(*) FILTER (label = 'Reflation') AS reflation,
       count(*) FILTER (label = 'Stagflation') AS stagflation, count(*) FILTER (label <> usual) AS changed_months,
       count(*) FILTER (label <> usual AND is_current) AS changed_current
FROM called GROUP BY ALL
"""
)

INVERSION_WARNINGS_SQL = (
    ENRICHED
    + """,
ends AS (SELECT entity_id, max(period) AS panel_end FROM enriched GROUP BY entity_id),
runs AS (
    SELECT entity_id, period, period - to_months(CAST(row_number() OVER (PARTITION BY entity_id ORDER BY period) AS INTEGER)) AS run
    FROM enriched WHERE inversion_flag = 1
),
episodes AS (
    SELECT entity_id, min(period) AS first_month, max(period) AS last_month, CAST(count(*) AS INTEGER) AS n_months,
           CAST(min(period) + INTERVAL 5 MONTH AS DATE) AS warning_month
    FROM runs GROUP BY entity_id, run HAVING count(*) >= 6
),
followed AS (
    SELECT e.*, (
        SELECT min(x.period) FROM enriched x
        WHERE x.entity_id = e.entity_id AND x.gdp_yoy < 0 AND x.period > e.warning_month
          AND x.period <= e.warning_month + INTERVAL 24 MONTH
    ) AS contraction_month
    FROM episodes e
)
SELECT entity_id, first_month, last_month, n_months, warning_month, contraction_month,
       CAST(date_diff('month', warning_month, contraction_month) AS INTEGER) AS lead_months,
       CASE WHEN contraction_month IS NOT NULL THEN 'hit'
            WHEN panel_end < warning_month + INTERVAL 24 MONTH THEN 'open' ELSE 'miss' END AS outcome
FROM followed JOIN ends USING (entity_id)
"""
)

# Each level written out as one weighted sum of all values so far.
MARKET_MOMENTUM_SQL = """
WITH ticks AS (
    SELECT o.entity_id, c.name, epoch_us(o.obs_ts) / 86400e6 AS t, CAST(timezone('UTC', o.obs_ts) AS DATE) AS day,
           arg_max(o.value, o.seq) AS value
    FROM observations o JOIN series_catalog c ON c.series_id = o.series_id AND c.kind = 'market'
    WHERE o.value IS NOT NULL AND NOT isnan(o.value) AND o.obs_ts >= TIMESTAMPTZ '1990-01-01 00:00:00+00'
    GROUP BY ALL
),
placed AS (SELECT *, lag(t) OVER (PARTITION BY entity_id, name ORDER BY t) AS t_before FROM ticks),
days AS (
    SELECT entity_id, name, day, count(*) AS n_ticks, max(t) AS t, arg_max(value, t) AS value
    FROM ticks GROUP BY entity_id, name, day
)
SELECT d.entity_id, d.name, d.day, any_value(d.n_ticks) AS n_ticks, any_value(d.value) AS value,
       sum(p.value * (pow(0.5, (d.t - p.t) / 7) - coalesce(pow(0.5, (d.t - p.t_before) / 7), 0))) AS fast,
       sum(p.value * (pow(0.5, (d.t - p.t) / 90) - coalesce(pow(0.5, (d.t - p.t_before) / 90), 0))) AS slow
FROM days d JOIN placed p ON p.entity_id = d.entity_id AND p.name = d.name AND p.t <= d.t
GROUP BY d.entity_id, d.name, d.day
"""
