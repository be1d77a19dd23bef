"""Reference SQL (DuckDB dialect) for stored scores, evaluation and briefing queries."""

from regimeframe.plans.dashboard_sql import ALERT_CTES, INDICATOR_SNAPSHOT_SQL
from regimeframe.plans.matrix_sql import KEPT
from regimeframe.plans.panel_sql import ENRICHED, r

_CLASSES = "(VALUES (1, 'Deflation'), (2, 'Goldilocks'), (3, 'Reflation'), (4, 'Stagflation')) AS cls(i, regime)"

ARGMAX_CLASS_SQL = """
WITH d AS (SELECT DISTINCT entity_id, period, model_version, probs FROM model_scores)
SELECT entity_id, period, model_version,
       CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS code,
       ['Deflation', 'Goldilocks', 'Reflation', 'Stagflation'][list_position(probs, list_max(probs))] AS predicted,
       list_max(probs) AS p_max
FROM d
"""

RANK_PROBABILITIES_SQL = f"""
WITH d AS (SELECT DISTINCT entity_id, period, model_version, probs FROM model_scores),
u AS (
    SELECT d.entity_id, d.period, d.model_version, cls.regime, {r('d.probs[cls.i] * CAST(100 AS DOUBLE)', 1)} AS pct
    FROM d, {_CLASSES}
),
g AS (
    SELECT entity_id, period, model_version,
           list({{'regime': regime, 'pct': pct}} ORDER BY pct DESC, regime) AS ranked
    FROM u GROUP BY entity_id, period, model_version
)
SELECT entity_id, period, model_version, ranked, ranked[1].regime AS dominant,
       list_reduce(list_transform(ranked, lambda x: x.pct), lambda a, b: a + b) AS pct_sum
FROM g
"""

CURRENT_PREDICTION_CTES = f"""
cur AS (
    SELECT entity_id, period, probs FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY period DESC, scored_at DESC, model_version DESC) = 1
),
cu AS (
    SELECT c.entity_id, c.period, cls.regime, {r('c.probs[cls.i] * CAST(100 AS DOUBLE)', 1)} AS pct
    FROM cur c, {_CLASSES}
),
pred AS (
    SELECT entity_id, any_value(period) AS date,
           list({{'regime': regime, 'pct': pct}} ORDER BY pct DESC, regime) AS probs
    FROM cu GROUP BY entity_id
),
current AS (
    SELECT entity_id, date, probs[1].regime AS dominant, probs[1].pct AS confidence, probs FROM pred
)"""

CURRENT_PREDICTION_SQL = "WITH" + CURRENT_PREDICTION_CTES + "\nSELECT * FROM current"

LATEST_CALLS = """
calls AS (
    SELECT entity_id, period,
           ['Deflation', 'Goldilocks', 'Reflation', 'Stagflation'][list_position(probs, list_max(probs))] AS predicted,
           list_max(probs) * CAST(100 AS DOUBLE) AS confidence
    FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY entity_id, period ORDER BY scored_at DESC, model_version DESC) = 1
)"""

CLASSIFICATION_REPORT_SQL = (
    KEPT
    + ","
    + LATEST_CALLS
    + f""",
ev AS (
    SELECT k.regime AS actual, c.predicted
    FROM kept k JOIN calls c ON c.entity_id = k.entity_id AND c.period = k.period
    WHERE k.period >= DATE '2023-01-01'
),
per AS (
    SELECT cls.i, cls.regime AS label,
        count(*) FILTER (WHERE ev.actual = cls.regime AND ev.predicted = cls.regime) AS tp,
        count(*) FILTER (WHERE ev.actual = cls.regime) AS sup,
        count(*) FILTER (WHERE ev.predicted = cls.regime) AS npred
    FROM {_CLASSES} LEFT JOIN ev ON TRUE
    GROUP BY cls.i, cls.regime
),
m AS (
    SELECT i, label,
        coalesce(CAST(tp AS DOUBLE) / nullif(CAST(npred AS DOUBLE), 0), 0) AS precision,
        coalesce(CAST(tp AS DOUBLE) / nullif(CAST(sup AS DOUBLE), 0), 0) AS recall,
        coalesce(CAST(2 * tp AS DOUBLE) / nullif(CAST(sup + npred AS DOUBLE), 0), 0) AS f1,
        CAST(sup AS BIGINT) AS support
    FROM per
),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS ok FROM ev)
SELECT label, precision, recall, f1, support FROM m
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(CAST(ok AS DOUBLE) / nullif(CAST(n AS DOUBLE), 0), 0), CAST(n AS BIGINT) FROM tot
UNION ALL
SELECT 'macro avg',
    (max(precision) FILTER (WHERE i = 1) + max(precision) FILTER (WHERE i = 2)
     + max(precision) FILTER (WHERE i = 3) + max(precision) FILTER (WHERE i = 4)) / CAST(4 AS DOUBLE),
    (max(recall) FILTER (WHERE i = 1) + max(recall) FILTER (WHERE i = 2)
     + max(recall) FILTER (WHERE i = 3) + max(recall) FILTER (WHERE i = 4)) / CAST(4 AS DOUBLE),
    (max(f1) FILTER (WHERE i = 1) + max(f1) FILTER (WHERE i = 2)
     + max(f1) FILTER (WHERE i = 3) + max(f1) FILTER (WHERE i = 4)) / CAST(4 AS DOUBLE),
    (SELECT CAST(n AS BIGINT) FROM tot)
FROM m
UNION ALL
SELECT 'weighted avg',
    coalesce((max(precision * support) FILTER (WHERE i = 1) + max(precision * support) FILTER (WHERE i = 2)
              + max(precision * support) FILTER (WHERE i = 3) + max(precision * support) FILTER (WHERE i = 4))
             / nullif(CAST(max(support) FILTER (WHERE i = 1) AS DOUBLE) + max(support) FILTER (WHERE i = 2)
                      + max(support) FILTER (WHERE i = 3) + max(support) FILTER (WHERE i = 4), 0), 0),
    coalesce((max(recall * support) FILTER (WHERE i = 1) + max(recall * support) FILTER (WHERE i = 2)
              + max(recall * support) FILTER (WHERE i = 3) + max(recall * support) FILTER (WHERE i = 4))
             / nullif(CAST(max(support) FILTER (WHERE i = 1) AS DOUBLE) + max(support) FILTER (WHERE i = 2)
                      + max(support) FILTER (WHERE i = 3) + max(support) FILTER (WHERE i = 4), 0), 0),
    coalesce((max(f1 * support) FILTER (WHERE i = 1) + max(f1 * support) FILTER (WHERE i = 2)
              + max(f1 * support) FILTER (WHERE i = 3) + max(f1 * support) FILTER (WHERE i = 4))
             / nullif(CAST(max(support) FILTER (WHERE i = 1) AS DOUBLE) + max(support) FILTER (WHERE i = 2)
                      + max(support) FILTER (WHERE i = 3) + max(support) FILTER (WHERE i = 4), 0), 0),
    (SELECT CAST(n AS BIGINT) FROM tot)
FROM m
"""
)

VALIDATE_PERIODS_SQL = (
    KEPT
    + ","
    + LATEST_CALLS
    + """,
ents AS (SELECT DISTINCT entity_id FROM kept),
grid AS (SELECT e.entity_id, k.period, k.expected FROM ents e, known_periods k),
chk AS (
    SELECT g.entity_id, g.period, g.expected,
           CASE WHEN m.entity_id IS NOT NULL AND c.predicted IS NOT NULL THEN c.predicted END AS predicted,
           CASE WHEN m.entity_id IS NOT NULL AND c.predicted IS NOT NULL THEN c.confidence END AS confidence,
           CASE WHEN m.entity_id IS NULL OR c.predicted IS NULL THEN 'SKIP'
                WHEN c.predicted = g.expected THEN 'PASS' ELSE 'FAIL' END AS status
    FROM grid g
    LEFT JOIN kept m ON m.entity_id = g.entity_id AND m.period = g.period
    LEFT JOIN calls c ON c.entity_id = g.entity_id AND c.period = g.period
)
SELECT *, bool_and(status <> 'FAIL') OVER (PARTITION BY entity_id) AS entity_passed FROM chk
"""
)

STALE_BRIEFINGS_SQL = (
    "WITH"
    + CURRENT_PREDICTION_CTES
    + """
SELECT c.entity_id, c.date AS regime_date, max(s.regime_date) AS stored_date,
       CASE WHEN max(s.regime_date) IS NULL THEN 'none stored' ELSE 'older' END AS reason
FROM current c LEFT JOIN stored_briefings s ON s.entity_id = c.entity_id
GROUP BY c.entity_id, c.date
HAVING NOT coalesce(bool_or(s.regime_date = c.date), false)
"""
)

ALERT_SUMMARY_SQL = (
    "WITH"
    + ALERT_CTES
    + """
SELECT entity_id, regime_date,
       CAST(CAST(a1 AS INTEGER) + CAST(a2 AS INTEGER) + CAST(a3 AS INTEGER) AS INTEGER) AS alert_count,
       a1 OR a2 OR a3 AS has_alerts,
       list_filter(['Curve vs recession prob', 'Deflation + tight labour market', 'Breakeven gap'],
                   lambda t, i: [a1, a2, a3][i]) AS types
FROM al
"""
)

DETECT_ANOMALIES_SQL = (
    "WITH"
    + ALERT_CTES
    + """
SELECT entity_id, regime_date, 1 AS rule, 'Curve vs recession prob' AS alert_type,
       'The 3M/10Y spread is positive at ' || CAST(spread AS VARCHAR) || '% while the recession probability stands at '
       || CAST(rec AS VARCHAR) || '%.' AS message
FROM al WHERE a1
UNION ALL
SELECT entity_id, regime_date, 2, 'Deflation + tight labour market',
       'A Deflation call sits uneasily with unemployment of only ' || CAST(unemp AS VARCHAR) || '%.'
FROM al WHERE a2
UNION ALL
SELECT entity_id, regime_date, 3, 'Breakeven gap',
       'CPI inflation of ' || CAST(cpi AS VARCHAR) || '% runs ' || CAST(abs(gap) AS VARCHAR) || ' points '
       || CASE WHEN gap > 0 THEN 'above' ELSE 'below' END || ' the 5-year breakeven of ' || CAST(be AS VARCHAR) || '%.'
FROM al WHERE a3
"""
)

ASSET_IMPLICATIONS_SQL = (
    "WITH"
    + CURRENT_PREDICTION_CTES
    + """
SELECT c.entity_id, v.regime, v.ordinal, v.asset, v.view
FROM current c JOIN asset_views v ON v.regime = c.dominant
"""
)

STANCE_BUCKET_SQL = """
SELECT regime, asset, ordinal,
       CASE WHEN contains(view, 'Strong') THEN 'positive' WHEN contains(view, 'Weak') THEN 'negative'
            ELSE 'neutral' END AS stance
FROM asset_views
"""

_WHITE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

BRIEFING_TEXT_STATS_SQL = f"""
WITH t AS (
    SELECT entity_id, regime_date, narrative,
           regexp_replace(narrative, '^{_WHITE}+|{_WHITE}+$', '', 'g') AS trimmed
    FROM stored_briefings
)
SELECT entity_id, regime_date, trimmed, CAST(length(trimmed) AS INTEGER) AS n_chars,
       trimmed <> narrative AS padded,
       CAST(length(trimmed) - length(replace(trimmed, '.', '')) AS INTEGER) AS n_sentences
FROM t
"""

FALLBACK_NARRATIVE_SQL = (
    INDICATOR_SNAPSHOT_SQL.replace("\nSELECT entity_id, strftime(period", ",\nsnapshot AS (SELECT entity_id, strftime(period", 1)
    + "),"
    + CURRENT_PREDICTION_CTES
    + """
SELECT c.entity_id,
       c.dominant || ' regime with ' || CAST(c.confidence AS VARCHAR) || '% confidence as of '
       || coalesce(s.date, 'unknown') || '. CPI inflation is ' || CAST(coalesce(s.cpi_yoy, CAST(0 AS DOUBLE)) AS VARCHAR)
       || '% and the 3M/10Y spread is ' || CAST(coalesce(s.spread_3m10y, CAST(0 AS DOUBLE)) AS VARCHAR)
       || '%. Watch the next inflation and jobs releases for signs of a regime change.' AS narrative
FROM current c LEFT JOIN snapshot s ON s.entity_id = c.entity_id
"""
)

MODEL_RULE_AGREEMENT_SQL = (
    ENRICHED
    + ","
    + LATEST_CALLS
    + """
SELECT e.entity_id, CAST(count(*) AS BIGINT) AS n_months,
       CAST(count(*) FILTER (WHERE e.regime = c.predicted) AS BIGINT) AS n_agree,
       CAST(count(*) FILTER (WHERE e.regime = c.predicted) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS agreement,
       max(e.period) AS last_period
FROM enriched e JOIN calls c ON c.entity_id = e.entity_id AND c.period = e.period
GROUP BY e.entity_id
"""
)
