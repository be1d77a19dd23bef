"""Reference SQL (DuckDB dialect) for the ingest jobs."""

from regimeframe.plans.panel_sql import panel_ctes

_VALID_ANY_TIME = """
WITH v AS (
    SELECT o.entity_id, n.name, timezone('UTC', o.obs_ts) AS ts, o.value, o.seq
    FROM observations o JOIN series_catalog n ON o.series_id = n.series_id AND n.kind IN ('macro', 'market')
    WHERE o.value IS NOT NULL AND NOT isnan(o.value)
),
g AS (SELECT entity_id, name, CAST(date_trunc('month', ts) AS DATE) AS period, value, seq, ts FROM v)"""

SERIES_OBSERVATIONS_CLEAN_SQL = """
SELECT DISTINCT ON (o.seq) o.seq, o.entity_id, n.name, o.obs_ts, o.value, o.loaded_at
FROM observations o JOIN series_catalog n ON o.series_id = n.series_id AND n.kind IN ('macro', 'market')
WHERE o.value IS NOT NULL AND NOT isnan(o.value) AND o.obs_ts >= TIMESTAMPTZ '1990-01-01 00:00:00+00'
"""

INGEST_REJECTS_SQL = """
WITH r AS (
    SELECT o.seq, o.entity_id, o.series_id, o.obs_ts,
        CASE WHEN n.series_id IS NULL THEN 'unknown series'
             WHEN o.obs_ts < TIMESTAMPTZ '1990-01-01 00:00:00+00' THEN 'before start'
             WHEN o.value IS NULL THEN 'missing value'
             WHEN isnan(o.value) THEN 'not a number' END AS reason
    FROM observations o
    LEFT JOIN (SELECT series_id FROM series_catalog WHERE kind IN ('macro', 'market')) n
        ON o.series_id = n.series_id
)
SELECT seq, any_value(entity_id) AS entity_id, any_value(series_id) AS series_id,
       any_value(obs_ts) AS obs_ts, any_value(reason) AS reason, CAST(count(*) AS INTEGER) AS n_copies
FROM r WHERE reason IS NOT NULL GROUP BY seq
"""

INGEST_REPORT_SQL = """
WITH usable AS (
    SELECT o.series_id, o.entity_id, o.seq, o.obs_ts AS ts
    FROM observations o JOIN series_catalog c ON o.series_id = c.series_id AND c.kind IN ('macro', 'market')
    WHERE o.value IS NOT NULL AND NOT isnan(o.value)
    UNION ALL
    SELECT b.ticker, b.entity_id, b.seq, b.bar_ts
    FROM market_bars b JOIN series_catalog c ON b.ticker = c.series_id AND c.kind = 'yield'
    WHERE b.close IS NOT NULL AND NOT isnan(b.close)
),
d AS (SELECT DISTINCT series_id, entity_id, seq, ts FROM usable),
s AS (
    SELECT series_id, count(*) AS n_rows, count(DISTINCT entity_id) AS n_entities,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM d GROUP BY series_id
)
SELECT c.series_id, c.name, c.kind,
       CASE WHEN coalesce(s.n_rows, 0) > 0 THEN 'ok' ELSE 'missing' END AS status,
       CAST(coalesce(s.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(s.n_entities, 0) AS BIGINT) AS n_entities,
       s.first_ts, s.last_ts
FROM series_catalog c LEFT JOIN s ON c.series_id = s.series_id
"""

RESAMPLE_LAST_SQL = (
    _VALID_ANY_TIME
    + """
SELECT entity_id, name, period, first(value ORDER BY ts DESC, seq DESC) AS value,
       CAST(count(DISTINCT seq) AS BIGINT) AS n_obs
FROM g GROUP BY entity_id, name, period
"""
)

COMPLETE_CALENDAR_SQL = (
    _VALID_ANY_TIME
    + """,
months AS (SELECT DISTINCT entity_id, name, period FROM g),
per AS (SELECT entity_id, period, CAST(count(*) AS INTEGER) AS n_series FROM months GROUP BY entity_id, period),
cal AS (
    SELECT entity_id, CAST(unnest(generate_series(CAST(min(period) AS TIMESTAMP), CAST(max(period) AS TIMESTAMP),
                                                  INTERVAL 1 MONTH)) AS DATE) AS period
    FROM per GROUP BY entity_id
)
SELECT c.entity_id, c.period, coalesce(p.n_series, 0) AS n_series
FROM cal c LEFT JOIN per p ON p.entity_id = c.entity_id AND p.period = c.period
"""
)

YIELD_CLOSES_MONTHLY_SQL = (
    "WITH"
    + panel_ctes()
    + """
SELECT entity_id, name, period, close FROM bar_ranked WHERE rn = 1
"""
)

FEED_OUTAGES_SQL = """
WITH arrived AS (SELECT DISTINCT entity_id, source, loaded_at, seq FROM observations),
marked AS (
    SELECT *, coalesce(loaded_at - lag(loaded_at) OVER (PARTITION BY entity_id, source ORDER BY loaded_at, seq) > INTERVAL 1080 HOUR, false) AS starts
    FROM arrived
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY entity_id, source ORDER BY loaded_at, seq) AS number FROM marked
),
sessions AS (
    SELECT entity_id, source, min(loaded_at) AS session_start, max(loaded_at) AS session_end, count(*) AS n_deliveries
    FROM numbered GROUP BY entity_id, source, number
)
SELECT *, CAST(floor((epoch_us(session_start) - epoch_us(lag(session_end) OVER (PARTITION BY entity_id, source ORDER BY session_start)))
                     / 86400e6) AS INTEGER) AS outage_days
FROM sessions
"""
