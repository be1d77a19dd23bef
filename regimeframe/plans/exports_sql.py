"""Reference SQL (DuckDB dialect) for the exchange, revision and streaming jobs."""

from regimeframe.plans.panel_sql import MONTHLY_PANEL_SQL, OBSERVATION_COLUMNS, panel_ctes

# The CSV round trip must give back the monthly panel unchanged.
PANEL_CSV_EXPORT_SQL = MONTHLY_PANEL_SQL

# The streamed panel equals the monthly panel without the yield columns.
PANEL_STREAM_REFRESH_SQL = "WITH" + panel_ctes(yields=False) + "\nSELECT * FROM panel"

_CUTOFF = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
_OLD = panel_ctes(obs_filter=f"o.loaded_at < {_CUTOFF}", yields=False)

PANEL_REVISION_MERGE_SQL = (
    "WITH old_state AS (WITH"
    + _OLD
    + " SELECT * FROM panel), new_state AS (WITH"
    + panel_ctes(yields=False)
    + " SELECT * FROM panel)\n"
    + "SELECT n.entity_id, n.period, CASE WHEN o.entity_id IS NULL THEN 'insert' ELSE 'update' END AS action, "
    + ", ".join(f"n.{c}" for c in OBSERVATION_COLUMNS)
    + "\nFROM new_state n LEFT JOIN old_state o ON o.entity_id = n.entity_id AND o.period = n.period\n"
    + "WHERE o.entity_id IS NULL OR "
    + " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in OBSERVATION_COLUMNS)
)
