"""Reference SQL of the audit of stored model calls."""

INPUTS_KNOWN_AT_SCORING_SQL = """
with valid as (
  select o.entity_id, c.name, o.obs_ts, o.seq, o.value, o.loaded_at
  from observations o join series_catalog c using (series_id)
  where c.kind in ('macro', 'market') and o.value is not null and not isnan(o.value)
    and o.obs_ts >= timestamptz '1990-01-01 00:00:00+00'
), scores as (
  select entity_id, period, model_version, min(scored_at) as scored_at from model_scores group by all
), known as (
  select s.*, v.name, max(row(v.obs_ts, v.seq, v.value)) as seen
  from scores s join valid v
    on v.entity_id = s.entity_id and v.loaded_at <= s.scored_at
    and v.obs_ts at time zone 'UTC' < s.period + interval 1 month
  group by all
), today as (
  select entity_id, name, obs_ts, arg_max(value, seq) as latest_value from valid group by all
)
select k.entity_id, k.period, k.model_version, k.name, k.scored_at, t.obs_ts, k.seen[3] as known_value,
  t.latest_value, t.latest_value <> k.seen[3] as revised
from known k join today t on t.entity_id = k.entity_id and t.name = k.name and t.obs_ts = k.seen[1]
"""
