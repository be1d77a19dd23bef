"""Reference SQL (DuckDB dialect) for the model matrix, its statistics and splits.

The statements assume every model feature holds a value somewhere, as in the landed tables;
the Spark job itself also handles a feature that is missing everywhere.
"""

from regimeframe.plans.panel_sql import ENRICHED

FEATURES = tuple(
    name
    for s in ("spread_3m10y", "spread_2y10y", "cpi_yoy", "core_cpi_yoy", "breakeven_5y", "gdp_yoy")
    for name in (s, f"{s}_lag1", f"{s}_lag3")
) + ("unemp_delta", "breakeven_gap", "inversion_flag", "inversion_duration", "recession_prob")

_ORDINALS = "(VALUES " + ", ".join(f"('{f}', {i})" for i, f in enumerate(FEATURES, 1)) + ") AS fo(feature, ordinal)"

KEPT = (
    ENRICHED
    + """,
marked AS (
    SELECT *, """
    + " + ".join(f"CAST({f} IS NOT NULL AS INTEGER)" for f in FEATURES)
    + """ AS n_present
    FROM enriched
),
kept AS (
    SELECT entity_id, period, """
    + ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in FEATURES)
    + """, regime
    FROM marked WHERE n_present >= 16
)"""
)

DROP_SPARSE_ROWS_SQL = (
    KEPT
    + """
SELECT entity_id, period, CAST(n_present AS INTEGER) AS n_present, CAST(16 AS INTEGER) AS threshold,
       n_present >= 16 AS kept
FROM marked
"""
)


def _stats(where: str = "TRUE", by_entity: bool = False) -> str:
    """CTEs long, med and st: medians, then mean and population deviation of the filled values."""
    ent = "entity_id, " if by_entity else ""
    join_ent = "l.entity_id = m.entity_id AND " if by_entity else ""
    cases = " ".join(f"WHEN '{f}' THEN {f}" for f in FEATURES)
    return f""",
basis AS (SELECT * FROM kept WHERE {where}),
long AS (
    SELECT {ent}fo.feature, CASE fo.feature {cases} END AS value FROM basis, {_ORDINALS}
),
med AS (
    SELECT {ent}feature, median(value) AS median, count(*) FILTER (WHERE value IS NULL) AS n_missing
    FROM long GROUP BY {ent}feature
),
st AS (
    SELECT {'l.entity_id, ' if by_entity else ''}l.feature, any_value(m.median) AS median,
           avg(coalesce(l.value, m.median)) AS mean, stddev_pop(coalesce(l.value, m.median)) AS stddev
    FROM long l JOIN med m ON {join_ent}l.feature = m.feature
    GROUP BY {'l.entity_id, ' if by_entity else ''}l.feature
)"""


IMPUTE_MEDIAN_SQL = (
    KEPT
    + _stats()
    + f"""
SELECT m.feature, CAST(fo.ordinal AS INTEGER) AS ordinal, CAST(m.median AS DOUBLE) AS median,
       CAST(m.n_missing AS BIGINT) AS n_missing
FROM med m JOIN {_ORDINALS} ON fo.feature = m.feature
"""
)

STANDARDIZE_SQL = KEPT + _stats() + "\nSELECT feature, mean, stddev FROM st"

STANDARDIZE_BY_ENTITY_SQL = (
    KEPT + _stats(by_entity=True) + "\nSELECT entity_id, feature, CAST(median AS DOUBLE) AS median, mean, stddev FROM st"
)


def _matrix(where: str) -> str:
    wide = ",\n    ".join(
        f"max(median) FILTER (WHERE feature = '{f}') AS med_{f}, "
        f"max(mean) FILTER (WHERE feature = '{f}') AS mean_{f}, "
        f"max(stddev) FILTER (WHERE feature = '{f}') AS std_{f}"
        for f in FEATURES
    )
    scaled = ",\n    ".join(
        f"CASE WHEN s.std_{f} IS NULL OR s.std_{f} = 0 THEN CAST(0 AS DOUBLE) "
        f"ELSE coalesce((coalesce(k.{f}, s.med_{f}) - s.mean_{f}) / s.std_{f}, CAST(0 AS DOUBLE)) END AS {f}"
        for f in FEATURES
    )
    return (
        KEPT
        + _stats(where)
        + f""",
sw AS (SELECT {wide} FROM st)
SELECT k.entity_id, k.period,
    {scaled},
    k.regime
FROM kept k, sw s
"""
    )


FEATURE_MATRIX_BUILD_SQL = _matrix("TRUE")

FEATURE_MATRIX_FIT_BEFORE_SQL = _matrix("period < DATE '2023-01-01'")

TIME_SPLIT_SQL = (
    KEPT
    + """
SELECT CASE WHEN period < DATE '2023-01-01' THEN 'train' ELSE 'test' END AS split, regime,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT entity_id) AS BIGINT) AS n_entities
FROM kept GROUP BY ALL
"""
)

ENCODE_LABELS_SQL = (
    KEPT
    + """
SELECT regime, CAST(row_number() OVER (ORDER BY regime) - 1 AS INTEGER) AS code, CAST(count(*) AS BIGINT) AS n_rows
FROM kept GROUP BY regime
"""
)


def _matrix_by_entity() -> str:
    scaled = ",\n    ".join(
        f"CASE WHEN s_{f}.stddev IS NULL OR s_{f}.stddev = 0 THEN CAST(0 AS DOUBLE) "
        f"ELSE coalesce((coalesce(k.{f}, s_{f}.median) - s_{f}.mean) / s_{f}.stddev, CAST(0 AS DOUBLE)) END AS {f}"
        for f in FEATURES
    )
    joins = "\n".join(
        f"LEFT JOIN st s_{f} ON s_{f}.entity_id = k.entity_id AND s_{f}.feature = '{f}'" for f in FEATURES
    )
    return KEPT + _stats(by_entity=True) + f"""
SELECT k.entity_id, k.period,
    {scaled},
    k.regime
FROM kept k
{joins}
"""


FEATURE_MATRIX_BY_ENTITY_SQL = _matrix_by_entity()
