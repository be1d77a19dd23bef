"""What stored model calls knew, and later revisions, on hand-built rows with missing numbers, load times and economies."""

from __future__ import annotations

from regimeframe.operators.audit import known_inputs
from regimeframe.sources.schemas import MODEL_SCORES, OBSERVATIONS
from tests.helpers import catalog, month, utc


def audited(spark):
    rows = [
        (1, 1.0, utc(2000, 1, 10), 1),
        (1, 2.0, utc(2000, 3, 10), 2),
        (2, 5.0, utc(2000, 1, 10), 3),
        (3, 7.0, utc(2000, 1, 10), None),
        (4, 8.0, utc(2000, 1, 10), 4),
        (4, 9.0, None, 5),
        (None, 6.0, utc(2000, 1, 10), 6),
    ]
    observations = [(e, "GDP_REAL_YOY", utc(2000, 1, 5), value, "stats_api", loaded, seq, None) for e, value, loaded, seq in rows]
    scores = [(e, month(0), version, [1.0], at) for e in (1, 2, 3, 4, None) for version, at in (("v1", utc(2000, 2, 1)), ("v2", utc(2000, 4, 1)))]
    nullable = [spark.createDataFrame(data, schema, verifySchema=False) for data, schema in ((scores, MODEL_SCORES), (observations * 2, OBSERVATIONS))]
    return known_inputs(*nullable, catalog(spark))


def test_revisions_before_and_after_a_score(spark):
    found = sorted((row.entity_id, row.model_version, row.known_value, row.latest_value, row.revised) for row in audited(spark).collect())
    assert found == [
        (1, "v1", 1.0, 2.0, True),
        (1, "v2", 2.0, 2.0, False),
        (2, "v1", 5.0, 5.0, False),
        (2, "v2", 5.0, 5.0, False),
        (3, "v1", 7.0, None, None),
        (3, "v2", 7.0, None, None),
        (4, "v1", 9.0, 9.0, False),
        (4, "v2", 9.0, 9.0, False),
    ]


def test_only_rows_loaded_after_the_first_score_are_searched_for_revisions(spark):
    plan = audited(spark)._jdf.queryExecution().optimizedPlan().toString()
    assert "loaded_at" in next(line for line in plan.splitlines() if "Filter" in line and "obs_ts" in line and "value" in line)
