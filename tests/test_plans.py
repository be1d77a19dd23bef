"""Physical plans: partitioned windows, no Python outside text generation, one scan per table."""

from __future__ import annotations

import os
import re

import pytest

from regimeframe.plans import briefing, dashboard, ingest, matrix, panel, regimes


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    panel.current_regime_slice,
    ingest.resample_last,
    ingest.ingest_report,
    regimes.regime_distribution,
    regimes.trailing_history,
    regimes.null_profile_by_entity,
    dashboard.yield_curve_panel,
    dashboard.indicator_snapshot,
    matrix.drop_sparse_rows,
    matrix.feature_matrix_by_entity,
    briefing.current_prediction,
    briefing.detect_anomalies,
    briefing.build_prompts,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plans_stay_in_the_jvm_and_partition_windows(spark, data_root, query):
    plan = physical(query(spark, os.path.join(data_root, "sf0.001")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "a window without a partition key would run in one task"


def test_panel_scans_each_raw_table_once(spark, data_root):
    plan = physical(panel.current_regime_slice(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("observations.parquet") == 1
    assert plan.count("market_bars.parquet") == 1
    assert "SortMergeJoin" not in plan


def test_observation_filters_reach_the_scan(spark, data_root):
    df = panel.current_regime_slice(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(obs_ts" in text
    assert "footnote" not in text and "loaded_at" not in text
