"""Percentiles of current readings against exact ranks, also when months are added later."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from regimeframe.operators.percentiles import READINGS, add_history, history_summaries, reading_percentiles
from regimeframe.plans.panel import enriched_from_tables
from regimeframe.sources.tables import Tables


@pytest.fixture(scope="module")
def enriched(spark, data_root):
    return enriched_from_tables(Tables(spark, os.path.join(data_root, "sf0.01"))).cache()


@pytest.mark.parametrize("in_parts", [False, True])
def test_percentiles_lie_within_a_point(enriched, in_parts):
    if in_parts:
        early, late = F.col("period") < "2015-06-01", F.col("period") >= "2015-06-01"
        summaries = add_history(history_summaries(enriched.where(early)), history_summaries(enriched.where(late)))
    else:
        summaries = history_summaries(enriched)
    rows = enriched.select("entity_id", "period", *READINGS).toPandas().sort_values("period")
    found = {(row.entity_id, row.series): row for row in reading_percentiles(summaries).collect()}
    expected = {(entity, series) for entity, own in rows.groupby("entity_id") for series in READINGS if own[series].notna().any()}
    assert set(found) == expected
    for (entity, series), row in found.items():
        everyone = rows[["entity_id", "period", series]].dropna()
        own = everyone[everyone.entity_id == entity]
        assert (row.period, row.value) == (own.period.iloc[-1], own[series].iloc[-1])
        assert (row.n_own, row.n_all) == (len(own), len(everyone))
        for values, percentile in ((own[series], row.own_percentile), (everyone[series], row.all_percentile)):
            below, up_to = np.mean(values < row.value) * 100, np.mean(values <= row.value) * 100
            assert below - 1 <= percentile <= up_to + 1
