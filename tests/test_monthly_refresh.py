"""The whole monthly update, run twice on the same data."""

from __future__ import annotations

import os

from regimeframe.config import BoostingParams
from regimeframe.plans.panel import current_regime_slice
from regimeframe.plans.refresh import monthly_refresh
from regimeframe.sources.tables import Tables


def client():
    """A made-up text service that always gives the same answer."""
    return lambda prompt: "Growth holds."


def test_second_run_keeps_every_briefing(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    few = BoostingParams(max_iter=5)
    first = {row.entity_id: row for row in monthly_refresh(spark, root, f"{scratch}/first", client, params=few).collect()}
    now = {row.entity_id: row for row in current_regime_slice(spark, root).collect()}
    assert {e: (r.period, r.regime) for e, r in first.items()} == {e: (r.period, r.regime) for e, r in now.items()}
    had = {(row.entity_id, row.regime_date) for row in Tables(spark, root).stored_briefings.collect()}
    called = {e: r for e, r in first.items() if r.model_date}
    assert called and {e: r.briefing for e, r in called.items()} == {
        e: "kept" if (e, r.model_date) in had else "new" for e, r in called.items()
    }
    briefings = spark.read.parquet(f"{scratch}/first/briefings")
    assert {(e, r.model_date) for e, r in called.items()} <= {(row.entity_id, row.regime_date) for row in briefings.collect()}
    written = {"ingest_report", "panel", "enriched", "features", "classifier", "briefings", "dashboard", "result"}
    assert written <= set(os.listdir(f"{scratch}/first"))

    second = monthly_refresh(spark, root, f"{scratch}/second", client, stored=briefings, params=few).collect()
    assert {row.briefing for row in second if row.model_date} == {"kept"}
    assert sorted(spark.read.parquet(f"{scratch}/second/briefings").select("entity_id", "narrative").collect()) == sorted(
        briefings.select("entity_id", "narrative").collect()
    )
