"""Ingest laws: every delivery is either loaded or quarantined; missing feeds are reported."""

from __future__ import annotations

import logging
import os

from regimeframe.plans import ingest
from regimeframe.plans.panel import report_missing_series
from regimeframe.sources.tables import Tables


def test_every_delivery_is_loaded_or_quarantined(spark, data_root):
    root = os.path.join(data_root, "odd")
    clean = {r.seq for r in ingest.series_observations_clean(spark, root).select("seq").collect()}
    rejected = {r.seq for r in ingest.ingest_rejects(spark, root).select("seq").collect()}
    every = {r.seq for r in Tables(spark, root).read_raw("observations").select("seq").distinct().collect()}
    assert clean.isdisjoint(rejected)
    assert clean | rejected == every


def test_missing_feed_is_reported(spark, data_root, caplog):
    root = os.path.join(data_root, "sf0.001")
    report = ingest.ingest_report(spark, root)
    statuses = {r.series_id: (r.status, r.n_rows) for r in report.collect()}
    assert all(n == 0 for s, (status, n) in statuses.items() if status == "missing")
    with caplog.at_level(logging.WARNING):
        missing = report_missing_series(report)
    assert set(missing) == {s for s, (status, _) in statuses.items() if status == "missing"}
    for series_id in missing:
        assert series_id in caplog.text
