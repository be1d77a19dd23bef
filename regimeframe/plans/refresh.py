"""The whole monthly update: load, derive, retrain, predict, brief and publish."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PERIOD, BoostingParams
from regimeframe.operators import briefings, panels, profile
from regimeframe.plans.classifier import train_and_predict
from regimeframe.plans.matrix import write_matrix
from regimeframe.plans.panel import build_enriched_panel, build_monthly_panel, write_table
from regimeframe.sources.tables import Tables


def monthly_refresh(
    spark: SparkSession,
    root: str,
    out: str,
    client_factory: Callable[[], briefings.TextClient],
    stored: DataFrame | None = None,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Run one monthly update from the landed tables in ``root`` into the new folder ``out``.

    ``stored`` holds the briefings of earlier runs, by default the landed ones. Only economies without a briefing
    for the month of their new prediction get one. Every step reads what the step before wrote, so a failed run can
    be inspected: the load report and both panels, the matrix, the model with its reports and predictions, the
    briefings, the dashboard. Returns one row per economy: its rule regime, its prediction and what became of its briefing.
    """
    tables = Tables(spark, root)
    stored = tables.stored_briefings if stored is None else stored
    build_monthly_panel(spark, root, out)
    enriched = build_enriched_panel(spark, f"{out}/panel", f"{out}/enriched")
    prediction = train_and_predict(write_matrix(enriched, f"{out}/features"), tables.known_periods, f"{out}/classifier", params=params)

    current = prediction.withColumnRenamed(PERIOD, "date")
    refreshed = briefings.refresh_briefings(current, stored, panels.indicator_snapshot(enriched), tables.asset_views, client_factory)
    refreshed = write_table(refreshed, f"{out}/briefings")

    alerts = briefings.alert_summary(briefings.latest_briefing(refreshed))
    summary = write_table(panels.dashboard_summary(panels.entity_summary(enriched), alerts), f"{out}/dashboard/summary")
    profile.trailing_history(enriched).write.parquet(f"{out}/dashboard/histories")

    calls = current.select(ENTITY, F.col("date").alias("model_date"), "dominant", "confidence")
    had = stored.select(ENTITY, F.col("regime_date").alias("model_date"), F.lit("kept").alias("briefing")).distinct()
    briefed = calls.join(had, [ENTITY, "model_date"], "left").fillna("new", "briefing")
    result = summary.select(ENTITY, PERIOD, F.col("current_regime").alias("regime"), "alert_count").join(briefed, ENTITY, "left")
    columns = [ENTITY, PERIOD, "regime", "model_date", "dominant", "confidence", "briefing", "alert_count"]
    return write_table(result.select(columns), f"{out}/result")
