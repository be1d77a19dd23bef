"""Dashboard jobs: indicator panels, snapshot and the combined summary with alert counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimeframe.config import PanelRules
from regimeframe.operators import briefings, panels, percentiles, profile
from regimeframe.plans.panel import enriched_from_tables, write_table
from regimeframe.sources.tables import Tables, materialize, workspace


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return panels.entity_summary(enriched_from_tables(Tables(spark, root)))


def yield_curve_panel(spark: SparkSession, root: str) -> DataFrame:
    """Current curve, spreads, inversion alert and recent inversion count."""
    return panels.yield_curve_panel(_summary(spark, root))


def growth_panel(spark: SparkSession, root: str) -> DataFrame:
    """Latest growth and labour readings with momentum and a growth signal."""
    return panels.growth_panel(_summary(spark, root))


def inflation_panel(spark: SparkSession, root: str) -> DataFrame:
    """Latest inflation readings, the breakeven gap and an inflation signal."""
    return panels.inflation_panel(_summary(spark, root))


def recession_panel(spark: SparkSession, root: str) -> DataFrame:
    """Latest recession probability and its risk level."""
    return panels.recession_panel(_summary(spark, root))


def regime_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Current rule regime and the month it refers to."""
    return panels.regime_timeline(_summary(spark, root))


def indicator_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest rounded indicators per economy, missing as zero."""
    return panels.indicator_snapshot(enriched_from_tables(Tables(spark, root)))


def all_panels(spark: SparkSession, root: str, rules: PanelRules = PanelRules()) -> DataFrame:
    """Every economy's dashboard summary in one job; writes the summary and the chart histories."""
    tables = Tables(spark, root)
    out = workspace(spark, "dashboard")
    enriched = materialize(enriched_from_tables(tables))
    alerts = briefings.alert_summary(briefings.latest_briefing(tables.stored_briefings))
    summary = panels.dashboard_summary(panels.entity_summary(enriched, rules), alerts, rules)
    profile.trailing_history(enriched).write.parquet(f"{out}/histories")
    return write_table(summary, f"{out}/summary")


def reading_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each economy's current readings are, from stored summaries of all histories."""
    summaries = percentiles.history_summaries(enriched_from_tables(Tables(spark, root)))
    return percentiles.reading_percentiles(write_table(summaries, f"{workspace(spark, 'reading_percentiles')}/summaries"))


def headline_cards(spark: SparkSession, root: str) -> DataFrame:
    """The headline texts of every economy's dashboard."""
    return panels.headline_cards(_summary(spark, root))
