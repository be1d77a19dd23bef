"""Briefing jobs: stored-score calls, alerts, refresh decision, prompts and fallback text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PERIOD
from regimeframe.operators import audit, briefings, evaluate, panels, scores
from regimeframe.plans.matrix import matrix_rows
from regimeframe.plans.panel import enriched_from_tables
from regimeframe.sources import exchange
from regimeframe.sources.tables import Tables


def current_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Each economy's latest stored model call, ranked."""
    return scores.current_prediction(Tables(spark, root).model_scores)


def rank_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Ranked rounded percentages of every stored score."""
    return scores.rank_probabilities(Tables(spark, root).model_scores)


def argmax_class(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class and code of every stored score."""
    distinct = scores.distinct_scores(Tables(spark, root).model_scores)
    return scores.with_argmax(distinct).select(ENTITY, PERIOD, "model_version", "code", "predicted", "p_max")


def stored_calls(model_scores: DataFrame) -> DataFrame:
    """(entity, period, predicted, confidence) from the latest stored score of each month."""
    return scores.with_argmax(scores.latest_scores(model_scores)).select(
        ENTITY, PERIOD, "predicted", (F.col("p_max") * F.lit(100.0)).alias("confidence")
    )


def classification_report(spark: SparkSession, root: str, split_date=None) -> DataFrame:
    """Hold-out metrics of the stored model calls against the rule labels."""
    from regimeframe.config import SPLIT_DATE

    split_date = split_date or SPLIT_DATE
    tables = Tables(spark, root)
    matrix = matrix_rows(spark, root).filter(F.col(PERIOD) >= F.lit(split_date))
    pairs = matrix.select(ENTITY, PERIOD, F.col("regime").alias("actual")).join(
        stored_calls(tables.model_scores), [ENTITY, PERIOD]
    )
    return evaluate.classification_report(pairs)


def validate_periods(spark: SparkSession, root: str) -> DataFrame:
    """Stored model calls at known periods against the expected regime."""
    tables = Tables(spark, root)
    keys = matrix_rows(spark, root).select(ENTITY, PERIOD)
    return evaluate.validate_periods(
        keys.select(ENTITY).distinct(), tables.known_periods, keys, stored_calls(tables.model_scores)
    )


def stale_briefings(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    """Economies whose stored briefing is missing or older than the current call."""
    tables = Tables(spark, root)
    return briefings.stale_briefings(scores.current_prediction(tables.model_scores), tables.stored_briefings, force)


def detect_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Contradictions between each latest briefing's call and its indicators."""
    return briefings.detect_anomalies(briefings.latest_briefing(Tables(spark, root).stored_briefings))


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Alert count per economy with a stored briefing."""
    return briefings.alert_summary(briefings.latest_briefing(Tables(spark, root).stored_briefings))


def asset_implications(spark: SparkSession, root: str) -> DataFrame:
    """The six asset views of each economy's current call."""
    tables = Tables(spark, root)
    return briefings.asset_implications(scores.current_prediction(tables.model_scores), tables.asset_views)


def stance_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Positive, negative or neutral stance of every asset view."""
    from regimeframe.operators.rules import stance_bucket as bucket

    return bucket(Tables(spark, root).asset_views)


def briefing_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Length and padding checks of stored briefing texts."""
    return briefings.briefing_text_stats(Tables(spark, root).stored_briefings)


def fallback_narrative(spark: SparkSession, root: str) -> DataFrame:
    """Template text for every economy with a current call."""
    tables = Tables(spark, root)
    snapshot = panels.indicator_snapshot(enriched_from_tables(tables))
    return briefings.fallback_narrative(scores.current_prediction(tables.model_scores), snapshot)


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Text requests for the economies needing a new briefing."""
    tables = Tables(spark, root)
    current = scores.current_prediction(tables.model_scores)
    stale = briefings.stale_briefings(current, tables.stored_briefings)
    snapshot = panels.indicator_snapshot(enriched_from_tables(tables))
    return briefings.build_prompts(stale, current, snapshot, tables.asset_views)


def generate_briefing_text(
    spark: SparkSession, root: str, client_factory: Callable[[], briefings.TextClient]
) -> DataFrame:
    """Prompts of the stale economies sent to a text service; reply or error per economy."""
    prompts = build_prompts(spark, root)
    return briefings.generate_text(prompts, client_factory)


def briefing_refresh(
    spark: SparkSession, root: str, client_factory: Callable[[], briefings.TextClient], force: bool = False
) -> DataFrame:
    """One incremental refresh of the briefing table, written to a new run folder."""
    from regimeframe.plans.panel import write_table
    from regimeframe.sources.tables import workspace

    tables = Tables(spark, root)
    current = scores.current_prediction(tables.model_scores)
    snapshot = panels.indicator_snapshot(enriched_from_tables(tables))
    table = briefings.refresh_briefings(
        current, tables.stored_briefings, snapshot, tables.asset_views, client_factory, force
    )
    out = workspace(spark, "briefings")
    stored = write_table(table, f"{out}/briefings")
    exchange.write_briefings_json(stored, f"{out}/briefings_json")
    return stored


def model_rule_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per economy, how often the stored model call matches the rule regime of the same month."""
    tables = Tables(spark, root)
    labels = enriched_from_tables(tables).select(ENTITY, PERIOD, "regime")
    return evaluate.call_agreement(labels, stored_calls(tables.model_scores))


def inputs_known_at_scoring(spark: SparkSession, root: str) -> DataFrame:
    """The latest figures known when each stored model call was made, and which have been revised since."""
    tables = Tables(spark, root)
    return audit.known_inputs(tables.model_scores, tables.observations, tables.series_catalog)
