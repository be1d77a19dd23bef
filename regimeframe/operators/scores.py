"""Stored class probabilities: predicted class, ranked percentages and each entity's latest call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PERIOD, REGIMES
from regimeframe.functions import round_half_even

SCORE_KEY = (ENTITY, PERIOD, "model_version")


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per (entity, period, model_version); repeated deliveries are copies."""
    return scores.groupBy(*SCORE_KEY).agg(F.first("probs").alias("probs"), F.max("scored_at").alias("scored_at"))


def latest_scores(scores: DataFrame) -> DataFrame:
    """One score per (entity, period): the row with the greatest (scored_at, model_version)."""
    return scores.groupBy(ENTITY, PERIOD).agg(
        F.max_by("probs", F.struct("scored_at", "model_version")).alias("probs")
    )


def argmax_code(probs: Column) -> Column:
    """0-based position of the greatest unrounded probability; the first wins ties."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def class_of(code: Column, classes: Sequence[str] = REGIMES) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in classes]), (code + 1).cast("int"))


def with_argmax(df: DataFrame, classes: Sequence[str] = REGIMES) -> DataFrame:
    """Add code, predicted and p_max from ``probs``."""
    return df.withColumns(
        {"code": argmax_code(F.col("probs")), "p_max": F.array_max("probs")}
    ).withColumn("predicted", class_of(F.col("code"), classes))


def ranked_percentages(probs: Column, classes: Sequence[str] = REGIMES) -> Column:
    """(regime, pct) pairs, pct = 100 * p rounded to 1 decimal, highest first, ties by name.

    Percentages are not renormalised; ranking after rounding lets the first entry differ
    from the unrounded argmax. A missing probability ranks last.
    """
    pairs = F.arrays_zip(F.array(*[F.lit(c) for c in classes]).alias("regime"), probs.alias("p"))
    keyed = F.transform(
        pairs,
        lambda e: F.struct(
            F.coalesce(-round_half_even(e["p"] * F.lit(100.0), 1), F.lit(float("inf"))).alias("neg"),
            e["regime"].alias("regime"),
            round_half_even(e["p"] * F.lit(100.0), 1).alias("pct"),
        ),
    )
    return F.transform(F.sort_array(keyed), lambda e: F.struct(e["regime"].alias("regime"), e["pct"].alias("pct")))


def rank_probabilities(scores: DataFrame, classes: Sequence[str] = REGIMES) -> DataFrame:
    """Ranked rounded percentages of every distinct stored score."""
    ranked = distinct_scores(scores).withColumn("ranked", ranked_percentages(F.col("probs"), classes))
    pct_sum = F.aggregate(F.col("ranked"), F.lit(0.0), lambda acc, e: acc + e["pct"])
    return ranked.select(
        *SCORE_KEY,
        "ranked",
        F.col("ranked")[0]["regime"].alias("dominant"),
        pct_sum.alias("pct_sum"),
    )


def current_prediction(scores: DataFrame, classes: Sequence[str] = REGIMES) -> DataFrame:
    """Each entity's latest call: the score at its greatest period, latest (scored_at, version).

    One aggregation per entity with partial aggregation; the probabilities are ranked as
    rounded percentages and the first entry gives the dominant regime and confidence.
    """
    latest = scores.groupBy(ENTITY).agg(
        F.max_by(F.struct(PERIOD, "probs"), F.struct(PERIOD, "scored_at", "model_version")).alias("_s")
    )
    ranked = latest.select(
        ENTITY, F.col("_s")[PERIOD].alias("date"), ranked_percentages(F.col("_s.probs"), classes).alias("probs")
    )
    return ranked.select(
        ENTITY,
        "date",
        F.col("probs")[0]["regime"].alias("dominant"),
        F.col("probs")[0]["pct"].alias("confidence"),
        "probs",
    )
