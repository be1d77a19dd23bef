"""How far regime labels depend on the thresholds of their rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimeframe.config import PERIOD, REGIMES, RegimeRules
from regimeframe.operators.rules import regime_label
from regimeframe.operators.windows import by_entity

INFLATION_THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 3.5)
GROWTH_THRESHOLDS = (-1.0, -0.5, 0.0, 0.5, 1.0)


def threshold_sensitivity(
    enriched: DataFrame,
    inflation: Sequence[float] = INFLATION_THRESHOLDS,
    growth: Sequence[float] = GROWTH_THRESHOLDS,
    rules: RegimeRules = RegimeRules(),
) -> DataFrame:
    """Months per regime under each pair of thresholds, and how many labels differ from those of ``rules``.

    ``changed_current`` counts the economies whose latest label differs. Each month gets its labels under all pairs at
    once. Few combinations of labels exist, so months are counted by combination before the pairs become rows.
    """
    pairs = [(i, g) for i in inflation for g in growth]
    signals = [F.col(name) for name in ("gdp_yoy", "cpi_yoy", "spread_3m10y", "unemp_delta")]
    labels = [regime_label(*signals, replace(rules, inflation=i, growth=g)) for i, g in pairs]
    combinations = (
        enriched.select(
            F.array(*labels).alias("labels"),
            regime_label(*signals, rules).alias("usual"),
            F.lead(PERIOD).over(by_entity()).isNull().cast("long").alias("is_current"),
        )
        .groupBy("labels", "usual")
        .agg(F.count(F.lit(1)).alias("months"), F.sum("is_current").alias("current"))
    )
    grid = F.array(*[F.struct(F.lit(float(i)).alias("inflation_threshold"), F.lit(float(g)).alias("growth_threshold")) for i, g in pairs])
    each = combinations.select("usual", "months", "current", F.posexplode("labels").alias("place", "label"))
    differs = F.col("label") != F.col("usual")

    def total(condition, amount):
        return F.sum(F.when(condition, F.col(amount)).otherwise(0))

    return (
        each.withColumn("pair", F.get(grid, F.col("place")))
        .groupBy("pair.inflation_threshold", "pair.growth_threshold")
        .agg(
            *[total(F.col("label") == regime, "months").alias(regime.lower()) for regime in REGIMES],
            total(differs, "months").alias("changed_months"),
            total(differs, "current").alias("changed_current"),
        )
    )
