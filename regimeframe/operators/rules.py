"""Rule-based labels and buckets, all as native column expressions.

A comparison with a missing value is false here, as in the regime definition: every
predicate is coalesced to false before it is negated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimeframe.config import PanelRules, RegimeRules
from regimeframe.operators.windows import carried


def _true(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def regime_label(
    gdp: Column,
    cpi: Column,
    spread: Column,
    unemp_delta: Column,
    rules: RegimeRules = RegimeRules(),
) -> Column:
    """Growth x inflation quadrant with a curve-and-labour override; the first match wins.

    1. curve below -0.3 and unemployment up more than 0.3 in three months: Deflation
    2. growth and not high inflation: Goldilocks
    3. growth and high inflation: Reflation
    4. no growth and high inflation: Stagflation
    5. otherwise: Deflation
    Thresholds compare unrounded doubles.
    """
    growing = _true(gdp > F.lit(float(rules.growth)))
    hot = _true(cpi > F.lit(float(rules.inflation)))
    override = _true(spread < F.lit(float(rules.deflation_spread))) & _true(
        unemp_delta > F.lit(float(rules.deflation_unemp_delta))
    )
    return (
        F.when(override, "Deflation")
        .when(growing & ~hot, "Goldilocks")
        .when(growing & hot, "Reflation")
        .when(~growing & hot, "Stagflation")
        .otherwise("Deflation")
    )


def label_regimes(
    df: DataFrame, rules: RegimeRules = RegimeRules(), carry_growth: bool = False
) -> DataFrame:
    """Add ``regime`` from gdp_yoy, cpi_yoy, spread_3m10y and unemp_delta.

    GDP is quarterly and stays unfilled by default, so months between releases cannot count
    as growing. ``carry_growth`` carries the last GDP reading forward for the rule only.
    """
    for c in ("gdp_yoy", "cpi_yoy", "spread_3m10y", "unemp_delta"):
        if c not in df.columns:
            raise ValueError(f"label_regimes needs column {c}")
    gdp = carried("gdp_yoy") if carry_growth else F.col("gdp_yoy")
    return df.withColumn(
        "regime",
        regime_label(gdp, F.col("cpi_yoy"), F.col("spread_3m10y"), F.col("unemp_delta"), rules),
    )


def breakeven_gap(df: DataFrame) -> DataFrame:
    """CPI rate minus five-year breakeven inflation; null if either is."""
    return df.withColumn("breakeven_gap", F.col("cpi_yoy") - F.col("breakeven_5y"))


def threshold_signal(value: Column, threshold: float, above: str, otherwise: str) -> Column:
    """``above`` if value > threshold, else ``otherwise``; null for a missing value."""
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        value > F.lit(float(threshold)), above
    ).otherwise(otherwise)


def risk_level(value: Column, rules: PanelRules = PanelRules()) -> Column:
    """'Low' below 15, 'Elevated' below 30, else 'High'; null for a missing value."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value < F.lit(rules.risk_elevated), "Low")
        .when(value < F.lit(rules.risk_high), "Elevated")
        .otherwise("High")
    )


def stance_bucket(views: DataFrame) -> DataFrame:
    """positive / negative / neutral from the stance word of each asset view (case-sensitive)."""
    stance = (
        F.when(F.col("view").contains("Strong"), "positive")
        .when(F.col("view").contains("Weak"), "negative")
        .otherwise("neutral")
    )
    return views.select("regime", "asset", "ordinal", stance.alias("stance"))
