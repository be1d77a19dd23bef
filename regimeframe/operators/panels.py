"""Dashboard panels: one window stage and one aggregation per entity feed all of them.

Panels round before they compare, so a CPI rate of 2.504 is 'Low' on the panel although it
counts as high inflation for the regime label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PERIOD, YIELD_COLUMNS, PanelRules
from regimeframe.functions import decimal_text, month_name_year, round_half_even, safe_number
from regimeframe.operators.profile import latest_value
from regimeframe.operators.rules import risk_level, threshold_signal
from regimeframe.operators.windows import by_entity, carried, inversion_months

# Measures whose latest non-null value the panels read, from the enriched panel.
_LATEST = (
    *YIELD_COLUMNS,
    "spread_3m10y",
    "spread_2y10y",
    "gdp_yoy",
    "unemployment",
    "cpi_yoy",
    "core_cpi_yoy",
    "pce_yoy",
    "breakeven_5y",
    "recession_prob",
)


def entity_summary(enriched: DataFrame, rules: PanelRules = PanelRules()) -> DataFrame:
    """One row per entity with the unrounded inputs of every panel.

    Columns: period (last month), n_months, the latest non-null value of each measure,
    inversion_months (negative carried spreads among the last 24 rows), unemp_change
    (three-row change of carried unemployment at the last row) and current_regime.
    """
    windowed = inversion_months(enriched, window=rules.inversion_window).withColumn(
        "_u", carried("unemployment")
    )
    windowed = windowed.withColumn("_u_change", F.col("_u") - F.lag("_u", 3).over(by_entity()))
    return windowed.groupBy(ENTITY).agg(
        F.max(PERIOD).alias(PERIOD),
        F.count(F.lit(1)).alias("n_months"),
        *[latest_value(c).alias(c) for c in _LATEST],
        F.max_by("inverted_24", PERIOD).alias("inversion_months"),
        F.max_by("_u_change", PERIOD).alias("unemp_change"),
        F.max_by("regime", PERIOD).alias("current_regime"),
    )


def curve_columns():
    spread = round_half_even("spread_3m10y", 2)
    return [
        *[round_half_even(c, 3).alias(c) for c in YIELD_COLUMNS],
        spread.alias("spread_3m10y"),
        round_half_even("spread_2y10y", 2).alias("spread_2y10y"),
        F.coalesce(spread < 0, F.lit(False)).alias("inversion_alert"),
        F.col("inversion_months").cast("int").alias("inversion_months"),
    ]


def growth_columns(rules: PanelRules = PanelRules()):
    gdp = round_half_even("gdp_yoy", 2)
    return [
        gdp.alias("gdp_yoy"),
        round_half_even("unemployment", 1).alias("unemployment"),
        round_half_even("unemp_change", 2).alias("unemp_change"),
        threshold_signal(gdp, rules.growth, "Expansion", "Contraction").alias("growth_signal"),
    ]


def inflation_columns(rules: PanelRules = PanelRules()):
    cpi = round_half_even("cpi_yoy", 2)
    breakeven = round_half_even("breakeven_5y", 2)
    return [
        cpi.alias("cpi_yoy"),
        round_half_even("core_cpi_yoy", 2).alias("core_cpi_yoy"),
        round_half_even("pce_yoy", 2).alias("pce_yoy"),
        breakeven.alias("breakeven_5y"),
        round_half_even(cpi - breakeven, 2).alias("breakeven_gap"),
        threshold_signal(cpi, rules.inflation, "High", "Low").alias("inflation_signal"),
    ]


def recession_columns(rules: PanelRules = PanelRules()):
    prob = round_half_even("recession_prob", 1)
    return [prob.alias("recession_prob"), risk_level(prob, rules).alias("risk_level")]


def timeline_columns():
    return [F.col("current_regime"), month_name_year(PERIOD).alias("current_month")]


def yield_curve_panel(summary: DataFrame) -> DataFrame:
    return summary.select(ENTITY, PERIOD, *curve_columns())


def growth_panel(summary: DataFrame, rules: PanelRules = PanelRules()) -> DataFrame:
    return summary.select(ENTITY, PERIOD, *growth_columns(rules))


def inflation_panel(summary: DataFrame, rules: PanelRules = PanelRules()) -> DataFrame:
    return summary.select(ENTITY, PERIOD, *inflation_columns(rules))


def recession_panel(summary: DataFrame, rules: PanelRules = PanelRules()) -> DataFrame:
    return summary.select(ENTITY, PERIOD, *recession_columns(rules))


def regime_timeline(summary: DataFrame) -> DataFrame:
    return summary.select(ENTITY, PERIOD, *timeline_columns(), F.col("n_months").cast("bigint"))


def dashboard_summary(summary: DataFrame, alert_counts: DataFrame, rules: PanelRules = PanelRules()) -> DataFrame:
    """Every panel's columns side by side, plus the stored briefing's alert count (0 if none)."""
    panels = summary.select(
        ENTITY,
        PERIOD,
        *curve_columns(),
        *growth_columns(rules),
        *inflation_columns(rules),
        *recession_columns(rules),
        *timeline_columns(),
    )
    return panels.join(alert_counts.select(ENTITY, "alert_count"), ENTITY, "left").withColumn(
        "alert_count", F.coalesce(F.col("alert_count"), F.lit(0)).cast("int")
    )


# Snapshot measures, rounded to 2 decimals with missing as 0.0.
SNAPSHOT_MEASURES = (
    "spread_3m10y",
    "spread_2y10y",
    "cpi_yoy",
    "core_cpi_yoy",
    "breakeven_5y",
    "unemployment",
    "gdp_yoy",
    "recession_prob",
)


def indicator_snapshot(enriched: DataFrame) -> DataFrame:
    """Each entity's latest carried-forward indicators, rounded to 2 decimals, missing as 0.0.

    The value carried forward to the last row is the latest non-null value, so one
    aggregation per entity replaces the fill.
    """
    per_entity = enriched.groupBy(ENTITY).agg(
        F.max(PERIOD).alias(PERIOD),
        *[latest_value(c).alias(c) for c in (*SNAPSHOT_MEASURES, "breakeven_gap")],
        latest_value("inversion_flag").alias("inversion_flag"),
        latest_value("inversion_duration").alias("inversion_duration"),
    )

    def r2(c: str):
        return safe_number(c, 2, 0.0).alias(c)

    return per_entity.select(
        ENTITY,
        month_name_year(PERIOD).alias("date"),
        *[r2(c) for c in SNAPSHOT_MEASURES],
        F.col("inversion_flag").cast("int"),
        F.col("inversion_duration").cast("int"),
        r2("breakeven_gap"),
    )


def headline_cards(summary: DataFrame) -> DataFrame:
    """The texts at the top of an economy's dashboard: one row per card, in reading order.

    ``change`` is the signed move over three months where the card shows one. A missing figure gives a null text.
    """
    def percent(column: str, digits: int) -> Column:
        return F.concat(decimal_text(column, digits), F.lit("%"))

    change = F.concat(decimal_text("unemp_change", 2, signed=True), F.lit(" points"))
    cards = [
        ("Regime", F.upper("current_regime"), None),
        ("Real GDP growth", percent("gdp_yoy", 2), None),
        ("Inflation", percent("cpi_yoy", 2), None),
        ("Unemployment", percent("unemployment", 1), change),
        ("3-month/10-year spread", percent("spread_3m10y", 2), None),
        ("Recession probability", percent("recession_prob", 1), None),
    ]
    rows = [
        F.struct(F.lit(k).alias("ordinal"), F.lit(name).alias("card"), reading.alias("reading"), (F.lit(None).cast("string") if moved is None else moved).alias("change"))
        for k, (name, reading, moved) in enumerate(cards, 1)
    ]
    return summary.select(ENTITY, PERIOD, F.inline(F.array(*rows)))
