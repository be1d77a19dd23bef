"""Regime reports over the enriched panel: distributions, memberships, groups and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimeframe.config import ENTITY, PERIOD, RegimeRules
from regimeframe.operators import inversions, momentum, profile, regimes, revisions, sensitivity, windows
from regimeframe.operators.features import enrich_panel
from regimeframe.plans.panel import current_regime_slice, enriched_from_tables, panel_from_tables
from regimeframe.sources.tables import Tables


def regime_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Months per regime across all economies, most frequent first."""
    return regimes.regime_distribution(enriched_from_tables(Tables(spark, root)))


def regime_members(spark: SparkSession, root: str) -> DataFrame:
    """The months of each regime per economy, for a timeline."""
    return regimes.regime_members(enriched_from_tables(Tables(spark, root)))


def current_regime_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Economies per current rule regime."""
    return regimes.current_regime_distribution(current_regime_slice(spark, root))


def regime_by_economy_kind(spark: SparkSession, root: str) -> DataFrame:
    """Regime mix per economy kind and region."""
    tables = Tables(spark, root)
    return regimes.regime_by_group(enriched_from_tables(tables), tables.economies)


def label_regimes(spark: SparkSession, root: str) -> DataFrame:
    """The rule regime of every economy-month, GDP unfilled."""
    return enriched_from_tables(Tables(spark, root)).select(ENTITY, PERIOD, "regime")


def label_regimes_carried_growth(spark: SparkSession, root: str) -> DataFrame:
    """The rule regime with quarterly GDP carried forward for the rule."""
    panel = panel_from_tables(Tables(spark, root))
    return enrich_panel(panel, RegimeRules(), carry_growth=True).select(ENTITY, PERIOD, "regime")


def yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year change of the three price levels."""
    return windows.yoy_change(panel_from_tables(Tables(spark, root))).select(
        ENTITY, PERIOD, "cpi_yoy", "core_cpi_yoy", "pce_yoy"
    )


def period_diff(spark: SparkSession, root: str) -> DataFrame:
    """Three-month change of unemployment, unfilled."""
    return windows.period_diff(panel_from_tables(Tables(spark, root))).select(ENTITY, PERIOD, "unemp_delta")


def add_lags(spark: SparkSession, root: str) -> DataFrame:
    """One- and three-month lags of the six lagged signals."""
    from regimeframe.config import LAGGED_SIGNALS, LAGS

    rated = windows.yoy_change(panel_from_tables(Tables(spark, root)))
    lagged = windows.add_lags(rated)
    return lagged.select(ENTITY, PERIOD, *[f"{c}_lag{n}" for c in LAGGED_SIGNALS for n in LAGS])


def inversion_duration(spark: SparkSession, root: str) -> DataFrame:
    """Inversion flag and run length of the 3-month/10-year curve."""
    return windows.inversion_duration(panel_from_tables(Tables(spark, root))).select(
        ENTITY, PERIOD, "inversion_flag", "inversion_duration"
    )


def inversion_months(spark: SparkSession, root: str) -> DataFrame:
    """Inverted months among the last 24, carried spread."""
    return windows.inversion_months(panel_from_tables(Tables(spark, root))).select(ENTITY, PERIOD, "inverted_24")


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """The monthly panel with every value column carried forward."""
    from regimeframe.config import PANEL_COLUMNS

    return windows.forward_fill(panel_from_tables(Tables(spark, root)), PANEL_COLUMNS)


def latest_valid(spark: SparkSession, root: str) -> DataFrame:
    """Latest month with a value, per economy and series."""
    return profile.latest_valid(panel_from_tables(Tables(spark, root)))


def tail_rows(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The last six months of the panel per economy."""
    return profile.tail_rows(
        panel_from_tables(Tables(spark, root)), n, ("spread_3m10y", "cpi_index", "unemployment", "gdp_yoy", "recession_prob")
    )


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and missing values per panel column."""
    return profile.null_profile(panel_from_tables(Tables(spark, root)))


def null_profile_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per economy and panel column."""
    return profile.missing_by_entity(panel_from_tables(Tables(spark, root)))


def trailing_history(spark: SparkSession, root: str) -> DataFrame:
    """Recent carried-forward history for the panel charts."""
    return profile.trailing_history(enriched_from_tables(Tables(spark, root)))


def regime_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Empirical month-to-month transition shares between rule regimes."""
    return regimes.regime_transitions(enriched_from_tables(Tables(spark, root)))


def regime_spells(spark: SparkSession, root: str) -> DataFrame:
    """Uninterrupted regime spells per economy."""
    return regimes.regime_spells(enriched_from_tables(Tables(spark, root)))


def regime_call_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Which regime calls late data and revisions have overturned since the month first appeared."""
    tables = Tables(spark, root)
    return revisions.call_revisions(tables.observations, tables.series_catalog)


def regime_synchrony(spark: SparkSession, root: str) -> DataFrame:
    """Which regime spells were local and which were shared by other economies."""
    return regimes.regime_synchrony(label_regimes_carried_growth(spark, root))


def regime_mix_levels(spark: SparkSession, root: str) -> DataFrame:
    """Regime mix at every level of economy kind, region and currency."""
    tables = Tables(spark, root)
    return regimes.regime_mix_levels(enriched_from_tables(tables), tables.economies)


def threshold_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How the regime history and today's calls change with the inflation and growth thresholds."""
    return sensitivity.threshold_sensitivity(enriched_from_tables(Tables(spark, root)))


def inversion_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Whether a contraction followed each long inversion of the yield curve, and how soon."""
    return inversions.inversion_warnings(enriched_from_tables(Tables(spark, root)))


def market_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day market series with a short and a long memory."""
    tables = Tables(spark, root)
    return momentum.market_momentum(tables.observations, tables.series_catalog)
