"""The enriched panel: rates, momentum, lags, curve signals and the regime label."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regimeframe.config import ENRICHED_COLUMNS, ENTITY, PERIOD, RegimeRules
from regimeframe.operators.rules import breakeven_gap, label_regimes
from regimeframe.operators.windows import add_lags, inversion_duration, period_diff, yoy_change


def enrich_panel(panel: DataFrame, rules: RegimeRules = RegimeRules(), carry_growth: bool = False) -> DataFrame:
    """Monthly panel to enriched panel, one row per panel row, no rounding.

    Price levels become year-on-year rates (levels dropped), unemployment gets its
    three-month change, six signals get one- and three-month lags, and the curve gets an
    inversion flag and run length. GDP stays unfilled for the label unless ``carry_growth``.
    """
    out = yoy_change(panel)
    out = period_diff(out)
    out = add_lags(out)
    out = breakeven_gap(out)
    out = inversion_duration(out)
    out = label_regimes(out, rules, carry_growth=carry_growth)
    present = [c for c in ENRICHED_COLUMNS if c in out.columns]
    return out.select(ENTITY, PERIOD, *present)
