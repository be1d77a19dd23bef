"""Default parameters of the regime model.

Every operator takes these as arguments; the defaults below are the standard preset.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

ENTITY = "entity_id"
PERIOD = "period"

# Regime names in class-code order (alphabetical), the order of stored probability vectors.
REGIMES = ("Deflation", "Goldilocks", "Reflation", "Stagflation")

# Observation series of the monthly panel, in panel column order.
OBSERVATION_COLUMNS = (
    "spread_3m10y",
    "spread_2y10y",
    "cpi_index",
    "core_cpi_index",
    "pce_index",
    "unemployment",
    "gdp_yoy",
    "breakeven_5y",
    "recession_prob",
)
# Yield columns attached from monthly bars.
YIELD_COLUMNS = ("y_3m", "y_5y", "y_10y", "y_30y")
PANEL_COLUMNS = OBSERVATION_COLUMNS + YIELD_COLUMNS

# Price levels turned into year-on-year rates, and the names of the rates.
LEVEL_TO_RATE = (
    ("cpi_index", "cpi_yoy"),
    ("core_cpi_index", "core_cpi_yoy"),
    ("pce_index", "pce_yoy"),
)

# Signals that receive lagged copies, and the lags.
LAGGED_SIGNALS = ("spread_3m10y", "spread_2y10y", "cpi_yoy", "core_cpi_yoy", "breakeven_5y", "gdp_yoy")
LAGS = (1, 3)

# The 23 model features, in matrix order.
MODEL_FEATURES = tuple(
    name
    for signal in LAGGED_SIGNALS
    for name in (signal, f"{signal}_lag1", f"{signal}_lag3")
) + ("unemp_delta", "breakeven_gap", "inversion_flag", "inversion_duration", "recession_prob")

ENRICHED_COLUMNS = (
    "spread_3m10y",
    "spread_2y10y",
    "cpi_yoy",
    "core_cpi_yoy",
    "pce_yoy",
    "unemployment",
    "gdp_yoy",
    "breakeven_5y",
    "recession_prob",
    *YIELD_COLUMNS,
    "unemp_delta",
    *(f"{s}_lag{n}" for s in LAGGED_SIGNALS for n in LAGS),
    "breakeven_gap",
    "inversion_flag",
    "inversion_duration",
    "regime",
)

START = dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2026, 4, 1)
SPLIT_DATE = dt.date(2023, 1, 1)


@dataclass(frozen=True)
class RegimeRules:
    """Thresholds of the rule-based regime label; the first matching rule wins."""

    deflation_spread: float = -0.3  # curve below this ...
    deflation_unemp_delta: float = 0.3  # ... and unemployment rising faster than this: Deflation
    growth: float = 0.0  # GDP growth above this counts as growing
    inflation: float = 2.5  # CPI rate above this counts as high inflation


@dataclass(frozen=True)
class PanelRules:
    """Thresholds and rounding of the dashboard panels."""

    growth: float = 0.0
    inflation: float = 2.5
    risk_elevated: float = 15.0
    risk_high: float = 30.0
    inversion_window: int = 24
    spread_lookback_years: int = 5
    macro_lookback_years: int = 10


@dataclass(frozen=True)
class AlertRules:
    """Contradiction rules between a briefing's regime call and its indicators."""

    curve_spread: float = 0.5
    curve_recession: float = 25.0
    tight_unemployment: float = 5.0
    breakeven_gap: float = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Gradient-boosted trees settings of the regime classifier."""

    max_iter: int = 200
    max_depth: int = 4
    step_size: float = 0.05
    subsampling_rate: float = 0.8
    feature_subset: float = 0.8
    seed: int = 42
