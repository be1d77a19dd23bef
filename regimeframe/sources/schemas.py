"""Declared schemas of the landed tables. Readers never infer a schema."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SERIES_CATALOG = _s(
    ("series_id", StringType()),
    ("name", StringType()),
    ("frequency", StringType()),
    ("kind", StringType()),
    ("unit", StringType()),
    ("description", StringType()),
)

ASSET_VIEWS = _s(
    ("regime", StringType()),
    ("ordinal", IntegerType()),
    ("asset", StringType()),
    ("view", StringType()),
)

KNOWN_PERIODS = _s(("period", DateType()), ("expected", StringType()), ("note", StringType()))

ECONOMIES = _s(
    ("entity_id", LongType()),
    ("code", StringType()),
    ("name", StringType()),
    ("region", StringType()),
    ("currency", StringType()),
    ("kind", StringType()),
)

OBSERVATIONS = _s(
    ("entity_id", LongType()),
    ("series_id", StringType()),
    ("obs_ts", TimestampType()),
    ("value", DoubleType()),
    ("source", StringType()),
    ("loaded_at", TimestampType()),
    ("seq", LongType()),
    ("footnote", StringType()),
)

MARKET_BARS = _s(
    ("entity_id", LongType()),
    ("ticker", StringType()),
    ("bar_ts", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("loaded_at", TimestampType()),
    ("seq", LongType()),
)

MODEL_SCORES = _s(
    ("entity_id", LongType()),
    ("period", DateType()),
    ("model_version", StringType()),
    ("probs", ArrayType(DoubleType())),
    ("scored_at", TimestampType()),
)

RANKED_PROBS = ArrayType(_s(("regime", StringType()), ("pct", DoubleType())))

INDICATORS = _s(
    ("date", StringType()),
    ("spread_3m10y", DoubleType()),
    ("spread_2y10y", DoubleType()),
    ("cpi_yoy", DoubleType()),
    ("core_cpi_yoy", DoubleType()),
    ("breakeven_5y", DoubleType()),
    ("unemployment", DoubleType()),
    ("gdp_yoy", DoubleType()),
    ("recession_prob", DoubleType()),
    ("inversion_flag", IntegerType()),
    ("inversion_duration", IntegerType()),
    ("breakeven_gap", DoubleType()),
)

STORED_BRIEFINGS = _s(
    ("entity_id", LongType()),
    ("regime_date", DateType()),
    ("dominant", StringType()),
    ("confidence", DoubleType()),
    ("probs", RANKED_PROBS),
    ("narrative", StringType()),
    ("indicators", INDICATORS),
    ("implications", ArrayType(_s(("asset", StringType()), ("view", StringType())))),
    ("generated_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "series_catalog": SERIES_CATALOG,
    "asset_views": ASSET_VIEWS,
    "known_periods": KNOWN_PERIODS,
    "economies": ECONOMIES,
    "observations": OBSERVATIONS,
    "market_bars": MARKET_BARS,
    "model_scores": MODEL_SCORES,
    "stored_briefings": STORED_BRIEFINGS,
}
