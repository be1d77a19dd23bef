"""How unusual current readings are, from quantile summaries that new months are added to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PERIOD
from regimeframe.operators.profile import melt

READINGS = ("spread_3m10y", "spread_2y10y", "cpi_yoy", "core_cpi_yoy", "breakeven_5y", "unemployment", "gdp_yoy", "recession_prob")
# Values that a summary keeps; its percentiles are then off by about 0.3 points, and exact below this number.
ACCURACY = 1_000
_STEPS = 500


def history_summaries(enriched: DataFrame, series: Sequence[str] = READINGS) -> DataFrame:
    """One row per entity and series with a value: a quantile sketch, the number of values and the latest reading."""
    values = melt(enriched, [ENTITY, PERIOD], [(s, {"value": F.col(s)}) for s in series], name_col="series").where("value is not null")
    return values.groupBy(ENTITY, "series").agg(
        F.kll_sketch_agg_double("value", ACCURACY).alias("sketch"),
        F.count("value").alias("n"),
        F.max(F.struct(PERIOD, "value")).alias("latest"),
    )


def add_history(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """Stored summaries with those of newer months added; the older months aren't read again."""
    return stored.unionByName(newer).groupBy(ENTITY, "series").agg(
        F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("n").alias("n"), F.max("latest").alias("latest")
    )


def _percentile(sketch: str, value: Column) -> Column:
    """The percentage of a summary's quantiles, taken at even steps, that don't exceed the value."""
    quantiles = F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit((n + 0.5) / _STEPS) for n in range(_STEPS)]))
    return F.size(F.filter(quantiles, lambda quantile: quantile <= value)) * (100.0 / _STEPS)


def reading_percentiles(summaries: DataFrame) -> DataFrame:
    """Where each latest reading stands in its own history and in that of all entities, from 0 to 100."""
    everyone = summaries.groupBy("series").agg(F.kll_merge_agg_double("sketch").alias("all_sketch"), F.sum("n").alias("n_all"))
    value = F.col("latest.value")
    return summaries.join(everyone, "series").select(
        ENTITY,
        "series",
        f"latest.{PERIOD}",
        "latest.value",
        _percentile("sketch", value).alias("own_percentile"),
        _percentile("all_sketch", value).alias("all_percentile"),
        F.col("n").alias("n_own"),
        "n_all",
    )
