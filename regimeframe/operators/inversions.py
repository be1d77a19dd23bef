"""What followed long inversions of the yield curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PERIOD
from regimeframe.operators.windows import by_entity


def inversion_warnings(enriched: DataFrame, least_months: int = 6, horizon: int = 24) -> DataFrame:
    """Each inversion of at least ``least_months`` and the first contraction of GDP within ``horizon`` months.

    The warning is given in the inversion's month number ``least_months``. Its outcome is 'hit' if a month of
    negative growth follows in time, 'open' if the panel ends before that is decided, else 'miss'. A missing
    growth figure is no contraction. The panel has a row for every month, so rows count months.
    """
    ahead = by_entity().rowsBetween(1, horizon)
    followed = enriched.select(
        ENTITY,
        PERIOD,
        "inversion_duration",
        F.min(F.when(F.col("gdp_yoy") < 0, F.col(PERIOD))).over(ahead).alias("contraction"),
        F.max(PERIOD).over(Window.partitionBy(ENTITY)).alias("panel_end"),
    ).where("inversion_duration > 0")
    warned = F.col("inversion_duration") == least_months
    episodes = followed.groupBy(ENTITY, F.add_months(PERIOD, 1 - F.col("inversion_duration")).alias("first_month")).agg(
        F.max(PERIOD).alias("last_month"),
        F.max("inversion_duration").alias("n_months"),
        F.max(F.when(warned, F.col(PERIOD))).alias("warning_month"),
        F.max(F.when(warned, F.col("contraction"))).alias("contraction_month"),
        F.max("panel_end").alias("panel_end"),
    )
    undecided = F.months_between("panel_end", "warning_month") < horizon
    return episodes.where("warning_month is not null").select(
        ENTITY,
        "first_month",
        "last_month",
        "n_months",
        "warning_month",
        "contraction_month",
        F.months_between("contraction_month", "warning_month").cast("int").alias("lead_months"),
        F.when(F.col("contraction_month").isNotNull(), "hit").when(undecided, "open").otherwise("miss").alias("outcome"),
    )
