"""Market series followed with a short and a long memory.

An exponentially weighted level turns the level before it into a new one by a linear map, and maps
of neighbouring stretches combine into one. So every day of every series is reduced on its own,
however many ticks it has, and only one map a day is left to be applied in order.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, START
from regimeframe.functions import days_between, utc_day
from regimeframe.operators.ingest import valid_observations

HALF_LIVES = {"fast": 7.0, "slow": 90.0}


def daily_maps(ticks: DataFrame, half_lives: Mapping[str, float]) -> DataFrame:
    """One row per entity, series and day: first and last tick, and what the ticks after the first add to each level."""
    day = Window.partitionBy(ENTITY, "name", "day").orderBy("obs_ts")
    into_day = days_between(F.col("obs_ts"), F.first("obs_ts").over(day))
    gap = days_between(F.col("obs_ts"), F.lag("obs_ts").over(day))
    steps = ticks.select(
        "*",
        F.lead("obs_ts").over(day).isNull().alias("is_last"),
        F.row_number().over(day).cast("long").alias("n_ticks"),
        F.first("obs_ts").over(day).alias("first_ts"),
        F.first("value").over(day).alias("first_value"),
        into_day.alias("into_day"),
        gap.alias("gap"),
    )
    added = {}
    for name, half_life in half_lives.items():
        # Weights relative to the day's first tick let one running sum serve the whole day.
        growth = F.exp(F.col("into_day") * (math.log(2) / half_life))
        weight = -F.expm1(F.col("gap") * (-math.log(2) / half_life))
        added[name] = F.coalesce(F.sum(F.col("value") * weight * growth).over(day), F.lit(0.0)) / growth
    return steps.withColumns(added).where("is_last")


def market_momentum(
    observations: DataFrame,
    catalog: DataFrame,
    half_lives: Mapping[str, float] = HALF_LIVES,
    start: dt.datetime | dt.date | None = START,
) -> DataFrame:
    """Daily value of each market series with one smoothed level for each half-life (in days).

    A level starts at the first value; later each observation moves it by the share that has faded since the one
    before. Of observations of the same time the latest delivery counts. Later days never change earlier ones.
    """
    valid = valid_observations(observations, catalog.where("kind = 'market'"), start)
    # Laid out by day once, for both the latest deliveries and the daily maps.
    by_day = valid.select(ENTITY, "name", utc_day("obs_ts").alias("day"), "obs_ts", "value", "seq").repartition(ENTITY, "name", "day")
    ticks = by_day.groupBy(ENTITY, "name", "day", "obs_ts").agg(F.max_by("value", "seq").alias("value"))
    settings = dict(half_lives)

    def follow(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        first, last = days["first_ts"], days["obs_ts"]
        one_day = pd.Timedelta(days=1)
        inside = ((last - first) / one_day).to_numpy()
        silent = ((first - last.shift()) / one_day).fillna(math.inf).to_numpy()
        for name, half_life in settings.items():
            kept, stays = np.exp2(-silent / half_life), np.exp2(-inside / half_life)
            own = -np.expm1(-silent * math.log(2) / half_life) * days["first_value"].to_numpy() * stays + days[name].to_numpy()
            maps = zip((kept * stays).tolist(), own.tolist(), strict=True)
            days[name] = list(accumulate(maps, lambda level, step: step[0] * level + step[1], initial=0.0))[1:]
        return days[[ENTITY, "name", "day", "n_ticks", "value", *settings]]

    levels = ", ".join(f"{name} double" for name in settings)
    return daily_maps(ticks, half_lives).groupBy(ENTITY, "name").applyInPandas(
        follow, f"{ENTITY} long, name string, day date, n_ticks long, value double, {levels}"
    )
