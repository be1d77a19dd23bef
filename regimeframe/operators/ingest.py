"""Observation intake: catalog naming, validity, quarantine and the per-series load report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, START
from regimeframe.functions import utc_timestamp

OBSERVED_KINDS = ("macro", "market")


def catalog_names(catalog: DataFrame, kinds: tuple[str, ...] = OBSERVED_KINDS) -> DataFrame:
    """(series_id, name) of the catalog series of the given kinds."""
    return catalog.filter(F.col("kind").isin(*kinds)).select("series_id", "name")


def _start_filter(start: dt.datetime | dt.date | None) -> Column:
    return F.lit(True) if start is None else F.col("obs_ts") >= utc_timestamp(start)


def valid_observations(
    observations: DataFrame,
    catalog: DataFrame,
    start: dt.datetime | dt.date | None = START,
) -> DataFrame:
    """Observations that may enter the panel, named by the catalog.

    A valid row names a catalog series of kind macro or market (exact match), is stamped on
    or after ``start`` and has a value (NaN is read as null). Repeated deliveries are kept:
    every monthly reduction downstream picks by (obs_ts, seq), which copies cannot change.
    """
    names = catalog_names(catalog)
    return (
        observations.filter(F.col("value").isNotNull() & _start_filter(start))
        .join(names, "series_id")
        .select(ENTITY, "name", "obs_ts", "value", "loaded_at", "seq")
    )


def clean_observations(
    observations: DataFrame,
    catalog: DataFrame,
    start: dt.datetime | dt.date | None = START,
) -> DataFrame:
    """The long table of valid observations, one row per delivery number (seq).

    Revisions of the same observation keep their own rows; exact repeats collapse into one.
    """
    return valid_observations(observations, catalog, start).dropDuplicates(["seq"]).select(
        "seq", ENTITY, "name", "obs_ts", "value", "loaded_at"
    )


def observation_rejects(
    raw_observations: DataFrame,
    catalog: DataFrame,
    start: dt.datetime | dt.date | None = START,
) -> DataFrame:
    """Rows that cannot enter the panel, one per delivery number, with the first failing reason.

    ``raw_observations`` must still hold NaN values so that 'not a number' can be told apart
    from 'missing value'. Reasons, in order: unknown series, before start, missing value,
    not a number. Copies share a seq, so the reason is a property of the seq.
    """
    names = catalog_names(catalog).select("series_id", F.lit(True).alias("_known"))
    joined = raw_observations.join(names, "series_id", "left")
    before = F.lit(False) if start is None else F.col("obs_ts") < utc_timestamp(start)
    reason = (
        F.when(F.col("_known").isNull(), "unknown series")
        .when(before, "before start")
        .when(F.col("value").isNull(), "missing value")
        .when(F.isnan("value"), "not a number")
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("seq")
        .agg(
            F.first(ENTITY).alias(ENTITY),
            F.first("series_id").alias("series_id"),
            F.first("obs_ts").alias("obs_ts"),
            F.first("reason").alias("reason"),
            F.count(F.lit(1)).cast("int").alias("n_copies"),
        )
    )


def ingest_report(catalog: DataFrame, observations: DataFrame, bars: DataFrame) -> DataFrame:
    """Per catalog series: whether usable data arrived, how many rows, entities and the time span.

    Usable means a value (observations) or a close (yield bars); copies of a seq count once.
    Series outside the catalog are not reported. The reduction runs in three aggregation
    steps, the first keyed by seq, so one busy entity cannot concentrate the work in one task.
    """
    obs = observations.filter(F.col("value").isNotNull()).select(
        "series_id", ENTITY, "seq", F.col("obs_ts").alias("ts")
    )
    yields = bars.filter(F.col("close").isNotNull()).select(
        F.col("ticker").alias("series_id"), ENTITY, "seq", F.col("bar_ts").alias("ts")
    )
    kinds = catalog.select("series_id", "kind")
    usable = (
        obs.withColumn("_src", F.lit("obs"))
        .unionByName(yields.withColumn("_src", F.lit("bar")))
        .join(kinds, "series_id")
        .filter(
            ((F.col("_src") == "obs") & F.col("kind").isin(*OBSERVED_KINDS))
            | ((F.col("_src") == "bar") & (F.col("kind") == "yield"))
        )
    )
    per_seq = usable.groupBy("series_id", ENTITY, "seq").agg(F.min("ts").alias("ts"))
    per_entity = per_seq.groupBy("series_id", ENTITY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    per_series = per_entity.groupBy("series_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_entities"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return (
        catalog.select("series_id", "name", "kind")
        .join(per_series, "series_id", "left")
        .select(
            "series_id",
            "name",
            "kind",
            F.when(F.coalesce(F.col("n_rows"), F.lit(0)) > 0, "ok").otherwise("missing").alias("status"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.col("n_entities"), F.lit(0)).cast("bigint").alias("n_entities"),
            "first_ts",
            "last_ts",
        )
    )
