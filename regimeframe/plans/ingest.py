"""Ingest jobs over landed observations and bars: clean rows, quarantine, load report, months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimeframe.config import START
from regimeframe.operators import align, ingest
from regimeframe.plans.panel import write_table
from regimeframe.sources.tables import Tables, workspace


def series_observations_clean(spark: SparkSession, root: str) -> DataFrame:
    """Valid observations as a long table of named series, one row per delivery."""
    tables = Tables(spark, root)
    return ingest.clean_observations(tables.observations, tables.series_catalog, START)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine invalid observation deliveries with their reason; valid rows load on.

    Both outputs are written: the quarantine table and the clean rows that continue to the
    panel. The quarantine table is returned.
    """
    tables = Tables(spark, root)
    out = workspace(spark, "ingest")
    rejects = ingest.observation_rejects(tables.read_raw("observations"), tables.series_catalog, START)
    stored = write_table(rejects, f"{out}/quarantine")
    ingest.clean_observations(tables.observations, tables.series_catalog, START).write.parquet(
        f"{out}/observations_clean"
    )
    return stored


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether each catalog series delivered usable data, and how much."""
    tables = Tables(spark, root)
    return ingest.ingest_report(tables.series_catalog, tables.observations, tables.market_bars)


def resample_last(spark: SparkSession, root: str) -> DataFrame:
    """Last value per economy, series and calendar month."""
    tables = Tables(spark, root)
    return align.resample_last(ingest.valid_observations(tables.observations, tables.series_catalog, None))


def complete_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free monthly calendar per economy with the number of series reporting each month."""
    tables = Tables(spark, root)
    return align.complete_calendar(ingest.valid_observations(tables.observations, tables.series_catalog, None))


def yield_closes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """One closing yield per economy, maturity and month over the last five years."""
    tables = Tables(spark, root)
    return align.yield_closes_monthly(tables.market_bars, tables.series_catalog)
