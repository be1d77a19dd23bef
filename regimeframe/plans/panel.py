"""Ingest and feature jobs: landed observations to the stored monthly and enriched panels."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeframe.config import AS_OF, ENTITY, PERIOD, START, RegimeRules
from regimeframe.operators.align import monthly_panel
from regimeframe.operators.features import enrich_panel
from regimeframe.operators.ingest import ingest_report
from regimeframe.sources.tables import Tables, workspace

log = logging.getLogger(__name__)


def panel_from_tables(
    tables: Tables, start: dt.datetime | dt.date | None = START, as_of: dt.date = AS_OF, yields: bool = True
) -> DataFrame:
    """The monthly panel as one lazy plan over the landed tables."""
    return monthly_panel(
        tables.observations, tables.market_bars if yields else None, tables.series_catalog, start, as_of
    )


def enriched_from_tables(tables: Tables, rules: RegimeRules = RegimeRules(), carry_growth: bool = False) -> DataFrame:
    """The enriched panel as one lazy plan over the landed tables."""
    return enrich_panel(panel_from_tables(tables), rules, carry_growth=carry_growth)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a table as Parquet and return it read back; reading back cuts the lineage.

    ``mode="overwrite"`` replaces what the path held. The jobs below pass it only for folders
    they created in the same run.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def report_missing_series(report: DataFrame) -> list[str]:
    """Log each catalog series that delivered nothing; the load continues without it."""
    missing = [r.series_id for r in report.filter(F.col("status") == "missing").select("series_id").collect()]
    for series_id in missing:
        log.warning("series %s delivered no usable rows; its column stays empty", series_id)
    return missing


def build_monthly_panel(
    spark: SparkSession, root: str, out: str, as_of: dt.date = AS_OF, mode: str = "errorifexists"
) -> DataFrame:
    """Ingest job: report each catalog series, then write the monthly panel to ``out``/panel.

    ``mode="overwrite"`` replaces a panel stored there before.
    """
    tables = Tables(spark, root)
    report = write_table(
        ingest_report(tables.series_catalog, tables.observations, tables.market_bars), f"{out}/ingest_report", mode
    )
    report_missing_series(report)
    return write_table(panel_from_tables(tables, as_of=as_of), f"{out}/panel", mode)


def build_enriched_panel(
    spark: SparkSession, panel_path: str, out: str, rules: RegimeRules = RegimeRules(), mode: str = "errorifexists"
) -> DataFrame:
    """Feature job: read the stored monthly panel and write the enriched panel to ``out``.

    ``mode="overwrite"`` replaces an enriched panel stored there before.
    """
    panel = spark.read.parquet(panel_path)
    return write_table(enrich_panel(panel, rules), out, mode)


def monthly_panel_build(spark: SparkSession, root: str) -> DataFrame:
    """Landed observations and yield bars to the stored monthly panel (in a folder of this run)."""
    return build_monthly_panel(spark, root, workspace(spark, "monthly_panel"), mode="overwrite")


def feature_panel_build(spark: SparkSession, root: str) -> DataFrame:
    """Stored monthly panel to the stored enriched panel."""
    out = workspace(spark, "feature_panel")
    build_monthly_panel(spark, root, out, mode="overwrite")
    return build_enriched_panel(spark, f"{out}/panel", f"{out}/enriched", mode="overwrite")


def current_regime_slice(spark: SparkSession, root: str) -> DataFrame:
    """Each economy's latest month with its rule regime, CPI and GDP rates and inversion run."""
    from regimeframe.operators.profile import latest_row

    enriched = enriched_from_tables(Tables(spark, root))
    return latest_row(enriched).select(ENTITY, PERIOD, "regime", "cpi_yoy", "gdp_yoy", "inversion_duration")
