"""Laws of the panel operators: order and partitioning do not matter, entities are independent,
filling is idempotent and later months never change earlier labels."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PERIOD
from regimeframe.operators.align import monthly_panel
from regimeframe.operators.features import enrich_panel
from regimeframe.sources.tables import Tables


def _panel(spark, root, transform=lambda df: df):
    tables = Tables(spark, root)
    obs = transform(tables.observations)
    return monthly_panel(obs, transform(tables.market_bars), tables.series_catalog)


def test_row_order_and_partitioning_do_not_matter(spark, data_root):
    root = os.path.join(data_root, "odd")
    base = sorted(enrich_panel(_panel(spark, root)).collect())
    shuffled = sorted(
        enrich_panel(_panel(spark, root, lambda df: df.orderBy(F.rand(11)).repartition(13))).collect()
    )
    assert base == shuffled


def test_entities_are_independent(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    full = enrich_panel(_panel(spark, root))
    some = full.select(ENTITY).distinct().orderBy(ENTITY).first()[ENTITY]
    alone = enrich_panel(_panel(spark, root, lambda df: df.filter(F.col(ENTITY) == some)))
    assert sorted(alone.collect()) == sorted(full.filter(F.col(ENTITY) == some).collect())


def test_later_months_do_not_change_earlier_labels(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    cut = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
    tables = Tables(spark, root)
    early = enrich_panel(
        monthly_panel(tables.observations.filter(F.col("obs_ts") < F.lit(cut)), None, tables.series_catalog)
    ).select(ENTITY, PERIOD, "regime")
    full = enrich_panel(monthly_panel(tables.observations, None, tables.series_catalog)).select(ENTITY, PERIOD, "regime")
    common = full.join(early.select(ENTITY, PERIOD), [ENTITY, PERIOD], "left_semi")
    assert sorted(common.collect()) == sorted(early.collect())
