"""Exchange jobs: the panel as CSV and predictions as JSON, each read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PANEL_COLUMNS, PERIOD
from regimeframe.functions import utc_timestamp
from regimeframe.operators import merge, scores
from regimeframe.operators.ingest import valid_observations
from regimeframe.plans.panel import panel_from_tables
from regimeframe.sources import exchange
from regimeframe.sources.tables import Tables, bucket_of, materialize, read_bucketed, upsert, workspace


def panel_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly panel as CSV and return it read back with a positional schema."""
    out = workspace(spark, "panel_csv")
    exchange.write_panel_csv(panel_from_tables(Tables(spark, root)), f"{out}/panel_csv", mode="overwrite")
    return exchange.read_panel_csv(spark, f"{out}/panel_csv", exchange.panel_schema(list(PANEL_COLUMNS)))


def prediction_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Write each economy's current prediction as JSON and return the documents read back."""
    out = workspace(spark, "prediction_json")
    exchange.write_predictions_json(scores.current_prediction(Tables(spark, root).model_scores), f"{out}/predictions")
    return exchange.read_predictions_json(spark, f"{out}/predictions")


CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def merge_observation_batch(
    spark: SparkSession, panel_table: str, cell_table: str, batch: DataFrame, buckets: int = 64
) -> DataFrame:
    """Merge a batch of valid observations into a stored panel and its cell-winner table.

    Work is proportional to the batch and the rows of the entities it touches: the batch is
    reduced to cell winners, compared with the stored winners of its buckets, and only the
    touched entities' panel rows are rebuilt, compared and upserted. Returns the changed rows.
    """
    batch_cells = merge.cell_winners(batch)
    touched = [r.bucket for r in batch_cells.select(bucket_of(ENTITY, buckets).alias("bucket")).distinct().collect()]
    stored_cells = read_bucketed(spark, cell_table, batch_cells.schema, touched)
    changed = materialize(merge.newer_cells(batch_cells, stored_cells))
    current = read_bucketed(spark, panel_table, merge.panel_from_cells(batch_cells).schema, touched)
    new_rows = merge.rows_with_changes(current, changed)
    changes = materialize(merge.row_changes(new_rows, current))
    upsert(spark, panel_table, changes.drop("action"), [ENTITY, PERIOD], ENTITY, buckets)
    upsert(spark, cell_table, changed, merge.CELL_KEY, ENTITY, buckets)
    return changes


def panel_revision_merge(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Merge observations loaded on or after ``cutoff`` into the panel stored before it.

    The stored panel and its cell winners are first built from the rows loaded before the
    cutoff, as an earlier run would have left them; the later rows are then merged as one
    batch. Returns the inserted and updated rows.
    """
    tables = Tables(spark, root)
    out = workspace(spark, "panel_revision")
    valid = valid_observations(tables.observations, tables.series_catalog)
    loaded_before = F.col("loaded_at") < utc_timestamp(cutoff)
    earlier = materialize(merge.cell_winners(valid.filter(loaded_before)))
    panel_table, cell_table = f"{out}/panel", f"{out}/cells"
    upsert(spark, cell_table, earlier, merge.CELL_KEY, ENTITY)
    upsert(spark, panel_table, merge.panel_from_cells(earlier), [ENTITY, PERIOD], ENTITY)
    return merge_observation_batch(spark, panel_table, cell_table, valid.filter(~loaded_before))
