"""Model-matrix jobs: which rows enter, the fill and scaling statistics, and the matrix itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, MODEL_FEATURES, PERIOD, SPLIT_DATE
from regimeframe.operators import analogues, prepare
from regimeframe.plans.panel import enriched_from_tables, write_table
from regimeframe.sources.tables import Tables, materialize, workspace


def matrix_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """The enriched panel, checkpointed because several statistics jobs read it, and the
    model features present in it."""
    enriched = materialize(enriched_from_tables(Tables(spark, root)))
    return enriched, prepare.present_features(enriched, MODEL_FEATURES)


def build_matrix(
    enriched: DataFrame, features: list[str], fit_before: dt.date | None = None
) -> tuple[DataFrame, prepare.Scaling]:
    """Keep rows with enough features, fill with medians and standardise.

    Statistics come from all kept rows, or only from those before ``fit_before``, so that
    hold-out months do not leak into the training statistics.
    """
    kept = prepare.kept_rows(enriched, features)
    basis = kept if fit_before is None else kept.filter(F.col(PERIOD) < F.lit(fit_before))
    scaling = prepare.fit_scaling(basis, features)
    return prepare.apply_scaling(kept, scaling), scaling


def with_all_features(matrix: DataFrame) -> DataFrame:
    """The matrix with every model feature in order; one left out for want of values is null in every row."""
    missing = F.lit(None).cast("double")
    features = [F.col(f) if f in matrix.columns else missing.alias(f) for f in MODEL_FEATURES]
    return matrix.select(ENTITY, PERIOD, *features, "regime")


def filled_features(matrix: DataFrame) -> list[str]:
    """The matrix columns that hold values; a scaled feature has one in every row or in none."""
    names = [c for c in matrix.columns if c not in (ENTITY, PERIOD, "regime")]
    first = matrix.first()
    return [c for c in names if first is None or first[c] is not None]


def matrix_rows(spark: SparkSession, root: str) -> DataFrame:
    """(entity, period, regime) of the rows that enter the model matrix, without scaling."""
    enriched, features = matrix_inputs(spark, root)
    return prepare.kept_rows(enriched, features).select(ENTITY, PERIOD, "regime")


def drop_sparse_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whether each economy-month has enough features to enter the model matrix."""
    enriched, features = matrix_inputs(spark, root)
    return prepare.drop_sparse_rows(enriched, features).select(ENTITY, PERIOD, "n_present", "threshold", "kept")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and missing count of each model feature over the kept rows."""
    enriched, features = matrix_inputs(spark, root)
    return prepare.exact_medians(prepare.kept_rows(enriched, features), features)


def impute_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians of the model features, for panels too large for exact ones."""
    enriched, features = matrix_inputs(spark, root)
    return prepare.approx_medians(prepare.kept_rows(enriched, features), features)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population deviation of each median-filled feature over the kept rows."""
    enriched, features = matrix_inputs(spark, root)
    scaling = prepare.fit_scaling(prepare.kept_rows(enriched, features), features)
    return scaling.table(spark).select("feature", "mean", "stddev")


def standardize_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Median, mean and population deviation per economy and feature over its own kept rows."""
    enriched, features = matrix_inputs(spark, root)
    return prepare.entity_statistics(prepare.kept_rows(enriched, features), features)


def write_matrix(enriched: DataFrame, out: str, fit_before: dt.date | None = None) -> DataFrame:
    """Build the matrix of a stored enriched panel and write it with its statistics to ``out``."""
    matrix, scaling = build_matrix(enriched, prepare.present_features(enriched, MODEL_FEATURES), fit_before)
    scaling.table(enriched.sparkSession).write.parquet(f"{out}/statistics")
    return write_table(with_all_features(matrix), f"{out}/matrix")


def feature_matrix(spark: SparkSession, root: str, out: str | None = None, fit_before: dt.date | None = None) -> DataFrame:
    """Build the matrix, keep its statistics table next to it and return the stored matrix."""
    enriched, _ = matrix_inputs(spark, root)
    return write_matrix(enriched, out or workspace(spark, "feature_matrix"), fit_before)


def feature_matrix_build(spark: SparkSession, root: str) -> DataFrame:
    """The model matrix with statistics fitted on all kept rows."""
    return feature_matrix(spark, root)


def feature_matrix_fit_before(spark: SparkSession, root: str, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """The model matrix with statistics fitted only on rows before the split date."""
    return feature_matrix(spark, root, fit_before=split_date)


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Training and hold-out label counts of the model matrix."""
    return prepare.split_counts(matrix_rows(spark, root))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of the regime labels in the model matrix."""
    return prepare.encode_labels(matrix_rows(spark, root))


def feature_matrix_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """The model matrix with every economy filled and scaled by its own statistics."""
    enriched, features = matrix_inputs(spark, root)
    return prepare.scale_by_entity(prepare.kept_rows(enriched, features), features)


def regime_analogues(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The past months, in any economy, that most resemble each economy's current month."""
    matrix = feature_matrix(spark, root)
    return analogues.regime_analogues(matrix, filled_features(matrix), k)
