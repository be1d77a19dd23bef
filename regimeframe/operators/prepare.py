"""The model matrix: feature selection, sparse rows, exact medians, scaling, split and labels.

Statistics are pooled over all entities by default. They reach the driver only as a handful
of numbers per feature, like the parameters of a fitted scaler, and are applied as literals.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, MODEL_FEATURES, PERIOD, SPLIT_DATE
from regimeframe.operators.profile import melt

log = logging.getLogger(__name__)


def present_features(enriched: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> list[str]:
    """The features that hold a value in at least one row; warns about each one left out."""
    counts = enriched.agg(*[F.count(c).alias(c) for c in features]).first()
    kept = [f for f in features if counts[f] > 0]
    for f in features:
        if f not in kept:
            log.warning("feature %s has no value in any row and is left out of the matrix", f)
    return kept


def sparse_threshold(n_features: int) -> int:
    """Rows need at least floor(0.7 * n) features: 16 of 23."""
    return int(0.7 * n_features)


def drop_sparse_rows(enriched: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add n_present, threshold and kept to every enriched row."""
    threshold = sparse_threshold(len(features))
    n_present = sum((F.col(f).isNotNull().cast("int") for f in features), F.lit(0))
    return enriched.withColumns(
        {
            "n_present": n_present.cast("int"),
            "threshold": F.lit(threshold).cast("int"),
            "kept": n_present >= F.lit(threshold),
        }
    )


def kept_rows(enriched: DataFrame, features: Sequence[str]) -> DataFrame:
    """Enriched rows with enough features, the features as doubles."""
    marked = drop_sparse_rows(enriched, features)
    return marked.filter("kept").select(
        ENTITY, PERIOD, *[F.col(f).cast("double").alias(f) for f in features], "regime"
    )


def _long_features(rows: DataFrame, features: Sequence[str], keys: Iterable[str] = ()) -> DataFrame:
    return melt(rows, list(keys), [(f, {"value": F.col(f)}) for f in features], name_col="feature")


def _brackets(long: DataFrame, margin: float, accuracy: int) -> list[tuple]:
    """(feature, n, n_missing, lo, hi) with [lo, hi] the approximate quantiles 0.5 -/+ margin."""
    sketch = long.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.percentile_approx(
            "value", F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin))), accuracy
        ).alias("_b"),
    )
    return [
        (r.feature, r.n, r.n_missing, None if r._b is None else r._b[0], None if r._b is None else r._b[1])
        for r in sketch.collect()
    ]


def ranked_values(long: DataFrame) -> DataFrame:
    """Distinct values of each feature with the rank of their last occurrence."""
    counted = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("last_rank", F.sum("n").over(Window.partitionBy("feature").orderBy("value")))


def exact_medians(rows: DataFrame, features: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact median and missing count of each feature, pooled over all rows.

    An approximate quantile sketch brackets the two middle ranks; only the values inside the
    bracket (about 6 / accuracy of them) are ranked exactly. Equal values are counted before
    they are ranked, so values that fill most rows don't meet in one task.
    The sketch's rank error bound keeps the middle inside the bracket; should a bracket miss
    anyway, it is widened and the check repeated, up to the full range of the feature.
    Returns (feature, ordinal, median, n_missing).
    """
    spark = rows.sparkSession
    long = _long_features(rows, features)
    present = long.filter(F.col("value").isNotNull())
    margins = [3.0 / accuracy, 24.0 / accuracy, 192.0 / accuracy, 0.5]
    for margin in margins:
        brackets = _brackets(long, margin, accuracy)
        # One row per feature: small enough to bring back and broadcast as a literal table.
        limits = spark.createDataFrame(
            [(f, lo, hi) for f, _n, _m, lo, hi in brackets], "feature string, lo double, hi double"
        )
        bounded = present.join(F.broadcast(limits), "feature")
        inside = (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
        counts = {
            r.feature: (r.below, r.inside)
            for r in bounded.groupBy("feature")
            .agg(F.count_if(F.col("value") < F.col("lo")).alias("below"), F.count_if(inside).alias("inside"))
            .collect()
        }
        checked_rows, missed = [], []
        for feature, n, n_missing, _lo, _hi in brackets:
            below, within = counts.get(feature, (0, 0))
            k1, k2 = (n + 1) // 2, n // 2 + 1
            if n > 0 and not (below < k1 and below + within >= k2):
                missed.append(feature)
            checked_rows.append((feature, n_missing, below, k1, k2))
        if not missed:
            break
        log.warning("median bracket missed for %s; widening it", missed)
    checked = spark.createDataFrame(checked_rows, "feature string, n_missing long, below long, k1 long, k2 long")

    ranked = ranked_values(bounded.filter(inside)).join(F.broadcast(checked.select("feature", "below", "k1", "k2")), "feature")
    last = F.col("last_rank") + F.col("below")
    middle = ranked.groupBy("feature").agg(
        ((F.min(F.when(last >= F.col("k1"), F.col("value"))) + F.min(F.when(last >= F.col("k2"), F.col("value")))) / 2.0).alias(
            "median"
        )
    )
    ordinals = F.create_map(*[x for i, f in enumerate(features, 1) for x in (F.lit(f), F.lit(i))])
    return checked.join(middle, "feature", "left").select(
        "feature",
        ordinals[F.col("feature")].cast("int").alias("ordinal"),
        F.col("median").cast("double").alias("median"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
    )


def approx_medians(rows: DataFrame, features: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate median (rank within n / accuracy of the middle) and exact missing count."""
    long = _long_features(rows, features)
    return long.groupBy("feature").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median_approx"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("n_missing"),
    )


@dataclass(frozen=True)
class Scaling:
    """Fitted fill and scaling statistics of each feature: median, mean, population deviation."""

    features: tuple[str, ...]
    median: dict
    mean: dict
    stddev: dict

    def table(self, spark) -> DataFrame:
        rows = [(f, i, self.median[f], self.mean[f], self.stddev[f]) for i, f in enumerate(self.features, 1)]
        return spark.createDataFrame(rows, "feature string, ordinal int, median double, mean double, stddev double")

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaling:
        """The statistics written by :meth:`table`; one row per feature."""
        rows = table.orderBy("ordinal").collect()
        columns = ({r.feature: r[name] for r in rows} for name in ("median", "mean", "stddev"))
        return cls(tuple(r.feature for r in rows), *columns)


def _filled(f: str, median) -> F.Column:
    return F.coalesce(F.col(f), F.lit(median).cast("double")) if median is not None else F.col(f)


def fit_scaling(rows: DataFrame, features: Sequence[str]) -> Scaling:
    """Exact medians over ``rows``, then mean and population deviation of the filled columns."""
    medians = {r.feature: r.median for r in exact_medians(rows, features).collect()}
    moments = rows.agg(
        *[F.avg(_filled(f, medians.get(f))).alias(f"m_{f}") for f in features],
        *[F.stddev_pop(_filled(f, medians.get(f))).alias(f"s_{f}") for f in features],
    ).first()
    return Scaling(
        tuple(features),
        {f: medians.get(f) for f in features},
        {f: moments[f"m_{f}"] for f in features},
        {f: moments[f"s_{f}"] for f in features},
    )


def apply_scaling(rows: DataFrame, scaling: Scaling, keep: Sequence[str] = ("regime",)) -> DataFrame:
    """Fill nulls with the median, then (x - mean) / deviation; 0 where the deviation is 0 or unknown."""
    out = []
    for f in scaling.features:
        std = scaling.stddev[f]
        if std is None or std == 0 or scaling.mean[f] is None:
            out.append(F.lit(0.0).alias(f))
        else:
            x = _filled(f, scaling.median[f])
            scaled = (x - F.lit(float(scaling.mean[f]))) / F.lit(float(std))
            out.append(F.coalesce(scaled, F.lit(0.0)).alias(f))
    return rows.select(ENTITY, PERIOD, *out, *keep)


def entity_statistics(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per entity and feature: exact median, then mean and population deviation of the filled column.

    Groups are one entity's months, so the exact median stays bounded by the calendar length.
    """
    long = _long_features(rows, features, keys=[ENTITY])
    med = long.groupBy(ENTITY, "feature").agg(F.median("value").alias("median"))
    filled = long.join(med, [ENTITY, "feature"]).withColumn("_x", F.coalesce("value", "median"))
    return filled.groupBy(ENTITY, "feature").agg(
        F.first("median").alias("median"),
        F.avg("_x").alias("mean"),
        F.stddev_pop("_x").alias("stddev"),
    )


def scale_by_entity(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill and standardise each entity's features with that entity's own statistics.

    Exact median, then mean and population deviation of the filled column, all as windows
    over the entity, so the matrix keeps one shuffle and needs no join. A feature without
    values or with zero deviation in an entity scales to 0.
    """
    whole = Window.partitionBy(ENTITY)
    with_medians = rows.withColumns({f"_m_{f}": F.median(f).over(whole) for f in features})
    filled = with_medians.withColumns({f"_x_{f}": F.coalesce(F.col(f), F.col(f"_m_{f}")) for f in features})
    stats = filled.withColumns(
        {
            **{f"_a_{f}": F.avg(f"_x_{f}").over(whole) for f in features},
            **{f"_s_{f}": F.stddev_pop(f"_x_{f}").over(whole) for f in features},
        }
    )
    scaled = []
    for f in features:
        std = F.col(f"_s_{f}")
        value = F.coalesce((F.col(f"_x_{f}") - F.col(f"_a_{f}")) / std, F.lit(0.0))
        scaled.append(F.when(std.isNull() | (std == 0), F.lit(0.0)).otherwise(value).alias(f))
    return stats.select(ENTITY, PERIOD, *scaled, "regime")


def time_split(matrix: DataFrame, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """Add split: 'train' before the split date, 'test' on or after it."""
    return matrix.withColumn(
        "split", F.when(F.col(PERIOD) < F.lit(split_date), "train").otherwise("test")
    )


def split_counts(matrix: DataFrame, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """Rows and entities per (split, regime)."""
    return (
        time_split(matrix, split_date)
        .groupBy("split", "regime")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(ENTITY).alias("n_entities"))
    )


def encode_labels(matrix: DataFrame, label: str = "regime") -> DataFrame:
    """Distinct labels coded from 0 in ascending byte order, with their row counts.

    The label set is tiny, so the codes come from sorting one collected list of (label, count)
    pairs instead of a global window.
    """
    counts = matrix.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    ordered = counts.agg(F.sort_array(F.collect_list(F.struct(label, "n_rows"))).alias("_l"))
    return ordered.select(F.posexplode("_l").alias("code", "_e")).select(
        F.col(f"_e.{label}").alias(label), F.col("code").cast("int"), F.col("_e.n_rows").cast("bigint").alias("n_rows")
    )
