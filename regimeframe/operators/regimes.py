"""Regime counts and memberships over the enriched panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PERIOD, REGIMES


def regime_distribution(enriched: DataFrame) -> DataFrame:
    """Months per regime over all entities, with share and rank (ties by name).

    The per-regime counts are few, so rank and share come from one sorted list rather than a
    window over the whole table.
    """
    counts = enriched.groupBy("regime").agg(F.count(F.lit(1)).alias("n_months"))
    ordered = counts.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n_months")).alias("_neg"), "regime", "n_months"))).alias("_l"),
        F.sum("n_months").alias("_total"),
    )
    return ordered.select(F.posexplode("_l").alias("_pos", "_e"), "_total").select(
        F.col("_e.regime").alias("regime"),
        F.col("_e.n_months").cast("bigint").alias("n_months"),
        (F.col("_e.n_months") / F.col("_total")).alias("share"),
        (F.col("_pos") + 1).cast("int").alias("rank"),
    )


def regime_members(enriched: DataFrame) -> DataFrame:
    """Per entity and regime: the months with that label, ascending."""
    return enriched.groupBy(ENTITY, "regime").agg(
        F.sort_array(F.collect_set(PERIOD)).alias("months")
    ).withColumn("n_months", F.size("months").cast("int"))


def current_regime_distribution(current: DataFrame) -> DataFrame:
    """Entities per current regime, their share and the latest period among them."""
    counts = current.groupBy("regime").agg(
        F.count(F.lit(1)).alias("n_entities"), F.max(PERIOD).alias("latest_period")
    )
    listed = counts.agg(
        F.collect_list(F.struct("regime", "n_entities", "latest_period")).alias("_l"),
        F.sum("n_entities").alias("_total"),
    )
    return listed.select(F.explode("_l").alias("_e"), "_total").select(
        F.col("_e.regime").alias("regime"),
        F.col("_e.n_entities").cast("bigint").alias("n_entities"),
        (F.col("_e.n_entities") / F.col("_total")).alias("share"),
        F.col("_e.latest_period").alias("latest_period"),
    )


def regime_by_group(enriched: DataFrame, economies: DataFrame) -> DataFrame:
    """Share of months in each regime per economy kind and region (a null region is a group).

    Months are counted per entity first, so the join with the economies table carries at
    most four rows per entity instead of every month.
    """
    per_entity = enriched.groupBy(ENTITY, "regime").agg(F.count(F.lit(1)).alias("_n"))
    groups = economies.select(ENTITY, "kind", "region")
    joined = per_entity.join(groups, ENTITY)
    counts = joined.groupBy("kind", "region", "regime").agg(F.sum("_n").alias("n_months"))
    group_total = F.sum("n_months").over(Window.partitionBy("kind", "region"))
    return counts.select(
        "kind",
        "region",
        "regime",
        F.col("n_months").cast("bigint"),
        (F.col("n_months") / group_total).alias("share"),
    )


def regime_mix_levels(enriched: DataFrame, economies: DataFrame) -> DataFrame:
    """Months per regime at every level of economy kind, region and currency, up to the grand total.

    ``totalled`` names the columns that a row adds up over, so that a null region is told apart
    from all regions. Months are counted per entity before the join, as in :func:`regime_by_group`.
    """
    levels = ("kind", "region", "currency")
    per_entity = enriched.groupBy(ENTITY).agg(*[F.count_if(F.col("regime") == r).alias(r.lower()) for r in REGIMES])
    joined = per_entity.join(economies.select(ENTITY, *levels), ENTITY)
    totalled = F.concat_ws(",", *[F.when(F.grouping(c) == 1, c) for c in levels])
    counts = [F.sum(r.lower()).alias(r.lower()) for r in REGIMES]
    return joined.cube(*levels).agg(totalled.alias("totalled"), F.count(F.lit(1)).alias("n_economies"), *counts)


def regime_transitions(enriched: DataFrame) -> DataFrame:
    """Month-to-month regime changes over all entities: how often each regime follows another.

    n_transitions counts consecutive month pairs (from_regime, to_regime) within an entity,
    staying put included; share is that count over all pairs leaving from_regime, the
    empirical transition probability.
    """
    w = Window.partitionBy(ENTITY).orderBy(PERIOD)
    pairs = enriched.select(F.lag("regime").over(w).alias("from_regime"), F.col("regime").alias("to_regime")).filter(
        F.col("from_regime").isNotNull()
    )
    counts = pairs.groupBy("from_regime", "to_regime").agg(F.count(F.lit(1)).alias("n_transitions"))
    leaving = F.sum("n_transitions").over(Window.partitionBy("from_regime"))
    return counts.select(
        "from_regime",
        "to_regime",
        F.col("n_transitions").cast("bigint"),
        (F.col("n_transitions") / leaving).alias("share"),
    )


def regime_spells(enriched: DataFrame) -> DataFrame:
    """Uninterrupted runs of one regime per entity: start, end and length in months.

    A spell starts where the label differs from the previous month's; the running count of
    starts numbers the spells, so no self-join is needed.
    """
    w = Window.partitionBy(ENTITY).orderBy(PERIOD)
    marked = enriched.select(
        ENTITY,
        PERIOD,
        "regime",
        F.coalesce(F.lag("regime").over(w) != F.col("regime"), F.lit(True)).cast("int").alias("_start"),
    )
    numbered = marked.withColumn(
        "spell", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return numbered.groupBy(ENTITY, "spell").agg(
        F.first("regime").alias("regime"),
        F.min(PERIOD).alias("start_period"),
        F.max(PERIOD).alias("end_period"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
    )


def regime_synchrony(labels: DataFrame) -> DataFrame:
    """How widely other entities shared the regime of each spell: at its start, on average and at its peak.

    The share of a month is the fraction of the other entities with a label for it that have the same one, 0 without
    others. Labels are counted once per month and regime, so no spells are compared with each other.
    """
    counts = labels.groupBy(PERIOD, "regime").agg(F.count(F.lit(1)).alias("_same"))
    counts = counts.withColumn("_others", F.sum("_same").over(Window.partitionBy(PERIOD)) - 1)
    share = F.coalesce(F.try_divide(F.col("_same") - 1, F.col("_others")), F.lit(0.0))
    shares = labels.join(counts, [PERIOD, "regime"]).select(ENTITY, PERIOD, "regime", share.alias("share"))
    w = Window.partitionBy(ENTITY).orderBy(PERIOD)
    # A gap in the months ends a spell as a change of regime does.
    follows = (F.lag("regime").over(w) == F.col("regime")) & (F.lag(PERIOD).over(w) == F.add_months(PERIOD, -1))
    numbered = shares.withColumn("_starts", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn("spell", F.sum("_starts").over(w))
    peak = F.max_by(PERIOD, F.struct("share", -F.unix_date(PERIOD)))
    return (
        numbered.groupBy(ENTITY, "spell")
        .agg(
            F.first("regime").alias("regime"),
            F.min(PERIOD).alias("first_month"),
            F.max(PERIOD).alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("n_months"),
            F.min_by("share", PERIOD).alias("share_start"),
            F.avg("share").alias("share_mean"),
            F.max("share").alias("share_peak"),
            peak.alias("peak_month"),
        )
        .drop("spell")
    )
