"""Regime calls as they were first made: each month's label from what had been loaded by then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PERIOD, START, RegimeRules
from regimeframe.functions import utc_month_start
from regimeframe.operators.align import fill_calendar
from regimeframe.operators.ingest import valid_observations
from regimeframe.operators.rules import label_regimes, regime_label
from regimeframe.operators.windows import period_diff, yoy_change
from regimeframe.sources.tables import materialize

# The panel columns that decide a label.
LABEL_INPUTS = ("cpi_index", "unemployment", "gdp_yoy", "spread_3m10y")
# Load events in one task, on average. Each becomes several sorted rows there, so stored size says little about memory.
TASK_EVENTS = 100_000


def load_events(valid: DataFrame) -> DataFrame:
    """What each monthly refresh newly saw of each economy's months.

    A refresh runs when a month begins and sees what was loaded before. One row per (entity, period, refresh)
    with the latest observation of each label input among those new to it, as (obs_ts, seq, value).
    """
    latest = F.struct("obs_ts", "seq", "value")
    refresh = F.add_months(utc_month_start("loaded_at"), 1)
    return (
        valid.withColumns({PERIOD: utc_month_start("obs_ts"), "refresh": refresh})
        .groupBy(ENTITY, PERIOD, "refresh")
        .agg(*[F.max(F.when(F.col("name") == c, latest)).alias(c) for c in LABEL_INPUTS])
    )


def dealt_by_entity(events: DataFrame) -> DataFrame:
    """The events of whole economies together, in as many partitions as their number asks for."""
    return events.repartition(max(1, -(-events.count() // TASK_EVENTS)), ENTITY)


def first_refreshes(events: DataFrame) -> DataFrame:
    """Every calendar month with the first refresh whose panel spans it, and when its CPI level first came.

    A panel spans a month once it has data at or before it and data at or after it. ``backfilled`` marks months for which
    the earlier data came last: they were added before an economy's history, not after it.
    """
    firsts = events.groupBy(ENTITY, PERIOD).agg(
        F.min("refresh").alias("seen"), F.min(F.when(F.col("cpi_index").isNotNull(), F.col("refresh"))).alias("cpi_seen")
    )
    months = Window.partitionBy(ENTITY).orderBy(PERIOD)
    before = F.min("seen").over(months.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min("seen").over(months.rowsBetween(0, Window.unboundedFollowing))
    spans = fill_calendar(firsts, ["seen", "cpi_seen"]).withColumns({"_before": before, "_after": after})
    return spans.select(
        ENTITY,
        PERIOD,
        "cpi_seen",
        F.greatest("_before", "_after").alias("first_refresh"),
        (F.col("_before") > F.col("_after")).alias("backfilled"),
    )


def carried_levels(months: DataFrame, backs: tuple[int, ...] = (0, 12)) -> DataFrame:
    """The month whose CPI level stood, at a month's first refresh, ``back`` months before that month.

    That is the latest month up to there whose level had arrived. Two facts replace the search by a running
    maximum. Months that extend a panel forward have ever later first refreshes, so a level that can be seen from one of them can be seen
    from all later ones. A backfilled month's refresh is the first to see anything that old, so it sees just the levels that came with it.
    """
    each = months.select("*", F.explode(F.array(*map(F.lit, backs))).alias("back"))
    nothing = F.lit(None).cast("date")
    lane = F.when(F.col("backfilled"), F.col("first_refresh"))
    asked = each.select(
        ENTITY, PERIOD, "back", lane.alias("lane"), F.col("first_refresh").alias("refresh"),
        F.expr(f"add_months({PERIOD}, -back)").alias("at"), nothing.alias("level"),
    )
    came = each.where("cpi_seen is not null").select(
        ENTITY, nothing.alias(PERIOD), "back", F.explode(F.array(nothing, F.col("cpi_seen"))).alias("lane"),
        F.col("cpi_seen").alias("refresh"), nothing.alias("at"), F.col(PERIOD).alias("level"),
    )
    keys = [ENTITY, "back", "lane"]
    # From where on a level can be seen: the first place asked for by a refresh that isn't earlier.
    visible = F.min("at").over(Window.partitionBy(*keys).orderBy(F.desc("refresh")).rangeBetween(Window.unboundedPreceding, 0))
    placed = asked.union(came).withColumn("_visible", visible).where("level is null or _visible is not null")
    at = F.when(F.col("level").isNull(), F.col("at")).otherwise(F.greatest("level", "_visible"))
    latest = F.max("level").over(Window.partitionBy(*keys).orderBy("_at").rangeBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("_at", at).withColumn("level", latest).where(F.col(PERIOD).isNotNull()).select(ENTITY, PERIOD, "refresh", "back", "level")


def first_labels(events: DataFrame, months: DataFrame, rules: RegimeRules = RegimeRules()) -> DataFrame:
    """The label of each month in the panel of its first refresh."""
    own = months.select(
        ENTITY, PERIOD, F.col("first_refresh").alias("refresh"),
        F.inline(F.array(F.struct(F.lit("now").alias("use"), F.col(PERIOD).alias("month")), F.struct(F.lit("quarter").alias("use"), F.add_months(PERIOD, -3).alias("month")))),
    )
    use = F.when(F.col("back") == 0, "level").otherwise("base")
    levels = carried_levels(months).select(ENTITY, PERIOD, "refresh", use.alias("use"), F.col("level").alias("month"))
    known = events.select(ENTITY, F.col(PERIOD).alias("month"), F.col("refresh").alias("_loaded"), *LABEL_INPUTS)
    wanted = own.union(levels).join(known, [ENTITY, "month"], "left")

    def latest(column: str, use: str) -> Column:
        return F.max(F.when((F.col("use") == use) & (F.col("_loaded") <= F.col("refresh")), F.col(column)))["value"]

    inputs = wanted.groupBy(ENTITY, PERIOD, "refresh").agg(
        latest("gdp_yoy", "now").alias("gdp"),
        latest("spread_3m10y", "now").alias("spread"),
        (latest("unemployment", "now") - latest("unemployment", "quarter")).alias("unemp_delta"),
        ((F.try_divide(latest("cpi_index", "level"), latest("cpi_index", "base")) - F.lit(1.0)) * F.lit(100.0)).alias("cpi_yoy"),
    )
    label = regime_label(F.col("gdp"), F.col("cpi_yoy"), F.col("spread"), F.col("unemp_delta"), rules)
    return inputs.select(ENTITY, PERIOD, F.col("refresh").alias("first_refresh"), label.alias("first_regime"))


def call_revisions(
    observations: DataFrame, catalog: DataFrame, rules: RegimeRules = RegimeRules(), start: dt.datetime | dt.date | None = START
) -> DataFrame:
    """Each month's regime when it first appeared in a monthly refresh, and its regime today.

    Observations are reduced once to what each refresh newly saw; every month then takes its inputs as known at its own
    first refresh, so no earlier panel is built again.
    """
    events = materialize(load_events(valid_observations(observations, catalog, start)))
    dealt = dealt_by_entity(events)
    first = first_labels(events, first_refreshes(dealt), rules)
    cells = dealt.groupBy(ENTITY, PERIOD).agg(*[F.max(c)["value"].alias(c) for c in LABEL_INPUTS])
    panel = yoy_change(fill_calendar(cells, list(LABEL_INPUTS)), (("cpi_index", "cpi_yoy"),))
    today = label_regimes(period_diff(panel), rules).select(ENTITY, PERIOD, F.col("regime").alias("current_regime"))
    changed = F.col("first_regime") != F.col("current_regime")
    return first.join(today, [ENTITY, PERIOD]).withColumn("changed", changed)
