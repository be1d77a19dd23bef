"""What was known when a stored model call was made, and what has been revised since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PERIOD, START
from regimeframe.functions import utc_month_start
from regimeframe.operators.ingest import catalog_names, valid_observations
from regimeframe.sources.tables import materialize

_SEEN = ("obs_ts", "seq", "value")
# Spans of 1, 2, 4 ... months; together they reach from the year 1800 to 2141.
_SPAN_SIZES = 12
# Observations and scored series in one task, on average. They are repeated for the spans there.
TASK_ROWS = 200_000


def _month_number(period: Column | str) -> Column:
    return ((F.year(period) - 1800) * 12 + F.month(period) - 1).cast("int")


def first_use(valid: DataFrame, times: DataFrame) -> DataFrame:
    """Observations with ``used_at``: the first of their economy's ``times`` (scored_at) at or after they were loaded.

    Both are laid out by economy and ``month`` of loading, which is kept, so a busy economy spreads over tasks.
    Each month also gets one border row with the first time of later months.
    """
    never = {name: F.lit(None).cast(kind) for name, kind in (("name", "string"), ("obs_ts", "timestamp"), ("seq", "long"), ("value", "double"))}
    loads = valid.select(ENTITY, utc_month_start("loaded_at").alias("month"), F.col("loaded_at").alias("at"), F.lit(None).cast("timestamp").alias("time"), "name", *_SEEN)
    asked = times.select(ENTITY, utc_month_start("scored_at").alias("month"), F.col("scored_at").alias("at"), F.col("scored_at").alias("time"))
    months = loads.select(ENTITY, "month", "time").union(asked.select(ENTITY, "month", "time")).groupBy(ENTITY, "month").agg(F.min("time").alias("first"))
    later = F.min("first").over(Window.partitionBy(ENTITY).orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1))
    borders = months.select(ENTITY, "month", later.alias("time")).where("time is not null").select(ENTITY, "month", F.col("time").alias("at"), "time")
    rows = loads.unionByName(asked.union(borders).withColumns(never))
    following = Window.partitionBy(ENTITY, "month").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("used_at", F.min("time").over(following)).where("name is not null and used_at is not null").select(ENTITY, "month", "name", "used_at", *_SEEN)


def latest_seen(asks: DataFrame, offers: DataFrame, tasks: int) -> DataFrame:
    """The greatest ``seen`` offered to each score and series up to the time ``at``, of the months before its ``number``.

    Rows are dealt by economy and series before they are repeated for every span size, so the repeated ones stay in their task.
    """
    rows = asks.unionByName(offers, allowMissingColumns=True).repartition(tasks, ENTITY, "name")
    spans = rows.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(_SPAN_SIZES - 1))))
    # Months 0 to n - 1 are one span for each binary digit 1 of n, and such spans have even numbers.
    spans = spans.withColumn("span", F.expr(f"shiftright(number, size) - if({PERIOD} is null, 0, 1)")).where("span % 2 = 0")
    so_far = Window.partitionBy(ENTITY, "name", "size", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    answers = spans.withColumn("seen", F.max("seen").over(so_far)).where(f"{PERIOD} is not null and seen is not null")
    return answers.groupBy(ENTITY, PERIOD, "model_version", "scored_at", "name").agg(F.max("seen").alias("seen"))


def known_inputs(
    scores: DataFrame, observations: DataFrame, catalog: DataFrame, start: dt.datetime | dt.date | None = START
) -> DataFrame:
    """For each score and series: the latest observation that had arrived by then, and its value today.

    Only observations up to the end of the scored month count, and of these the one with the greatest (obs_ts, seq).
    Scores of the same economy, month and version count once.

    The months up to the scored one are a few spans of 1, 2, 4 ... months. Within each span, observations and scores are sorted by
    time and a running maximum tells what a score could see there; the best span wins. So no score meets the observations one by one.
    """
    valid = valid_observations(observations, catalog, start)
    calls = materialize(scores.groupBy(ENTITY, PERIOD, "model_version").agg(F.min("scored_at").alias("scored_at")))
    names = [row.name for row in catalog_names(catalog).select("name").distinct().collect()]
    best = F.max(F.struct(*_SEEN)).alias("seen")
    used = first_use(valid, calls.select(ENTITY, "scored_at").distinct())
    # Months of loading stay apart here, so the rows are reduced where they lie.
    reduced = used.groupBy(ENTITY, "month", "name", utc_month_start("obs_ts").alias("observed"), "used_at").agg(best)

    offers = reduced.select(ENTITY, "name", F.col("used_at").alias("at"), "seen", _month_number("observed").alias("number"))
    asks = calls.select(
        "*", F.col("scored_at").alias("at"), (_month_number(PERIOD) + 1).alias("number"), F.explode(F.array(*map(F.lit, names))).alias("name")
    )
    tasks = max(1, -(-(observations.count() + calls.count() * len(names)) // TASK_ROWS))
    found = materialize(latest_seen(asks, offers, tasks))

    keys = [ENTITY, "name", "obs_ts"]
    known = found.where(F.col(ENTITY).isNotNull()).select(
        ENTITY, PERIOD, "model_version", "name", "scored_at", "seen.obs_ts", F.col("seen.seq").alias("known_seq"), F.col("seen.value").alias("known_value")
    )
    # Every score knew what was loaded before the first of them, so only later rows can revise it.
    first_score = calls.select(F.unix_micros(F.min("scored_at"))).first()[0]
    later = valid.where(F.col("loaded_at") > F.timestamp_micros(F.lit(first_score).cast("long")))
    revisions = later.groupBy(keys).agg(F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value"))
    revised = F.col("known_seq").isNull() | (F.col("seq") > F.col("known_seq"))
    latest = F.when(revised, F.col("value")).otherwise(F.col("known_value"))
    return known.join(revisions, keys, "left").withColumn("latest_value", latest).select(
        ENTITY, PERIOD, "model_version", "name", "scored_at", "obs_ts", "known_value", "latest_value",
        (F.col("latest_value") != F.col("known_value")).alias("revised"),
    )
