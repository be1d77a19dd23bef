"""Monthly alignment: last value per month, yield closes, the gap-free calendar and the panel."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.config import AS_OF, ENTITY, OBSERVATION_COLUMNS, PERIOD, START, YIELD_COLUMNS
from regimeframe.functions import utc_month_start, utc_timestamp
from regimeframe.operators.ingest import valid_observations


def _latest(value: str, order: tuple[str, str], name: str | None = None):
    """``value`` of the row with the greatest ``order`` tuple; rows of other series are skipped."""
    key = F.struct(*order)
    if name is not None:
        key = F.when(F.col("name") == name, key)
    return F.max_by(F.col(value), key)


def resample_last(valid: DataFrame) -> DataFrame:
    """Last value per (entity, series, UTC month), a later revision winning ties on obs_ts.

    ``valid`` comes from :func:`valid_observations`. n_obs counts distinct deliveries.
    """
    return (
        valid.withColumn(PERIOD, utc_month_start("obs_ts"))
        .groupBy(ENTITY, "name", PERIOD)
        .agg(
            _latest("value", ("obs_ts", "seq")).alias("value"),
            F.count_distinct("seq").alias("n_obs"),
        )
    )


def complete_calendar(valid: DataFrame) -> DataFrame:
    """Every month from each entity's first to its last month of valid data.

    n_series counts the series with a valid row in the month; months that only the calendar
    adds have 0.
    """
    months = valid.select(ENTITY, "name", utc_month_start("obs_ts").alias(PERIOD)).distinct()
    per_month = months.groupBy(ENTITY, PERIOD).agg(F.count(F.lit(1)).cast("int").alias("n_series"))
    return fill_calendar(per_month, ["n_series"], fill={"n_series": 0}).select(ENTITY, PERIOD, "n_series")


def months_before(day: dt.date, months: int) -> dt.date:
    """The same day of an earlier month, or that month's last day if it is shorter."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def yield_bars(
    bars: DataFrame,
    catalog: DataFrame,
    as_of: dt.date = AS_OF,
    lookback_months: int = 60,
) -> DataFrame:
    """Usable yield bars named by the catalog: non-null close, bar_ts within the look-back."""
    since = months_before(as_of, lookback_months)
    names = (
        catalog.filter(F.col("kind") == "yield").select(F.col("series_id").alias("ticker"), "name")
    )
    return (
        bars.filter(F.col("close").isNotNull() & (F.col("bar_ts") >= utc_timestamp(since)))
        .join(names, "ticker")
        .select(ENTITY, "name", "bar_ts", "seq", "close")
    )


def yield_closes_monthly(bars: DataFrame, catalog: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One close per (entity, maturity, month): the bar with the greatest (bar_ts, seq).

    A partial bar stamped late in a month therefore wins over the month-start bar.
    """
    return (
        yield_bars(bars, catalog, as_of)
        .withColumn(PERIOD, utc_month_start("bar_ts"))
        .groupBy(ENTITY, "name", PERIOD)
        .agg(_latest("close", ("bar_ts", "seq")).alias("close"))
    )


def fill_calendar(
    cells: DataFrame, columns: list[str], flag: str | None = None, fill: dict | None = None
) -> DataFrame:
    """Complete each entity's months with no gap, without a join.

    ``cells`` holds one row per (entity, month) with data. When ``flag`` names a boolean
    column, the calendar spans only the months where it is true and other months outside that
    span are dropped. Missing months between consecutive rows are generated from
    ``sequence()`` in the same per-entity window; their columns are null, or the literal
    given in ``fill``.
    """
    fill = fill or {}
    w = Window.partitionBy(ENTITY).orderBy(PERIOD)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = cells
    if flag is not None:
        rows = rows.withColumns(
            {
                "_lo": F.min(F.when(F.col(flag), F.col(PERIOD))).over(whole),
                "_hi": F.max(F.when(F.col(flag), F.col(PERIOD))).over(whole),
            }
        ).filter(F.col(PERIOD).between(F.col("_lo"), F.col("_hi")))
    schema = {f.name: f.dataType for f in cells.schema.fields}
    rows = rows.withColumn("_next", F.lead(PERIOD).over(w))
    nxt = F.col("_next")
    gap_months = F.when(
        nxt > F.add_months(PERIOD, 1),
        F.sequence(F.add_months(PERIOD, 1), F.add_months(nxt, -1), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
    this = F.struct(F.col(PERIOD).alias(PERIOD), *[F.col(c).alias(c) for c in columns])
    gaps = F.transform(
        gap_months,
        lambda d: F.struct(
            d.alias(PERIOD), *[F.lit(fill.get(c)).cast(schema[c]).alias(c) for c in columns]
        ),
    )
    return rows.select(ENTITY, F.inline(F.concat(F.array(this), gaps)))


def monthly_panel(
    observations: DataFrame,
    bars: DataFrame | None,
    catalog: DataFrame,
    start: dt.datetime | dt.date | None = START,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """The monthly panel: one row per entity and calendar month, one column per series.

    The calendar runs from each entity's first to its last month holding any observation;
    empty months stay null. Yield closes attach by (entity, month); yield months outside the
    calendar are dropped. Without ``bars`` the panel has only the observation columns.

    Observations and bars go through one aggregation keyed by (entity, month) that resamples
    and pivots at once, and one per-entity window that trims and completes the calendar, so
    the raw tables are scanned once and nothing is joined.
    """
    columns = list(OBSERVATION_COLUMNS)
    rows = valid_observations(observations, catalog, start).select(
        ENTITY, "name", F.col("obs_ts").alias("_ts"), "seq", "value", F.lit(True).alias("_obs")
    )
    if bars is not None:
        closes = yield_bars(bars, catalog, as_of).select(
            ENTITY, "name", F.col("bar_ts").alias("_ts"), "seq", F.col("close").alias("value"), F.lit(False).alias("_obs")
        )
        rows = rows.unionByName(closes)
        columns += list(YIELD_COLUMNS)
    cells = (
        rows.withColumn(PERIOD, utc_month_start("_ts"))
        .groupBy(ENTITY, PERIOD)
        .agg(
            *[_latest("value", ("_ts", "seq"), c).alias(c) for c in columns],
            F.max("_obs").alias("_has_obs"),
        )
    )
    return fill_calendar(cells, columns, flag="_has_obs").select(ENTITY, PERIOD, *columns)
