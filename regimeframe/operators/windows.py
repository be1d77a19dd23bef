"""Per-entity time-series windows over the gap-free monthly calendar.

Offsets count rows, so they equal months only on a gap-free calendar, which
:func:`regimeframe.operators.align.monthly_panel` guarantees. Every window shares the
specification ``partitionBy(entity).orderBy(period)``, so Spark sorts each entity once and
stacks the window operators on a single shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, LAGGED_SIGNALS, LAGS, LEVEL_TO_RATE, PERIOD


def by_entity(keys: Iterable[str] = (ENTITY,)):
    return Window.partitionBy(*keys).orderBy(PERIOD)


def running(keys: Iterable[str] = (ENTITY,)):
    return by_entity(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def carried(col: str, keys: Iterable[str] = (ENTITY,)) -> Column:
    """The latest non-null value at or before this row; leading gaps stay null."""
    return F.last(col, ignorenulls=True).over(running(keys))


def forward_fill(df: DataFrame, columns: Iterable[str], keys: Iterable[str] = (ENTITY,)) -> DataFrame:
    """Carry each column's last known value forward within the entity, without limit."""
    keys = tuple(keys)
    return df.withColumns({c: carried(c, keys) for c in columns})


def yoy_change(
    df: DataFrame,
    levels: Iterable[tuple[str, str]] = LEVEL_TO_RATE,
    periods: int = 12,
    keep_levels: bool = False,
) -> DataFrame:
    """Year-on-year percent change of price levels, on levels carried forward first.

    Rate = (f_t / f_(t-12) - 1) * 100 in doubles, in that order; null without a level 12 rows
    back or when that level is 0.
    """
    levels = tuple(levels)
    w = by_entity()
    filled = df.withColumns({f"_f_{lv}": carried(lv) for lv, _ in levels})
    rates = {
        rate: (F.try_divide(F.col(f"_f_{lv}"), F.lag(f"_f_{lv}", periods).over(w)) - F.lit(1.0))
        * F.lit(100.0)
        for lv, rate in levels
    }
    out = filled.withColumns(rates).drop(*[f"_f_{lv}" for lv, _ in levels])
    return out if keep_levels else out.drop(*[lv for lv, _ in levels])


def period_diff(df: DataFrame, col: str = "unemployment", periods: int = 3, name: str = "unemp_delta") -> DataFrame:
    """Change from the row ``periods`` back, without filling; null if either value is."""
    return df.withColumn(name, F.col(col) - F.lag(col, periods).over(by_entity()))


def add_lags(
    df: DataFrame, columns: Iterable[str] = LAGGED_SIGNALS, lags: Iterable[int] = LAGS
) -> DataFrame:
    """Add ``{col}_lag{n}``: the value ``n`` rows earlier in the same entity, unfilled."""
    w = by_entity()
    return df.withColumns({f"{c}_lag{n}": F.lag(c, n).over(w) for c in columns for n in lags})


def inversion_duration(df: DataFrame, spread: str = "spread_3m10y") -> DataFrame:
    """inversion_flag (spread below 0; null or 0 gives 0) and the length of the current run.

    The run length is the row number minus the row number of the latest unflagged row, so
    it needs no iteration: 0 on an unflagged row, the previous run plus one otherwise.
    """
    rn = "_rn"
    flagged = df.withColumn("inversion_flag", F.when(F.col(spread) < 0, 1).otherwise(0)).withColumn(
        rn, F.row_number().over(by_entity())
    )
    last_break = F.max(F.when(F.col("inversion_flag") == 0, F.col(rn))).over(running())
    return flagged.withColumn(
        "inversion_duration", (F.col(rn) - F.coalesce(last_break, F.lit(0))).cast("int")
    ).drop(rn)


def inversion_months(df: DataFrame, spread: str = "spread_3m10y", window: int = 24) -> DataFrame:
    """inverted_24: rows among this one and the previous ``window - 1`` whose carried spread is negative."""
    tail = by_entity().rowsBetween(-(window - 1), Window.currentRow)
    return df.withColumn("_filled_spread", carried(spread)).withColumn(
        "inverted_24", F.count_if(F.col("_filled_spread") < 0).over(tail).cast("int")
    ).drop("_filled_spread")
