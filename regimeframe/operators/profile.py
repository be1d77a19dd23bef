"""Row selection and profiling of panels: latest rows, tails, latest values, missing counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimeframe.config import ENTITY, PANEL_COLUMNS, PERIOD
from regimeframe.operators.windows import carried


def latest_row(df: DataFrame, keys: Iterable[str] = (ENTITY,)) -> DataFrame:
    """The row with the greatest period of each entity (Spark plans a per-group limit)."""
    w = Window.partitionBy(*keys).orderBy(F.col(PERIOD).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_value(col: str) -> Column:
    """Aggregate: the column's value at the greatest period where it is not null."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(PERIOD)))


def latest_period(col: str) -> Column:
    """Aggregate: the greatest period where the column is not null."""
    return F.max(F.when(F.col(col).isNotNull(), F.col(PERIOD)))


def melt(
    df: DataFrame,
    ids: Iterable[str],
    rows: Iterable[tuple[str, Mapping[str, Column]]],
    name_col: str = "column_name",
) -> DataFrame:
    """Unpivot several value groups at once: one output row per (input row, named group)."""
    entries = [
        F.struct(F.lit(name).alias(name_col), *[c.alias(k) for k, c in fields.items()]) for name, fields in rows
    ]
    return df.select(*ids, F.inline(F.array(*entries)))


def tail_rows(panel: DataFrame, n: int = 6, columns: Iterable[str] = PANEL_COLUMNS) -> DataFrame:
    """Each entity's last ``n`` rows in time order; position 1 is the oldest of them."""
    desc = Window.partitionBy(ENTITY).orderBy(F.col(PERIOD).desc())
    everything = Window.partitionBy(ENTITY)
    kept = panel.withColumn("_rn", F.row_number().over(desc)).filter(F.col("_rn") <= n)
    size = F.count(F.lit(1)).over(everything)
    return kept.select(
        ENTITY, PERIOD, (size - F.col("_rn") + 1).cast("int").alias("position"), *columns
    )


def latest_valid(panel: DataFrame, columns: Iterable[str] = PANEL_COLUMNS) -> DataFrame:
    """Per entity and column: the latest period with a value, the value, and its lag in months.

    One aggregation per entity, then a small unpivot; entities without any value in a column
    get no row for it.
    """
    columns = tuple(columns)
    per_entity = panel.groupBy(ENTITY).agg(
        F.max(PERIOD).alias("_last"),
        *[latest_period(c).alias(f"_p_{c}") for c in columns],
        *[latest_value(c).alias(f"_v_{c}") for c in columns],
    )
    long = melt(
        per_entity,
        [ENTITY, "_last"],
        [(c, {PERIOD: F.col(f"_p_{c}"), "value": F.col(f"_v_{c}")}) for c in columns],
    )
    return long.filter(F.col(PERIOD).isNotNull()).select(
        ENTITY,
        "column_name",
        PERIOD,
        "value",
        F.months_between("_last", PERIOD).cast("int").alias("lag_months"),
    )


def missing_by_entity(panel: DataFrame, columns: Iterable[str] = PANEL_COLUMNS) -> DataFrame:
    """Per entity and column: rows, missing rows and the length of the trailing missing run.

    The calendar has no gaps, so the trailing run is the number of months after the last
    value; one aggregation per entity gives everything.
    """
    columns = tuple(columns)
    per_entity = panel.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(PERIOD).alias("_last"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m_{c}") for c in columns],
        *[latest_period(c).alias(f"_p_{c}") for c in columns],
    )
    long = melt(
        per_entity,
        [ENTITY, "n_rows", "_last"],
        [(c, {"n_missing": F.col(f"_m_{c}"), "_p": F.col(f"_p_{c}")}) for c in columns],
    )
    trailing = F.when(F.col("_p").isNull(), F.col("n_rows")).otherwise(
        F.months_between("_last", "_p").cast("bigint")
    )
    return long.select(
        ENTITY,
        "column_name",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
        trailing.cast("bigint").alias("trailing_missing"),
    )


def null_profile(panel: DataFrame, columns: Iterable[str] = PANEL_COLUMNS) -> DataFrame:
    """Per column: panel rows, missing rows and entities missing the column entirely."""
    per_entity = missing_by_entity(panel, columns)
    return per_entity.groupBy("column_name").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_missing").cast("bigint").alias("n_missing"),
        F.count_if(F.col("n_missing") == F.col("n_rows")).cast("bigint").alias("n_entities_all_missing"),
    )


def trailing_history(
    enriched: DataFrame,
    lookbacks: Mapping[str, int] | None = None,
) -> DataFrame:
    """Recent history per entity and series for charts, values carried forward.

    Rows from the entity's last month minus the series' look-back (inclusive) with a carried
    value. Default look-backs: 5 years for the spreads, 10 for growth, inflation and
    recession probability.
    """
    if lookbacks is None:
        lookbacks = {
            "spread_3m10y": 5,
            "spread_2y10y": 5,
            "gdp_yoy": 10,
            "cpi_yoy": 10,
            "core_cpi_yoy": 10,
            "recession_prob": 10,
        }
    everything = Window.partitionBy(ENTITY)
    filled = enriched.select(
        ENTITY,
        PERIOD,
        F.max(PERIOD).over(everything).alias("_last"),
        *[carried(c).alias(c) for c in lookbacks],
    )
    long = melt(
        filled,
        [ENTITY, PERIOD],
        [
            (c, {"value": F.col(c), "_since": F.add_months("_last", -12 * years)})
            for c, years in lookbacks.items()
        ],
        name_col="series",
    )
    return long.filter((F.col(PERIOD) >= F.col("_since")) & F.col("value").isNotNull()).select(
        ENTITY, "series", PERIOD, "value"
    )
