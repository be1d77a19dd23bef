"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from regimeframe.sources.tables import workspace


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a fresh folder of the shared folder and read it from there.

    The plan before it runs once, its lineage ends, and a lost executor loses nothing of it.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
