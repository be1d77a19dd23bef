"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimeframe.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns `id` and `component` for every node of `edges` (columns `a`, `b`).

    `component` is the smallest id that can be reached. Every round joins each node's
    neighbours to the smallest one known, first for larger neighbours and then for smaller
    ones, until the graph consists of stars. Edges stay distributed; each round is
    written to the shared folder. Self-loops, repeated and null edges are ignored.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    stars = staged(
        edges.where("a is not null and b is not null and a <> b").select(a.alias("a"), b.alias("b")).distinct(),
        "component-edges",
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = staged(smaller.union(lowest).distinct(), "component-edges")
    roots = stars.select(F.col("b").alias("id")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        roots.select("id", F.col("id").alias("component"))
    )
