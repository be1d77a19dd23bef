"""Values at the edges: infinities, very large numbers, leap days and columns of mostly equal values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from regimeframe.functions.numeric import number_text, round_half_even
from regimeframe.operators.align import months_before
from regimeframe.operators.prepare import exact_medians, ranked_values


def test_rounding_keeps_values_too_large_for_decimals(spark):
    values = [math.inf, -math.inf, 1e17, -5e16, 1e300, 10_000_000.125, 2.675, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = [r.y for r in rows.select("i", round_half_even("x", 2).alias("y")).orderBy("i").collect()]
    assert got == [v if v is None or math.isinf(v) else round(v, 2) for v in values]


@pytest.mark.parametrize(("value", "text"), [(1e7, "10000000.0"), (123456789.25, "123456789.25"), (98.3, "98.3"), (-2e8, "-200000000.0"), (math.inf, "Infinity")])
def test_numbers_are_written_as_plain_decimals(spark, value, text):
    assert spark.createDataFrame([(value,)], "x double").select(number_text("x")).first()[0] == text


def test_months_before_a_leap_day():
    assert months_before(dt.date(2024, 2, 29), 60) == dt.date(2019, 2, 28)
    assert months_before(dt.date(2026, 3, 31), 1) == dt.date(2026, 2, 28)
    assert months_before(dt.date(2026, 1, 15), 13) == dt.date(2024, 12, 15)


def test_medians_of_mostly_equal_values(spark):
    rows = spark.range(10_000).select(
        F.when(F.col("id") % 20 == 0, F.col("id").cast("double")).otherwise(0.0).alias("flag"),
        F.when(F.col("id") < 5_000, 1.0).otherwise(2.0).alias("half"),
    )
    assert {r.feature: r.median for r in exact_medians(rows, ["flag", "half"]).collect()} == {"flag": 0.0, "half": 1.5}
    long = rows.select(F.lit("flag").alias("feature"), F.col("flag").alias("value"))
    assert ranked_values(long).count() == 500  # distinct values, not rows, are ranked
