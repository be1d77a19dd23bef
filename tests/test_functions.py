"""Column expressions: exact rounding, UTC months, white space and character counts."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from regimeframe.functions import count_char, decimal_text, month_name_year, round_half_even, strip_whitespace, utc_month_start

EDGE_VALUES = [
    0.125, 0.135, 0.145, 2.675, 14.95, 14.96, 29.95, -0.125, -2.675, 0.5, 1.5, 2.5, 0.0, -0.0,
    1e-9, -1e-9, 4.2 - 3.9, 0.1 + 0.2, 1234567.8905, -0.0005, 99.95, 100.05,
]


def test_round_matches_python_on_edges_and_random_values(spark):
    rng = random.Random(7)
    values = EDGE_VALUES + [round(rng.uniform(-60, 60), 3) for _ in range(4000)] + [rng.uniform(-1e4, 1e4) for _ in range(4000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for digits in (0, 1, 2, 3):
        got = df.select("x", round_half_even("x", digits).alias("r")).collect()
        bad = [(row.x, row.r, round(row.x, digits)) for row in got if row.r != round(row.x, digits)]
        assert not bad, bad[:5]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_round_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [round(v, 2) for v in values]


def test_round_keeps_nulls(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(round_half_even("x", 2).alias("r")).first().r is None


def test_utc_month_ignores_session_time_zone(spark):
    instant = dt.datetime(2024, 2, 29, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert df.select(utc_month_start("ts").alias("m")).first().m == dt.date(2024, 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_month_name_year(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 1),)], "d date")
    assert df.select(month_name_year("d").alias("m")).first().m == "March 2026"


def test_strip_whitespace_and_count_char(spark):
    text = "　 \t A briefing. Two sentences.\n  "
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(strip_whitespace("t").alias("s"), count_char(strip_whitespace("t"), ".").alias("n")).first()
    assert row.s == text.strip()
    assert row.n == 2


def test_json_field_with_default(spark):
    from regimeframe.functions import json_field

    # Made-up indicator documents for the test.
    df = spark.createDataFrame([('{"cpi_yoy": 2.4}',), ('{"other": 1}',), ("not json",)], "doc string")
    got = [r.v for r in df.select(json_field("doc", "cpi_yoy double, other int", "cpi_yoy", 0.0).alias("v")).collect()]
    assert got == [2.4, 0.0, 0.0]


def test_decimal_text_equals_python_formatting(spark):
    values = [2.675, 0.125, -0.125, 0.3, -1.005, 12345678.9, 1e-9]
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "x double").select(
        decimal_text("x", 2, signed=True).alias("signed"), decimal_text("x", 1).alias("plain")
    )
    got = rows.collect()
    assert [r.signed for r in got] == [*[f"{v:+.2f}" for v in values], None]
    assert [r.plain for r in got] == [*[f"{v:.1f}" for v in values], None]
