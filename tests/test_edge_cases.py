"""Hand-built edge cases of the panel, label, window and panel rules.

Each case runs next to a second entity with the rows shuffled, so results cannot depend on
input order or leak across entities.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regimeframe.config import MODEL_FEATURES
from regimeframe.operators import align, features, panels, prepare, rules, windows
from regimeframe.operators.ingest import valid_observations

from tests.helpers import catalog, month, observations, panel, utc

OTHER = {2: [{"spread_3m10y": 1.0, "gdp_yoy": 3.0, "cpi_index": 100.0, "unemployment": 5.0}] * 15}


def by_period(df, entity=1, cols=("regime",)):
    rows = df.filter(F.col("entity_id") == entity).orderBy("period").collect()
    return [tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in rows]


def test_last_value_of_month_and_revision(spark):
    obs = observations(
        spark,
        [
            (1, "CPI_ALL", utc(2020, 1, 5), 1.0, 1),
            (1, "CPI_ALL", utc(2020, 1, 10), 2.0, 2),
            (1, "CPI_ALL", utc(2020, 1, 20), None, 3),
            (1, "UNEMP_RATE", utc(2020, 1, 1), 4.0, 4),
            (1, "UNEMP_RATE", utc(2020, 1, 1), 4.1, 9),
            (1, "UNEMP_RATE", utc(2020, 1, 1), 4.1, 9),
            (2, "CPI_ALL", utc(2020, 1, 31, 23, 59), 7.0, 5),
        ],
    )
    out = align.resample_last(valid_observations(obs, catalog(spark), None))
    got = {(r.entity_id, r.name): (r.value, r.n_obs) for r in out.collect()}
    assert got[(1, "cpi_index")] == (2.0, 2)
    assert got[(1, "unemployment")] == (4.1, 2)
    assert got[(2, "cpi_index")] == (7.0, 1)


def test_calendar_fills_empty_months(spark):
    obs = observations(
        spark,
        [(1, "CPI_ALL", utc(2020, 1, 1), 1.0, 1), (1, "CPI_ALL", utc(2020, 4, 1), 2.0, 2), (2, "CPI_ALL", utc(2021, 6, 1), 3.0, 3)],
    )
    p = align.monthly_panel(obs, None, catalog(spark), None)
    assert by_period(p, 1, ("period", "cpi_index")) == [
        (dt.date(2020, 1, 1), 1.0),
        (dt.date(2020, 2, 1), None),
        (dt.date(2020, 3, 1), None),
        (dt.date(2020, 4, 1), 2.0),
    ]


def test_yield_month_after_last_macro_month_is_dropped(spark):
    from regimeframe.sources.schemas import MARKET_BARS

    obs = observations(spark, [(1, "CPI_ALL", utc(2024, 1, 1), 1.0, 1), (1, "CPI_ALL", utc(2024, 2, 1), 1.0, 2)])
    bars = spark.createDataFrame(
        [
            (1, "YLD_10Y", utc(2024, 2, 1), 4.0, 4.1, 3.9, 4.05, 0, utc(2024, 3, 1), 1),
            (1, "YLD_10Y", utc(2024, 2, 28), 4.0, 4.1, 3.9, 4.2, 0, utc(2024, 3, 1), 2),
            (1, "YLD_10Y", utc(2024, 3, 1), 4.0, 4.1, 3.9, 4.3, 0, utc(2024, 4, 1), 3),
        ],
        MARKET_BARS,
    )
    p = align.monthly_panel(obs, bars, catalog(spark), None)
    assert by_period(p, 1, ("period", "y_10y")) == [(dt.date(2024, 1, 1), None), (dt.date(2024, 2, 1), 4.2)]


def test_growth_is_not_carried_unless_asked(spark):
    rows = {1: [{"gdp_yoy": 2.0}, {}, {}], **OTHER}
    p = panel(spark, rows).withColumns({"unemp_delta": F.lit(None).cast("double"), "cpi_yoy": F.lit(2.0)})
    assert by_period(rules.label_regimes(p)) == ["Goldilocks", "Deflation", "Deflation"]
    assert by_period(rules.label_regimes(p, carry_growth=True)) == ["Goldilocks"] * 3


def test_rate_uses_padded_levels(spark):
    levels = [{"cpi_index": 100.0}] + [{}] * 10 + [{"cpi_index": 125.0}, {}]
    out = windows.yoy_change(panel(spark, {1: levels, **OTHER}))
    assert by_period(out, 1, ("cpi_yoy",))[-1] == 25.0


def test_zero_base_gives_null_rate(spark):
    levels = [{"cpi_index": 0.0}] + [{"cpi_index": 1.0}] * 12
    out = windows.yoy_change(panel(spark, {1: levels, **OTHER}))
    assert by_period(out, 1, ("cpi_yoy",))[12] is None


@pytest.mark.parametrize(
    "values,expected",
    [
        ({"gdp_yoy": 1.0}, "Goldilocks"),
        ({}, "Deflation"),
        ({"gdp_yoy": 0.0, "cpi_yoy": 2.5}, "Deflation"),
        ({"gdp_yoy": -1.0, "cpi_yoy": 2.6}, "Stagflation"),
        ({"gdp_yoy": 1.0, "cpi_yoy": 2.6}, "Reflation"),
    ],
)
def test_missing_compares_false(spark, values, expected):
    row = {"gdp_yoy": None, "cpi_yoy": None, "spread_3m10y": None, "unemp_delta": None, **values}
    df = spark.createDataFrame([(1, row["gdp_yoy"], row["cpi_yoy"], row["spread_3m10y"], row["unemp_delta"])],
                               "entity_id bigint, gdp_yoy double, cpi_yoy double, spread_3m10y double, unemp_delta double")
    label = df.select(rules.regime_label(F.col("gdp_yoy"), F.col("cpi_yoy"), F.col("spread_3m10y"), F.col("unemp_delta")).alias("r"))
    assert label.first().r == expected


def test_float_error_decides_override(spark):
    base = {"spread_3m10y": -1.0, "gdp_yoy": 1.0, "cpi_index": 100.0}
    first = [dict(base, unemployment=3.9), dict(base), dict(base), dict(base, unemployment=4.2)]
    second = [dict(base, unemployment=4.0), dict(base), dict(base), dict(base, unemployment=4.3)]
    p = panel(spark, {1: first, 3: second, **OTHER})
    out = rules.label_regimes(windows.period_diff(p).withColumn("cpi_yoy", F.lit(3.0)))
    assert by_period(out, 1)[-1] == "Deflation"
    assert by_period(out, 3)[-1] == "Reflation"


def test_inversion_run_and_rolling_count(spark):
    spreads = [-1.0, -1.0, 0.0, -1.0, None, -1.0]
    p = panel(spark, {1: [{"spread_3m10y": s} for s in spreads], **OTHER})
    out = windows.inversion_months(windows.inversion_duration(p))
    assert by_period(out, 1, ("inversion_flag", "inversion_duration")) == [(1, 1), (1, 2), (0, 0), (1, 1), (0, 0), (1, 1)]
    assert by_period(out, 1, ("inverted_24",))[-1] == 5


def test_forward_fill_keeps_leading_gap_and_is_idempotent(spark):
    p = panel(spark, {1: [{}, {"gdp_yoy": 1.0}, {}, {"gdp_yoy": 2.0}, {}], **OTHER})
    once = windows.forward_fill(p, ["gdp_yoy"])
    twice = windows.forward_fill(once, ["gdp_yoy"])
    assert by_period(once, 1, ("gdp_yoy",)) == [None, 1.0, 1.0, 2.0, 2.0]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_sparse_threshold_is_floored(spark):
    present = list(MODEL_FEATURES)
    row15 = {f: 1.0 for f in present[:15]}
    row16 = {f: 1.0 for f in present[:16]}
    schema = "entity_id bigint, period date, " + ", ".join(f"{f} double" for f in present) + ", regime string"
    df = spark.createDataFrame(
        [(1, month(0), *[row15.get(f) for f in present], "Deflation"), (1, month(1), *[row16.get(f) for f in present], "Deflation")],
        schema,
    )
    out = prepare.drop_sparse_rows(df, present)
    assert [(r.n_present, r.threshold, r.kept) for r in out.orderBy("period").collect()] == [(15, 16, False), (16, 16, True)]


def test_absent_feature_lowers_threshold(spark):
    feats = [f for f in MODEL_FEATURES if f != "recession_prob"]
    schema = "entity_id bigint, period date, " + ", ".join(f"{f} double" for f in MODEL_FEATURES) + ", regime string"
    full = {f: 1.0 for f in feats}
    sparse = {f: 1.0 for f in feats[:15]}
    df = spark.createDataFrame(
        [(1, month(i), *[row.get(f) for f in MODEL_FEATURES], "Deflation") for i, row in enumerate([full, sparse])], schema
    )
    present = prepare.present_features(df, MODEL_FEATURES)
    assert len(present) == 22
    marked = prepare.drop_sparse_rows(df, present).orderBy("period").collect()
    assert [(r.n_present, r.threshold, r.kept) for r in marked] == [(22, 15, True), (15, 15, True)]


def test_exact_median_and_scaling(spark):
    df = spark.createDataFrame(
        [(1, month(i), a, b, 5.0, "Deflation") for i, (a, b) in enumerate([(1.0, 1.0), (2.0, 3.0), (3.0, 1.0), (10.0, 3.0), (None, None)])],
        "entity_id bigint, period date, a double, b double, c double, regime string",
    )
    med = {r.feature: r.median for r in prepare.exact_medians(df, ["a", "b", "c"]).collect()}
    assert med == {"a": 2.5, "b": 2.0, "c": 5.0}
    two = df.filter(F.col("b").isNotNull() & (F.col("a") <= 2.0))
    scaling = prepare.fit_scaling(two, ["b", "c"])
    scaled = prepare.apply_scaling(two, scaling).orderBy("period").collect()
    assert [r.b for r in scaled] == [-1.0, 1.0]
    assert [r.c for r in scaled] == [0.0, 0.0]


def test_unfilled_delta_and_carried_momentum(spark):
    p = panel(spark, {1: [{"unemployment": 4.0}, {"unemployment": 4.1}, {"unemployment": 4.5}, {}], **OTHER})
    delta = windows.period_diff(p)
    assert by_period(delta, 1, ("unemp_delta",))[-1] is None
    enriched = features.enrich_panel(p)
    growth = panels.growth_panel(panels.entity_summary(enriched)).filter("entity_id = 1").first()
    assert growth.unemp_change == 0.5


def test_panels_round_before_comparing(spark):
    probs = [14.95, 14.96, 29.95, 30.0]
    rows = {i + 10: [{"recession_prob": p}] for i, p in enumerate(probs)}
    enriched = features.enrich_panel(panel(spark, rows))
    out = panels.recession_panel(panels.entity_summary(enriched)).orderBy("entity_id").collect()
    assert [r.risk_level for r in out] == ["Low", "Elevated", "Elevated", "High"]
    assert [r.recession_prob for r in out] == [14.9, 15.0, 29.9, 30.0]


def test_short_history_gives_null_momentum(spark):
    p = panel(spark, {1: [{"unemployment": 4.0}, {"unemployment": 4.1}, {"unemployment": 4.2}], **OTHER})
    growth = panels.growth_panel(panels.entity_summary(features.enrich_panel(p))).filter("entity_id = 1").first()
    assert growth.unemp_change is None
    assert growth.growth_signal is None


def test_exact_median_many_ties_and_wide_bracket(spark):
    import random

    rng = random.Random(5)
    values = [float(rng.choice([1, 2, 2, 3, 1000])) for _ in range(3001)] + [None] * 7
    df = spark.createDataFrame([(1, month(0), v, "Deflation") for v in values], "entity_id bigint, period date, a double, regime string")
    got = prepare.exact_medians(df, ["a"], accuracy=10).first()
    present = sorted(v for v in values if v is not None)
    assert got.median == present[len(present) // 2]
    assert got.n_missing == 7


def test_fit_before_split_ignores_later_outlier(spark):
    import datetime as dt

    from regimeframe.plans.matrix import build_matrix

    split = dt.date(2000, 4, 1)
    base = [1.0, 2.0, 3.0]
    schema = "entity_id bigint, period date, a double, b double, regime string"

    def matrix(outlier, fit_before):
        rows = [(1, month(i), v, v, "Deflation") for i, v in enumerate(base)] + [(1, month(3), outlier, 1.0, "Deflation")]
        df = spark.createDataFrame(rows, schema)
        out, _ = build_matrix(df, ["a", "b"], fit_before=fit_before)
        return {r.period: r.a for r in out.filter(F.col("period") < F.lit(split)).collect()}

    assert matrix(4.0, None) != matrix(400.0, None)
    assert matrix(4.0, split) == matrix(400.0, split)
