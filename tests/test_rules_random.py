"""Random inputs for the regime rule and the curve windows against plain Python versions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regimeframe.operators import rules, windows
from tests.helpers import panel

maybe = st.one_of(st.none(), st.sampled_from([-1.0, -0.31, -0.3, 0.0, 0.3, 0.31, 2.5, 2.51, 4.2 - 3.9, 3.0]))


def python_label(gdp, cpi, spread, delta):
    def gt(a, b):
        return a is not None and a > b

    def lt(a, b):
        return a is not None and a < b

    if lt(spread, -0.3) and gt(delta, 0.3):
        return "Deflation"
    growing, hot = gt(gdp, 0.0), gt(cpi, 2.5)
    if growing and not hot:
        return "Goldilocks"
    if growing and hot:
        return "Reflation"
    if not growing and hot:
        return "Stagflation"
    return "Deflation"


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(maybe, maybe, maybe, maybe), min_size=1, max_size=40))
def test_label_matches_python(spark, rows):
    df = spark.createDataFrame(list(rows), "gdp double, cpi double, spread double, delta double")
    label = rules.regime_label(F.col("gdp"), F.col("cpi"), F.col("spread"), F.col("delta"))
    got = [r.label for r in df.select(label.alias("label")).collect()]
    assert got == [python_label(*r) for r in rows]


def python_runs(spreads):
    durations, counts, last = [], [], None
    carried = []
    run = 0
    for s in spreads:
        run = run + 1 if (s is not None and s < 0) else 0
        durations.append(run)
        last = s if s is not None else last
        carried.append(last)
        window = carried[-24:]
        counts.append(sum(1 for v in window if v is not None and v < 0))
    return durations, counts


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.sampled_from([-0.5, 0.0, 0.4])), min_size=1, max_size=40))
def test_curve_windows_match_python(spark, spreads):
    p = panel(spark, {1: [{"spread_3m10y": s} for s in spreads], 2: [{"spread_3m10y": -1.0}] * 3})
    out = windows.inversion_months(windows.inversion_duration(p)).filter("entity_id = 1").orderBy("period").collect()
    durations, counts = python_runs(spreads)
    assert [r.inversion_duration for r in out] == durations
    assert [r.inverted_24 for r in out] == counts
