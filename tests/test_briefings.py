"""Stored-score calls, evaluation and briefing rules on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from regimeframe.operators import briefings, scores
from regimeframe.operators.rules import stance_bucket
from regimeframe.sources.schemas import ASSET_VIEWS, MODEL_SCORES, STORED_BRIEFINGS

D = dt.date(2026, 3, 1)
TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def score_rows(spark, rows):
    return spark.createDataFrame([(e, p, v, probs, ts) for e, p, v, probs, ts in rows], MODEL_SCORES)


def test_ranking_after_rounding_versus_argmax(spark):
    df = score_rows(spark, [(1, D, "v1", [0.4001, 0.4004, 0.1, 0.0995], TS)])
    ranked = scores.rank_probabilities(df).first()
    assert ranked.dominant == "Deflation"
    probs = dict(zip(("Deflation", "Goldilocks", "Reflation", "Stagflation"), (0.4001, 0.4004, 0.1, 0.0995)))
    expected = sorted(((k, round(v * 100, 1)) for k, v in probs.items()), key=lambda kv: (-kv[1], kv[0]))
    assert [(e.regime, e.pct) for e in ranked.ranked] == expected
    arg = scores.with_argmax(scores.distinct_scores(df)).first()
    assert (arg.code, arg.predicted) == (1, "Goldilocks")


def test_all_equal_probabilities_pick_first_class(spark):
    df = score_rows(spark, [(1, D, "v1", [0.25, 0.25, 0.25, 0.25], TS), (1, D, "v1", [0.25, 0.25, 0.25, 0.25], TS)])
    out = scores.with_argmax(scores.distinct_scores(df)).collect()
    assert len(out) == 1 and out[0].predicted == "Deflation"


def test_current_prediction_takes_latest_period_then_latest_score(spark):
    old = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    df = score_rows(
        spark,
        [
            (1, D, "v1", [0.1, 0.7, 0.1, 0.1], old),
            (1, D, "v2", [0.7, 0.1, 0.1, 0.1], TS),
            (1, dt.date(2026, 2, 1), "v3", [0.1, 0.1, 0.1, 0.7], TS + dt.timedelta(days=9)),
        ],
    )
    row = scores.current_prediction(df).first()
    assert (row.date, row.dominant, row.confidence) == (D, "Deflation", 70.0)


def briefing(spark, entity, date, dominant, **ind):
    """A made-up stored briefing for the tests."""
    indicators = {k: ind.get(k) for k in STORED_BRIEFINGS["indicators"].dataType.fieldNames()}
    indicators["date"] = "March 2026"
    return spark.createDataFrame(
        [(entity, date, dominant, 90.0, [], " text ", indicators, [], TS)], STORED_BRIEFINGS
    )


def test_missing_unemployment_counts_as_zero(spark):
    latest = briefings.latest_briefing(briefing(spark, 1, D, "Deflation"))
    out = briefings.detect_anomalies(latest).collect()
    assert [r.rule for r in out] == [2]


def test_alert_bounds_do_not_fire(spark):
    b = briefing(spark, 1, D, "Deflation", spread_3m10y=0.5, recession_prob=26.0, unemployment=5.0, breakeven_gap=-1.0)
    summary = briefings.alert_summary(briefings.latest_briefing(b)).first()
    assert (summary.alert_count, summary.has_alerts, summary.types) == (0, False, [])


def test_gap_alert_cites_direction(spark):
    b = briefing(spark, 1, D, "Goldilocks", unemployment=6.0, cpi_yoy=4.0, breakeven_gap=1.5, breakeven_5y=2.5)
    row = briefings.detect_anomalies(briefings.latest_briefing(b)).first()
    assert row.alert_type == "Breakeven gap" and "above" in row.message and "1.5" in row.message


def test_same_date_is_reused_unless_forced(spark):
    stored = briefing(spark, 1, D, "Goldilocks").unionByName(briefing(spark, 2, dt.date(2025, 12, 1), "Goldilocks"))
    current = spark.createDataFrame([(1, D), (2, D), (3, D)], "entity_id bigint, date date")
    stale = {r.entity_id: (r.reason, r.stored_date) for r in briefings.stale_briefings(current, stored).collect()}
    assert stale == {2: ("older", dt.date(2025, 12, 1)), 3: ("none stored", None)}
    forced = {r.entity_id: r.reason for r in briefings.stale_briefings(current, stored, force=True).collect()}
    assert forced == {1: "forced", 2: "forced", 3: "forced"}


def test_stance_is_case_sensitive(spark):
    views = spark.createDataFrame(
        [("Goldilocks", 5, "USD", "Neutral to weak — capital leaves"), ("Goldilocks", 1, "Equities", "Strong — profits")],
        ASSET_VIEWS,
    )
    got = {r.asset: r.stance for r in stance_bucket(views).collect()}
    assert got == {"USD": "neutral", "Equities": "positive"}


def _snapshot(spark, gdp):
    """A made-up indicator snapshot for the tests."""
    return spark.createDataFrame(
        [(1, "March 2026", 1.13, 0.42, 3.1, 2.9, 2.27, 5.2, gdp, 12.5, 1, 4, 0.83)],
        "entity_id bigint, date string, spread_3m10y double, spread_2y10y double, cpi_yoy double, core_cpi_yoy double, "
        "breakeven_5y double, unemployment double, gdp_yoy double, recession_prob double, inversion_flag int, "
        "inversion_duration int, breakeven_gap double",
    )


def _current(spark):
    df = score_rows(spark, [(1, D, "v1", [0.86, 0.05, 0.04, 0.05], TS)])
    return scores.current_prediction(df)


# Made-up asset views for the tests.
VIEWS = [("Deflation", i, f"Asset{i}", f"Weak — reason {i}") for i in range(1, 7)]


def test_prompt_contents(spark):
    views = spark.createDataFrame(VIEWS, ASSET_VIEWS)
    stale = spark.createDataFrame([(1, D)], "entity_id bigint, regime_date date")
    prompt = briefings.build_prompts(stale, _current(spark), _snapshot(spark, 0.0), views).first().prompt
    assert "March 2026" in prompt and "Deflation with 86.0% confidence" in prompt
    assert "GDP growth pending" in prompt and "inverted for 4 consecutive months" in prompt
    assert all(f"Asset{i}: Weak — reason {i}" in prompt for i in range(1, 7))
    assert "three sentences" in prompt


def failing_client():
    def reply(prompt):
        raise RuntimeError("service down")

    return reply


def test_failed_generation_falls_back(spark):
    views = spark.createDataFrame(VIEWS, ASSET_VIEWS)
    stored = spark.createDataFrame([], STORED_BRIEFINGS)
    table = briefings.refresh_briefings(_current(spark), stored, _snapshot(spark, 0.7), views, failing_client, generated_at=F.lit(TS))
    row = table.first()
    assert row.narrative == (
        "Deflation regime with 86.0% confidence as of March 2026. CPI inflation is 3.1% and the 3M/10Y spread is "
        "1.13%. Watch the next inflation and jobs releases for signs of a regime change."
    )
    assert [i.asset for i in row.implications] == [f"Asset{i}" for i in range(1, 7)]
    assert table.schema == STORED_BRIEFINGS


def test_second_refresh_generates_nothing(spark):
    views = spark.createDataFrame(VIEWS, ASSET_VIEWS)
    stored = spark.createDataFrame([], STORED_BRIEFINGS)
    first = briefings.refresh_briefings(_current(spark), stored, _snapshot(spark, 0.7), views, failing_client, generated_at=F.lit(TS))
    first = spark.createDataFrame(first.collect(), STORED_BRIEFINGS)
    assert briefings.stale_briefings(_current(spark), first).count() == 0
