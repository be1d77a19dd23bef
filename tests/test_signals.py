"""Outcomes of long inversions and the threshold grid on small panels."""

from __future__ import annotations

from regimeframe.operators.features import enrich_panel
from regimeframe.operators.inversions import inversion_warnings
from regimeframe.operators.sensitivity import threshold_sensitivity
from tests.helpers import month, panel


def months(n, **values):
    return [dict(values) for _ in range(n)]


def test_inversions_are_followed_to_a_contraction_or_the_horizon(spark):
    inverted, calm = {"spread_3m10y": -0.5}, {"spread_3m10y": 1.0}
    hit = [*months(2, **calm), *months(7, **inverted), *months(3, **calm), {**calm, "gdp_yoy": -1.0}]
    at_horizon = [*months(6, **inverted), *months(23, **calm), {**calm, "gdp_yoy": -0.1}]
    too_late = [*months(6, **inverted), *months(24, **calm), {**calm, "gdp_yoy": -0.1}]
    undecided = [*months(6, **inverted), *months(23, **calm)]
    short = [*months(5, **inverted), *months(3, **calm), {"gdp_yoy": -1.0}]
    table = panel(spark, {1: hit, 2: at_horizon, 3: too_late, 4: undecided, 5: short, 6: [{}]})
    rows = {row.entity_id: row for row in inversion_warnings(enrich_panel(table)).collect()}
    assert {entity: (row.outcome, row.lead_months) for entity, row in rows.items()} == {
        1: ("hit", 5), 2: ("hit", 24), 3: ("miss", None), 4: ("open", None)
    }
    first = rows[1]
    assert (first.first_month, first.last_month, first.n_months) == (month(2), month(8), 7)
    assert (first.warning_month, first.contraction_month) == (month(7), month(12))


def test_threshold_grid_counts_every_month_once(spark):
    growing = {"gdp_yoy": 0.7}
    table = enrich_panel(panel(spark, {1: [growing, {}, growing], 2: [{"gdp_yoy": -0.7}, {}]}))
    rows = {(row.inflation_threshold, row.growth_threshold): row for row in threshold_sensitivity(table).collect()}
    assert len(rows) == 25
    assert all(row.deflation + row.goldilocks + row.reflation + row.stagflation == 5 for row in rows.values())
    usual, strict, lax = rows[2.5, 0.0], rows[2.5, 1.0], rows[2.5, -1.0]
    assert (usual.goldilocks, usual.changed_months, usual.changed_current) == (2, 0, 0)
    assert (strict.goldilocks, strict.changed_months, strict.changed_current) == (0, 2, 1)
    assert (lax.goldilocks, lax.changed_months, lax.changed_current) == (3, 1, 0)


def test_empty_panel_has_no_rows(spark):
    table = enrich_panel(panel(spark, {1: [{}]})).where("entity_id is null")
    assert threshold_sensitivity(table).count() == 0
    assert inversion_warnings(table).count() == 0
