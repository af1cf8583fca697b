"""Series, dashboard views and lookups against answers worked out by hand."""

from __future__ import annotations

import tempfile

import pytest

from tests.test_rules import _frames, _states
from yieldframe.operators import dashboard, reports, series
from yieldframe.operators.production import ingest
from yieldframe.plans import run
from yieldframe.schemas import ANNUAL_SCHEMA

# A made-up consolidated table with a gap, a tie, missing totals and a row without a year.
ANNUAL = [
    ("ALDER", 2000, "Milk", 10), ("ALDER", 2001, "Milk", 20), ("ALDER", 2003, "Milk", 40), ("ALDER", 2004, "Milk", None),
    ("ALDER", None, "Milk", 7), ("ALDER", 2000, "Honey", 5),
    ("BIRCH", 2000, "Milk", 30), ("BIRCH", 2001, "Milk", 20), ("BIRCH", 2003, "Milk", 0),
    ("CEDAR", 2003, "Milk", None),
]


@pytest.fixture(scope="module")
def annual(spark):
    return spark.createDataFrame(ANNUAL, ANNUAL_SCHEMA)


def _by(frame, *key: str) -> dict:
    """The other columns' values by the given ones; a row's key occurs once."""
    rest = [c for c in frame.columns if c not in key]
    rows = frame.collect()
    found = {tuple(r[k] for k in key): tuple(round(r[c], 4) if isinstance(r[c], float) else r[c] for c in rest) for r in rows}
    assert len(found) == len(rows)
    return found


def _values(frame, *columns: str) -> dict:
    """Milk's values by state and year."""
    return _by(frame.where("commodity = 'Milk'").select("State", "Year", *columns), "State", "Year")


def test_change_and_running_figures(annual):
    assert _values(series.year_over_year(annual), "prev_total", "change", "pct_change") == {
        ("ALDER", 2000): (None, None, None), ("ALDER", 2001): (10, 10, 1.0), ("ALDER", 2003): (None, None, None),
        ("ALDER", 2004): (40, None, None), ("BIRCH", 2000): (None, None, None), ("BIRCH", 2001): (30, -10, -0.3333),
        ("BIRCH", 2003): (None, None, None), ("CEDAR", 2003): (None, None, None),
    }
    assert _values(series.moving_average(annual), "avg_3y", "years_used") == {
        ("ALDER", 2000): (10.0, 1), ("ALDER", 2001): (15.0, 2), ("ALDER", 2003): (30.0, 2), ("ALDER", 2004): (40.0, 1),
        ("BIRCH", 2000): (30.0, 1), ("BIRCH", 2001): (25.0, 2), ("BIRCH", 2003): (10.0, 2), ("CEDAR", 2003): (None, 0),
    }
    assert _values(series.cumulative(annual), "cumulative_total") == {
        ("ALDER", 2000): (10,), ("ALDER", 2001): (30,), ("ALDER", 2003): (70,), ("ALDER", 2004): (70,),
        ("BIRCH", 2000): (30,), ("BIRCH", 2001): (50,), ("BIRCH", 2003): (50,), ("CEDAR", 2003): (0,),
    }


def test_shares_and_ranks(annual):
    assert _values(series.national_share(annual), "national_total", "share") == {
        ("ALDER", 2000): (40, 0.25), ("BIRCH", 2000): (40, 0.75), ("ALDER", 2001): (40, 0.5), ("BIRCH", 2001): (40, 0.5),
        ("ALDER", 2003): (40, 1.0), ("BIRCH", 2003): (40, 0.0), ("CEDAR", 2003): (40, None), ("ALDER", 2004): (0, None),
    }
    assert _values(series.state_rank(annual), "rank") == {
        ("BIRCH", 2000): (1,), ("ALDER", 2000): (2,), ("ALDER", 2001): (1,), ("BIRCH", 2001): (1,),
        ("ALDER", 2003): (1,), ("BIRCH", 2003): (2,),
    }
    assert sorted(map(tuple, series.top_per_year(annual, 1).collect())) == [
        (2000, 1, "BIRCH", "Milk", 30), (2001, 1, "ALDER", "Milk", 20), (2003, 1, "ALDER", "Milk", 40),
    ]
    assert _by(series.concentration(annual), "commodity", "Year") == {
        ("Milk", 2000): (2, 40, 0.625), ("Milk", 2001): (2, 40, 0.5), ("Milk", 2003): (2, 40, 1.0), ("Honey", 2000): (1, 5, 1.0),
    }
    assert _by(series.share_by_decade(annual), "State", "commodity", "decade") == {
        ("ALDER", "Milk", 2000): (70, 120, 0.5833), ("BIRCH", "Milk", 2000): (50, 120, 0.4167), ("ALDER", "Honey", 2000): (5, 5, 1.0),
    }
    shifted = series.share_shift(annual, before=(2000, 2000), after=(2001, 2003))
    assert _by(shifted, "State", "commodity") == {
        ("ALDER", "Milk"): (0.25, 0.75, 0.5), ("BIRCH", "Milk"): (0.75, 0.25, -0.5), ("ALDER", "Honey"): (1.0, None, None),
    }


def test_spans_and_gaps(annual):
    of_series = lambda frame: _by(frame, "State", "commodity")
    assert of_series(series.peak_year(annual)) == {
        ("ALDER", "Milk"): (2003, 40), ("BIRCH", "Milk"): (2000, 30), ("ALDER", "Honey"): (2000, 5),
    }
    assert of_series(series.growth_rate(annual)) == {
        ("ALDER", "Milk"): (2000, 2003, 10, 40, 0.5874), ("BIRCH", "Milk"): (2000, 2001, 30, 20, -0.3333),
        ("ALDER", "Honey"): (2000, 2000, 5, 5, None),
    }
    assert of_series(series.summary(annual)) == {
        ("ALDER", "Milk"): (2000, 2004, 3, 70), ("BIRCH", "Milk"): (2000, 2003, 3, 50),
        ("CEDAR", "Milk"): (2003, 2003, 0, 0), ("ALDER", "Honey"): (2000, 2000, 1, 5),
    }
    assert of_series(series.year_gaps(annual)) == {("ALDER", "Milk"): (2002,), ("BIRCH", "Milk"): (2002,)}
    assert of_series(series.interpolate_gaps(annual)) == {("ALDER", "Milk"): (2002, 30.0), ("BIRCH", "Milk"): (2002, 10.0)}
    wide = _by(series.pivot_commodities(annual).select("State", "Year", "Milk", "Honey", "Coffee"), "State", "Year")
    assert len(wide) == 9 and wide["ALDER", 2000] == (10, 5, None) and wide["ALDER", None] == (7, None, None)


def test_dashboard_choices_and_trend(annual):
    values = lambda frame: [tuple(r) for r in frame.collect()]
    assert values(dashboard.distinct_values(annual, "State")) == [("ALDER",), ("BIRCH",), ("CEDAR",)]
    assert values(dashboard.distinct_values(annual, "commodity")) == [("Honey",), ("Milk",)]
    assert values(dashboard.year_bounds(annual)) == [(2000, 2004)]
    milk = dashboard.Selection(2001, 2020, ("Milk",))
    assert values(dashboard.trend(annual, milk)) == [("Milk", 2001, 40), ("Milk", 2003, 40), ("Milk", 2004, 0)]
    assert values(dashboard.trend(annual, dashboard.Selection(2000, 2020))) == [("Honey", 2000, 5)]


def test_lookups_and_presence(spark):
    states = _states(spark, [("UPPER WELD", 1), ("Alder", 2), ("ALDER", 3)])
    found = lambda *args, **more: sorted(map(tuple, reports.find_state(states, *args, **more).collect()))
    assert found("alder", ignore_case=True) == [("ALDER", 3), ("Alder", 2)]
    assert found("ALDER") == [("ALDER", 3)] and found("alder") == []
    assert len(found()) == 3
    production = ingest(_frames(spark, [
        ("Milk", 2022, "JAN", 1, "5"), ("Milk", 2022, "FEB", 1, "5"), ("Milk", 2021, "JAN", 2, "5"), ("Milk", 2022, "JAN", 3, None),
        ("Honey", 2022, "YEAR", 3, " (D)"), ("Honey", 2022, "YEAR", None, "5"),
        ("Coffee", 2000, "YEAR", 1, "3"), ("Coffee", 2000, "YEAR", None, "4"), ("Coffee", None, "YEAR", 1, "9"), ("Coffee", 2001, "YEAR", 1, None),
    ]))
    flags = {r.State: (r.milk_prod, r.honey_prod) for r in reports.presence_flags(production, states, 2022).collect()}
    assert flags == {"UPPER WELD": ("YES", "NO"), "Alder": ("NO", "NO"), "ALDER": ("NO", "YES")}
    assert {(r.Year, r.production) for r in reports.yearly_totals(production, "Coffee").collect()} == {(2000, 7), (None, 9), (2001, None)}
