"""Breaks, forecasts that add up and frequent selections against slower ways to get them."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from yieldframe.operators.breaks import production_breaks, split_series
from yieldframe.operators.reconcile import forecasts_that_add_up
from yieldframe.schemas import ANNUAL_SCHEMA, STATES_SCHEMA


def _cheapest_split(years: list[int], totals: list[int]) -> list[tuple[int, int]]:
    """Every split tried, with numpy's own line fit."""
    y, n = np.log(np.array(totals, float)), len(years)
    penalty = 3 * np.mean(np.diff(y) ** 2) / 2 * math.log(n)

    def cost(start: int, end: int) -> float:
        x = np.array(years[start:end]) - years[start]
        return float(((np.polyval(np.polyfit(x, y[start:end], 1), x) - y[start:end]) ** 2).sum())

    best = None
    for breaks in range(n // 5):
        for cuts in itertools.combinations(range(5, n - 4), breaks):
            ends = [0, *cuts, n]
            if min(np.diff(ends)) < 5:
                continue
            total = sum(map(cost, ends, ends[1:])) + breaks * penalty
            if best is None or total < best[0] - 1e-9:
                best = total, list(zip(ends, ends[1:]))
    return best[1]


def test_splits_equal_trying_all(spark):
    rng = random.Random(2)
    rows, expected = [], {}
    for i in range(40):
        n = rng.randrange(5, 19)
        years = sorted(rng.sample(range(1950, 1985), n))
        level, totals = 1e6, []
        slope = 0.1
        for _ in years:
            if rng.random() < 0.15:
                slope = rng.choice([-0.4, 0.0, 0.5])
            level *= math.exp(slope + rng.gauss(0, 0.05))
            totals.append(max(1, round(level)))
        periods = _cheapest_split(years, totals)
        assert split_series(np.array(years), np.array(totals)) == periods
        assert split_series(np.array(years), np.array(totals) * 1000) == periods
        expected[f"S{i}"] = [(years[a], years[b - 1], b - a) for a, b in periods]
        rows += [(f"S{i}", year, "Milk", total) for year, total in zip(years, totals)]
    rows += [("S1", None, "Milk", 5), ("S1", 1900, "Milk", 0), ("S1", 1901, "Milk", None)]
    rows += [("FLAT", year, "Milk", 7) for year in range(2000, 2010)] + [("FEW", year, "Milk", 7) for year in range(4)]
    rows += [("DOUBLE", 2000 + i, "Milk", 2**i) for i in range(10)]
    found = production_breaks(spark.createDataFrame(rows, ANNUAL_SCHEMA)).collect()
    periods = {}
    for r in sorted(found, key=lambda r: (r.State, r.first_year)):
        periods.setdefault(r.State, []).append((r.first_year, r.last_year, r.years_reported))
    assert periods == expected | {"FLAT": [(2000, 2009, 10)], "DOUBLE": [(2000, 2009, 10)]}
    growth = {r.State: r.growth for r in found}
    assert growth["DOUBLE"] == pytest.approx(1) and growth["FLAT"] == pytest.approx(0)


def test_forecasts_are_the_nearest_that_add_up(spark):
    rng = random.Random(1)
    states = {"A": "NORTH", "B": "NORTH", "C": "SOUTH", "D": None, "E": None, "FEW": "SOUTH"}
    totals = {s: {y: rng.randrange(1000) for y in range(2000 + i, 2008 + i // 2)} for i, s in enumerate(states)}
    totals["FEW"] = {2030: 5}
    rows = [(s, y, "Milk", t) for s, own in totals.items() for y, t in own.items()] + [("A", None, "Milk", 9), ("A", 2040, "Milk", None)]
    rows += [("C", 2000 + i, "Honey", 10 * i) for i in range(6)]
    lookup = spark.createDataFrame([(s, i) for i, s in enumerate(states)], STATES_SCHEMA)
    regions = spark.createDataFrame([(i, r) for i, r in enumerate(states.values()) if r], "State_ANSI long, Region string")
    found = forecasts_that_add_up(spark.createDataFrame(rows, ANNUAL_SCHEMA), lookup, regions).collect()

    counting = [s for s in states if s != "FEW"]
    groups = [[s] for s in counting] + [[s for s in counting if states[s] == r] for r in ("NORTH", "SOUTH", None)] + [counting]
    names = [("state", s) for s in counting] + [("region", r) for r in ("NORTH", "SOUTH", None)] + [("nation", None)]
    ahead = max(y for s in counting for y in totals[s]) + 1
    base = []
    for group in groups:
        series = Counter()
        for s in group:
            series.update(totals[s])
        base.append(np.polyval(np.polyfit(np.array(list(series)) - 2000, list(series.values()), 1), ahead - 2000))
    adds_up = np.array([[float(s in group) for s in counting] for group in groups])
    nearest = adds_up @ np.linalg.lstsq(adds_up, np.array(base), rcond=None)[0]
    milk = {(r.level, r.name): (r.Year, r.base, r.forecast) for r in found if r.commodity == "Milk"}
    assert set(milk) == set(names) and len(found) == len(names) + 3
    for name, b, f in zip(names, base, nearest):
        assert milk[name] == (ahead, pytest.approx(b), pytest.approx(f))
    assert {(r.level, round(r.base, 6), round(r.forecast, 6)) for r in found if r.commodity == "Honey"} == {
        ("state", 60, 60), ("region", 60, 60), ("nation", 60, 60),
    }
