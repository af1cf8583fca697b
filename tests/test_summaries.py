"""Totals by level and the store of mergeable summaries."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from yieldframe.operators.reports import totals_by_level
from yieldframe.plans import sketches
from yieldframe.schemas import ANNUAL_SCHEMA, STATES_SCHEMA


def test_totals_by_level(spark):
    annual = [
        ("ALDER", 1999, "Milk", 5), ("ALDER", 2000, "Milk", None), ("BAY", 1999, "Milk", 7), ("BAY", None, "Milk", 1),
        ("CLIFF", 1990, "Milk", 100), ("CLIFF", 2000, "Honey", None),
    ]
    states = spark.createDataFrame([("ALDER", 1), ("BAY", 2), ("CLIFF", 3)], STATES_SCHEMA)
    regions = spark.createDataFrame([(1, "NORTH"), (2, "NORTH")], "State_ANSI long, Region string")
    found = [tuple(r) for r in totals_by_level(spark.createDataFrame(annual, ANNUAL_SCHEMA), states, regions).collect()]
    assert len(found) == len(set(found))
    of = lambda level, span: {r[2:] for r in found if r[:2] == (level, span)}
    assert of("state", "year") == set((s, y, c, t) for s, y, c, t in annual)
    assert of("state", "decade") == {
        ("ALDER", 1990, "Milk", 5), ("ALDER", 2000, "Milk", None), ("BAY", 1990, "Milk", 7), ("BAY", None, "Milk", 1),
        ("CLIFF", 1990, "Milk", 100), ("CLIFF", 2000, "Honey", None),
    }
    assert of("region", "year") == {
        ("NORTH", 1999, "Milk", 12), ("NORTH", 2000, "Milk", None), ("NORTH", None, "Milk", 1),
        (None, 1990, "Milk", 100), (None, 2000, "Honey", None),
    }
    assert of("nation", "decade") == {(None, 1990, "Milk", 112), (None, 2000, "Milk", None), (None, None, "Milk", 1), (None, 2000, "Honey", None)}


def test_ranges_are_answered_from_stored_summaries(spark):
    rng = random.Random(5)
    rows = [("Milk", rng.randrange(4000), dt.datetime(2000 + rng.randrange(6), 5, 1), rng.randrange(10**6)) for _ in range(30_000)]
    rows += [("Coffee", 1, dt.datetime(1990, 1, 1), None), ("Coffee", 1, dt.datetime(1995, 12, 31, 23, 59), 7), ("Coffee", 2, dt.datetime(1995, 1, 1), None)]
    lines = spark.createDataFrame(rows, "commodity string, record_id long, loaded_at timestamp_ntz, Value long")
    store = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/summaries"
    sketches.write_summaries(lines.where("record_id % 2 = 0"), store)
    sketches.write_summaries(lines.where("record_id % 2 = 1"), store)  # a later delivery
    answers = {(r.commodity, r.from_year, r.to_year): r for r in sketches.answer_ranges(spark, store).collect()}
    assert {k for k in answers if k[0] == "Coffee"} == {("Coffee", 1990, 1990), ("Coffee", 1990, 1995), ("Coffee", 1995, 1995)}
    assert len(answers) == 3 + 21
    for (commodity, first, last), found in answers.items():
        own = [r for r in rows if r[0] == commodity and first <= r[2].year <= last]
        records, amounts = len({r[1] for r in own}), sorted(r[3] for r in own if r[3] is not None)
        assert abs(found.distinct_records - records) <= 0.05 * records
        for q, got in ((0.5, found.p50), (0.99, found.p99)):
            if not amounts:
                assert got is None
                continue
            places = [i + 1 for i, a in enumerate(amounts) if a == got]
            rank = -(-q * len(amounts) // 1)
            assert min(abs(p - rank) for p in places) <= 1 + 0.01 * len(amounts)
