"""Answers worked out by hand for small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_rules import _frames, _states
from yieldframe.functions.values import amount, is_late, month_end, value_code
from yieldframe.operators import quality, reports, stats
from yieldframe.operators.consolidate import annual_totals, publishable_totals
from yieldframe.operators.production import ingest, latest_amounts, latest_checked, union_lines
from yieldframe.plans import examine, store_views, stores
from yieldframe.schemas import ANNUAL_SCHEMA

STATES = [("ALDER", 1), ("BIRCH", 2), ("CEDAR", 3)]


def test_white_space_around_amounts(spark):
    df = spark.createDataFrame([("\t123\n",), ("\t",), ("\t(D) ",)], "Value string")
    rows = df.select(amount("Value").alias("a"), value_code("Value").alias("c")).collect()
    assert [(r.a, r.c) for r in rows] == [(123, None), (None, None), (0, "(D)")]


def test_years_that_no_calendar_has(spark):
    rows = [(1_000_000, "JAN"), (2_147_483_647, "JAN"), (-5, "JAN"), (2018, "JAN"), (2019, "JAN"), (None, "JAN")]
    df = spark.createDataFrame([(*r, dt.datetime(2020, 1, 1)) for r in rows], "Year int, Period string, loaded_at timestamp_ntz")
    got = df.select(is_late("loaded_at", "Year", 2).alias("late"), month_end("Year", "Period").alias("end")).collect()
    assert [r.late for r in got] == [False, False, True, True, False, None]
    assert [r.end is None for r in got] == [True, True, True, False, False, True]
    late = quality.late_lines(df.select(F.lit("Milk").alias("commodity"), F.lit(1).alias("record_id"), F.lit(1).alias("State_ANSI"), "*"))
    assert sorted((r.Year, r.days_late) for r in late.collect() if r.Year > 0) == [(2018, 0)]


def test_producer_totals_and_qualifying_years(spark):
    production = ingest(_frames(spark, [
        ("Yogurt", 2022, "YEAR", 1, "10"), ("Yogurt", 2022, "YEAR", 1, "5"), ("Yogurt", 2022, "YEAR", 2, "100"),
        ("Yogurt", 2022, "YEAR", None, "1000"), ("Yogurt", 2021, "YEAR", 1, "7"),
        ("Cheese", 2022, "JAN", 1, "1"), ("Cheese", 2022, "FEB", 1, "1"), ("Cheese", 2022, "JAN", None, "1"),
        ("Coffee", 2000, "YEAR", 1, "3"), ("Coffee", 2000, "YEAR", 1, None), ("Coffee", 2001, "YEAR", 1, "6"),
        ("Coffee", 2002, "YEAR", 1, "90"), ("Honey", 2000, "YEAR", 1, "60"), ("Honey", 2000, "YEAR", 2, "41"),
        ("Honey", 2001, "YEAR", 1, "101"), ("Honey", 2002, "YEAR", 1, "100"),
    ]))
    assert reports.total_in_producing_states(production, "Yogurt", 2022, "Cheese", 2022).collect()[0][0] == 15
    assert reports.average_in_qualifying_years(production, "Coffee", "Honey", 100).collect()[0][0] == 4.5
    assert reports.average_in_qualifying_years(production, "Coffee", "Honey", 1000).collect()[0][0] is None


def test_states_that_never_reported(spark):
    production = ingest(_frames(spark, [
        ("Cheese", 2023, "APR", 1, "20"), ("Cheese", 2023, "APR", 1, "1"), ("Cheese", 2023, "MAY", 2, "9"),
    ]))
    totals = reports.state_totals(production, _states(spark, STATES), "Cheese", 2023, "APR", "never_reported")
    assert sorted(map(tuple, totals.collect())) == [("ALDER", 21), ("CEDAR", 0)]


def test_latest_versions_consolidated(spark):
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    production = ingest(_frames(spark, [
        ("Milk", 2019, "JAN", 1, "10", 1, old), ("Milk", 2019, "JAN", 1, "12", 1, new), ("Milk", 2019, "JAN", 1, "12", 1, new),
        ("Milk", 2019, "JAN", 1, "5", 2, old), ("Milk", 2019, "YEAR", 1, "5", 2, new), ("Milk", 2019, None, 1, "8", 3, old),
        ("Honey", 2019, "YEAR", 2, "4", 1, old),
    ]))
    latest = latest_amounts(production)
    assert "ObjectHashAggregate" not in latest._jdf.queryExecution().toString()
    assert "SortAggregate" not in latest._jdf.queryExecution().toString()
    rows = annual_totals(latest, _states(spark, STATES)).collect()
    assert sorted(map(tuple, rows)) == [("ALDER", 2019, "Milk", 12), ("BIRCH", 2019, "Honey", 4)]


def _annual(spark, rows):
    return spark.createDataFrame(rows, ANNUAL_SCHEMA)


def test_difference_where_all_lines_were_late(spark):
    everything = _annual(spark, [("ALDER", 2000, "Milk", 7), ("ALDER", None, "Milk", 3)])
    changes = quality.total_changes(everything, _annual(spark, [("ALDER", None, "Milk", 3)]), "on_time")
    assert [tuple(r) for r in changes.collect()] == [("ALDER", 2000, "Milk", 7, None, 7)]


def test_views_from_a_stored_table(spark):
    annual = _annual(spark, [
        ("ALDER", 2000, "Milk", 5), ("BIRCH", 2000, "Milk", 5), ("ALDER", 2001, "Milk", None), ("BIRCH", 2001, "Honey", 9),
        ("ALDER", 1999, "Milk", 1), ("ALDER", 2003, "Honey", 2),
    ])
    got = store_views.views(annual, store_views.Choice("mine", ("ALDER", "NOWHERE"), ("Milk",), 2000, None)).collect()
    assert [tuple(r)[1:] for r in got] == [
        ("trend", 1, None, 2000, "Milk", 10), ("trend", 2, None, 2001, "Milk", 0),
        ("top", 1, "ALDER", 2001, "Milk", 0), ("detail", 1, "ALDER", 2000, "Milk", 5),
    ]


def test_regions(spark):
    annual = _annual(spark, [("ALDER", 2000, "Milk", 5), ("BIRCH", 2000, "Milk", 6), ("CEDAR", 2000, "Milk", None)])
    regions = spark.createDataFrame([(1, "NORTH"), (2, "NORTH")], "State_ANSI long, Region string")
    rows = reports.region_totals(annual, _states(spark, STATES), regions).collect()
    assert sorted(map(tuple, rows), key=str) == [("NORTH", 2000, "Milk", 11), (None, 2000, "Milk", None)]


def test_published_totals_show_withheld_amounts(spark):
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    raw = union_lines(_frames(spark, [
        ("Milk", 2019, " jan", 1, "10", 1, old), ("Milk", 2019, "FEB", 1, " (D)", 2, old), ("Milk", 2019, "year", 1, "99", 3, old),
        ("Milk", 2019, "MAR", 1, "7", 4, old), ("Milk", 2019, "MAR", 1, "", 4, new), ("Milk", 2019, "MAR", 77, "7", 5, old),
        ("Honey", 2019, "YEAR", 2, " (Z)", 1, old), ("Honey", None, "YEAR", 2, "5", 2, old),
    ]))
    states = _states(spark, STATES)
    checked = latest_checked(raw, states)
    assert sorted((r.commodity, r.record_id, r.reason) for r in checked.where("reason is not null").collect()) == [
        ("Honey", 2, "year"), ("Milk", 4, "value"), ("Milk", 5, "state"),
    ]
    assert sorted(map(tuple, publishable_totals(checked, states).collect())) == [
        ("ALDER", 2019, "Milk", 10, 2, 1), ("BIRCH", 2019, "Honey", None, 1, 1),
    ]


def test_known_totals_follow_revisions(spark):
    at = lambda year: dt.datetime(year, 6, 1)
    production = ingest(_frames(spark, [
        ("Honey", 2000, "YEAR", 1, "10", 1, at(2001)), ("Honey", 2000, "YEAR", 1, "30", 2, at(2002)),
        ("Honey", 2000, "YEAR", 1, "30", 2, at(2002)), ("Honey", 2000, "YEAR", 1, "20", 1, at(2003)),
        ("Honey", 2001, "YEAR", 1, "5", 3, at(2002)), ("Honey", None, "YEAR", 1, "5", 3, at(2004)),
    ]))
    rows = quality.completeness_by_load_year(production, _states(spark, STATES)).collect()
    assert sorted(map(tuple, rows)) == [
        ("Honey", 2000, 2001, 10, 50, 0.2), ("Honey", 2000, 2002, 40, 50, 0.8), ("Honey", 2000, 2003, 50, 50, 1.0),
        ("Honey", 2001, 2002, 5, None, None),
    ]


def test_forecasts_use_earlier_years_only(spark):
    annual = _annual(spark, [("ALDER", 2000 + i, "Milk", 10 * i) for i in range(6)] + [("ALDER", 2007, "Milk", 100)])
    assert [tuple(r) for r in stats.forecast_backtest(annual).collect()] == [("ALDER", "Milk", 2, pytest.approx(15.0), 30.0)]


def test_clusters_of_few_or_no_states(spark):
    annual = _annual(spark, [("ALDER", 2000, "Milk", 5), ("BIRCH", 2000, "Honey", 6)])
    assert sorted(map(tuple, stats.state_clusters(annual, _states(spark, STATES)).collect())) == [("ALDER", 0), ("BIRCH", 1), ("CEDAR", 2)]
    assert stats.state_clusters(annual, _states(spark, STATES).limit(0)).collect() == []


def test_current_table_is_stored(spark, scratch):
    table = stores.CurrentTable(spark, f"{scratch}/stored-current")
    line = lambda value, year: ingest(_frames(spark, [("Honey", 2000, "YEAR", 1, value, 1, dt.datetime(year, 1, 1))]))
    table.upsert(line("1", 2001))
    table.merge()
    table.upsert(line("2", 2002))
    assert [(r.Value, r.versions) for r in table.current().collect()] == [(2, 2)]
    table.merge()
    again = stores.CurrentTable(spark, f"{scratch}/stored-current")
    assert [(r.Value, r.versions) for r in again.current().collect()] == [(2, 2)]
    assert all("/current/data/" in name for name in again.current().inputFiles())


def test_examination_reads_the_raw_lines_once(spark, scratch):
    production = ingest(_frames(spark, [("Milk", 2023, "JAN", 1, "10"), ("Coffee", 2015, "YEAR", 2, "4")]))
    production.write.parquet(f"{scratch}/raw-lines")
    answers = examine.run(spark.read.parquet(f"{scratch}/raw-lines"), _states(spark, STATES), f"{scratch}/examined")
    assert "raw-lines" not in answers._jdf.queryExecution().toString()
    got = {r.question: r.answer for r in answers.collect()}
    assert '10' in got[1] and '4' in got[2] and len(got) == 18
