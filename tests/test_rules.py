"""Rules of the jobs checked on small rows made up for each test."""

from __future__ import annotations

import datetime as dt
import pathlib
import statistics

import pytest
from pyspark.sql import functions as F

from yieldframe.functions.values import amount, value_code
from yieldframe.operators import dashboard as dash
from yieldframe.operators import quality, reports
from yieldframe.operators.consolidate import annual_totals, consolidate
from yieldframe.operators.production import clean_values, current_lines, ingest, union_lines, with_reason
from yieldframe.plans.stores import CurrentTable, IncrementalAnnual
from yieldframe.plans import stores
from yieldframe.schemas import STATES_SCHEMA, raw_schema

T0 = dt.datetime(2020, 1, 1)


def _line(commodity, year, period, state, value, record_id=1, loaded_at=T0, geo="STATE"):
    row = {
        "record_id": record_id, "Year": year, "Period": period, "Geo_Level": geo,
        "State_ANSI": state, "Commodity_ID": 1, "Value": value, "loaded_at": loaded_at,
    }
    if "Domain" in raw_schema(commodity).fieldNames():
        row["Domain"] = "TOTAL"
    return tuple(row[f] for f in raw_schema(commodity).fieldNames())


def _frames(spark, lines):
    """Raw tables from (commodity, year, period, state, value, ...) tuples."""
    by_commodity = {}
    for item in lines:
        by_commodity.setdefault(item[0], []).append(_line(*item))
    return {c: spark.createDataFrame(rows, raw_schema(c)) for c, rows in by_commodity.items()}


def _states(spark, rows):
    # Made-up state names and codes for the test.
    return spark.createDataFrame(rows, STATES_SCHEMA)


def test_amounts_of_value_texts(spark):
    texts = ["1,234", " (D)", None, "", "   ", "1,234.5", "-5", "+5", "99999999999999999999", "007", " 12 ", "(Z)"]
    df = spark.createDataFrame([(t,) for t in texts], "Value string")
    rows = df.select(amount("Value").alias("a"), amount("Value", "null").alias("n"), value_code("Value").alias("c")).collect()
    got = [(r.a, r.n, r.c) for r in rows]
    assert got == [
        (1234, 1234, None), (0, None, "(D)"), (None, None, None), (None, None, None), (None, None, None),
        (0, None, "1,234.5"), (-5, -5, None), (0, None, "+5"), (0, None, "99999999999999999999"),
        (7, 7, None), (12, 12, None), (0, None, "(Z)"),
    ]


def test_cleaning_twice_changes_nothing(spark):
    frames = _frames(spark, [("Milk", 2020, "JAN", 1, "1,000"), ("Milk", 2020, "FEB", 1, " (D)")])
    once = ingest(frames)
    assert clean_values(once).collect() == once.collect()


def test_markers_zero_or_null_in_sum_count_and_mean(spark):
    frames = _frames(spark, [("Honey", 2020, "YEAR", 1, "1,000"), ("Honey", 2020, "YEAR", 1, " (D)"), ("Honey", 2020, "YEAR", 1, None)])
    for markers, (total, n, mean) in {"zero": (1000, 2, 500.0), "null": (1000, 1, 1000.0)}.items():
        p = ingest(frames, markers)
        row = p.agg(F.sum("Value"), F.count("Value"), F.avg("Value")).first()
        assert tuple(row) == (total, n, mean)


def test_monthly_commodities_drop_annual_lines_only_when_consolidating(spark):
    frames = _frames(spark, [
        ("Milk", 2020, "JAN", 1, "10"), ("Milk", 2020, "FEB", 1, "20"), ("Milk", 2020, "YEAR", 1, "30"),
        ("Honey", 2020, "YEAR", 1, "5"),
    ])
    p = ingest(frames)
    states = _states(spark, [("ALPHA", 1)])
    assert reports.production_total(p, "Milk", 2020).first()["total_production"] == 60
    annual = {(r.commodity, r.total_production) for r in consolidate(p, states).collect()}
    assert annual == {("Milk", 30), ("Honey", 5)}


def test_unknown_codes_count_in_totals_but_not_in_consolidation(spark):
    frames = _frames(spark, [("Honey", 2020, "YEAR", 1, "5"), ("Honey", 2020, "YEAR", 99, "7"), ("Honey", 2020, "YEAR", None, "1")])
    p = ingest(frames)
    states = _states(spark, [("ALPHA", 1)])
    assert reports.production_total(p, "Honey", 2020).first()["total_production"] == 13
    assert [tuple(r) for r in annual_totals(p, states).collect()] == [("ALPHA", 2020, "Honey", 5)]


def test_three_fill_modes_of_state_totals(spark):
    frames = _frames(spark, [("Cheese", 2023, "APR", 1, "10"), ("Cheese", 2023, "MAR", 2, "20")])
    p = ingest(frames)
    states = _states(spark, [("A", 1), ("B", 2), ("C", 3)])

    def rows(fill):
        return sorted(tuple(r) for r in reports.state_totals(p, states, "Cheese", 2023, "APR", fill).collect())

    assert rows("none") == [("A", 10)]
    assert rows("never_reported") == [("A", 10), ("C", 0)]
    assert rows("all") == [("A", 10), ("B", 0), ("C", 0)]


def test_not_in_with_a_null_code_empties_the_answer(spark):
    frames = _frames(spark, [("Milk", 2023, "JAN", 1, "1"), ("Milk", 2023, "JAN", None, "1")])
    p = ingest(frames)
    states = _states(spark, [("A", 1), ("B", 2)])
    assert reports.states_missing(p, states, "Milk", 2023).collect() == []
    assert [r.State for r in reports.states_missing(p, states, "Milk", 2023, null_aware=False).collect()] == ["B"]


def test_answers_for_a_year_without_lines(spark):
    p = ingest(_frames(spark, [("Yogurt", 2020, "YEAR", 1, "5")]))
    assert [tuple(r) for r in reports.production_total(p, "Yogurt", 1999).collect()] == [("Yogurt", 1999, None)]
    assert [tuple(r) for r in reports.production_average(p, "Yogurt", 1999, with_year=True).collect()] == [(None, None)]
    assert reports.production_max(p, "Yogurt", 1999).collect() == []


def test_threshold_is_strict(spark):
    p = ingest(_frames(spark, [("Cheese", 2023, "APR", 1, "100"), ("Cheese", 2023, "APR", 2, "101")]))
    states = _states(spark, [("A", 1), ("B", 2)])
    assert [r.State for r in reports.states_above(p, states, "Cheese", 2023, "APR", 100).collect()] == ["B"]


def _annual(spark, rows):
    # Made-up consolidated rows for the test.
    return spark.createDataFrame(rows, "State string, Year int, commodity string, total_production bigint")


def test_top_producers_ties_gaps_and_unknown_commodities(spark):
    annual = _annual(spark, [
        ("B", 2022, "Honey", 5), ("A", 2022, "Honey", 5), ("A", 2022, "Yogurt", 9),
        ("C", 2012, "Yogurt", 1), ("C", 2014, "Yogurt", 1),
    ])
    top = dash.top_producers(annual, dash.Selection(2000, 2023))
    assert [(r["rank"], r.State, r.commodity) for r in top.collect()] == [(1, "A", "Yogurt"), (2, "A", "Honey"), (3, "B", "Honey")]
    gap = dash.top_producers(annual, dash.Selection(2000, 2013, commodities=("Yogurt",)))
    assert gap.collect() == []
    assert dash.top_producers(annual, dash.Selection(2000, 2023, commodities=("Butter",))).collect() == []


def test_empty_selection_lists_mean_the_defaults(spark):
    annual = _annual(spark, [(s, 2020, c, 1) for s in ("D", "C", "B", "A") for c in ("Honey", "Milk", "Yogurt")])
    rows = dash.detail(annual, dash.Selection(2000, 2023)).collect()
    assert {r.State for r in rows} == {"A", "B", "C"}
    assert {r.commodity for r in rows} == {"Honey", "Yogurt"}
    assert [(r.State, r.commodity) for r in rows][:2] == [("A", "Honey"), ("A", "Yogurt")]


def test_pages_concatenate_to_the_whole_table(spark):
    annual = _annual(spark, [(s, y, "Honey", y) for s in ("A", "B", "C") for y in range(2000, 2009)])
    whole = [tuple(r) for r in dash.detail(annual, dash.Selection(2000, 2023)).collect()]
    pages = []
    for number in range(1, 5):
        page = dash.page(dash.detail_rows(annual, dash.Selection(2000, 2023)), dash.detail_order(), number)
        pages += [tuple(r)[1:] for r in page.orderBy("row_number").collect()]
    assert pages == whole


def test_grid_filters_ignore_case_and_drop_nulls(spark):
    annual = _annual(spark, [("KINGSMERE", 2020, "Milk", 5), ("kingsmere", 2021, "Milk", None), ("OTHER", 2020, "Milk", 9)])
    rows = dash.filter_rows(annual, [("State", "contains", "MERE"), ("total_production", "greater", 1)]).collect()
    assert [(r.State, r.Year) for r in rows] == [("KINGSMERE", 2020)]


def test_display_totals(spark):
    annual = _annual(spark, [("A", 2020, "Milk", 1234567), ("A", 2021, "Milk", 0), ("A", 2022, "Milk", -5000)])
    rows = dash.with_display_total(annual).orderBy("Year").collect()
    assert [r.total_display for r in rows] == ["1,234,567", "0", "-5,000"]


def test_validation_reports_the_first_failed_rule(spark):
    frames = _frames(spark, [
        ("Milk", None, "apr", None, None), ("Milk", 2020, " APR", 1, "1"), ("Milk", 2020, "APR", 99, "1"),
        ("Milk", 2020, "APR", 1, "1", 1, T0, "State"), ("Milk", 2020, "APR", 1, "  "), ("Milk", 2020, "APR", 1, " (D)"),
    ])
    checked = with_reason(union_lines(frames), _states(spark, [("A", 1)])).collect()
    assert sorted(str(r.reason) for r in checked) == sorted(["year", "period", "state", "geo", "value", "None"])


def test_validated_tables_hold_every_line_once(spark, scratch):
    raw = union_lines(_frames(spark, [
        ("Milk", 2020, "APR", 1, " (D)"), ("Milk", 2020, "APR", 1, " (D)"), ("Milk", 2020, "apr", 1, "1,000"),
        ("Honey", None, "YEAR", 1, "5"), ("Honey", 2020, "YEAR", 1, "5"),
    ]))
    stores.write_validated(raw, _states(spark, [("A", 1)]), f"{scratch}/validated")
    valid, faulty = (stores.read_validated(spark, f"{scratch}/validated", t) for t in ("production", "quarantine"))
    assert sorted(r.commodity for r in valid.collect()) == ["Honey", "Milk", "Milk"]
    assert {(r.commodity, r.reason) for r in faulty.collect()} == {("Honey", "year"), ("Milk", "period")}
    both = valid.union(faulty).drop("reason")
    assert both.exceptAll(raw).isEmpty() and raw.exceptAll(both).isEmpty()


def test_median_of_every_group(spark):
    values = {("Milk", 1): [1, 5, 3, 9], ("Milk", 2): [4, 4, 4], ("Honey", 1): [10]}
    rows = [(c, s, v) for (c, s), vs in values.items() for v in vs]
    lines = spark.createDataFrame(rows, "commodity string, State_ANSI int, Value bigint")
    got = {(r.commodity, r.State_ANSI): r.median_amount for r in quality.group_medians(lines, ["commodity", "State_ANSI"], "Value").collect()}
    assert got == {k: float(statistics.median(v)) for k, v in values.items()}


def test_duplicates_compare_nulls_as_equal(spark):
    frames = _frames(spark, [
        ("Honey", 2020, None, 1, None, 7), ("Honey", 2020, None, 1, None, 7), ("Honey", 2020, "YEAR", 1, "5", 8),
    ])
    rows = quality.duplicate_rows(union_lines(frames)).collect()
    assert [(r.record_id, r.copies) for r in rows] == [(7, 2)]


def test_current_table_upserts_in_any_order_and_twice(spark, scratch):
    later = T0 + dt.timedelta(days=30)
    lines = ingest(_frames(spark, [
        ("Milk", 2020, "JAN", 1, "10", 1, T0), ("Milk", 2020, "JAN", 1, "12", 1, later), ("Milk", 2020, "FEB", 1, "3", 2, T0),
    ]))
    first, second = lines.where(F.col("loaded_at") == later), lines.where(F.col("loaded_at") == T0)
    table = CurrentTable(spark, f"{scratch}/current")
    for load in (first, second, first):
        table.upsert(load)
    got = sorted((r.record_id, r.Value, r.versions) for r in table.current().collect())
    assert got == [(1, 12, 2), (2, 3, 1)]
    assert got == sorted((r.record_id, r.Value, r.versions) for r in current_lines(lines).collect())


def test_incremental_table_resumes_and_skips_repeated_loads(spark, scratch):
    times = [T0 + dt.timedelta(days=d) for d in (0, 10, 20)]
    lines = ingest(_frames(spark, [("Honey", 2020, "YEAR", 1, str(v), v, t) for v, t in zip((1, 2, 4), times)]))
    states = _states(spark, [("A", 1)])
    root = f"{scratch}/incremental"
    job = IncrementalAnnual(spark, root, states)
    assert job.process(lines, times[1])
    assert not job.process(lines, times[1])
    resumed = IncrementalAnnual(spark, root, states)
    resumed.process(lines, times[2])
    assert [r.total_production for r in resumed.table().collect()] == [7]


def test_consolidation_plan_broadcasts_the_lookup_and_runs_no_python(spark):
    p = ingest(_frames(spark, [("Honey", 2020, "YEAR", 1, "5")]))
    plan = consolidate(p, _states(spark, [("A", 1)]))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("bad", [0, -1])
def test_pages_start_at_one(spark, bad):
    with pytest.raises(ValueError):
        dash.page(_annual(spark, []), [], bad)


def test_views_can_be_named_queried_and_dropped(spark):
    from yieldframe.sources.tables import drop_views, register_views

    annual = _annual(spark, [("A", 2020, "Milk", 3), ("B", 2020, "Milk", 4)])
    names = register_views(spark, {"annual_view": annual})
    assert spark.sql("SELECT SUM(total_production) AS t FROM annual_view").first().t == 7
    drop_views(spark, names)
    assert not spark.catalog.tableExists("annual_view")


def test_median_of_a_hot_group_spread_over_many_tasks(spark):
    import random

    rng = random.Random(7)
    hot = [rng.randint(-50, 5000) for _ in range(3001)]
    cold = {s: [rng.randint(0, 100) for _ in range(rng.randint(1, 6))] for s in range(2, 12)}
    rows = [("Milk", 1, v) for v in hot] + [("Milk", s, v) for s, vs in cold.items() for v in vs]
    lines = spark.createDataFrame(rows, "commodity string, State_ANSI int, Value bigint").repartition(16)
    got = {r.State_ANSI: r.median_amount for r in quality.group_medians(lines, ["commodity", "State_ANSI"], "Value").collect()}
    expected = {1: float(statistics.median(hot)), **{s: float(statistics.median(v)) for s, v in cold.items()}}
    assert got == expected


def test_sorting_breaks_ties_by_the_unique_key(spark):
    annual = _annual(spark, [("B", 2020, "Milk", 5), ("A", 2021, "Milk", 5), ("A", 2020, "Milk", 5), ("C", 2020, "Milk", 9)])
    rows = dash.sort_rows(annual, [F.desc("total_production")]).collect()
    assert [(r.State, r.Year) for r in rows] == [("C", 2020), ("A", 2020), ("A", 2021), ("B", 2020)]


def test_year_bounds_of_an_empty_table_are_null(spark):
    assert tuple(dash.year_bounds(_annual(spark, [])).first()) == (None, None)
    assert dash.effective_year(_annual(spark, []), dash.Selection(2000, 2023)).collect() == []


def test_the_runner_writes_a_job_result(spark, scratch):
    import os

    from yieldframe.plans import jobs
    from yieldframe.plans.run import job_names, run

    from .conftest import data_root

    assert "consolidate_annual" in job_names()
    folder = os.path.join(data_root(), "sf0.001")
    run(spark, "trend", folder, f"{scratch}/trend-out")
    assert spark.read.parquet(f"{scratch}/trend-out").count() == jobs.trend(spark, folder).count()
    with pytest.raises(ValueError):
        run(spark, "no_such_job", folder, f"{scratch}/nothing")


def test_year_filter_and_column_list_reach_the_parquet_scan(spark):
    import os

    from yieldframe.plans import jobs

    from .conftest import data_root

    folder = os.path.join(data_root(), "sf0.001")
    plan = jobs.total_for_year(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(Year,2023)" in plan and "EqualTo(Year,2015)" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scans and all("loaded_at" not in line and "record_id" not in line for line in scans)
