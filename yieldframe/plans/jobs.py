"""Ready-to-run jobs over a folder of source tables.

Each job takes a SparkSession and the folder holding the commodity tables, the
state lookup and the request log as ``<table>.parquet``, and returns a lazy
DataFrame with the job's answer. Jobs that must write a table write it under a
new folder below the session's checkpoint folder and return what they wrote.
The parameters are the ones the examination script and the dashboard use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import MARKERS_ZERO, is_late, ntz_literal
from ..operators import anomaly, breaks, dependencies, names, quality, reconcile, reports, series, stats, withheld
from ..operators import dashboard as dash
from ..operators import requests as requests_ops
from ..operators.consolidate import annual_totals, publishable_totals
from ..operators.production import (
    ingest,
    latest_amounts,
    latest_checked,
    marker_amounts,
    union_lines,
)
from ..schemas import ANNUAL_COLUMNS, ANNUAL_SCHEMA
from ..session import materialize, scratch_dir
from ..sources import csv_io
from . import examine, sketches, startup, store_views, stores
from ..sources.tables import (
    commodity_paths,
    read_commodity_tables,
    read_production,
    read_requests,
    read_states,
    requests_path,
    states_path,
    write_production,
)

# Jobs that process the data as a sequence of loads cut it every LOAD_YEARS
# calendar years of loaded_at.
LOAD_YEARS = 20

# The dashboard's default view: Yogurt and Honey from 2000 to 2023.
DEFAULT_SELECTION = dash.Selection(year_from=2000, year_to=2023)


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All raw lines of the five commodity tables, tagged with their commodity."""
    return union_lines(read_commodity_tables(spark, commodity_paths(folder)))


def production_table(spark: SparkSession, folder: str, markers: str = MARKERS_ZERO) -> DataFrame:
    """The cleaned long production table."""
    return ingest(read_commodity_tables(spark, commodity_paths(folder)), markers)


def states_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_states(spark, states_path(folder))


def regions_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("State_ANSI BIGINT, Region STRING").parquet(f"{folder.rstrip('/')}/state_regions.parquet")


def requests_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_requests(spark, requests_path(folder))


def annual_table(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated table in no particular order."""
    return annual_totals(production_table(spark, folder), states_table(spark, folder))


# Loading and consolidation.

def ingest_production(spark: SparkSession, folder: str) -> DataFrame:
    """Write the production table: every raw line with its commodity, amount and marker."""
    out = scratch_dir(spark, "production")
    write_production(production_table(spark, folder), out)
    return read_production(spark, out)


def consolidate_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Write the annual table: production per state name, year and commodity, sorted."""
    return _written(annual_table(spark, folder), "annual")


def _written(annual: DataFrame, name: str) -> DataFrame:
    """A consolidated table after it was stored, in its order."""
    out = scratch_dir(annual.sparkSession, name)
    annual.write.parquet(out)
    return annual.sparkSession.read.schema(ANNUAL_SCHEMA).parquet(out).orderBy("State", "Year", "commodity")


def clean_values_markers_null(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's Value text next to its amount, markers left NULL."""
    return marker_amounts(raw_lines(spark, folder))


# The examination questions.

def total_for_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total milk production in 2023 and total coffee production in 2015."""
    return reports.production_totals(production_table(spark, folder), [("Milk", 2023), ("Coffee", 2015)])


def average_for_year(spark: SparkSession, folder: str) -> DataFrame:
    """Average honey production per line in 2022."""
    return reports.production_average(production_table(spark, folder), "Honey", 2022)


def average_with_year(spark: SparkSession, folder: str) -> DataFrame:
    """Average honey production per line in 2022, with the year."""
    return reports.production_average(production_table(spark, folder), "Honey", 2022, with_year=True)


def max_for_year(spark: SparkSession, folder: str) -> DataFrame:
    """Largest single yogurt amount in 2022."""
    return reports.production_max(production_table(spark, folder), "Yogurt", 2022)


def find_state_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    """The state named 'upper weld', ignoring case."""
    return reports.find_state(states_table(spark, folder), "upper weld", ignore_case=True)


def find_state_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The state named exactly 'KESTREL BAY'."""
    return reports.find_state(states_table(spark, folder), "KESTREL BAY")


def list_states(spark: SparkSession, folder: str) -> DataFrame:
    """All states with their codes."""
    return reports.find_state(states_table(spark, folder))


def presence_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each state reported milk and honey in 2022."""
    return reports.presence_flags(production_table(spark, folder), states_table(spark, folder), 2022)


def total_same_year_producers(spark: SparkSession, folder: str) -> DataFrame:
    """Yogurt in 2022 in states that also reported cheese in 2022."""
    return reports.total_in_producing_states(production_table(spark, folder), "Yogurt", 2022, "Cheese", 2022)


def total_cross_year_producers(spark: SparkSession, folder: str) -> DataFrame:
    """Yogurt in 2022 in known states that reported cheese in 2023."""
    return reports.total_in_producing_states(
        production_table(spark, folder), "Yogurt", 2022, "Cheese", 2023,
        states=states_table(spark, folder), alias="yogurt_production",
    )


def states_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """States whose cheese production in April 2023 exceeded 100 million."""
    return reports.states_above(
        production_table(spark, folder), states_table(spark, folder), "Cheese", 2023, "APR", 100_000_000
    )


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Coffee production per year."""
    return reports.yearly_totals(production_table(spark, folder), "Coffee")


def state_totals_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Cheese per state in April 2023, reporting states only."""
    return reports.state_totals(production_table(spark, folder), states_table(spark, folder), "Cheese", 2023, "APR")


def state_totals_never_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Cheese per state in April 2023, 0 for states that never reported cheese."""
    return reports.state_totals(
        production_table(spark, folder), states_table(spark, folder), "Cheese", 2023, "APR",
        fill=reports.FILL_NEVER_REPORTED,
    )


def state_totals_all(spark: SparkSession, folder: str) -> DataFrame:
    """Cheese in April 2023 for every state, 0 where none was reported."""
    return reports.state_totals(
        production_table(spark, folder), states_table(spark, folder), "Cheese", 2023, "APR",
        fill=reports.FILL_ALL,
    )


def states_missing_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """States with no milk line in 2023, by SQL's NOT IN rule."""
    return reports.states_missing(production_table(spark, folder), states_table(spark, folder), "Milk", 2023)


def states_missing_anti(spark: SparkSession, folder: str) -> DataFrame:
    """States with no milk line in 2023, lines without a code ignored."""
    return reports.states_missing(
        production_table(spark, folder), states_table(spark, folder), "Milk", 2023, null_aware=False
    )


def average_in_qualifying_years(spark: SparkSession, folder: str) -> DataFrame:
    """Average coffee per line over years whose honey total exceeded one million."""
    return reports.average_in_qualifying_years(production_table(spark, folder), "Coffee", "Honey", 1_000_000)


# The dashboard's views for its default selection.

def distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    """The state names for the state filter, in order."""
    return dash.distinct_values(annual_table(spark, folder), "State")


def distinct_commodities(spark: SparkSession, folder: str) -> DataFrame:
    """The commodity names for the commodity filter, in order."""
    return dash.distinct_values(annual_table(spark, folder), "commodity")


def year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last year for the year slider."""
    return dash.year_bounds(annual_table(spark, folder))


def trend(spark: SparkSession, folder: str) -> DataFrame:
    """National trend of Yogurt and Honey, 2000 to 2023."""
    return dash.trend(annual_table(spark, folder), DEFAULT_SELECTION)


def effective_year(spark: SparkSession, folder: str) -> DataFrame:
    """The year the default top-producers view ranks."""
    return dash.effective_year(annual_table(spark, folder), DEFAULT_SELECTION)


def top_producers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest state and commodity pairs for the default selection."""
    return dash.top_producers(annual_table(spark, folder), DEFAULT_SELECTION)


def detail(spark: SparkSession, folder: str) -> DataFrame:
    """The default detail table."""
    return dash.detail(annual_table(spark, folder), DEFAULT_SELECTION)


def detail_page(spark: SparkSession, folder: str) -> DataFrame:
    """The second page of ten rows of the default detail table."""
    rows = dash.detail_rows(annual_table(spark, folder), DEFAULT_SELECTION)
    return dash.page(rows, dash.detail_order(), number=2)


def detail_filter_sort(spark: SparkSession, folder: str) -> DataFrame:
    """A grid view: State contains 'mere', total above one billion, largest first, page 1."""
    rows = dash.filter_rows(
        annual_table(spark, folder),
        [("State", "contains", "mere"), ("total_production", "greater", 1_000_000_000)],
    )
    return dash.page(rows, [F.desc("total_production")], number=1)


def detail_display(spark: SparkSession, folder: str) -> DataFrame:
    """The default detail rows with totals formatted for display."""
    return dash.with_display_total(dash.detail(annual_table(spark, folder), DEFAULT_SELECTION))


# Per-series analytics over the consolidated table.

def top_producers_every_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest state and commodity pairs of every year."""
    return series.top_per_year(annual_table(spark, folder))


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of every series from the previous calendar year."""
    return series.year_over_year(annual_table(spark, folder))


def national_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's share of the national total of a commodity in a year."""
    return series.national_share(annual_table(spark, folder))


def state_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every state among a commodity's producers in each year."""
    return series.state_rank(annual_table(spark, folder))


def moving_average_3y(spark: SparkSession, folder: str) -> DataFrame:
    """Three-year trailing average of every series."""
    return series.moving_average(annual_table(spark, folder), 3)


def cumulative_production(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of every series over the years."""
    return series.cumulative(annual_table(spark, folder))


def peak_year(spark: SparkSession, folder: str) -> DataFrame:
    """The year each series reached its largest total."""
    return series.peak_year(annual_table(spark, folder))


def growth_rate_cagr(spark: SparkSession, folder: str) -> DataFrame:
    """Compound annual growth of every series between its first and last producing year."""
    return series.growth_rate(annual_table(spark, folder))


def state_commodity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting span, years reported and total of every series."""
    return series.summary(annual_table(spark, folder))


def year_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Years missing inside every series' reporting span."""
    return series.year_gaps(annual_table(spark, folder))


def gap_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line estimates for the years missing inside every series."""
    return series.interpolate_gaps(annual_table(spark, folder))


def commodity_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated table with one column per commodity."""
    return series.pivot_commodities(annual_table(spark, folder))


def concentration_index(spark: SparkSession, folder: str) -> DataFrame:
    """Herfindahl index of every commodity and year."""
    return series.concentration(annual_table(spark, folder))


# Line-level and data-quality reports.

def unknown_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """State codes of the lines that the lookup does not know."""
    return quality.unknown_state_codes(production_table(spark, folder), states_table(spark, folder))


def suppressed_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """Withheld and other non-numeric markers per commodity and year."""
    return quality.suppressed_values(production_table(spark, folder))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Lines received more than a year after the end of their production year."""
    return quality.late_lines(production_table(spark, folder))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that occur more than once, identical in every column."""
    return quality.duplicate_rows(raw_lines(spark, folder))


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Revised lines with their first and last version."""
    return quality.revision_history(production_table(spark, folder))


def outlier_values(spark: SparkSession, folder: str) -> DataFrame:
    """Lines more than ten times the median line of their commodity and state."""
    return quality.outlier_lines(production_table(spark, folder))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Milk and cheese per state, year and month."""
    return quality.monthly_totals(production_table(spark, folder), states_table(spark, folder))


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's share of a state's milk production over all years."""
    return quality.seasonal_profile(production_table(spark, folder), states_table(spark, folder))


def month_year_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly milk and cheese lines against the annual lines of the same year."""
    return quality.month_year_reconciliation(production_table(spark, folder), states_table(spark, folder))


def missing_months(spark: SparkSession, folder: str) -> DataFrame:
    """State years of milk or cheese with some but not all twelve months."""
    return quality.missing_months(production_table(spark, folder), states_table(spark, folder))


def reporting_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Number of states reporting each commodity in each year."""
    return quality.reporting_coverage(production_table(spark, folder), states_table(spark, folder))


# Statistics.

def commodity_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of state-year totals between every pair of commodities."""
    return stats.commodity_correlation(annual_table(spark, folder))


def commodity_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """States reporting both commodities of every pair, per year."""
    return stats.commodity_overlap(production_table(spark, folder), states_table(spark, folder))


def approx_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct reported lines per commodity."""
    return stats.approx_distinct_records(production_table(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per commodity."""
    return stats.approx_quantiles(production_table(spark, folder))


def trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line trend of every series and its forecast for the next year."""
    return stats.trend_forecast(annual_table(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How far straight-line forecasts of past years were off, against repeating the last total."""
    return stats.forecast_backtest(annual_table(spark, folder))


def change_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year changes far from the series' usual change."""
    return stats.change_anomalies(annual_table(spark, folder))


def state_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Four clusters of states by their commodity mix since 2000."""
    return stats.state_clusters(annual_table(spark, folder), states_table(spark, folder))


def learned_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned anomaly score of every state, commodity and year."""
    return anomaly.learned_anomaly_scores(annual_table(spark, folder))


# The dashboard's views for every logged request.

def request_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The trend view of every logged request."""
    return requests_ops.request_trends(requests_table(spark, folder), annual_table(spark, folder))


def request_top_producers(spark: SparkSession, folder: str) -> DataFrame:
    """The top-producers view of every logged request."""
    return requests_ops.request_top_producers(requests_table(spark, folder), annual_table(spark, folder))


def request_details(spark: SparkSession, folder: str) -> DataFrame:
    """The detail table of every logged request."""
    return requests_ops.request_details(requests_table(spark, folder), annual_table(spark, folder))


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Logged requests with unknown names or an inverted year range."""
    return requests_ops.unknown_names(requests_table(spark, folder), annual_table(spark, folder))


def request_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Write the CSV download of every request whose button was pressed; read them back."""
    counted = requests_table(spark, folder).where(F.col("n_clicks") > 0)
    rows = requests_ops.request_details(counted, annual_table(spark, folder))
    out = scratch_dir(spark, "downloads")
    csv_io.write_csv_per_key(rows, counted, "request_id", DOWNLOAD_ORDER, out)
    return csv_io.read_csv_per_key(spark, out, "request_id").select("request_id", *ANNUAL_COLUMNS)


# The download's order: State ascending, Year descending, commodity ascending.
DOWNLOAD_ORDER = (("State", False), ("Year", True), ("commodity", False))

# The export's selection.
EXPORT_SELECTION = dash.Selection(
    year_from=2000, year_to=2023,
    commodities=("Yogurt", "Honey"),
    states=("AMBERLEE", "UPPER WELD", "WESTMARCH"),
)


def export_detail_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the detail rows of a selection as one CSV file; read it back."""
    rows = dash.detail_rows(annual_table(spark, folder), EXPORT_SELECTION)
    out = scratch_dir(spark, "export")
    csv_io.export_sorted_csv(rows, out, dash.detail_order())
    return csv_io.read_export_csv(spark, out)


# Validation, current versions and incremental loads.

def validate_production(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid lines to a production table and failing lines to a quarantine."""
    out = scratch_dir(spark, "validated")
    stores.write_validated(raw_lines(spark, folder), states_table(spark, folder), out)
    return stores.read_validated(spark, out, "quarantine").select("commodity", "record_id", "loaded_at", "reason")


def publish_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Write the annual table fit for release, and the lines that stay out of it to a quarantine."""
    states = states_table(spark, folder)
    checked = materialize(latest_checked(raw_lines(spark, folder), states))
    out = scratch_dir(spark, "published")
    faulty = checked.where(F.col("reason").isNotNull())
    faulty.select("commodity", "record_id", "loaded_at", "reason").write.parquet(f"{out}/quarantine")
    published = publishable_totals(checked, states)
    published.write.parquet(f"{out}/annual")
    return spark.read.schema(published.schema).parquet(f"{out}/annual")


def current_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the lines load by load into a current table; return the table."""
    production = production_table(spark, folder)
    table = stores.CurrentTable(spark, scratch_dir(spark, "current"))
    previous = None
    for cutoff in stores.load_cutoffs(production, LOAD_YEARS):
        window = F.col("loaded_at") <= ntz_literal(cutoff)
        if previous is not None:
            window = window & (F.col("loaded_at") > ntz_literal(previous))
        table.upsert(production.where(window))
        previous = cutoff
    table.merge()
    return table.current()


def consolidate_current(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current annual table: the latest version of every line consolidated, sorted."""
    latest = latest_amounts(production_table(spark, folder))
    return _written(annual_totals(latest, states_table(spark, folder)), "current-annual")


def consolidate_annual_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the consolidated table current load by load, resuming after a restart."""
    production = production_table(spark, folder)
    states = states_table(spark, folder)
    root = scratch_dir(spark, "incremental")
    cutoffs = stores.load_cutoffs(production, LOAD_YEARS)
    half = len(cutoffs) // 2
    first = stores.IncrementalAnnual(spark, root, states)
    for cutoff in cutoffs[:half]:
        first.process(production, cutoff)
    # A restart: a new job on the same folder resumes after the committed mark.
    resumed = stores.IncrementalAnnual(spark, root, states)
    for cutoff in cutoffs:
        resumed.process(production, cutoff)
    return resumed.table().orderBy("State", "Year", "commodity")


def examine_script(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the tables, answer the examination questions and consolidate."""
    return examine.run(
        production_table(spark, folder), states_table(spark, folder), scratch_dir(spark, "examine")
    )


def dashboard_startup(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's start-up: filter choices, bounds and its three initial views."""
    return startup.start(annual_table(spark, folder)).as_table()


# Further views of the same data.

def revision_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated totals that change when revisions replace earlier versions."""
    production = production_table(spark, folder)
    states = states_table(spark, folder)
    return quality.revision_effect(annual_totals(production, states), annual_totals(latest_amounts(production), states))


def late_line_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated totals that change when lines loaded after 1 January of Year + 2 are left out."""
    production = production_table(spark, folder)
    states = states_table(spark, folder)
    on_time = production.where(F.coalesce(~is_late("loaded_at", "Year", 2), F.lit(True)))
    return quality.total_changes(annual_totals(production, states), annual_totals(on_time, states), "on_time")


def preliminary_vs_final(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each year's national production was at the end of every year of loading."""
    return quality.completeness_by_load_year(production_table(spark, folder), states_table(spark, folder))


def request_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard requests and downloads per day and hour."""
    return requests_ops.load_profile(requests_table(spark, folder))


def share_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each state's national share of a commodity from the 1990s to the 2010s."""
    return series.share_shift(annual_table(spark, folder))


def state_share_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's share of every commodity's national total per decade."""
    return series.share_by_decade(annual_table(spark, folder))


def region_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Production per region, year and commodity; states without a region form one without a name."""
    return reports.region_totals(annual_table(spark, folder), states_table(spark, folder), regions_table(spark, folder))


def totals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Production of every state, region and the nation, by year and by decade."""
    return reports.totals_by_level(annual_table(spark, folder), states_table(spark, folder), regions_table(spark, folder))


def withheld_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The probable amount of every withheld line."""
    return withheld.withheld_estimates(production_table(spark, folder))


def name_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The logged requests with misspelled names repaired, and the names that can't be."""
    return names.repair_requests(requests_table(spark, folder), states_table(spark, folder))


def sketch_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary per commodity and load year, then answer every range of load years from them."""
    out = scratch_dir(spark, "summaries")
    sketches.write_summaries(production_table(spark, folder), out)
    return sketches.answer_ranges(spark, out)


def dashboard_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store the consolidated table, then answer the dashboard's views for two selections from it."""
    annual = _written(annual_table(spark, folder), "dashboard")
    initial = store_views.Choice("initial", ("CALIFORNIA", "WISCONSIN", "NEW YORK"), ("Yogurt", "Honey"), 2000, None)
    user = store_views.Choice("user", ("WESTMARCH", "UPPER WELD"), ("Milk", "Cheese"), 1990, 2015)
    return store_views.views(annual, initial).union(store_views.views(annual, user))


def production_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every state's production history in periods of steady growth or decline."""
    return breaks.production_breaks(annual_table(spark, folder))


def forecasts_that_add_up(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's production of states, regions and the nation, in agreement."""
    return reconcile.forecasts_that_add_up(
        annual_table(spark, folder), states_table(spark, folder), regions_table(spark, folder)
    )


def request_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """The names that at least one in a hundred requests selects together."""
    return requests_ops.frequent_selections(requests_table(spark, folder))


def column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of each commodity table decide another one, to propose validation rules."""
    return dependencies.column_rules(spark, read_commodity_tables(spark, commodity_paths(folder)))
