"""Data-quality and line-level reports over the production table.

These read the long production table (or the raw lines) rather than the
consolidated one. Grouped outputs are combined map-side, so a hot state or a
large group of copies is reduced in every task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import is_late, is_month, year_start
from ..schemas import ANNUAL_PERIOD, MONTHLY_COMMODITIES, MONTHS
from ..session import materialize
from .consolidate import monthly_rule
from .lookups import known_state_lines, lookup_side, summary_side, with_state_names


def unknown_state_codes(production: DataFrame, states: DataFrame) -> DataFrame:
    """Codes absent from the lookup (NULL included) with their lines and total."""
    unknown = production.join(lookup_side(states).select("State_ANSI").distinct(), "State_ANSI", "left_anti")
    return unknown.groupBy("commodity", "State_ANSI").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Value").alias("total_production"),
    )


def suppressed_values(production: DataFrame) -> DataFrame:
    """Lines per commodity, marker text and Year whose Value was not a number."""
    return (
        production.where(F.col("value_code").isNotNull())
        .groupBy("commodity", "value_code", "Year")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def late_lines(production: DataFrame, years_after: int = 2) -> DataFrame:
    """Lines loaded at or after 00:00 on 1 January of Year + ``years_after``.

    days_late is the number of whole days past that deadline; the deadline is
    at midnight, so it is the difference of calendar dates.
    """
    deadline = year_start("Year", years_after)
    late = production.where(is_late("loaded_at", "Year", years_after))
    days = F.datediff(F.to_date("loaded_at"), F.to_date(deadline))
    return late.select(
        "commodity", "record_id", "Year", "Period", "State_ANSI", "loaded_at",
        days.cast("int").alias("days_late"),
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of two or more rows identical in every column, with their size.

    Rows that share commodity, record_id and loaded_at are copies of one
    version, so those three plus a 64-bit fingerprint of all other columns
    identify a group; only these few columns are shuffled, not whole rows.
    """
    rest = [c for c in raw.columns if c not in ("commodity", "record_id", "loaded_at")]
    fingerprint = F.xxhash64(*[F.col(c) for c in rest], *[F.col(c).isNull() for c in rest])
    keyed = raw.select("commodity", "record_id", "loaded_at", fingerprint.alias("_fp"))
    groups = keyed.groupBy("commodity", "record_id", "loaded_at", "_fp").agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("commodity", "record_id", "loaded_at", "copies")


def revision_history(production: DataFrame) -> DataFrame:
    """Lines with two or more versions: first and last version and amount change.

    Versions are collapsed first (one row per loaded_at), then records; both
    levels are combined map-side.
    """
    versions = production.groupBy("commodity", "record_id", "loaded_at").agg(F.max("Value").alias("_amount"))
    records = versions.groupBy("commodity", "record_id").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("_amount", "loaded_at").alias("first_amount"),
        F.max_by("_amount", "loaded_at").alias("last_amount"),
    )
    revised = records.where(F.col("versions") >= 2)
    return revised.withColumn("change", F.col("last_amount") - F.col("first_amount"))


def group_medians(lines: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group, the mean of the two middle values
    for an even count.

    Lines are first reduced to counts per distinct value (combined map-side).
    The counts are range-partitioned on (group, value), so one group with very
    many distinct values is spread over many tasks, and checkpointed so the
    partition of every row stays fixed. Each partition's count per group gives
    the offset where it starts within its group; a running count inside a
    partition then places every value, and the one or two middle positions are
    picked. No task holds more than one partition's rows.
    """
    counts = lines.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = materialize(
        counts.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id())
    )
    per_part = placed.groupBy(*keys, "_part").agg(F.sum("_n").alias("_part_n"))
    w_before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *keys, "_part",
        F.coalesce(F.sum("_part_n").over(w_before), F.lit(0)).alias("_offset"),
        F.sum("_part_n").over(Window.partitionBy(*keys)).alias("_total"),
    )
    w_run = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(summary_side(offsets), [*keys, "_part"]).withColumn(
        "_upto", F.col("_offset") + F.sum("_n").over(w_run)
    )
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1

    def covers(k):
        return (F.col("_upto") - F.col("_n") < k) & (F.col("_upto") >= k)

    picked = ranked.where(covers(lo) | covers(hi)).select(
        *keys,
        F.when(covers(lo), F.col(value)).alias("_lo"),
        F.when(covers(hi), F.col(value)).alias("_hi"),
    )
    return picked.groupBy(*keys).agg(
        ((F.max("_lo").cast("double") + F.max("_hi").cast("double")) / 2).alias("median_amount")
    )


def outlier_lines(production: DataFrame, factor: float = 10.0) -> DataFrame:
    """Lines more than ``factor`` times the median line of their commodity and state.

    The medians (one per commodity and state code) are materialized and
    broadcast after a size check, so the lines are never shuffled.
    """
    judged = production.where(F.col("State_ANSI").isNotNull())
    medians = group_medians(judged, ["commodity", "State_ANSI"], "Value")
    flagged = judged.join(summary_side(medians), ["commodity", "State_ANSI"]).where(
        (F.col("median_amount") > 0) & (F.col("Value") > F.lit(factor) * F.col("median_amount"))
    )
    return flagged.select(
        "commodity", "record_id", "loaded_at", "State_ANSI",
        F.col("Value").alias("amount"), "median_amount",
        (F.col("Value") / F.col("median_amount")).alias("ratio"),
    )


def _monthly_lines(production: DataFrame, commodities=MONTHLY_COMMODITIES) -> DataFrame:
    return production.where(
        F.col("commodity").isin(*commodities) & F.col("Year").isNotNull() & is_month("Period")
    )


def monthly_totals(production: DataFrame, states: DataFrame) -> DataFrame:
    """Milk and cheese per state name, year, commodity and exact month code."""
    lines = _monthly_lines(production).select("commodity", "Year", "Period", "State_ANSI", "Value")
    return (
        with_state_names(lines, states)
        .groupBy("State", "Year", "commodity", "Period")
        .agg(F.sum("Value").alias("total_production"))
    )


def seasonal_profile(production: DataFrame, states: DataFrame, commodity: str = "Milk") -> DataFrame:
    """Each month's share of a state's monthly production over all years."""
    lines = _monthly_lines(production, (commodity,)).select("Period", "State_ANSI", "Value")
    months = with_state_names(lines, states).groupBy("State", "Period").agg(F.sum("Value").alias("month_total"))
    state_total = F.sum("month_total").over(Window.partitionBy("State"))
    out = months.withColumn("_state_total", state_total)
    share = F.when(F.col("_state_total") != 0, F.col("month_total") / F.col("_state_total"))
    return out.select("State", "Period", "month_total", share.cast("double").alias("share"))


def month_year_reconciliation(production: DataFrame, states: DataFrame) -> DataFrame:
    """Sum of the monthly lines next to the annual lines of the same state and year."""
    lines = production.where(
        F.col("commodity").isin(*MONTHLY_COMMODITIES) & F.col("Year").isNotNull()
    ).select("commodity", "Year", "Period", "State_ANSI", "Value")
    named = with_state_names(lines, states)
    monthly = is_month("Period")
    annual = F.col("Period") == ANNUAL_PERIOD
    sums = named.groupBy("State", "Year", "commodity").agg(
        F.count(F.when(monthly, F.lit(1))).alias("_months"),
        F.count(F.when(annual, F.lit(1))).alias("_years"),
        F.sum(F.when(monthly, F.col("Value"))).alias("monthly_sum"),
        F.sum(F.when(annual, F.col("Value"))).alias("annual_value"),
    )
    both = sums.where((F.col("_months") > 0) & (F.col("_years") > 0))
    return both.select(
        "State", "Year", "commodity", "monthly_sum", "annual_value",
        (F.col("monthly_sum") - F.col("annual_value")).alias("difference"),
    )


def missing_months(production: DataFrame, states: DataFrame) -> DataFrame:
    """State years of milk or cheese reported for some months but not all twelve.

    Each group collects at most its twelve distinct month codes.
    """
    lines = _monthly_lines(production).select("commodity", "Year", "Period", "State_ANSI")
    present = with_state_names(lines, states).groupBy("State", "Year", "commodity").agg(
        F.collect_set("Period").alias("_months")
    )
    calendar = F.array(*[F.lit(m) for m in MONTHS])
    return present.where(F.size("_months") < len(MONTHS)).select(
        "State", "Year", "commodity",
        F.size("_months").cast("int").alias("months_present"),
        F.filter(calendar, lambda m: ~F.array_contains(F.col("_months"), m)).alias("missing"),
    )


def reporting_coverage(production: DataFrame, states: DataFrame) -> DataFrame:
    """Number of states with a line with an amount, per commodity and year.

    Two grouping levels (state, then year) instead of a distinct count, both
    combined map-side.
    """
    lines = known_state_lines(production.where(F.col("Year").isNotNull()), states)
    per_state = lines.groupBy("commodity", "Year", "State_ANSI").agg(
        F.max(F.col("Value").isNotNull().cast("int")).alias("_reported")
    )
    return per_state.groupBy("commodity", "Year").agg(F.sum("_reported").cast("bigint").alias("states_reporting"))


def total_changes(all_lines: DataFrame, subset: DataFrame, subset_name: str) -> DataFrame:
    """Consolidated totals that differ between all lines and a subset of them.

    Both inputs are consolidated tables, bounded by states x years x
    commodities; they are matched on the key, NULL Year equal to NULL Year.
    Output: the key, ``total_all_lines``, ``total_<subset_name>`` and their
    difference, for every key whose total differs or that exists on one side only.
    A missing total counts as 0 in the difference.
    """
    a = all_lines.withColumn("_in", F.lit(True)).alias("a")
    b = subset.withColumn("_in", F.lit(True)).alias("b")
    key = ("State", "Year", "commodity")
    joined = a.join(b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in key], "full_outer")
    total_a, total_b = F.col("a.total_production"), F.col("b.total_production")
    # A row that exists on one side only is a change, even with a NULL total.
    changed = F.col("a._in").isNull() | F.col("b._in").isNull() | ~total_a.eqNullSafe(total_b)
    return joined.where(changed).select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in key],
        total_a.alias("total_all_lines"),
        total_b.alias(f"total_{subset_name}"),
        (F.coalesce(total_a, F.lit(0)) - F.coalesce(total_b, F.lit(0))).alias("difference"),
    )


def revision_effect(all_lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Consolidated totals that change when only the latest version of each line counts."""
    return total_changes(all_lines, latest, "latest")


def completeness_by_load_year(production: DataFrame, states: DataFrame) -> DataFrame:
    """How much of a year's national total was known at the end of each year in which lines for it arrived.

    A version adds its amount in the year it arrives and takes it back in the
    year a later version replaces it, so running sums over load years give what
    was known. Before anything is sorted, each line is reduced to one version per
    load year.
    """
    known = lookup_side(states).select("State_ANSI", F.lit(True).alias("_known"))
    counts = F.coalesce(F.col("_known") & F.col("Year").isNotNull() & monthly_rule(), F.lit(False))
    lines = production.join(known, "State_ANSI", "left").select(
        "commodity", "record_id", "Year", "Value", "loaded_at", F.year("loaded_at").alias("load_year"), counts.alias("counts")
    )
    latest = lambda c: F.max_by(c, "loaded_at").alias(c)
    versions = lines.groupBy("commodity", "record_id", "load_year").agg(latest("Year"), latest("Value"), latest("counts"))
    replaced = F.lead("load_year").over(Window.partitionBy("commodity", "record_id").orderBy("load_year"))
    arrives = F.struct("load_year", F.lit(1).alias("sign"))
    leaves = F.struct(F.col("replaced").alias("load_year"), F.lit(-1).alias("sign"))
    changes = (
        versions.withColumn("replaced", replaced)
        .where(F.col("counts") & F.col("Value").isNotNull())
        .select("commodity", "Year", "Value", F.inline(F.array(arrives, leaves)))
        .where("load_year is not null")
        .select("commodity", "Year", "load_year", (F.col("Value") * F.col("sign")).alias("amount"), "sign", F.lit(False).alias("reported"))
    )
    reported = lines.where("counts").groupBy("commodity", "Year", "load_year").agg(
        F.lit(0).cast("long").alias("amount"), F.lit(0).alias("sign"), F.lit(True).alias("reported")
    )
    steps = changes.union(reported).groupBy("commodity", "Year", "load_year").agg(
        F.sum("amount").alias("amount"), F.sum("sign").alias("amounts"), F.max("reported").alias("reported")
    )
    every = Window.partitionBy("commodity", "Year")
    so_far = every.orderBy("load_year").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda window: F.when(F.sum("amounts").over(window) > 0, F.sum("amount").over(window))
    totals = steps.select("commodity", "Year", "load_year", "reported", total(so_far).alias("known_total"), total(every).alias("final_total"))
    share = F.when(F.col("final_total") != 0, F.col("known_total") / F.col("final_total"))
    return totals.where("reported").drop("reported").withColumn("completeness", share.cast("double"))
