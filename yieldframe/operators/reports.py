"""Answers to the examination questions about the production table.

``production`` is the cleaned long table (Value is the amount) and ``states``
the state lookup. Every function returns a lazy DataFrame. Filters on the
commodity tag prune the union down to the one table that matters, and each
question is planned as a grouped or global aggregate that Spark combines
map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lookups import lookup_side, with_state_names

FILL_NONE = "none"
FILL_NEVER_REPORTED = "never_reported"
FILL_ALL = "all"


def _lines(production: DataFrame, commodity: str, year: int | None = None) -> DataFrame:
    lines = production.where(F.col("commodity") == commodity)
    if year is not None:
        lines = lines.where(F.col("Year") == year)
    return lines


def production_total(production: DataFrame, commodity: str, year: int) -> DataFrame:
    """One row: the commodity, the year and the sum of all its lines that year.

    Every Period and every State_ANSI counts, so monthly and annual lines add
    up. The total is NULL when no line has an amount.
    """
    return _lines(production, commodity, year).agg(
        F.lit(commodity).alias("commodity"),
        F.lit(year).cast("int").alias("Year"),
        F.sum("Value").alias("total_production"),
    )


def production_totals(production: DataFrame, pairs: Sequence[tuple[str, int]]) -> DataFrame:
    """``production_total`` for several (commodity, year) pairs, one row each."""
    frames = [production_total(production, c, y) for c, y in pairs]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def production_average(
    production: DataFrame, commodity: str, year: int, with_year: bool = False
) -> DataFrame:
    """One row: the mean amount per line (not per state) of a commodity in a year.

    With ``with_year`` the year is echoed; both are NULL when no line exists.
    """
    lines = _lines(production, commodity, year)
    columns = [F.avg("Value").alias("ave_prod")]
    if with_year:
        columns.append(F.max("Year").alias("Year"))
    return lines.agg(*columns)


def production_max(production: DataFrame, commodity: str, year: int) -> DataFrame:
    """The largest single amount of a commodity in a year; no row without lines."""
    return (
        _lines(production, commodity, year)
        .groupBy("Year")
        .agg(F.max("Value").alias("max_production"))
        .select("max_production", "Year")
    )


def find_state(states: DataFrame, name: str | None = None, ignore_case: bool = False) -> DataFrame:
    """Lookup rows by name: exact, or equal after lower-casing; all rows without a name."""
    if name is None:
        return states
    if ignore_case:
        return states.where(F.lower(F.col("State")) == F.lower(F.lit(name)))
    return states.where(F.col("State") == name)


def presence_flags(
    production: DataFrame,
    states: DataFrame,
    year: int,
    commodities: Sequence[str] = ("Milk", "Honey"),
) -> DataFrame:
    """For every state, YES or NO per commodity: any line with an amount that year?

    The lines are reduced to one row per State_ANSI before the left join from
    the lookup, so the outer join only sees small inputs.
    """
    lines = production.where(
        (F.col("Year") == year) & F.col("commodity").isin(*commodities) & F.col("Value").isNotNull()
    )
    flags = lines.groupBy("State_ANSI").agg(*[
        F.max(F.when(F.col("commodity") == c, F.lit(1))).alias(f"_{c}") for c in commodities
    ])
    joined = states.join(flags, "State_ANSI", "left")
    return joined.select(
        *[
            F.when(F.col(f"_{c}").isNotNull(), F.lit("YES")).otherwise(F.lit("NO")).alias(f"{c.lower()}_prod")
            for c in commodities
        ],
        "State",
        "State_ANSI",
    )


def total_in_producing_states(
    production: DataFrame,
    commodity: str,
    year: int,
    other: str,
    other_year: int,
    states: DataFrame | None = None,
    alias: str = "total_production",
) -> DataFrame:
    """One row: the total of a commodity in states that had any line of another.

    A line counts once however many lines of the other commodity its state
    has: its lines are summed first, so the semi join sees one row per state. With ``states`` only codes in the lookup count.
    """
    producers = (
        _lines(production, other, other_year)
        .where(F.col("State_ANSI").isNotNull())
        .select("State_ANSI")
        .distinct()
    )
    totals = _lines(production, commodity, year).groupBy("State_ANSI").agg(F.sum("Value").alias("_total"))
    totals = totals.join(producers, "State_ANSI", "left_semi")
    if states is not None:
        totals = totals.join(lookup_side(states).select("State_ANSI"), "State_ANSI", "left_semi")
    return totals.agg(F.sum("_total").alias(alias))


def period_lines(production: DataFrame, commodity: str, year: int, period: str) -> DataFrame:
    """Lines of one commodity, year and exact Period code."""
    return _lines(production, commodity, year).where(F.col("Period") == period)


def states_above(
    production: DataFrame,
    states: DataFrame,
    commodity: str,
    year: int,
    period: str,
    threshold: int,
) -> DataFrame:
    """Names of states whose total for a period is strictly above a threshold."""
    big = (
        period_lines(production, commodity, year, period)
        .groupBy("State_ANSI")
        .agg(F.sum("Value").alias("_total"))
        .where(F.col("_total") > threshold)
    )
    return states.join(big, "State_ANSI", "left_semi").select("State")


def yearly_totals(production: DataFrame, commodity: str) -> DataFrame:
    """Total of a commodity per year, NULL Year forming its own row."""
    return (
        _lines(production, commodity)
        .groupBy("Year")
        .agg(F.sum("Value").alias("production"))
        .select("production", "Year")
    )


def state_totals(
    production: DataFrame,
    states: DataFrame,
    commodity: str,
    year: int,
    period: str,
    fill: str = FILL_NONE,
) -> DataFrame:
    """A commodity's total per state name for one period.

    ``fill="none"``: only states with a line in the period.
    ``fill="never_reported"``: the classic left join from the lookup filtered
    on the period or a missing year: states that never reported the commodity
    get 0, states that reported in other periods only are absent, and lines
    with a NULL Year also qualify.
    ``fill="all"``: every state, 0 where nothing was reported.
    """
    alias = f"{commodity.lower()}_production"
    in_period = (F.col("Year") == year) & (F.col("Period") == period)
    if fill == FILL_NONE:
        lines = period_lines(production, commodity, year, period).select("State_ANSI", "Value")
        return (
            with_state_names(lines, states)
            .groupBy("State")
            .agg(F.sum("Value").alias(alias))
        )
    if fill == FILL_ALL:
        sums = (
            period_lines(production, commodity, year, period)
            .groupBy("State_ANSI")
            .agg(F.sum("Value").alias("_total"))
        )
        joined = states.join(sums, "State_ANSI", "left")
        return joined.select("State", F.coalesce(F.col("_total"), F.lit(0).cast("bigint")).alias(alias))
    if fill == FILL_NEVER_REPORTED:
        qualifies = F.coalesce(in_period, F.lit(False)) | F.col("Year").isNull()
        per_state = (
            _lines(production, commodity)
            .groupBy("State_ANSI")
            .agg(
                F.count(F.when(qualifies, F.lit(1))).alias("_qualifying"),
                F.sum(F.when(qualifies, F.col("Value"))).alias("_total"),
            )
        )
        joined = states.join(per_state, "State_ANSI", "left")
        kept = joined.where(F.col("_qualifying").isNull() | (F.col("_qualifying") > 0))
        return kept.select("State", F.coalesce(F.col("_total"), F.lit(0).cast("bigint")).alias(alias))
    raise ValueError(f"unknown fill mode {fill!r}")


def states_missing(
    production: DataFrame,
    states: DataFrame,
    commodity: str,
    year: int,
    null_aware: bool = True,
) -> DataFrame:
    """Names of states with no line of a commodity in a year.

    ``null_aware=True`` follows SQL's NOT IN: a single line with a NULL
    State_ANSI makes membership unknown for every state and the answer empty.
    ``False`` ignores such lines (an anti join).
    """
    codes = _lines(production, commodity, year).select(F.col("State_ANSI").alias("_code")).distinct()
    if null_aware:
        match = F.col("State_ANSI") == F.col("_code")
        missing = states.join(codes, match | match.isNull(), "left_anti")
    else:
        missing = states.join(codes, F.col("State_ANSI") == F.col("_code"), "left_anti")
    return missing.select("State")


def average_in_qualifying_years(
    production: DataFrame, commodity: str, other: str, threshold: int
) -> DataFrame:
    """One row: mean amount per line of a commodity over years in which another
    commodity's total was strictly above a threshold."""
    years = (
        _lines(production, other)
        .where(F.col("Year").isNotNull())
        .groupBy("Year")
        .agg(F.sum("Value").alias("_total"))
        .where(F.col("_total") > threshold)
        .select("Year")
    )
    per_year = _lines(production, commodity).groupBy("Year").agg(
        F.sum("Value").alias("_total"), F.count("Value").alias("_lines")
    )
    counted = per_year.join(years, "Year", "left_semi").agg(F.sum("_total").alias("_total"), F.sum("_lines").alias("_lines"))
    return counted.select(F.try_divide("_total", "_lines").alias("ave_prod"))


def region_totals(annual: DataFrame, states: DataFrame, regions: DataFrame) -> DataFrame:
    """Totals per Region, Year and commodity; states without a region share a NULL Region."""
    named = states.join(regions, "State_ANSI", "left").select("State", "Region")
    return (
        annual.join(lookup_side(named), "State", "left")
        .groupBy("Region", "Year", "commodity")
        .agg(F.sum("total_production").alias("total_production"))
    )


def totals_by_level(annual: DataFrame, states: DataFrame, regions: DataFrame) -> DataFrame:
    """Totals of states, regions and the nation, each by year and by decade, in one pass.

    ``start`` is the year or the decade's first one; rows without a Year stay together in
    both spans. States without a region form one region without a name.
    """
    named = states.join(regions, "State_ANSI", "left").select("State", "Region")
    rows = annual.join(lookup_side(named), "State", "left").withColumn("decade", (F.floor(F.col("Year") / 10) * 10).cast("int"))
    levels = [[*place, time, "commodity"] for place in (["State"], ["Region"], []) for time in ("Year", "decade")]
    is_in = lambda column: F.grouping(column) == 0
    return rows.groupingSets(levels, "State", "Region", "Year", "decade", "commodity").agg(
        F.when(is_in("State"), "state").when(is_in("Region"), "region").otherwise("nation").alias("level"),
        F.when(is_in("Year"), "year").otherwise("decade").alias("span"),
        F.sum("total_production").alias("total_production"),
    ).select(
        "level", "span", F.coalesce("State", "Region").alias("name"), F.coalesce("Year", "decade").alias("start"),
        "commodity", "total_production",
    )
