"""Per-series analytics over the consolidated table.

A series is one State and commodity over the years. The consolidated table is
bounded by states x years x commodities, so windows partitioned by State and
commodity (at most one row per year) or by commodity and Year (at most one row
per state) stay small whatever the size of the production data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ANNUAL_COLUMNS, COMMODITIES
from ..session import materialize

_SERIES = ("State", "commodity")
def _zero() -> Column:
    return F.lit(0).cast("bigint")


def dated(annual: DataFrame) -> DataFrame:
    """Consolidated rows with a Year."""
    return annual.where(F.col("Year").isNotNull())


def _by_year(frame_from: int | None, frame_to: int | None) -> Window:
    w = Window.partitionBy(*_SERIES).orderBy("Year")
    start = Window.unboundedPreceding if frame_from is None else frame_from
    end = Window.unboundedFollowing if frame_to is None else frame_to
    return w.rangeBetween(start, end)


def year_over_year(annual: DataFrame) -> DataFrame:
    """Change of each series from the previous calendar year.

    prev_total is the total of Year - 1 (a missing year is not skipped); the
    change and its fraction are NULL when either side is NULL or the earlier
    total is 0.
    """
    prev = F.max("total_production").over(_by_year(-1, -1))
    out = dated(annual).withColumn("prev_total", prev)
    change = F.col("total_production") - F.col("prev_total")
    out = out.withColumn("change", change)
    pct = F.when(F.col("prev_total") != 0, F.col("change") / F.col("prev_total"))
    return out.withColumn("pct_change", pct.cast("double")).select(
        *ANNUAL_COLUMNS, "prev_total", "change", "pct_change"
    )


def national_share(annual: DataFrame) -> DataFrame:
    """Each state's share of the national total of a commodity in a year."""
    w = Window.partitionBy("commodity", "Year")
    national = F.coalesce(F.sum("total_production").over(w), _zero())
    out = dated(annual).withColumn("national_total", national)
    share = F.when(F.col("national_total") != 0, F.col("total_production") / F.col("national_total"))
    return out.withColumn("share", share.cast("double")).select(*ANNUAL_COLUMNS, "national_total", "share")


def state_rank(annual: DataFrame) -> DataFrame:
    """Rank of each state among a commodity's producers in a year; ties share a rank."""
    rows = dated(annual).where(F.col("total_production").isNotNull())
    w = Window.partitionBy("commodity", "Year").orderBy(F.desc("total_production"))
    return rows.withColumn("rank", F.rank().over(w).cast("int")).select(*ANNUAL_COLUMNS, "rank")


def moving_average(annual: DataFrame, years: int = 3) -> DataFrame:
    """Trailing mean of the non-NULL totals of the last ``years`` calendar years."""
    w = _by_year(-(years - 1), 0)
    out = dated(annual).withColumns({
        "_n": F.count("total_production").over(w),
        "_avg": F.avg("total_production").over(w),
    })
    return out.select(
        *ANNUAL_COLUMNS,
        F.when(F.col("_n") > 0, F.col("_avg")).alias(f"avg_{years}y"),
        F.col("_n").cast("int").alias("years_used"),
    )


def cumulative(annual: DataFrame) -> DataFrame:
    """Running total of each series up to and including each year, NULL as 0."""
    running = F.sum(F.coalesce(F.col("total_production"), _zero())).over(_by_year(None, 0))
    return dated(annual).withColumn("cumulative_total", running).select(*ANNUAL_COLUMNS, "cumulative_total")


def top_per_year(annual: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest totals of every year, ties to the smaller State, then commodity."""
    rows = dated(annual).where(F.col("total_production").isNotNull())
    w = Window.partitionBy("Year").orderBy(F.desc("total_production"), F.asc("State"), F.asc("commodity"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("Year", "rank", "State", "commodity", "total_production")


def peak_year(annual: DataFrame) -> DataFrame:
    """The largest total of each series and the earliest year that reached it."""
    rows = dated(annual).where(F.col("total_production").isNotNull())
    best = rows.groupBy(*_SERIES).agg(
        F.max(F.struct(F.col("total_production"), (-F.col("Year")).alias("_neg_year"))).alias("_best")
    )
    return best.select(
        *_SERIES,
        (-F.col("_best._neg_year")).cast("int").alias("peak_year"),
        F.col("_best.total_production").alias("peak_total"),
    )


def growth_rate(annual: DataFrame) -> DataFrame:
    """Compound annual growth between the first and last year with a positive total."""
    rows = dated(annual).where(F.col("total_production") > 0)
    ends = rows.groupBy(*_SERIES).agg(
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.min_by("total_production", "Year").alias("first_total"),
        F.max_by("total_production", "Year").alias("last_total"),
    )
    span = F.col("last_year") - F.col("first_year")
    cagr = F.when(
        span > 0,
        F.pow(F.col("last_total") / F.col("first_total"), F.lit(1.0) / span) - F.lit(1.0),
    )
    return ends.withColumn("cagr", cagr.cast("double"))


def summary(annual: DataFrame) -> DataFrame:
    """Reporting span, years with a total and the total over all years per series."""
    return dated(annual).groupBy(*_SERIES).agg(
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.count("total_production").cast("int").alias("years_reported"),
        F.sum(F.coalesce(F.col("total_production"), _zero())).alias("total_all_years"),
    )


def year_gaps(annual: DataFrame) -> DataFrame:
    """Years strictly inside a series' span that have no row.

    Candidate years come from ``sequence`` between the series' first and last
    year (at most the calendar span); present years are removed by an anti join.
    The table is read twice, so it is computed once first.
    """
    rows = materialize(dated(annual))
    spans = rows.groupBy(*_SERIES).agg(F.min("Year").alias("_first"), F.max("Year").alias("_last"))
    candidates = spans.where(F.col("_last") - F.col("_first") > 1).select(
        *_SERIES, F.explode(F.sequence(F.col("_first") + 1, F.col("_last") - 1)).alias("Year")
    )
    present = rows.select(*_SERIES, "Year")
    return candidates.join(present, [*_SERIES, "Year"], "left_anti").select("State", "commodity", "Year")


def interpolate_gaps(annual: DataFrame) -> DataFrame:
    """Straight-line estimates for years between two known points of a series.

    Consecutive known points (non-NULL totals) are paired with ``lead``; every
    year strictly between a pair has no known point, so no anti join is needed.
    """
    known = dated(annual).where(F.col("total_production").isNotNull())
    w = Window.partitionBy(*_SERIES).orderBy("Year")
    pairs = known.select(
        *_SERIES,
        F.col("Year").alias("x0"),
        F.col("total_production").alias("y0"),
        F.lead("Year").over(w).alias("x1"),
        F.lead("total_production").over(w).alias("y1"),
    ).where(F.col("x1") - F.col("x0") > 1)
    years = pairs.withColumn("Year", F.explode(F.sequence(F.col("x0") + 1, F.col("x1") - 1)))
    slope = (F.col("y1") - F.col("y0")).cast("double") / (F.col("x1") - F.col("x0"))
    estimate = F.col("y0").cast("double") + slope * (F.col("Year") - F.col("x0"))
    return years.select("State", "commodity", "Year", estimate.alias("estimate"))


def pivot_commodities(annual: DataFrame) -> DataFrame:
    """One row per State and Year, one total column per commodity.

    The commodity names are fixed, so the pivot needs no extra pass to find them.
    """
    return (
        annual.groupBy("State", "Year")
        .pivot("commodity", list(COMMODITIES))
        .agg(F.first("total_production"))
        .select("State", "Year", *[F.col(c).cast("bigint").alias(c) for c in COMMODITIES])
    )


def concentration(annual: DataFrame) -> DataFrame:
    """Herfindahl index of each commodity and year: the sum of squared state shares."""
    rows = dated(annual).where(F.col("total_production").isNotNull())
    w = Window.partitionBy("commodity", "Year")
    with_national = rows.withColumn("_national", F.sum("total_production").over(w))
    share = F.col("total_production").cast("double") / F.col("_national")
    return with_national.groupBy("commodity", "Year").agg(
        F.count(F.lit(1)).alias("states"),
        F.first("_national").alias("national_total"),
        F.sum(F.when(F.col("_national") != 0, share * share)).alias("_hhi"),
        F.max((F.col("_national") == 0).cast("int")).alias("_zero"),
    ).select(
        "commodity", "Year", "states", "national_total",
        F.when(F.col("_zero") == 0, F.col("_hhi")).alias("hhi"),
    )


def share_shift(
    annual: DataFrame,
    before: tuple[int, int] = (1990, 1999),
    after: tuple[int, int] = (2010, 2019),
) -> DataFrame:
    """Change of each state's share of a commodity's national total between two periods.

    A share is the state's sum of known totals over the period divided by the
    sum of all states; a state without rows in a period has share 0 there; the
    share is NULL when the nation produced nothing in the period. One row per
    State and commodity with a known total in either period.
    """
    rows = dated(annual).where(F.col("total_production").isNotNull())
    in_before = F.col("Year").between(*before)
    in_after = F.col("Year").between(*after)
    own = rows.where(in_before | in_after).groupBy(*_SERIES).agg(
        F.coalesce(F.sum(F.when(in_before, F.col("total_production"))), _zero()).alias("_own_before"),
        F.coalesce(F.sum(F.when(in_after, F.col("total_production"))), _zero()).alias("_own_after"),
    )
    w = Window.partitionBy("commodity")
    with_nation = own.withColumns({
        "_nation_before": F.sum("_own_before").over(w),
        "_nation_after": F.sum("_own_after").over(w),
    })

    def share(part: str):
        return F.when(F.col(f"_nation_{part}") != 0, F.col(f"_own_{part}") / F.col(f"_nation_{part}"))

    out = with_nation.select(*_SERIES, share("before").alias("share_before"), share("after").alias("share_after"))
    return out.withColumn("change", F.col("share_after") - F.col("share_before"))


def share_by_decade(annual: DataFrame) -> DataFrame:
    """Each state's share of a commodity's national total in every decade.

    decade is the first year of the decade; total sums the state's known
    totals in it, national_total those of all states; share is NULL when the
    nation produced nothing in the decade.
    """
    rows = dated(annual).where(F.col("total_production").isNotNull())
    decade = (F.floor(F.col("Year") / 10) * 10).cast("int")
    sums = rows.groupBy("State", "commodity", decade.alias("decade")).agg(F.sum("total_production").alias("total"))
    national = F.sum("total").over(Window.partitionBy("commodity", "decade"))
    out = sums.withColumn("national_total", national)
    share = F.when(F.col("national_total") != 0, F.col("total") / F.col("national_total"))
    return out.withColumn("share", share.cast("double"))
