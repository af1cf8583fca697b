"""Statistics over the production and consolidated tables.

Pairwise statistics between commodities use the fixed list of five
commodities: the consolidated table is pivoted to one column per commodity and
every pair becomes an aggregate expression of one pass, so no rows are paired
up. Sketches (HyperLogLog++, Greenwald-Khanna) are Spark's own mergeable
aggregates and are combined map-side.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import COMMODITIES
from ..session import materialize
from .lookups import known_state_lines
from .series import dated, pivot_commodities, year_over_year

PAIRS: tuple[tuple[str, str], ...] = tuple(combinations(COMMODITIES, 2))


def _stack_pairs(frame: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Turn per-pair columns ``<a>__<b>__<stat>`` into one row per pair."""
    rows = [
        F.struct(
            F.lit(a).alias("commodity_a"),
            F.lit(b).alias("commodity_b"),
            *[F.col(f"{a}__{b}__{stat}").alias(name) for name, stat in columns.items()],
        )
        for a, b in PAIRS
    ]
    return frame.select(*keys, F.explode(F.array(*rows)).alias("_p")).select(*keys, "_p.*")


def commodity_correlation(annual: DataFrame) -> DataFrame:
    """Pearson correlation of state-year totals for every pair of commodities.

    Points are the (State, Year) pairs where both totals are known; the
    correlation is NULL for fewer than three points or a constant side.
    """
    wide = pivot_commodities(dated(annual))
    aggs = []
    for a, b in PAIRS:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count(F.when(both, F.lit(1))).alias(f"{a}__{b}__n"),
            F.corr(xa, xb).alias(f"{a}__{b}__corr"),
            (F.min(xa) < F.max(xa)).alias(f"{a}__{b}__va"),
            (F.min(xb) < F.max(xb)).alias(f"{a}__{b}__vb"),
        ]
    stats = _stack_pairs(
        wide.agg(*aggs), [], {"n": "n", "correlation": "corr", "_va": "va", "_vb": "vb"}
    )
    ok = (F.col("n") >= 3) & F.col("_va") & F.col("_vb")
    return stats.where(F.col("n") >= 1).select(
        "commodity_a", "commodity_b", "n", F.when(ok, F.col("correlation")).alias("correlation")
    )


def commodity_overlap(production: DataFrame, states: DataFrame) -> DataFrame:
    """Number of states reporting both commodities of a pair, per year.

    A state reported a commodity in a year with any line carrying an amount.
    Lines are reduced to one flag row per state and year before pairing.
    """
    lines = known_state_lines(
        production.where(F.col("Year").isNotNull() & F.col("Value").isNotNull()), states
    )
    flags = lines.groupBy("Year", "State_ANSI").agg(*[
        F.max((F.col("commodity") == c).cast("int")).alias(c) for c in COMMODITIES
    ])
    per_year = flags.groupBy("Year").agg(*[
        F.sum(F.col(a) * F.col(b)).cast("bigint").alias(f"{a}__{b}__both") for a, b in PAIRS
    ])
    stacked = _stack_pairs(per_year, ["Year"], {"states_both": "both"})
    return stacked.where(F.col("states_both") > 0)


def approx_distinct_records(production: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct record_id values per commodity."""
    return production.groupBy("commodity").agg(
        F.approx_count_distinct("record_id", rsd).cast("double").alias("distinct_records")
    )


def approx_quantiles(production: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per commodity.

    Greenwald-Khanna with rank error about n / ``accuracy``; each result is an
    amount of the data.
    """
    q = F.percentile_approx("Value", [0.5, 0.9, 0.99], accuracy)
    return (
        production.where(F.col("Value").isNotNull())
        .groupBy("commodity")
        .agg(q.alias("_q"))
        .select(
            "commodity",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def trend_forecast(annual: DataFrame, min_points: int = 5) -> DataFrame:
    """Least-squares line through each series' (Year, total) and the next year's value."""
    rows = dated(annual).where(F.col("total_production").isNotNull())
    x = F.col("Year").cast("double")
    y = F.col("total_production").cast("double")
    fits = rows.groupBy("State", "commodity").agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        (F.max("Year") + 1).alias("forecast_year"),
        (F.min("Year") < F.max("Year")).alias("_spread"),
    )
    kept = fits.where((F.col("n") >= min_points) & F.col("_spread"))
    return kept.select(
        "State", "commodity", "n", "slope", "intercept", "forecast_year",
        (F.col("intercept") + F.col("slope") * F.col("forecast_year")).alias("forecast"),
    )


def change_anomalies(annual: DataFrame, min_changes: int = 5, threshold: float = 3.0) -> DataFrame:
    """Year-on-year changes more than ``threshold`` standard deviations from the
    series' mean change, for series with at least ``min_changes`` changes."""
    changes = year_over_year(annual).where(F.col("pct_change").isNotNull())
    w = Window.partitionBy("State", "commodity")
    scored = changes.withColumns({
        "_n": F.count("pct_change").over(w),
        "_mean": F.avg("pct_change").over(w),
        "_sd": F.stddev_samp("pct_change").over(w),
    })
    z = (F.col("pct_change") - F.col("_mean")) / F.col("_sd")
    usable = scored.where((F.col("_n") >= min_changes) & (F.col("_sd") > 0))
    return usable.withColumn("z", z).where(F.abs(F.col("z")) > threshold).select(
        "State", "Year", "commodity", "pct_change", "z"
    )


def mix_vectors(annual: DataFrame, states: DataFrame, year_from: int, year_to: int) -> DataFrame:
    """Each lookup state's share of every commodity's national total over a year range.

    A share is 0 when the state's or the nation's sum is 0 or missing.
    """
    rows = annual.where(F.col("Year").between(year_from, year_to) & F.col("total_production").isNotNull())
    sums = rows.groupBy("State", "commodity").agg(F.sum("total_production").alias("_own"))
    national = F.sum("_own").over(Window.partitionBy("commodity"))
    shares = sums.withColumn("_national", national).withColumn(
        "_share",
        F.when((F.col("_own") != 0) & (F.col("_national") != 0), F.col("_own") / F.col("_national")),
    )
    wide = shares.groupBy("State").pivot("commodity", list(COMMODITIES)).agg(F.first("_share"))
    everyone = states.select("State").distinct().join(wide, "State", "left")
    return everyone.select(
        "State", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in COMMODITIES]
    )


def _nearest(centres: list[list[float]]) -> Column:
    """The number of the centre nearest to a row's vector, the lower one of equally near ones."""
    away = [sum(((F.col(c) - F.lit(x)) ** 2 for c, x in zip(COMMODITIES, centre)), F.lit(0.0)) for centre in centres]
    return (F.array_position(F.array(*away), F.array_min(F.array(*away))) - 1).cast("int")


def state_clusters(
    annual: DataFrame,
    states: DataFrame,
    k: int = 4,
    year_from: int = 2000,
    year_to: int = 2023,
    max_rounds: int = 100,
) -> DataFrame:
    """k-means over the states' commodity-mix vectors.

    Initial centres are the vectors of the ``k`` alphabetically first states;
    a state goes to the nearest centre, ties to the lower cluster number; an
    empty cluster keeps its centre; at most ``max_rounds`` rounds. Every round is
    one grouped mean; the driver sees only the centres.
    """
    vectors = materialize(mix_vectors(annual, states, year_from, year_to))
    first = vectors.orderBy("State").limit(k).collect()
    if not first:
        return vectors.select("State", F.lit(None).cast("int").alias("cluster"))
    centres, before = [[row[c] for c in COMMODITIES] for row in first], None
    for _ in range(max_rounds):
        cluster = _nearest(centres)
        moved = F.count_if(cluster != _nearest(before)) if before else F.count("*")
        means = vectors.groupBy(cluster.alias("cluster")).agg(moved.alias("moved"), *[F.avg(c).alias(c) for c in COMMODITIES]).collect()
        if not sum(row.moved for row in means):
            break
        before, centres = centres, list(centres)
        for row in means:
            centres[row.cluster] = [row[c] for c in COMMODITIES]
    return vectors.select("State", _nearest(before).alias("cluster"))


def forecast_backtest(annual: DataFrame, min_points: int = 5) -> DataFrame:
    """Mean error of a straight-line forecast and of repeating the last total, per series.

    Every row with at least ``min_points`` earlier ones is forecast from those
    alone, so later years never change an earlier forecast.
    """
    rows = dated(annual).where(F.col("total_production").isNotNull())
    x, y = F.col("Year").cast("double"), F.col("total_production").cast("double")
    series = Window.partitionBy("State", "commodity").orderBy("Year")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    forecasts = rows.select(
        "State", "commodity", y.alias("total"),
        F.count("*").over(earlier).alias("points"),
        (F.regr_intercept(y, x).over(earlier) + F.regr_slope(y, x).over(earlier) * x).alias("trend"),
        F.lag(y).over(series).alias("naive"),
    )
    error = lambda forecast: F.avg(F.abs(F.col("total") - F.col(forecast))).alias(f"{forecast}_error")
    return forecasts.where(F.col("points") >= min_points).groupBy("State", "commodity").agg(
        F.count("*").cast("int").alias("tested"), error("trend"), error("naive")
    )
