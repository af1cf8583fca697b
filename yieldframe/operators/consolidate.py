"""The consolidated table: production per state name, year and commodity.

On the long production table it is one filter, one broadcast join with the
lookup and one grouped sum, rather than one join-and-sum per commodity table
and a union, so a new commodity needs no new code. The grouped sum is combined
map-side, so only one row per group and task is shuffled, however many lines a
hot state has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import ANNUAL_COLUMNS, ANNUAL_KEY, ANNUAL_PERIOD, MONTHLY_COMMODITIES
from .lookups import with_state_names


def monthly_rule(monthly: Sequence[str] = MONTHLY_COMMODITIES) -> Column:
    """Keep every line, except annual or undated lines of monthly commodities."""
    is_monthly = F.col("commodity").isin(*monthly)
    real_month = F.col("Period").isNotNull() & (F.col("Period") != ANNUAL_PERIOD)
    return ~is_monthly | real_month


def annual_totals(
    production: DataFrame,
    states: DataFrame,
    monthly: Sequence[str] = MONTHLY_COMMODITIES,
) -> DataFrame:
    """Sum of amounts per State, Year and commodity, in no particular order.

    Lines of monthly commodities count only with a real month; lines with a
    NULL or unknown State_ANSI drop out; a NULL Year forms its own row; the
    total is NULL when every amount is NULL.
    """
    lines = production.where(monthly_rule(monthly)).select("commodity", "Year", "State_ANSI", "Value")
    return (
        with_state_names(lines, states)
        .groupBy(*ANNUAL_KEY)
        .agg(F.sum("Value").alias("total_production"))
        .select(*ANNUAL_COLUMNS)
    )


def publishable_totals(checked: DataFrame, states: DataFrame, monthly: Sequence[str] = MONTHLY_COMMODITIES) -> DataFrame:
    """Totals per State, Year and commodity, with how many lines they rest on and how many are withheld.

    ``checked`` has the latest version of every line with a ``reason`` for those
    that stay out. A total is NULL when every amount is withheld.
    """
    kept = checked.where(F.col("reason").isNull() & ~(F.col("commodity").isin(*monthly) & F.col("is_annual")))
    return with_state_names(kept.select("State_ANSI", "Year", "commodity", "amount"), states).groupBy(*ANNUAL_KEY).agg(
        F.sum("amount").alias("total_production"),
        F.count("*").alias("lines"),
        F.count_if(F.col("amount").isNull()).alias("withheld_lines"),
    )


def consolidate(
    production: DataFrame,
    states: DataFrame,
    monthly: Sequence[str] = MONTHLY_COMMODITIES,
) -> DataFrame:
    """The consolidated table sorted by State, Year and commodity, NULL Year first."""
    return annual_totals(production, states, monthly).orderBy(*ANNUAL_KEY)


def _add_totals(a: Column, b: Column) -> Column:
    """a + b where a NULL side counts as missing; NULL only when both are NULL."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def merge_annual(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Add the totals of newly loaded lines to a stored consolidated table.

    Groups untouched by ``delta`` keep their rows; new groups are added. Both
    sides are bounded by states x years x commodities.
    """
    s = stored.alias("s")
    d = delta.alias("d")
    cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"d.{k}")) for k in ANNUAL_KEY]
    joined = s.join(d, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"d.{k}")).alias(k) for k in ANNUAL_KEY],
        _add_totals(F.col("s.total_production"), F.col("d.total_production")).alias("total_production"),
    )
