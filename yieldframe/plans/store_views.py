"""The dashboard's three views, answered from a stored consolidated table.

The table is written once; a changed filter only reads that small table again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP = 10


@dataclass(frozen=True)
class Choice:
    """What a user selected. Names match exactly; without ``year_to`` the last year of the table ends the range."""

    name: str
    states: tuple[str, ...]
    commodities: tuple[str, ...]
    year_from: int
    year_to: int | None


def views(annual: DataFrame, choice: Choice) -> DataFrame:
    """The views ``trend``, ``top`` and ``detail``, their rows numbered from 1."""
    last = annual.agg(
        F.max("Year").alias("any"), F.max(F.when(F.col("commodity").isin(*choice.commodities), F.col("Year"))).alias("chosen")
    ).first()
    year_to = choice.year_to if choice.year_to is not None else last["any"]
    top_year = min((y for y in (year_to, last["chosen"]) if y is not None), default=None)
    chosen = annual.where(F.col("commodity").isin(*choice.commodities)).withColumn("_total", F.coalesce("total_production", F.lit(0)))
    in_range = chosen.where(F.col("Year").between(choice.year_from, F.lit(year_to).cast("int")))

    def numbered(rows: DataFrame, view: str, *order: str | Column) -> DataFrame:
        # At most one row per state, year and commodity stands in this window.
        return rows.select(
            F.lit(choice.name).alias("selection"), F.lit(view).alias("view"),
            F.row_number().over(Window.orderBy(*order)).alias("position"),
            F.col("State"), F.col("Year"), F.col("commodity"), F.col("_total").cast("bigint").alias("total_production"),
        )

    trend = in_range.groupBy("commodity", "Year").agg(F.sum("_total").alias("_total"))
    trend = numbered(trend.withColumn("State", F.lit(None).cast("string")), "trend", "commodity", "Year")
    top = numbered(chosen.where(F.col("Year") == F.lit(top_year).cast("int")), "top", F.desc("_total"), "State", "commodity")
    detail = in_range.where(F.col("State").isin(*choice.states) & F.col("total_production").isNotNull())
    return trend.union(top.where(F.col("position") <= TOP)).union(numbered(detail, "detail", "State", F.desc("Year"), "commodity"))
