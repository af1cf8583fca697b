"""Estimates of withheld amounts, learned from the known amounts around them.

Amounts differ by factors rather than by sums, so the model works on logarithms. A
line's estimate is its commodity's mean, moved by what is usual for its state, year
and period, and by how much its state departs from the others in that year: a low-rank
factor model of state by year, for states whose course differs from the common one.

Lines are first reduced to one row per commodity, state, year and period. Everything
after that works on this small table, however many lines there are.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import trimmed
from ..session import materialize
from .lookups import summary_side
from .production import latest_lines

WITHHELD = "(D)"

# A state, year or period with fewer known amounts than this stays near the common mean.
PRIOR_LINES = 2.0
RANK = 2
REGULARISATION = 0.05

_CELL = ("commodity", "State_ANSI", "Year", "_period")


def _effect(*keys: str) -> Column:
    """What the rest of the logarithms is on average for lines that share ``keys``, drawn towards 0."""
    same = Window.partitionBy("commodity", *keys)
    return F.sum(F.col("n") * (F.col("log") - F.col("fit"))).over(same) / (F.sum("n").over(same) + PRIOR_LINES)


def _common_effects(cells: DataFrame) -> DataFrame:
    """``cells`` with ``fit``, the logarithm that commodity, state, year and period suggest."""
    whole = Window.partitionBy("commodity")
    known = F.sum(F.col("n") * F.col("log")).over(whole)
    fitted = cells.withColumn("fit", F.try_divide(known, F.sum("n").over(whole)))  # NULL if nothing is known
    for _ in range(2):  # the second round corrects for states that report in some years only
        for key in ("State_ANSI", "_period", "Year"):
            fitted = fitted.withColumn("fit", F.col("fit") + _effect(key))
    return fitted


def _own_courses(fitted: DataFrame) -> DataFrame:
    """``fitted`` moved by the factor model of state by year; unchanged where it has nothing to learn from."""
    number = lambda *keys: F.pmod(F.xxhash64("commodity", *keys), F.lit(2**31 - 1)).cast("int")
    cells = materialize(fitted.withColumns({"_state": number("State_ANSI"), "_year": number("Year")}))
    rest = F.sum(F.col("n") * (F.col("log") - F.col("fit"))) / (F.sum("n") + PRIOR_LINES)
    known = cells.where("n > 0").groupBy("_state", "_year").agg(rest.cast("float").alias("rest"))
    if known.isEmpty():
        return cells
    model = ALS(
        rank=RANK, regParam=REGULARISATION, userCol="_state", itemCol="_year", ratingCol="rest", seed=1,
    ).fit(known)
    moved = model.transform(cells)
    return moved.withColumn("fit", F.col("fit") + F.coalesce(F.nanvl("prediction", F.lit(None)), F.lit(0.0)))


def withheld_estimates(production: DataFrame) -> DataFrame:
    """The probable amount of every line whose latest version is withheld.

    Always above 0, also for lines without a year, period or known state; NULL only for
    a commodity without any known amount above 0.
    """
    columns = ("commodity", "record_id", "loaded_at", "Year", "Period", "State_ANSI", "Value", "value_code")
    lines = latest_lines(production.select(*columns)).withColumn("_period", F.upper(trimmed("Period")))
    hidden = F.col("value_code") == WITHHELD
    known = F.when(F.col("value_code").isNull() & (F.col("Value") > 0), F.ln("Value"))
    cells = lines.where(hidden | known.isNotNull()).groupBy(*_CELL).agg(
        F.count(known).alias("n"), F.coalesce(F.avg(known), F.lit(0.0)).alias("log")
    )
    estimates = _own_courses(_common_effects(cells)).select(*_CELL, F.exp("fit").alias("estimate"))
    asked, cell = lines.where(hidden).alias("l"), summary_side(estimates).alias("c")
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"c.{k}")) for k in _CELL]
    return asked.join(cell, same, "left").select(
        "l.commodity", "l.record_id", "l.Year", "l.Period", "l.State_ANSI", "c.estimate"
    )
