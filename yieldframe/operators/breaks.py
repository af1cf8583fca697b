"""Where the course of a state's production changed: periods of steady growth or decline.

Growth at a steady rate is a straight line in the logarithm of the totals. A series is
split into periods with a line each; every further period must lower the squared
residuals by more than a penalty, which rises with the series' own unrest from year to
year. The cheapest of all splits is found exactly, by dynamic programming.

One series has at most one row a year, so each is handled whole by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that a period has at least.
SHORTEST = 5
PENALTY = 3.0


def _residuals(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared residuals of the line through rows ``i`` to ``j`` (excluded), at ``[i, j]``; infinite if too few."""
    x, y = x - x.mean(), y - y.mean()
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (np.ones_like(x), x, y, x * x, x * y, y * y)]
    n, sx, sy, sxx, sxy, syy = (s[None, :] - s[:, None] for s in sums)
    enough = n >= SHORTEST
    n = np.where(enough, n, 1)
    spread = np.where(enough, sxx - sx * sx / n, 1)
    rest = syy - sy * sy / n - (sxy - sx * sy / n) ** 2 / spread
    return np.where(enough, np.maximum(rest, 0), np.inf)


def split_series(years: np.ndarray, totals: np.ndarray) -> list[tuple[int, int]]:
    """The cheapest periods of one series in year order, each as first and last row (excluded).

    Equally cheap splits: the one with fewer periods, then with the earliest breaks.
    """
    y = np.log(totals.astype(float))
    n = len(y)
    line = _residuals(years.astype(float), y)
    penalty = PENALTY * np.mean(np.diff(y) ** 2) / 2 * np.log(n)
    equal = 1e-10 * ((y - y.mean()) ** 2).sum()  # sums that differ by less are equal but for rounding
    cost = line[:, n]  # of the rows from each one on, by the number of periods
    ends = [np.full(n + 1, n)]
    whole = [cost[0]]
    for _ in range(n // SHORTEST - 1):
        sums = line + penalty + cost[None, :]
        ends.append(np.argmax(sums <= sums.min(axis=1, keepdims=True) + equal, axis=1))
        cost = sums.min(axis=1)
        whole.append(cost[0])
    periods = int(np.argmax(np.array(whole) <= min(whole) + equal))
    found, start = [], 0
    for end in reversed(ends[: periods + 1]):
        found.append((start, int(end[start])))
        start = found[-1][1]
    return found


def production_breaks(annual: DataFrame) -> DataFrame:
    """The periods of every state and commodity with at least five years of production.

    ``growth`` is a period's yearly growth rate. Years without a total above 0 don't count.
    """

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("Year")
        years, totals = rows["Year"].to_numpy(), rows["total_production"].to_numpy()
        made = []
        for start, end in split_series(years, totals):
            x, y = years[start:end] - years[start:end].mean(), np.log(totals[start:end].astype(float))
            growth = np.expm1((x * (y - y.mean())).sum() / (x * x).sum())
            made.append((rows["State"].iloc[0], rows["commodity"].iloc[0], years[start], years[end - 1], end - start, growth))
        return pd.DataFrame(made, columns=["State", "commodity", "first_year", "last_year", "years_reported", "growth"])

    counted = annual.where("Year IS NOT NULL AND total_production > 0")
    long_enough = counted.groupBy("State", "commodity").agg(F.count("*").alias("_n")).where(F.col("_n") >= SHORTEST)
    series = counted.join(long_enough.select("State", "commodity"), ["State", "commodity"], "left_semi")
    return series.groupBy("State", "commodity").applyInPandas(
        split, "State string, commodity string, first_year int, last_year int, years_reported int, growth double"
    )
