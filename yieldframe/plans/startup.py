"""The dashboard's start-up.

Loads the consolidated table, derives the filter choices and the year slider's
bounds, and computes the three initial views (trend, top producers, detail)
for the initial selection: Yogurt and Honey from 2000 to the last year, and the
default states.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import dashboard as dash
from ..session import materialize

INITIAL_FIRST_YEAR = 2000

_TABLE_COLUMNS = ("view", "position", "State", "Year", "commodity", "total_production")


@dataclass(frozen=True)
class DashboardStart:
    """Everything the dashboard shows before the first interaction."""

    selection: dash.Selection
    ranked_year: int | None
    state_choices: DataFrame
    commodity_choices: DataFrame
    bounds: DataFrame
    trend: DataFrame
    top_producers: DataFrame
    detail: DataFrame

    def as_table(self) -> DataFrame:
        """All parts as one long table: view, position, State, Year, commodity, total."""
        null_s = F.lit(None).cast("string")
        null_i = F.lit(None).cast("int")
        null_l = F.lit(None).cast("bigint")

        def numbered(frame: DataFrame, view: str, order: list, cols: dict) -> DataFrame:
            # Every part is bounded by states x years x commodities.
            pos = F.row_number().over(Window.orderBy(*order)).cast("int")
            return frame.select(
                F.lit(view).alias("view"), pos.alias("position"),
                *[cols.get(c, default).alias(c) for c, default in (
                    ("State", null_s), ("Year", null_i), ("commodity", null_s), ("total_production", null_l)
                )],
            )

        parts = [
            numbered(self.state_choices, "state_choice", ["State"], {"State": F.col("State")}),
            numbered(self.commodity_choices, "commodity_choice", ["commodity"], {"commodity": F.col("commodity")}),
            self.bounds.select(F.lit("first_year").alias("view"), F.lit(1).alias("position"), null_s.alias("State"),
                               F.col("min_year").alias("Year"), null_s.alias("commodity"), null_l.alias("total_production")),
            self.bounds.select(F.lit("last_year").alias("view"), F.lit(1).alias("position"), null_s.alias("State"),
                               F.col("max_year").alias("Year"), null_s.alias("commodity"), null_l.alias("total_production")),
            numbered(self.trend, "trend", ["commodity", "Year"], {
                "Year": F.col("Year"), "commodity": F.col("commodity"), "total_production": F.col("total_production"),
            }),
            self.top_producers.select(
                F.lit("top_producers").alias("view"), F.col("rank").alias("position"), "State",
                F.lit(self.ranked_year).cast("int").alias("Year"), "commodity", "total_production",
            ),
            numbered(self.detail, "detail", dash.detail_order(), {
                "State": F.col("State"), "Year": F.col("Year"),
                "commodity": F.col("commodity"), "total_production": F.col("total_production"),
            }),
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.select(*_TABLE_COLUMNS)


def start(annual: DataFrame, first_year: int = INITIAL_FIRST_YEAR) -> DashboardStart:
    """Compute the start-up views; the slider's last year and the ranked year are
    read once from the data.

    Every view reads the consolidated table, so it is computed once first.
    """
    annual = materialize(annual)
    bounds = dash.year_bounds(annual)
    last = bounds.first()["max_year"]
    selection = dash.Selection(year_from=first_year, year_to=last if last is not None else first_year)
    ranked = dash.effective_year(annual, selection).first()
    return DashboardStart(
        selection=selection,
        ranked_year=ranked["Year"] if ranked else None,
        state_choices=dash.distinct_values(annual, "State"),
        commodity_choices=dash.distinct_values(annual, "commodity"),
        bounds=bounds,
        trend=dash.trend(annual, selection),
        top_producers=dash.top_producers(annual, selection),
        detail=dash.detail_rows(annual, selection),
    )
