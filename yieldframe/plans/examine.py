"""The examination script as one job.

Cleans the five tables, answers the questions asked in planning meetings and
saves the consolidated table. The answer is one row per question: its number,
what it asks, how many rows the answer has and the answer's rows as JSON. Every
answer but the consolidated table is at most one row per state; the
consolidated table is written as CSV and summarized by its row count and total.

The cleaned lines are stored first, one folder per commodity, with the few columns
that questions use. The raw tables are read once, and a question reads only its
own commodities.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import reports
from ..operators.consolidate import consolidate
from ..sources.csv_io import write_annual_csv

# The questions in the order the script asks them, with their parameters.
QUESTIONS: tuple[tuple[str, Callable[[DataFrame, DataFrame], DataFrame]], ...] = (
    ("Total milk production in 2023", lambda p, s: reports.production_total(p, "Milk", 2023)),
    ("Total coffee production in 2015", lambda p, s: reports.production_total(p, "Coffee", 2015)),
    ("Average honey production per line in 2022", lambda p, s: reports.production_average(p, "Honey", 2022)),
    ("The state named 'upper weld', ignoring case", lambda p, s: reports.find_state(s, "upper weld", ignore_case=True)),
    ("Largest single yogurt amount in 2022", lambda p, s: reports.production_max(p, "Yogurt", 2022)),
    ("Did each state report milk and honey in 2022", lambda p, s: reports.presence_flags(p, s, 2022)),
    (
        "Yogurt in 2022 in states that also reported cheese in 2022",
        lambda p, s: reports.total_in_producing_states(p, "Yogurt", 2022, "Cheese", 2022),
    ),
    ("Total milk production in 2023, asked again", lambda p, s: reports.production_total(p, "Milk", 2023)),
    (
        "States with more than 100 million of cheese in April 2023",
        lambda p, s: reports.states_above(p, s, "Cheese", 2023, "APR", 100_000_000),
    ),
    ("Coffee production per year", lambda p, s: reports.yearly_totals(p, "Coffee")),
    (
        "Average honey production per line in 2022, with the year",
        lambda p, s: reports.production_average(p, "Honey", 2022, with_year=True),
    ),
    ("The state named exactly 'KESTREL BAY'", lambda p, s: reports.find_state(s, "KESTREL BAY")),
    (
        "Cheese per state in April 2023",
        lambda p, s: reports.state_totals(p, s, "Cheese", 2023, "APR"),
    ),
    (
        "Yogurt in 2022 in known states that reported cheese in 2023",
        lambda p, s: reports.total_in_producing_states(
            p, "Yogurt", 2022, "Cheese", 2023, states=s, alias="yogurt_production"
        ),
    ),
    ("States with no milk line in 2023", lambda p, s: reports.states_missing(p, s, "Milk", 2023)),
    (
        "Cheese per state in April 2023, 0 for states that never reported cheese",
        lambda p, s: reports.state_totals(p, s, "Cheese", 2023, "APR", fill=reports.FILL_NEVER_REPORTED),
    ),
    (
        "Average coffee per line in years with more than one million of honey",
        lambda p, s: reports.average_in_qualifying_years(p, "Coffee", "Honey", 1_000_000),
    ),
)

# An unknown answer shows as null instead of vanishing.
_KEEP_NULLS = {"ignoreNullFields": "false"}

CONSOLIDATION_QUESTION = "Production per state, year and commodity (saved as CSV)"


def _answer(number: int, question: str, answer: DataFrame) -> DataFrame:
    return answer.agg(
        F.lit(number).alias("question"),
        F.lit(question).alias("asks"),
        F.count(F.lit(1)).alias("rows"),
        F.to_json(F.collect_list(F.struct(*answer.columns)), _KEEP_NULLS).alias("answer"),
    )


def run(production: DataFrame, states: DataFrame, out: str) -> DataFrame:
    """Answer every question and save the consolidated table under ``out``.

    Returns one row per question, the last one for the consolidated table.
    """
    lines = production.select("commodity", "Year", "Period", "State_ANSI", "Value")
    lines.write.partitionBy("commodity").parquet(f"{out}/lines")
    production = production.sparkSession.read.schema(lines.schema).parquet(f"{out}/lines")
    answers = [_answer(i, q, make(production, states)) for i, (q, make) in enumerate(QUESTIONS, start=1)]
    annual_path = f"{out}/annual"
    write_annual_csv(consolidate(production, states), annual_path)
    saved = production.sparkSession.read.schema(
        "State STRING, Year INT, commodity STRING, total_production BIGINT"
    ).option("header", "true").csv(annual_path)
    summary = saved.agg(
        F.lit(len(QUESTIONS) + 1).alias("question"),
        F.lit(CONSOLIDATION_QUESTION).alias("asks"),
        F.count(F.lit(1)).alias("rows"),
        F.to_json(F.struct(
            F.lit(annual_path).alias("path"),
            F.sum("total_production").alias("total_production"),
        ), _KEEP_NULLS).alias("answer"),
    )
    out_frame = answers[0]
    for frame in [*answers[1:], summary]:
        out_frame = out_frame.unionByName(frame)
    return out_frame
