"""The dashboard's views as DataFrame functions over the consolidated table.

``annual`` is the consolidated table (State, Year, commodity,
total_production), bounded by states x years x commodities. A
:class:`Selection` holds the controls: an inclusive year range, a list of
commodities and a list of states. Empty lists mean the defaults, resolved in
one place for every view.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import display_total
from ..session import materialize
from ..schemas import ANNUAL_COLUMNS, ANNUAL_KEY

# The commodities and number of states the dashboard falls back to when its
# lists are empty.
DEFAULT_COMMODITIES: tuple[str, ...] = ("Yogurt", "Honey")
DEFAULT_STATE_COUNT = 3
PAGE_SIZE = 10
TOP_K = 10


@dataclass(frozen=True)
class Selection:
    """The dashboard's controls: years inclusive at both ends, names matched exactly."""

    year_from: int
    year_to: int
    commodities: tuple[str, ...] = field(default=())
    states: tuple[str, ...] = field(default=())

    def resolved_commodities(self) -> tuple[str, ...]:
        return tuple(self.commodities) or DEFAULT_COMMODITIES


def distinct_values(annual: DataFrame, column: str) -> DataFrame:
    """The sorted distinct values of one column, for a filter control."""
    return annual.select(column).distinct().orderBy(column)


def year_bounds(annual: DataFrame) -> DataFrame:
    """One row: the first and last non-NULL Year, for the year slider."""
    return annual.agg(F.min("Year").alias("min_year"), F.max("Year").alias("max_year"))


def default_states(annual: DataFrame, n: int = DEFAULT_STATE_COUNT) -> DataFrame:
    """The first ``n`` distinct states of the table, the fallback state selection."""
    return annual.select("State").distinct().orderBy("State").limit(n)


def _states_filter(annual: DataFrame, rows: DataFrame, sel: Selection) -> DataFrame:
    if sel.states:
        return rows.where(F.col("State").isin(*sel.states))
    # At most DEFAULT_STATE_COUNT rows, so broadcasting them is always safe.
    return rows.join(F.broadcast(default_states(annual)), "State", "left_semi")


def _once(annual: DataFrame, sel: Selection) -> DataFrame:
    """The table computed once when a view reads it twice (default states)."""
    return annual if sel.states else materialize(annual)


def _in_years(sel: Selection) -> Column:
    return F.col("Year").between(sel.year_from, sel.year_to)


def trend(annual: DataFrame, sel: Selection) -> DataFrame:
    """National total per commodity and year in the range; states are ignored.

    A NULL total counts as 0, so an all-NULL group gives 0.
    """
    rows = annual.where(_in_years(sel) & F.col("commodity").isin(*sel.resolved_commodities()))
    return (
        rows.groupBy("commodity", "Year")
        .agg(F.sum(F.coalesce(F.col("total_production"), F.lit(0).cast("bigint"))).alias("total_production"))
        .orderBy("commodity", "Year")
    )


def effective_year(annual: DataFrame, sel: Selection) -> DataFrame:
    """The year the top-producers view ranks: the end of the range capped at the
    last year with data for any selected commodity. No row without such data."""
    last = annual.where(F.col("commodity").isin(*sel.resolved_commodities())).agg(F.max("Year").alias("_last"))
    return last.where(F.col("_last").isNotNull()).select(F.least(F.col("_last"), F.lit(sel.year_to)).alias("Year"))


def _ranked(rows: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    The top k is taken first (a distributed top-k), so the window that numbers
    the rows only sees k rows.
    """
    top = rows.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_producers(annual: DataFrame, sel: Selection, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest (State, commodity) pairs in the effective year.

    Ties go to the smaller State, then commodity. The state selection is
    ignored; a state can appear once per commodity.
    """
    annual = materialize(annual)
    year = effective_year(annual, sel)
    rows = annual.where(F.col("commodity").isin(*sel.resolved_commodities()))
    # ``year`` is a global aggregate: exactly one row or none.
    pairs = (
        rows.join(F.broadcast(year), "Year", "left_semi")
        .groupBy("State", "commodity")
        .agg(F.sum(F.coalesce(F.col("total_production"), F.lit(0).cast("bigint"))).alias("total_production"))
    )
    order = [F.desc("total_production"), F.asc("State"), F.asc("commodity")]
    return _ranked(pairs, order, k).select("rank", "State", "commodity", "total_production")


def detail_order() -> list[Column]:
    """The detail table's order: State ascending, Year descending, commodity ascending."""
    return [F.asc_nulls_last("State"), F.desc_nulls_last("Year"), F.asc_nulls_last("commodity")]


def detail_rows(annual: DataFrame, sel: Selection) -> DataFrame:
    """Rows for the selected states, years and commodities with a total, unordered."""
    annual = _once(annual, sel)
    rows = annual.where(
        _in_years(sel)
        & F.col("commodity").isin(*sel.resolved_commodities())
        & F.col("total_production").isNotNull()
    )
    return _states_filter(annual, rows, sel).select(*ANNUAL_COLUMNS)


def detail(annual: DataFrame, sel: Selection) -> DataFrame:
    """The detail table: selected rows sorted by State, Year descending, commodity."""
    return detail_rows(annual, sel).orderBy(*detail_order())


def with_display_total(rows: DataFrame) -> DataFrame:
    """Rows with ``total_display``: the total with thousands separators."""
    return rows.select(display_total("total_production").alias("total_display"), *rows.columns)


def _total_order(order: Sequence[Column]) -> list[Column]:
    """The order followed by the table's unique key, so every row has one place."""
    return [*order, *[F.asc_nulls_first(k) for k in ANNUAL_KEY]]


def sort_rows(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort on any columns, ties broken by the unique key."""
    return rows.orderBy(*_total_order(order))


def page(rows: DataFrame, order: Sequence[Column], number: int, size: int = PAGE_SIZE) -> DataFrame:
    """Page ``number`` (from 1) of ``size`` rows in ``order``, with row_number.

    Planned as a top-k with an offset, so only ``number * size`` rows per task
    are kept, and the numbering window sees one page.
    """
    if number < 1 or size < 1:
        raise ValueError("pages are numbered from 1 and hold at least one row")
    full = _total_order(order)
    offset = (number - 1) * size
    rows_of_page = rows.orderBy(*full).offset(offset).limit(size)
    numbered = rows_of_page.withColumn(
        "row_number", (F.row_number().over(Window.orderBy(*full)) + F.lit(offset)).cast("int")
    )
    return numbered.select("row_number", *rows.columns)


def _condition(column: str, op: str, value, value_to, text: bool) -> Column:
    c = F.col(column)
    if op == "blank":
        return c.isNull()
    if op == "not_blank":
        return c.isNotNull()
    if text:
        lc, lv = F.lower(c), F.lower(F.lit(value))
        table = {
            "contains": lambda: lc.contains(lv),
            "not_contains": lambda: ~lc.contains(lv),
            "equals": lambda: lc == lv,
            "not_equal": lambda: lc != lv,
            "starts_with": lambda: lc.startswith(lv),
            "ends_with": lambda: lc.endswith(lv),
        }
    else:
        table = {
            "equals": lambda: c == value,
            "not_equal": lambda: c != value,
            "greater": lambda: c > value,
            "greater_or_equal": lambda: c >= value,
            "less": lambda: c < value,
            "less_or_equal": lambda: c <= value,
            "between": lambda: c.between(value, value_to),
        }
    if op not in table:
        raise ValueError(f"unknown filter operator {op!r} for column {column!r}")
    return table[op]()


def filter_rows(rows: DataFrame, conditions: Sequence[tuple]) -> DataFrame:
    """Apply grid column filters, all of which must hold.

    Each condition is ``(column, operator, value)`` or, for ``between``,
    ``(column, "between", low, high)``. Text columns compare ignoring case; a
    NULL never passes a comparison.
    """
    string_columns = {f.name for f in rows.schema.fields if f.dataType.typeName() == "string"}
    out = rows
    for cond in conditions:
        column, op = cond[0], cond[1]
        value = cond[2] if len(cond) > 2 else None
        value_to = cond[3] if len(cond) > 3 else None
        out = out.where(F.coalesce(_condition(column, op, value, value_to, column in string_columns), F.lit(False)))
    return out
