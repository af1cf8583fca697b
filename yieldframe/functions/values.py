"""Column expressions that turn the raw Value text into amounts.

A reported Value is text such as ``1,234,000``, `` (D)`` (withheld) or
`` (Z)`` (less than half a unit). Its amount is the text with commas and outer
white space removed, read as a 64-bit integer when what remains is an optional minus
and digits and fits in 64 bits. Other non-blank text is a marker: it counts 0
by default (a withheld amount adds nothing to sums) or NULL on request. A NULL,
empty or all-space Value has no amount. All expressions are built-in Spark
functions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONTHS

_WHITE = " \t\n\r\f\v"
_INTEGER_TEXT = r"^-?[0-9]+$"

MARKERS_ZERO = "zero"
MARKERS_NULL = "null"


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def trimmed(value: Column | str) -> Column:
    """The text without white space at its ends."""
    return F.btrim(_col(value), F.lit(_WHITE))


def is_blank(value: Column | str) -> Column:
    """True for NULL, empty or all-space text."""
    v = _col(value)
    return v.isNull() | (trimmed(v) == "")


def parsed_integer(value: Column | str) -> Column:
    """The integer the text spells after removing commas and outer spaces, else NULL."""
    stripped = trimmed(F.translate(_col(value), ",", ""))
    return F.when(stripped.rlike(_INTEGER_TEXT), stripped.try_cast("bigint"))


def amount(value: Column | str, markers: str = MARKERS_ZERO) -> Column:
    """The cleaned amount of a Value text, as a bigint column.

    ``markers="zero"`` counts non-numeric text as 0; ``"null"`` leaves it NULL.
    """
    v = _col(value)
    if markers == MARKERS_ZERO:
        return (
            F.when(is_blank(v), F.lit(None).cast("bigint"))
            .otherwise(F.coalesce(parsed_integer(v), F.lit(0).cast("bigint")))
        )
    if markers == MARKERS_NULL:
        return F.when(~is_blank(v), parsed_integer(v))
    raise ValueError(f"markers must be {MARKERS_ZERO!r} or {MARKERS_NULL!r}, not {markers!r}")


def value_code(value: Column | str) -> Column:
    """The trimmed original text of a non-blank, non-numeric Value, else NULL."""
    v = _col(value)
    return F.when(~is_blank(v) & parsed_integer(v).isNull(), trimmed(v))


def is_month(period: Column | str) -> Column:
    """True when Period is exactly one of the twelve month codes."""
    return _col(period).isin(*MONTHS)


def month_number(period: Column | str) -> Column:
    """1 to 12 for an exact month code, else NULL."""
    position = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), _col(period))
    return F.when(position > 0, position.cast("int"))


def year_start(year: Column | str, offset: int = 0) -> Column:
    """00:00 on 1 January of ``year + offset`` as a timestamp without time zone.

    NULL for a year that is no calendar year.
    """
    y = _col(year) + F.lit(offset)
    start = F.make_timestamp_ntz(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.when(_is_calendar_year(year), start)


def _is_calendar_year(year: Column | str) -> Column:
    """False for years no date can have, which would stop a whole job."""
    return _col(year).between(1, 9000)


def is_late(loaded_at: Column | str, year: Column | str, years_after: int) -> Column:
    """True from 1 January of ``year + years_after`` on; NULL without a year."""
    return F.year(_col(loaded_at)) >= _col(year).cast("bigint") + years_after


def month_end(year: Column | str, period: Column | str) -> Column:
    """00:00 on the first day of the month after an exact month code."""
    start = F.when(_is_calendar_year(year), F.make_date(_col(year), month_number(period), F.lit(1)))
    return F.add_months(start, 1).cast("timestamp_ntz")


def display_total(total: Column | str) -> Column:
    """A whole number written with a comma between groups of three digits."""
    return F.format_number(_col(total), 0)


def ntz_literal(moment) -> Column:
    """A timestamp-without-time-zone literal for a naive datetime, exact to the microsecond.

    Built from text so that neither the Python process's nor the session's
    time zone shifts it.
    """
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
