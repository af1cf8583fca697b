"""Joins against small tables, broadcast only behind a size check.

A small side is broadcast only after its row count is checked against a bound;
beyond the bound the join is left to Spark's planner, which shuffles both
sides, and adaptive execution splits a hot key (a state holding a large share
of the lines) into several tasks. Counting a checkpointed frame reads its few
stored rows, not its lineage.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Largest state lookup that is broadcast; the real lookup has 50 rows.
LOOKUP_MAX_ROWS = 100_000

# Largest derived summary (one row per state, year and commodity or fewer)
# that is broadcast to every task of a large join.
SUMMARY_MAX_ROWS = 2_000_000


# Size checks already made, per DataFrame object and bound.
_CHECKED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()

# Frames that passed the check.
_BROADCAST: weakref.WeakSet = weakref.WeakSet()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs once per DataFrame and bound, however often the frame is joined.
    """
    known = _CHECKED.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    if not known[max_rows]:
        return df
    marked = F.broadcast(df)
    _BROADCAST.add(marked)
    return marked


def is_broadcast(df: DataFrame) -> bool:
    """Whether :func:`broadcast_if_small` marked this frame."""
    return df in _BROADCAST


def lookup_side(states: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """The state lookup, broadcast when it is as small as a lookup should be."""
    return broadcast_if_small(states, max_rows)


def summary_side(summary: DataFrame, max_rows: int = SUMMARY_MAX_ROWS) -> DataFrame:
    """A derived summary computed once, then broadcast if its size allows."""
    return broadcast_if_small(materialize(summary), max_rows)


def with_state_names(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Lines whose State_ANSI is in the lookup, with the lookup's State name.

    NULL and unknown codes drop out, as in an inner join.
    """
    return lines.join(lookup_side(states), "State_ANSI", "inner")


def known_state_lines(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Lines whose State_ANSI is in the lookup, without adding columns."""
    return lines.join(lookup_side(states).select("State_ANSI"), "State_ANSI", "left_semi")
