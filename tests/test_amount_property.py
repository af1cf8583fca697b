"""The amount of a Value text, checked on many generated texts at once."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from yieldframe.functions.values import amount, value_code

_DIGITS = re.compile(r"-?[0-9]+")
_LIMIT = 2**63


def expected(text: str | None) -> tuple[int | None, int | None, str | None]:
    """(amount with markers as 0, amount with markers as NULL, marker text), stated plainly."""
    if text is None or text.strip(" ") == "":
        return None, None, None
    stripped = text.replace(",", "").strip(" ")
    if _DIGITS.fullmatch(stripped) and -_LIMIT <= int(stripped) < _LIMIT:
        return int(stripped), int(stripped), None
    return 0, None, text.strip(" ")


# Made-up Value texts: numbers with and without commas, markers, spaces, junk.
texts = st.one_of(
    st.none(),
    st.integers(min_value=-(10**20), max_value=10**20).map(str),
    st.integers(min_value=0, max_value=10**15).map(lambda n: f"{n:,}"),
    st.sampled_from([" (D)", " (Z)", "(D)", "", "   ", "1,234.5", "+5", "-", ",", " 12 ", "0007", "-0"]),
    st.text(alphabet=" ,-0123456789.(DZ)", max_size=12),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=300, max_size=300))
def test_amount_matches_the_plain_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, Value string")
    rows = df.select(
        "i", amount("Value").alias("a"), amount("Value", "null").alias("n"), value_code("Value").alias("c")
    ).collect()
    for r in rows:
        assert (r.a, r.n, r.c) == expected(values[r.i]), values[r.i]
