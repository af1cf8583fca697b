"""Repair of misspelled names, against comparing every two names."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from yieldframe.operators.names import repair_requests, shortened
from yieldframe.schemas import STATES_SCHEMA

COMMODITIES = ["Cheese", "Coffee", "Honey", "Milk", "Yogurt"]
STATES = ["ALDER", "ALDEN", "WEST MERE", "EAST MERE", "Ü"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def repaired(name: str | None, known: list[str]) -> tuple[str | None, bool]:
    """The name to use, and whether it stays unrepaired."""
    if name is None or name in known:
        return name, False
    fold = lambda n: n.strip(" \t\n").lower()
    near = sorted((edits(fold(name), fold(k)), k) for k in known)
    if near[0][0] <= 2 and near[1][0] > near[0][0]:
        return near[0][1], False
    return name, True


def test_repairs_equal_comparing_all_names(spark):
    rng = random.Random(8)

    def typed(name: str) -> str:
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randrange(len(name) + 1)
            name = rng.choice([name[:at] + name[at + 1 :], name[:at] + rng.choice("abeM ü") + name[at:], name.swapcase()])
        return rng.choice(["", " ", "\t"]) + name

    # Made-up requests with typing errors.
    picks = lambda names: rng.choice([None, [], [rng.choice([typed(rng.choice(names)), None, ""]) for _ in range(4)]])
    rows = [(i, picks(COMMODITIES), picks(STATES)) for i in range(300)]
    rows += [(900, ["Milc", "Milc", "milk", "Butter", "ALDER"], ["ALDEX", "ALDERX", "x" * 5000, "alder"])]
    requests = spark.createDataFrame(rows, "request_id long, commodities array<string>, states array<string>")
    states = spark.createDataFrame([(s, i) for i, s in enumerate(STATES)], STATES_SCHEMA)
    found = repair_requests(requests, states)
    expected = {}
    for i, *lists in rows:
        done = [None if names is None else [repaired(n, known) for n in names] for names, known in zip(lists, (COMMODITIES, STATES))]
        left = [n for names in done for n, wrong in names or () if wrong]
        expected[i] = tuple(None if names is None else [n for n, _ in names] for names in done) + (left,)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    assert expected[900][0] == ["Milk", "Milk", "Milk", "Butter", "ALDER"] and expected[900][1][1] == "ALDER"
    again = repair_requests(found.drop("unrepaired"), states)
    assert {r[0]: tuple(r)[1:] for r in again.collect()} == expected


def test_shortened_spellings(spark):
    texts = spark.createDataFrame([("abc",), ("",), ("aa",)], "t string")
    found = {r.t: set(r.s) for r in texts.select("t", shortened(F.col("t")).alias("s")).collect()}
    assert found == {"abc": {"abc", "ab", "ac", "bc", "a", "b", "c"}, "": {""}, "aa": {"aa", "a", ""}}
