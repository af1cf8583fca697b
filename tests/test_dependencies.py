"""Column rules against trying every set of columns."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from yieldframe.operators import dependencies
from yieldframe.operators.dependencies import column_rules


def rules(rows: list[tuple], columns: list[str]) -> set[tuple]:
    rows = set(rows)
    found: dict[str, list[set]] = {c: [] for c in columns}
    out = set()
    for size in range(len(columns)):
        for on in itertools.combinations(sorted(columns), size):
            for of in set(columns) - set(on):
                if any(part <= set(on) for part in found[of]):
                    continue
                pick = lambda row: tuple(row[columns.index(c)] for c in on)
                groups = Counter(map(pick, rows))
                support = sum(n for n in groups.values() if n > 1)
                most: dict = {}
                for (key, _), n in Counter((pick(r), r[columns.index(of)]) for r in rows).items():
                    most[key] = max(n, most.get(key, 0))
                exceptions = len(rows) - sum(most.values())
                if support and 100 * support >= len(rows) and 100 * exceptions <= support:
                    found[of].append(set(on))
                    out.add((on, of, support, exceptions))
    return out


def test_rules_equal_trying_all_sets(spark):
    rng = random.Random(9)
    columns = ["b", "a", "D", "c", "e"]
    tables, expected = {}, set()
    for name in ("first", "second", "third"):
        rows = []
        for _ in range(600):
            a, c = rng.choice([1, 2, 3, None]), rng.choice(["x", "y", None, " x"])
            total = (a or 0) * 10 + len(c or "")
            e = rng.randrange(10**6) if name == "first" else total % 7
            rows.append((total if rng.random() > 0.004 else -1, a, "same" if rng.random() > 0.005 else None, c, e))
        rows += rows[:50]
        tables[name] = spark.createDataFrame(rows, "b long, a int, D string, c string, e int").repartition(3)
        expected |= {(name, *rule) for rule in rules(rows, columns)}
    tables["empty"] = tables["first"].limit(0)
    tables["one"] = spark.createDataFrame([(1, "x")], "a int, c string")
    found = [(r.commodity, tuple(r.determinants), *r[2:]) for r in column_rules(spark, tables).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert {len(r[1]) for r in found} >= {0, 1, 2}


def test_columns_of_many_values_are_counted_inside_partitions(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "PARTITION_ROWS", 1000)
    rng = random.Random(4)
    columns = ["id", "at", "amount", "unit", "kind", "lone"]
    rows = []
    for i in range(6000):
        number, kind = rng.randrange(4500), rng.choice(["x", "y", None])
        amount = rng.choice([None, rng.randrange(2500)])
        rows.append((number, number * 7 if i % 300 else -i, amount, None if amount is None else amount % 5, kind, i))
    table = spark.createDataFrame(rows + rows[:100], "id long, at long, amount int, unit int, kind string, lone long")
    found = [(tuple(r.determinants), *r[2:]) for r in column_rules(spark, {"many": table}).collect()]
    assert set(found) == rules(rows, columns) and len(found) == len(set(found))
    assert {(("amount",), "unit"), (("id",), "at")} <= {(on, of) for on, of, *_ in found}
    parts = dependencies._Counts(table).parts
    assert set(parts) == {"id", "at", "amount", "lone"} and parts["lone"].count() == 0
    for column, part in parts.items():
        places = part.select(column, F.spark_partition_id().alias("place")).distinct()
        assert places.groupBy(column).count().where("count > 1").count() == 0
    assert parts["id"].select(F.spark_partition_id()).distinct().count() > 1
