"""Which columns of a table decide another one, with hardly any exceptions.

Sets of columns are tried from small to large. A set is left out as soon as a smaller
one settles it: when a part of it decides the column already, when one of its columns
follows from the others without exception and so adds nothing, or when too few rows share
their values in a part of it.

The rows are partitioned once by each column of many values, so a set with such a column
is counted inside the partitions, without another shuffle. Rows that share this column's
value with no other row can't share a larger set's values either and are left out there.
All other sets are counted over the few combinations of the remaining columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

# Least share of rows that share their values, and highest share of exceptions among those.
LEAST_SUPPORT = 0.01
MOST_EXCEPTIONS = 0.01

# From so many values on, a column spreads the rows over partitions, of about so many rows.
MANY_VALUES = 1000
PARTITION_ROWS = 100_000

Names = frozenset[str]
Pair = tuple[Names, str]
Rule = tuple[list[str], str, int, int]


def _coded(table: DataFrame) -> DataFrame:
    """The rows with a whole number for each value; NULL stays NULL."""

    def code(field: T.StructField) -> Column:
        whole = isinstance(field.dataType, T.IntegralType)
        column = F.col(f"`{field.name}`")
        return (column.cast("long") if whole else F.when(column.isNotNull(), F.xxhash64(column))).alias(field.name)

    return table.select(*map(code, table.schema.fields))


def _per_partition(part: DataFrame, count: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``count`` makes of each partition that has rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [b for b in batches if b.num_rows]:
            yield from count(pa.Table.from_batches(held).combine_chunks()).to_batches()

    return part.mapInArrow(run, schema)


def _numbered(rows: pa.Table, names: Iterable[str], ids: np.ndarray | None = None) -> np.ndarray:
    """A number from 0 for each row, the same where ``ids`` and the values of ``names`` are the same."""
    ids = np.zeros(rows.num_rows, np.int64) if ids is None else ids
    for name in names:
        values = rows[name].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        ids = pd.factorize(ids * (int(values.max()) + 1) + values)[0]
    return ids


def _most(rows: pa.Table, on: Iterable[str], of: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of each group with the same ``on``, and how often the group's most frequent ``of`` occurs."""
    groups = _numbered(rows, on)
    cells = _numbered(rows, [of], groups)
    _, first = np.unique(groups, return_index=True)
    most = np.zeros(len(first), np.int64)
    np.maximum.at(most, groups, np.bincount(cells)[cells])
    return first, most


def _shared_rows(column: str) -> Callable[[pa.Table], pa.Table]:
    """Keeps the rows that share their value of a column with another row."""

    def keep(rows: pa.Table) -> pa.Table:
        ids = _numbered(rows, [column])
        return rows.filter(pa.array(np.bincount(ids)[ids] > 1))

    return keep


def _sums(part: DataFrame, asked: list, count: Callable[[pa.Table, object], int]) -> dict:
    """The sum of ``count`` over all partitions for everything asked."""
    each = lambda rows: pa.table({"at": range(len(asked)), "n": pa.array([int(count(rows, x)) for x in asked], pa.int64())})
    found = _per_partition(part, each, "at long, n long").groupBy("at").agg(F.sum("n")).collect()
    return dict.fromkeys(asked, 0) | {asked[at]: n for at, n in found}


def _support_inside(rows: pa.Table, names: Names) -> int:
    counts = np.bincount(_numbered(rows, names))
    return counts[counts > 1].sum()


def _exceptions_inside(rows: pa.Table, pair: Pair) -> int:
    return rows.num_rows - _most(rows, *pair)[1].sum()


def _repeats(part: DataFrame, pairs: list[Pair]) -> dict[Pair, int]:
    """How often each group's most frequent value occurs after its first time, summed over the groups.

    ``part`` is partitioned by the pairs' column ``of``, so a group's values lie in many partitions.
    """
    names = sorted({c for on, _ in pairs for c in on})
    schema = pa.schema([(c, pa.int64()) for c in ["_at", *names, "_more"]])

    def each(rows: pa.Table) -> pa.Table:
        found = []
        for at, (on, of) in enumerate(pairs):
            first, most = _most(rows, on, of)
            group = rows.take(pa.array(first[most > 1]))
            none = pa.nulls(group.num_rows, pa.int64())
            values = [group[c] if c in on else none for c in names]
            found.append(pa.table([pa.array(np.full(group.num_rows, at)), *values, pa.array(most[most > 1] - 1)], schema=schema))
        return pa.concat_tables(found)

    groups = _per_partition(part, each, ", ".join(f"`{c}` long" for c in schema.names))
    most = groups.groupBy("_at", *[f"`{c}`" for c in names]).agg(F.max("_more").alias("_more"))
    found = most.groupBy("_at").agg(F.sum("_more")).collect()
    return dict.fromkeys(pairs, 0) | {pairs[at]: n for at, n in found}


def _grouped(few: DataFrame, sets: Iterable[Names]) -> tuple[DataFrame, dict[int, Names]]:
    """How often the values of each set of columns occur (``_n``), and the sets by their number (``_set``)."""
    columns = few.columns[:-1]
    named = {sum(1 << i for i, c in enumerate(reversed(columns)) if c not in s): s for s in sets}
    counted = few.groupingSets([sorted(s) for s in named.values()], *columns).agg(
        F.grouping_id(*columns).alias("_set"), F.sum("_n").alias("_n")
    )
    return counted, named


def _few_support(few: DataFrame, sets: list[Names]) -> dict[Names, tuple[int, int]]:
    """How many rows share their values in each set with another row, and how many groups there are."""
    counted, named = _grouped(few, sets)
    shared = F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0))
    return {named[s]: (n, groups) for s, n, groups in counted.groupBy("_set").agg(shared, F.count("*")).collect()}


def _few_exceptions(few: DataFrame, n: int, pairs: list[Pair]) -> dict[Pair, int]:
    """How many of ``n`` rows must go for each pair's determinants to decide its column.

    Of the rows with the same determinants, those with the column's most frequent value stay.
    """
    columns = few.columns[:-1]
    counted, named = _grouped(few, {on | {of} for on, of in pairs})
    asked = {key: [columns.index(of) for on, of in pairs if on | {of} == names] for key, names in named.items()}
    of_set = F.create_map(*[x for key, at in asked.items() for x in (F.lit(key).cast("long"), F.array(*map(F.lit, at)))])
    each = counted.withColumn("_of", F.explode(of_set[F.col("_set")]))
    same = each.groupBy("_set", "_of", *[F.when(F.col("_of") != i, F.col(c)).alias(c) for i, c in enumerate(columns)])
    stay = same.agg(F.max("_n").alias("_most")).groupBy("_set", "_of").agg(F.sum("_most"))
    return {(named[s] - {columns[of]}, columns[of]): n - most for s, of, most in stay.collect()}


class _Counts:
    """The distinct rows of a table, laid out for counting sets of its columns."""

    def __init__(self, table: DataFrame):
        coded = _coded(table)
        self.columns = coded.columns
        size, *values = coded.agg(F.count("*"), *[F.approx_count_distinct(f"`{c}`") for c in self.columns]).first()
        spread = dict(sorted(zip(self.columns, values), key=lambda x: -x[1]))
        many = [c for c, held in spread.items() if held >= MANY_VALUES]
        partitions = -(-size // PARTITION_ROWS)
        rows = materialize((coded.repartition(partitions, many[0]) if many else coded).distinct())
        self.n = rows.count()
        self.support: dict[Names, int] = {frozenset(): self.n if self.n > 1 else 0}
        self.groups: dict[Names, int] = {frozenset(): 1}
        self.parts: dict[str, DataFrame] = {}
        used = rows
        for c in many:
            part = used if c == many[0] else used.repartition(partitions, c)
            self.parts[c] = materialize(_per_partition(part, _shared_rows(c), part.schema))
            self.support[frozenset([c])] = shared = self.parts[c].count()
            if shared < (1 - 2 * MOST_EXCEPTIONS) * LEAST_SUPPORT * self.n:
                # Too few rows for this column to decide another one or to be decided by one.
                used = used.drop(c)
        rest = [c for c in self.columns if c not in many]
        self.few = materialize(rows.groupBy(*rest).agg(F.count("*").alias("_n")))
        self.add_support([frozenset([c]) for c in rest])

    def _part(self, names: Iterable[str]) -> str | None:
        """The column by whose partitions a set is counted: the one with the fewest rows to read."""
        return min((c for c in self.parts if c in names), key=lambda c: self.support[frozenset([c])], default=None)

    def add_support(self, sets: list[Names]) -> None:
        """Find how many rows share their values in each set with another row."""
        for by in {self._part(s) for s in sets}:
            asked = [s for s in sets if self._part(s) == by]
            if by:
                self.support |= _sums(self.parts[by], asked, _support_inside)
            else:
                for s, (shared, groups) in _few_support(self.few, asked).items():
                    self.support[s], self.groups[s] = shared, groups

    def exceptions(self, pairs: list[Pair]) -> dict[Pair, int]:
        """How many rows must go for each pair's determinants to decide its column."""
        found: dict[Pair, int] = {}
        place = {(on, of): (self._part(on), self._part([of])) for on, of in pairs}
        for by in {on or of for on, of in place.values()}:
            inside = [p for p, (on, _) in place.items() if by and on == by]
            across = [p for p, (on, of) in place.items() if by and not on and of == by]
            if inside:
                found |= _sums(self.parts[by], inside, _exceptions_inside)
            if across:
                found |= {p: self.n - self.groups[p[0]] - more for p, more in _repeats(self.parts[by], across).items()}
        rest = [p for p, by in place.items() if by == (None, None)]
        return found | (_few_exceptions(self.few, self.n, rest) if rest else {})


def find_rules(table: DataFrame) -> list[Rule]:
    """Determinants, the decided column, support and exceptions of every rule of a table.

    Support counts the rows that share their determinants with another row, exceptions
    the rows to remove for the rule to hold. No part of the determinants decides the
    column as well. Repeated rows count once, and NULL equals NULL.
    """
    counts = _Counts(table)
    columns, n, support = counts.columns, counts.n, counts.support
    decided: dict[str, list[Names]] = {c: [] for c in columns}
    exact: dict[str, list[Names]] = {c: [] for c in columns}
    rules: list[Rule] = []
    within = lambda parts, whole: any(p <= whole for p in parts)
    enough = lambda s: support[s] > 0 and support[s] >= LEAST_SUPPORT * n
    sets = [s for s in [frozenset[str]()] if enough(s)]
    while sets:
        # Where a rule holds, nearly all rows that share the determinants share the column's value too.
        could = lambda s, c: support[frozenset([c])] >= (1 - 2 * MOST_EXCEPTIONS) * support[s]
        pairs = [(s, c) for s in sets for c in columns if c not in s and not within(decided[c], s) and could(s, c)]
        for (on, of), exceptions in (counts.exceptions(pairs) if pairs else {}).items():
            if exceptions == 0:
                exact[of].append(on)
            if exceptions <= MOST_EXCEPTIONS * support[on]:
                decided[of].append(on)
                rules.append((sorted(on), of, support[on], exceptions))
        larger = {s | {c} for s in sets for c in columns if c not in s}
        larger = {
            s for s in larger
            if all(enough(s - {c}) if s - {c} in support else False for c in s)
            and not any(within(exact[c], s - {c}) for c in s) and any(c not in s and not within(decided[c], s) for c in columns)
        }
        counts.add_support(sorted((s for s in larger if s not in support), key=sorted))
        sets = [s for s in larger if enough(s)]
    return rules


def column_rules(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """The rules of several tables, each judged by itself. Only the rules reach the driver.

    The tables are searched side by side, as a small one alone doesn't fill a cluster.
    """
    with ThreadPoolExecutor(max(1, len(tables))) as pool:
        searched = pool.map(find_rules, tables.values())
        found = [(name, *rule) for name, rules in zip(tables, searched) for rule in rules]
    return spark.createDataFrame(
        found, "commodity string, determinants array<string>, decided string, support long, exceptions long"
    )
