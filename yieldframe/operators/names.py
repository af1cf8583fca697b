"""Repair of misspelled names in the request log.

Two names at most two edits apart have a spelling in common that both reach by leaving
out at most two characters. Misspelled names and known names are therefore joined on
these shortened spellings; only pairs that meet there have their distance computed.
Only names that aren't known take part, each once, however often users wrote it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import trimmed
from ..schemas import COMMODITY_TABLES

# The most characters to insert, delete or replace.
MOST_EDITS = 2


def _without_one(text: Column) -> Column:
    """All spellings of ``text`` that lack one of its characters."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def shortened(text: Column, most: int = MOST_EDITS) -> Column:
    """``text`` and its spellings without up to ``most`` characters."""
    found = step = F.array(text)
    for _ in range(most):
        step = F.array_distinct(F.flatten(F.transform(step, _without_one)))
        found = F.array_union(found, step)
    return found


def _folded(name: str) -> Column:
    return F.lower(trimmed(name))


def repairs(wrong: DataFrame, known: DataFrame) -> DataFrame:
    """The known name that each wrong one stands for: ``kind``, ``name``, ``repaired``.

    Both sides have ``kind`` and ``name``. The nearest known name of the same kind is
    meant if it is at most two edits away and no other is as near.
    """
    spelled = lambda names, alias: names.select("kind", F.col("name").alias(alias), _folded("name").alias(f"_{alias}"))
    right = spelled(known, "repaired")
    longest = right.agg(F.max(F.length("_repaired"))).first()[0] or 0
    left = spelled(wrong, "name").where(F.length("_name") <= longest + MOST_EDITS)
    short = lambda names, alias: names.withColumn("_short", F.explode(shortened(F.col(f"_{alias}"))))
    pairs = short(left, "name").join(short(right, "repaired"), ["kind", "_short"]).drop("_short").distinct()
    near = pairs.withColumn("_edits", F.levenshtein("_name", "_repaired")).where(F.col("_edits") <= MOST_EDITS)
    by_distance = near.groupBy("kind", "name", "_edits").agg(F.count("*").alias("_n"), F.min("repaired").alias("repaired"))
    best = by_distance.groupBy("kind", "name").agg(F.min(F.struct("_edits", "_n", "repaired")).alias("_best"))
    return best.where("_best._n = 1").select("kind", "name", "_best.repaired")


def repair_requests(requests: DataFrame, states: DataFrame, commodities: Sequence[str] = tuple(COMMODITY_TABLES)) -> DataFrame:
    """Each request with its misspelled names repaired, and those that can't be in ``unrepaired``.

    Lists keep their order, length and NULLs. Known names are never changed, so a repaired
    log stays as it is when repaired again.
    """
    spark = requests.sparkSession
    named = spark.createDataFrame([("commodities", c) for c in commodities], "kind STRING, name STRING")
    known = named.union(states.select(F.lit("states"), "State")).distinct()
    lists = ("commodities", "states")
    picked = requests.select("request_id", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.array_distinct(kind).alias("names")) for kind in lists
    ])).alias("l")).select("request_id", "l.kind", F.explode("l.names").alias("name")).where("name IS NOT NULL")
    wrong = picked.join(known, ["kind", "name"], "left_anti")
    meant = wrong.join(repairs(wrong.select("kind", "name").distinct(), known), ["kind", "name"], "left")
    by_request = meant.groupBy("request_id").agg(*[
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == kind, F.struct("name", "repaired")))).alias(f"_{kind}")
        for kind in lists
    ])

    def repaired(kind: str) -> Column:
        fixes = F.col(f"_{kind}")
        return F.when(fixes.isNull(), F.col(kind)).otherwise(F.transform(kind, lambda n: F.coalesce(F.try_element_at(fixes, n), n)))

    def left_over(kind: str) -> Column:
        fixes = F.col(f"_{kind}")
        unknown = lambda n: n.isNotNull() & F.map_contains_key(fixes, n) & F.try_element_at(fixes, n).isNull()
        return F.coalesce(F.filter(kind, unknown), F.array().cast("array<string>"))

    return requests.join(by_request, "request_id", "left").select(
        "request_id", *[repaired(k).alias(k) for k in lists], F.concat(*map(left_over, lists)).alias("unrepaired")
    )
