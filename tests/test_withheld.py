"""Estimates of withheld amounts: known amounts are hidden, then compared."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldframe.operators.production import clean_values
from yieldframe.operators.withheld import withheld_estimates
from yieldframe.plans.jobs import production_table

from .conftest import data_root


def _hidden(production: DataFrame) -> DataFrame:
    """A tenth of the records with all their known amounts above 0 withheld; the truth stays in ``known``."""
    chosen = F.col("value_code").isNull() & (F.col("Value") > 0) & (F.pmod(F.xxhash64("commodity", "record_id"), F.lit(10)) == 0)
    return production.withColumns({
        "known": F.when(chosen, F.col("Value")),
        "Value": F.when(chosen, 0).otherwise(F.col("Value")),
        "value_code": F.when(chosen, "(D)").otherwise(F.col("value_code")),
    })


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimates_beat_the_state_mean(spark, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {path}")
    production = _hidden(production_table(spark, path))
    means = production.where("value_code IS NULL AND Value > 0").groupBy("commodity", "State_ANSI").agg(F.avg("Value").alias("mean"))
    truth = production.where("known IS NOT NULL").groupBy("commodity", "record_id").agg(F.max_by("known", "loaded_at").alias("known"))
    compared = withheld_estimates(production.drop("known")).join(truth, ["commodity", "record_id"]).join(means, ["commodity", "State_ANSI"])
    error = lambda guess: F.avg(F.abs(F.log10(guess) - F.log10("known")))
    ours, plain, n = compared.agg(error("estimate"), error("mean"), F.count("*")).first()
    assert n > 300 and ours < 0.6 * plain


def test_every_withheld_line_has_an_estimate(spark):
    rng = random.Random(3)
    rows = []

    def add(commodity: str, year, period, state, value: str | None, loaded: str = "2001-01-01") -> int:
        rows.append((commodity, len(rows), year, period, state, value, loaded))
        return len(rows) - 1

    for state in range(8):
        for year in range(1990, 2000):
            for period in ("JAN", " jan", "YEAR"):
                size = 1000 * 3**state * 1.2 ** (year - 1990) * (12 if period == "YEAR" else 1)
                add("Milk", year, period, state, f"{round(size * rng.uniform(0.9, 1.1)):,}")
    typical = add("Milk", 1995, "JAN", 3, " (D)")
    unknown = [add("Milk", *x, "(D)") for x in [(None, "JAN", 3), (1995, None, 3), (1995, "YEAR", None), (2050, "MAR", 99), (None, None, None)]]
    only_hidden = add("Honey", 1995, "YEAR", 3, " (D)")
    add("Honey", 1995, "YEAR", 3, "0")
    add("Milk", 1995, "JAN", 3, " (Z)")  # another marker
    add("Milk", 1995, "JAN", 3, None)
    revised = add("Milk", 1995, "JAN", 3, " (D)")
    rows.append(("Milk", revised, 1995, "JAN", 3, "67,000", "2002-01-01"))  # no longer withheld
    schema = "commodity string, record_id long, Year int, Period string, State_ANSI int, Value string, loaded_at string"
    raw = spark.createDataFrame(rows, schema).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    lines = clean_values(raw.withColumns({"Geo_Level": F.lit("STATE"), "Commodity_ID": F.lit(1), "Domain": F.lit("TOTAL")}))
    found = {r.record_id: r for r in withheld_estimates(lines).collect()}
    assert set(found) == {typical, *unknown, only_hidden}
    assert found[typical].estimate == pytest.approx(1000 * 3**3 * 1.2**5, rel=0.15)
    assert all(found[i].estimate > 0 for i in unknown)
    assert found[only_hidden].estimate is None
    assert (found[unknown[0]].Year, found[unknown[1]].Period, found[unknown[2]].State_ANSI) == (None, None, None)
