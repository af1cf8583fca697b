"""Jobs without a single SQL answer, checked against brute force, round trips
and an injected anomaly."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from yieldframe.operators import anomaly
from yieldframe.plans import jobs

from .compare import duckdb_over
from .conftest import data_root


@pytest.fixture(scope="module", params=("odd", "sf0.001"))
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duckdb_over(folder)


def test_approx_quantiles_hit_allowed_positions(spark, folder):
    amounts = {}
    for r in jobs.ingest_production(spark, folder).where(F.col("Value").isNotNull()).select("commodity", "Value").collect():
        amounts.setdefault(r.commodity, []).append(r.Value)
    for row in jobs.approx_value_quantiles(spark, folder).collect():
        values = sorted(amounts[row.commodity])
        n = len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 1)


def test_examination_answers_agree_with_the_jobs(spark, folder):
    rows = {r.question: r for r in jobs.examine_script(spark, folder).collect()}
    assert len(rows) == 18
    first = json.loads(rows[1].answer)[0]
    milk = jobs.total_for_year(spark, folder).where(F.col("commodity") == "Milk").first()
    assert first["total_production"] == milk.total_production
    assert rows[18].rows == jobs.consolidate_annual(spark, folder).count()


def test_dashboard_startup_views_agree_with_their_parts(spark, folder):
    table = jobs.dashboard_startup(spark, folder)
    views = {r.view: r.n for r in table.groupBy("view").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert views["state_choice"] == jobs.distinct_states(spark, folder).count()
    assert views["commodity_choice"] == jobs.distinct_commodities(spark, folder).count()
    assert views["first_year"] == views["last_year"] == 1
    assert views.get("top_producers", 0) <= 10


def test_an_injected_outlier_scores_among_the_highest(spark, folder):
    annual = jobs.annual_table(spark, folder).where(F.col("total_production").isNotNull())
    target = annual.orderBy("State", "Year", "commodity").where(F.col("Year").isNotNull()).first()
    is_target = (
        (F.col("State") == target.State) & (F.col("Year") == target.Year) & (F.col("commodity") == target.commodity)
    )
    spiked = annual.withColumn(
        "total_production",
        F.when(is_target, F.col("total_production") * 100000 + 10**12).otherwise(F.col("total_production")),
    )
    scores = anomaly.learned_anomaly_scores(spiked)
    ranked = scores.orderBy(F.desc("score")).collect()
    key = (target.State, target.Year, target.commodity)
    position = next(i for i, r in enumerate(ranked) if (r.State, r.Year, r.commodity) == key)
    # The tables also hold lines a thousand times too large, so the injected
    # row must stand out among the top one percent, far above a typical score of 1.
    assert position < max(1, len(ranked) // 100)
    assert ranked[position].score > 5
