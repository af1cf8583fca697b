"""A learned anomaly score for every state, commodity and year.

Each consolidated row becomes a feature vector: log size of the total, log
change from the previous calendar year, and the state's share of the national
total. Features are standardized and a k-means model is trained on the whole
history with Spark MLlib. A row's score says how unlikely it is under the
clusters: far from every centre, or near one that few rows share.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .series import national_share, year_over_year

FEATURES = ("log_total", "log_change", "share")


def anomaly_features(annual: DataFrame) -> DataFrame:
    """Feature columns of every consolidated row with a known total."""
    annual = materialize(annual)
    changes = year_over_year(annual).select("State", "Year", "commodity", "total_production", "prev_total")
    shares = national_share(annual).select("State", "Year", "commodity", "share")
    rows = changes.join(shares, ["State", "Year", "commodity"]).where(F.col("total_production").isNotNull())

    def log_size(c: str):
        return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))

    return rows.select(
        "State", "Year", "commodity", "total_production",
        log_size("total_production").alias("log_total"),
        F.coalesce(log_size("total_production") - log_size("prev_total"), F.lit(0.0)).alias("log_change"),
        F.coalesce(F.col("share"), F.lit(0.0)).alias("share"),
    )


def learned_anomaly_scores(annual: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """Score every row by the cluster that explains it best.

    A cluster explains a row with half the squared distance to its centre minus
    the logarithm of its share of all rows; the score is the smallest of these,
    and ``cluster`` names the one it belongs to. A lone extreme row scores high
    even when it has a cluster of its own. Large values are unusual.
    """
    # Training passes over the features many times; compute them once.
    features = materialize(anomaly_features(annual))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(features)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(features).withColumn("_v", vector_to_array("_x"))
    # One count per cluster: at most k rows.
    sizes = {r["cluster"]: r["n"] for r in scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())

    def explained_by(centre, size: int) -> Column:
        squares = F.zip_with("_v", F.array(*[F.lit(float(v)) for v in centre]), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x) / 2 - F.lit(math.log(size / total))

    costs = [F.struct(explained_by(centres[j], n).alias("score"), F.lit(j).alias("cluster")) for j, n in sorted(sizes.items())]
    if not costs:
        costs = [F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("cluster"))]
    best = scored.withColumn("_best", F.array_min(F.array(*costs)))
    return best.select(
        "State", "Year", "commodity", "total_production",
        F.col("_best.cluster").cast("int").alias("cluster"), F.col("_best.score").alias("score"),
    )
