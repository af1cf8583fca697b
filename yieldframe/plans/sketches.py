"""Small summaries of the reported lines, stored per commodity and load year.

A summary holds a theta sketch of the record ids and a quantile sketch of the amounts.
Both have a bounded size, whatever they cover, and both can be merged. So the store
answers any range of load years from a few small rows, and a new load only adds the
summaries of its own years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Sizes of the sketches. Counts are off by 0.8% and ranks of quantiles by 0.15% as a rule.
LOG_IDS = 14
QUANTILE_ITEMS = 2000


def write_summaries(production: DataFrame, path: str) -> None:
    """Add one summary per commodity and load year of ``production`` to the store.

    Summaries of the same commodity and year, from several loads, add up when read; a
    line in more than one of them counts once as a record.
    """
    production.groupBy("commodity", F.year("loaded_at").alias("load_year")).agg(
        F.theta_sketch_agg("record_id", LOG_IDS).alias("records"),
        F.kll_sketch_agg_bigint("Value", QUANTILE_ITEMS).alias("amounts"),
        F.count("Value").alias("n"),
    ).write.mode("append").parquet(path)


def answer_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Distinct records, median and 99th percentile for every range of load years in the store.

    For each first year the summaries are merged once, in order: every step gives the
    answer of the range that ends there.
    """
    merged = lambda of: (F.theta_union_agg("records", LOG_IDS).over(of), F.kll_merge_agg_bigint("amounts").over(of), F.sum("n").over(of))
    stored = spark.read.parquet(path)
    years = stored.select("commodity", F.col("load_year").alias("from_year")).distinct()
    upwards = Window.partitionBy("commodity", "from_year").orderBy("load_year")  # one frame end per year
    records, amounts, n = merged(upwards)
    ranges = stored.join(years, "commodity").where("load_year >= from_year").select(
        "commodity", "from_year", F.col("load_year").alias("to_year"),
        records.alias("records"), amounts.alias("amounts"), n.alias("n"),
    )
    quantile = lambda q: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("amounts", F.lit(q)))
    return ranges.select(
        "commodity", "from_year", "to_year", F.theta_sketch_estimate("records").cast("double").alias("distinct_records"),
        quantile(0.5).alias("p50"), quantile(0.99).alias("p99"),
    ).dropDuplicates(["commodity", "from_year", "to_year"])
