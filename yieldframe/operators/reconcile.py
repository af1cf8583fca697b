"""Forecasts of states, regions and the nation that add up.

Each series is first forecast by itself, along its own straight line. These forecasts
contradict each other: the states of a region don't add up to it. They are moved to the
nearest values that do, in the sense of least squares. States, regions and nation form a
tree of three levels, for which that has a closed solution out of a few sums per region,
so no matrix is built and everything stays in Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .lookups import lookup_side

# Years with a total that a state needs to be forecast.
LEAST_YEARS = 5


def forecasts_that_add_up(annual: DataFrame, states: DataFrame, regions: DataFrame) -> DataFrame:
    """Next year's production by commodity and level: ``base`` by itself, ``forecast`` in agreement.

    States without a region form one region without a name. Values may be negative.
    Forecasts that add up already stay as they are.
    """
    named = states.join(regions, "State_ANSI", "left").select("State", "Region")
    rows = annual.where("Year IS NOT NULL AND total_production IS NOT NULL").join(lookup_side(named), "State", "left")
    years = F.count("*").over(Window.partitionBy("commodity", "State"))
    counting = rows.withColumn("_years", years).where(F.col("_years") >= LEAST_YEARS)
    counting = materialize(counting.withColumn("_next", F.max("Year").over(Window.partitionBy("commodity")) + 1))

    keys = {"state": ["Region", "State"], "region": ["Region"], "nation": []}
    bases = {}
    for level, place in keys.items():
        totals = counting.groupBy("commodity", "_next", *place, "Year").agg(F.sum("total_production").cast("double").alias("y"))
        ahead = F.col("_next") - F.avg("Year")
        line = F.avg("y") + F.coalesce(F.regr_slope("y", "Year"), F.lit(0.0)) * ahead
        bases[level] = totals.groupBy("commodity", "_next", *place).agg(line.alias("base"))

    # With b the bases and n the states of a region, a region's value is
    # (sum of its states' b + n b_region - n excess) / (1 + n), where excess is how far
    # the nation's value exceeds its own b; a state's value is its b less both excesses.
    state, region, nation = (bases[level].alias(level) for level in keys)
    of_region = bases["state"].groupBy("commodity", "Region").agg(F.sum("base").alias("sum"), F.count("*").alias("n")).alias("own")
    same_region = lambda a, b: (F.col(f"{a}.commodity") == F.col(f"{b}.commodity")) & F.col(f"{a}.Region").eqNullSafe(F.col(f"{b}.Region"))
    solved = region.join(of_region, same_region("region", "own")).join(nation, F.col("region.commodity") == F.col("nation.commodity")).select(
        "region.commodity", "region._next", "region.Region", "region.base", F.col("nation.base").alias("nation_base"), "n",
        ((F.col("sum") + F.col("n") * F.col("region.base")) / (1 + F.col("n"))).alias("alone"),
        (F.col("n") / (1 + F.col("n"))).alias("give"),
    )
    all_regions = Window.partitionBy("commodity")
    alone, give = (F.sum(c).over(all_regions) for c in ("alone", "give"))
    solved = solved.withColumn("nation", (alone + give * F.col("nation_base")) / (1 + give))
    excess = F.col("nation") - F.col("nation_base")
    solved = materialize(solved.withColumn("excess", excess).withColumn("value", F.col("alone") - F.col("give") * F.col("excess")))

    done = solved.alias("done")
    by_state = state.join(done, same_region("state", "done")).select(
        "state.commodity", F.lit("state").alias("level"), F.col("State").alias("name"), F.col("state._next").alias("Year"),
        "state.base", (F.col("state.base") - (F.col("value") - F.col("done.base")) - F.col("excess")).alias("forecast"),
    )
    by_region = solved.select("commodity", F.lit("region"), "Region", "_next", "base", "value")
    whole = solved.select("commodity", F.lit("nation"), F.lit(None).cast("string"), "_next", "nation_base", "nation")
    return by_state.union(by_region).union(whole.dropDuplicates(["commodity"]))
