"""Structured Streaming jobs over production lines arriving as files.

Each commodity's lines land as Parquet files in a folder of their own and are
read with the table's explicit schema. Every job keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off:

* :func:`start_ingest` appends cleaned lines to a Parquet production table.
  The file sink commits each micro-batch in its own log, so every line lands
  exactly once across stops and restarts.
* :func:`start_annual_totals` keeps consolidated totals from lines that arrive
  in time (before 1 January of Year + 2) and writes late lines to a side table.
* :func:`start_monthly_totals` keeps national monthly milk and cheese totals
  from lines that arrive within a fixed time after their month ended.
* :func:`start_current_totals` keeps consolidated totals in which only the latest
  version of each line counts; a revision takes back what the line added before.

For the second and third job, whether a line is on time depends only on the line, never on which batch it
arrived in, so the totals do not depend on batch boundaries. The aggregation
state holds one row per group (bounded by states x years x commodities, or by
months). After each micro-batch its changed groups are merged into the stored totals,
which are as small; they carry the batch's number, so a batch that runs again after a
failure changes nothing, and readers open one snapshot however many batches there were.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.values import is_late, is_month, month_end
from ..operators.consolidate import monthly_rule
from ..operators.lookups import is_broadcast, lookup_side, with_state_names
from ..operators.production import clean_values, tag_lines
from ..plans.stores import Committed
from ..schemas import ANNUAL_COLUMNS, ANNUAL_KEY, MONTHLY_COMMODITIES, raw_schema

# A line counts for its year's totals when it arrives before 1 January of
# Year + ON_TIME_YEARS.
ON_TIME_YEARS = 2
# A monthly line counts when it arrives within this many days after its month.
MONTH_CLOSE_DAYS = 90


def line_stream(
    spark: SparkSession,
    sources: Mapping[str, str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Cleaned, tagged lines of the given commodities as one streaming DataFrame."""
    frames = []
    for commodity, folder in sources.items():
        reader = spark.readStream.schema(raw_schema(commodity))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        frames.append(tag_lines(reader.parquet(folder), commodity))
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.unionByName(frame)
    return clean_values(lines)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_ingest(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the streamed lines to a Parquet production table, one folder per
    commodity; read it with :func:`yieldframe.sources.tables.read_production`."""
    writer = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("commodity")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    return _trigger(writer, available_now).start()


def on_time_for_year(years_after: int = ON_TIME_YEARS):
    """True when a line with a Year arrived before 1 January of Year + ``years_after``."""
    return F.coalesce(~is_late("loaded_at", "Year", years_after), F.lit(False))


def on_time_for_month(days: int = MONTH_CLOSE_DAYS):
    """True when a monthly line arrived within ``days`` days after its month ended."""
    close = month_end("Year", "Period") + F.make_interval(days=F.lit(days))
    return F.col("Year").isNotNull() & is_month("Period") & (F.col("loaded_at") < close)


def _merged_sink(spark: SparkSession, folder: str, key: Sequence[str]):
    """Keep the latest row of every ``key`` in one stored table."""
    store = Committed(spark, folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        version, _ = store.last_commit()
        if version > batch_id:
            return
        if version:
            values = F.struct(*[c for c in batch.columns if c not in key])
            rows = batch.withColumn("_new", F.lit(1)).unionByName(store.snapshot(version).withColumn("_new", F.lit(0)))
            batch = rows.groupBy(*key).agg(F.max_by(values, "_new").alias("_row")).select(*key, "_row.*")
        # One small file; the shuffle leaves the stream's own work spread over its tasks.
        store.commit(batch.repartition(1), batch_id + 1, None)

    return write


def start_annual_totals(
    lines: DataFrame,
    states: DataFrame,
    sink: str,
    late_sink: str,
    checkpoint: str,
    monthly: Sequence[str] = MONTHLY_COMMODITIES,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Maintain consolidated totals from on-time lines; route late lines aside.

    Returns the totals query and the late-lines query. Read the totals with
    :func:`read_latest`.
    """
    on_time = on_time_for_year()
    counted = lines.where(on_time & monthly_rule(monthly)).select("commodity", "Year", "State_ANSI", "Value")
    totals = (
        with_state_names(counted, states)
        .groupBy(*ANNUAL_KEY)
        .agg(F.sum("Value").alias("total_production"))
    )
    totals_query = _trigger(
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/totals")
        .foreachBatch(_merged_sink(lines.sparkSession, sink, ANNUAL_KEY)),
        available_now,
    ).start()
    late = lines.where(~F.coalesce(on_time, F.lit(False)))
    late_query = _trigger(
        late.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/late")
        .option("path", late_sink),
        available_now,
    ).start()
    return totals_query, late_query


def start_monthly_totals(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    commodities: Sequence[str] = MONTHLY_COMMODITIES,
    close_days: int = MONTH_CLOSE_DAYS,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain national totals per commodity, Year and month from on-time lines.

    Every State_ANSI counts, NULL and unknown included. Read with
    :func:`read_latest`.
    """
    counted = lines.where(F.col("commodity").isin(*commodities) & on_time_for_month(close_days))
    key = ("commodity", "Year", "Period")
    totals = counted.groupBy(*key).agg(
        F.sum("Value").alias("total_production"),
        F.count(F.lit(1)).alias("lines"),
    )
    return _trigger(
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_merged_sink(lines.sparkSession, sink, key)),
        available_now,
    ).start()


def read_latest(spark: SparkSession, sink: str) -> DataFrame:
    """The totals after the last batch."""
    store = Committed(spark, sink)
    return store.snapshot(store.last_commit()[0])


_CURRENT_TOTALS = "State STRING, Year INT, commodity STRING, lines BIGINT, amounts BIGINT, total BIGINT"

# What a version of a line adds to the totals, if it counts there.
_ADDED = ("Year", "State_ANSI", "Value", "counts")
_ADDED_TYPES = ("INT", "INT", "BIGINT", "BOOLEAN")
_LINE_KEY = ("commodity", "record_id")
_LINE_CHANGES = ", ".join([
    "commodity STRING, record_id BIGINT, loaded_at TIMESTAMP_NTZ",
    *[f"{before}{name} {kind}" for before in ("", "old_") for name, kind in zip(_ADDED, _ADDED_TYPES)],
    "batch BIGINT",
])


def _line_changes(batch: DataFrame, counted: DataFrame | None) -> DataFrame:
    """The versions in a batch that are newer than the counted ones, with what those had added (``old_``).

    All values but the commodity have a fixed width, so versions are reduced by hashing.
    """
    columns = [*_LINE_KEY, "loaded_at", *_ADDED]
    rows = batch.select(*columns, F.lit(True).alias("_new"))
    if counted is not None:
        keys = lookup_side(batch.select(*_LINE_KEY))
        if is_broadcast(keys):
            counted = counted.join(keys, list(_LINE_KEY), "left_semi")
        rows = rows.unionByName(counted.select(*columns, F.lit(False).alias("_new")))
    new, old = F.when(F.col("_new"), F.col("loaded_at")), F.when(~F.col("_new"), F.col("loaded_at"))
    latest = rows.groupBy(*_LINE_KEY).agg(
        F.max(new).alias("loaded_at"), F.max(old).alias("_before"),
        *[F.max_by(c, new).alias(c) for c in _ADDED], *[F.max_by(c, old).alias(f"old_{c}") for c in _ADDED],
    )
    return latest.where("loaded_at > _before OR (_before IS NULL AND loaded_at IS NOT NULL)").drop("_before")


def _moved_amounts(changes: DataFrame, states: DataFrame) -> DataFrame:
    """What each group gains and loses through changed lines."""
    side = lambda before, sign: F.struct(*[F.col(f"{before}{c}").alias(c) for c in _ADDED], F.lit(sign).alias("sign"))
    lines = changes.select("commodity", F.inline(F.array(side("", 1), side("old_", -1)))).where("counts")
    return with_state_names(lines, states).groupBy(*ANNUAL_KEY).agg(
        F.sum("sign").alias("lines"),
        F.sum(F.when(F.col("Value").isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
        F.coalesce(F.sum(F.col("sign") * F.col("Value")), F.lit(0)).alias("total"),
    )


def start_current_totals(
    lines: DataFrame,
    states: DataFrame,
    sink: str,
    checkpoint: str,
    monthly: Sequence[str] = MONTHLY_COMMODITIES,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the consolidated totals of every line's latest version; no line is too late.

    The counted versions are stored batch by batch in the checkpoint folder, not held in
    memory, so there may be any number of lines. Each batch is reduced to what its lines
    add and take back per group, and this is merged into the stored totals. They are
    small, are written anew after every batch and carry the batch's number, so a batch
    that runs twice counts once. Read them with :func:`read_current_totals`.
    """
    spark = lines.sparkSession
    store = Committed(spark, sink)
    counted = f"{checkpoint.rstrip('/')}/lines"

    def merge(batch: DataFrame, batch_id: int) -> None:
        version, _ = store.last_commit()
        if version > batch_id:
            return
        stored = lambda: spark.read.schema(_LINE_CHANGES).parquet(counted)
        before = stored().where(F.col("batch") < batch_id) if version else None
        _line_changes(batch, before).write.mode("overwrite").parquet(f"{counted}/batch={batch_id}")
        moved = _moved_amounts(stored().where(F.col("batch") == batch_id), states)
        if version:
            moved = moved.unionByName(store.snapshot(version))
        sums = [F.sum(c).alias(c) for c in ("lines", "amounts", "total")]
        store.commit(moved.groupBy(*ANNUAL_KEY).agg(*sums).where("lines > 0").repartition(1), batch_id + 1, None)

    return _trigger(
        lines.withColumn("counts", F.coalesce(monthly_rule(monthly), F.lit(False)))
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge),
        available_now,
    ).start()


def read_current_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The totals after the last batch; NULL where a group has no amount."""
    store = Committed(spark, sink)
    version, _ = store.last_commit()
    totals = store.snapshot(version) if version else spark.createDataFrame([], _CURRENT_TOTALS)
    return totals.withColumn("total_production", F.when(F.col("amounts") > 0, F.col("total"))).select(*ANNUAL_COLUMNS)
