"""From raw commodity tables to the long, cleaned production table.

The five tables arrive in different column layouts (coffee and honey have no
Domain). Each is tagged with its commodity and the frames are unioned by column
name, so a filter on the commodity later prunes whole branches of the union.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import MARKERS_NULL, MARKERS_ZERO, amount, is_blank, trimmed, value_code
from ..schemas import ANNUAL_PERIOD, MONTHS, PRODUCTION_COLUMNS, RAW_COLUMNS
from .lookups import lookup_side


def tag_lines(frame: DataFrame, commodity: str) -> DataFrame:
    """One raw table with its commodity name and a NULL Domain where it has none."""
    if "Domain" not in frame.columns:
        frame = frame.withColumn("Domain", F.lit(None).cast("string"))
    return frame.withColumn("commodity", F.lit(commodity)).select(*RAW_COLUMNS)


def union_lines(frames: Mapping[str, DataFrame]) -> DataFrame:
    """All raw lines of the given tables in one frame; repeats are kept."""
    tagged = [tag_lines(frame, commodity) for commodity, frame in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def clean_values(raw: DataFrame, markers: str = MARKERS_ZERO) -> DataFrame:
    """Replace the Value text by its amount and keep markers in value_code.

    Idempotent: a frame whose Value is already numeric is returned unchanged.
    """
    if not isinstance(raw.schema["Value"].dataType, T.StringType):
        return raw
    cleaned = raw.withColumns({
        "value_code": value_code("Value"),
        "Value": amount("Value", markers),
    })
    columns = [c for c in PRODUCTION_COLUMNS if c in cleaned.columns]
    extra = [c for c in cleaned.columns if c not in PRODUCTION_COLUMNS]
    return cleaned.select(*columns, *extra)


def ingest(frames: Mapping[str, DataFrame], markers: str = MARKERS_ZERO) -> DataFrame:
    """The production table: every raw line, tagged and cleaned."""
    return clean_values(union_lines(frames), markers)


def marker_amounts(raw: DataFrame) -> DataFrame:
    """Each line's raw Value next to its amount with markers left NULL."""
    return raw.select(
        "commodity", "record_id", "loaded_at", "Value",
        amount("Value", MARKERS_NULL).alias("amount"),
        value_code("Value").alias("value_code"),
    )


def with_reason(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Raw lines with the first rule they fail in ``reason``, NULL for valid lines.

    Rules, in this order: NULL Year; Period not exactly a month code or YEAR;
    State_ANSI NULL or unknown; Geo_Level not exactly STATE; blank Value. Markers
    such as `` (D)`` are valid.
    """
    known = lookup_side(states).select("State_ANSI").distinct().withColumn("_known", F.lit(True))
    flagged = raw.join(known, "State_ANSI", "left")
    period_ok = F.coalesce(F.col("Period").isin(*MONTHS, ANNUAL_PERIOD), F.lit(False))
    geo_ok = F.coalesce(F.col("Geo_Level") == "STATE", F.lit(False))
    reason = (
        F.when(F.col("Year").isNull(), F.lit("year"))
        .when(~period_ok, F.lit("period"))
        .when(F.col("_known").isNull(), F.lit("state"))
        .when(~geo_ok, F.lit("geo"))
        .when(is_blank("Value"), F.lit("value"))
    )
    return flagged.select(*raw.columns, reason.alias("reason"))


def distinct_versions(production: DataFrame) -> DataFrame:
    """One row per commodity, record_id and loaded_at.

    Rows sharing those three are copies of one version, so any of them stands
    for the version. The map-side partial aggregate collapses copies before
    the shuffle.
    """
    rest = [c for c in production.columns if c not in ("commodity", "record_id", "loaded_at")]
    return (
        production.groupBy("commodity", "record_id", "loaded_at")
        .agg(F.max(F.struct(*rest)).alias("_row"))
        .select("commodity", "record_id", "loaded_at", "_row.*")
        .select(*production.columns)
    )


def current_lines(production: DataFrame) -> DataFrame:
    """The latest version of every reported line, with its number of versions.

    Two aggregation levels: versions first (copies collapse map-side), then
    records. Only counters and one row per record travel in the second
    shuffle, so a record with very many versions is still combined per task.
    """
    versions = distinct_versions(production)
    rest = [c for c in production.columns if c not in ("commodity", "record_id")]
    current = (
        versions.groupBy("commodity", "record_id")
        .agg(
            F.max_by(F.struct(*rest), "loaded_at").alias("_row"),
            F.count(F.lit(1)).cast("int").alias("versions"),
        )
        .select("commodity", "record_id", "_row.*", "versions")
    )
    return current.select(*production.columns, "versions")


def latest_lines(production: DataFrame) -> DataFrame:
    """The latest version of every reported line, once, without counting versions.

    One aggregation combined map-side: rows sharing commodity, record_id and
    the latest loaded_at are copies, so any of them is the latest version.
    """
    rest = [c for c in production.columns if c not in ("commodity", "record_id")]
    latest = (
        production.groupBy("commodity", "record_id")
        .agg(F.max_by(F.struct(*rest), "loaded_at").alias("_row"))
        .select("commodity", "record_id", "_row.*")
    )
    return latest.select(*production.columns)


def latest_amounts(production: DataFrame) -> DataFrame:
    """What consolidation needs of every line's latest version.

    Period only tells annual lines (``YEAR``, or none given) from monthly ones.
    All values have a fixed width, so versions are reduced by hashing and no
    other column is read.
    """
    latest = lambda value, name: F.max_by(value, "loaded_at").alias(name)
    return (
        production.groupBy("commodity", "record_id")
        .agg(
            latest("Year", "Year"), latest("State_ANSI", "State_ANSI"), latest("Value", "Value"),
            latest(F.coalesce(F.col("Period") == "YEAR", F.lit(True)), "_annual"),
        )
        .select("commodity", "Year", "State_ANSI", "Value", F.when(~F.col("_annual"), "MONTH").alias("Period"))
    )


REASONS = ("year", "period", "state", "geo", "value")


def latest_checked(raw: DataFrame, states: DataFrame) -> DataFrame:
    """The latest version of every raw line, with the reason why it can't be published.

    Case and outer white space of Period and Geo_Level don't matter. ``amount`` is
    NULL for withheld amounts. The rules are applied before versions are reduced,
    so that only values of a fixed width are shuffled.
    """
    tidy = raw.withColumns({c: F.upper(trimmed(c)) for c in ("Period", "Geo_Level")})
    latest = lambda value, name: F.max_by(value, "loaded_at").alias(name)
    reasons = F.array(*map(F.lit, REASONS))
    checked = with_reason(tidy, states).groupBy("commodity", "record_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        latest("Year", "Year"), latest("State_ANSI", "State_ANSI"),
        latest(amount("Value", MARKERS_NULL), "amount"),
        latest(F.col("Period") == ANNUAL_PERIOD, "is_annual"),
        latest(F.array_position(reasons, F.col("reason")), "_reason"),
    )
    return checked.withColumn("reason", F.get(reasons, F.col("_reason").cast("int") - 1)).drop("_reason")


def new_versions(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Versions in ``lines`` that ``stored`` does not hold yet.

    Appending these to a version store is an idempotent, order-independent
    upsert: a load seen twice adds nothing the second time.
    """
    return distinct_versions(lines).join(
        stored.select("commodity", "record_id", "loaded_at"),
        ["commodity", "record_id", "loaded_at"],
        "left_anti",
    )
