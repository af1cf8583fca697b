"""Parquet sources: the five commodity tables, the state lookup and the request log.

Every table is read with an explicit schema, so columns are matched by name and
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..schemas import (
    COMMODITY_TABLES,
    PRODUCTION_SCHEMA,
    REQUESTS_SCHEMA,
    REQUESTS_TABLE,
    STATE_LOOKUP_TABLE,
    STATES_SCHEMA,
    raw_schema,
)
from ..session import write_partitioned


def commodity_paths(folder: str) -> dict[str, str]:
    """Paths of the five commodity tables stored as ``<table>.parquet`` in a folder."""
    base = folder.rstrip("/")
    return {c: f"{base}/{table}.parquet" for c, table in COMMODITY_TABLES.items()}


def read_commodity_table(spark: SparkSession, path: str, commodity: str) -> DataFrame:
    """One raw commodity table in its own column layout."""
    return spark.read.schema(raw_schema(commodity)).parquet(path)


def read_commodity_tables(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Each commodity's raw table, keyed by commodity name."""
    return {c: read_commodity_table(spark, p, c) for c, p in paths.items()}


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """The state lookup: State name and numeric State_ANSI code."""
    return spark.read.schema(STATES_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The log of dashboard requests."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(path)


def states_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{STATE_LOOKUP_TABLE}.parquet"


def requests_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{REQUESTS_TABLE}.parquet"


def register_views(spark: SparkSession, frames: Mapping[str, DataFrame]) -> list[str]:
    """Name intermediate results as temporary views, for users who query with SQL."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(frames)


def drop_views(spark: SparkSession, names: list[str]) -> None:
    """Drop temporary views by name; a missing view is not an error."""
    for name in names:
        spark.catalog.dropTempView(name)


def write_production(production: DataFrame, path: str) -> None:
    """Store the cleaned production table as Parquet, one folder per commodity.

    Queries that filter on the commodity then read only that folder.
    """
    write_partitioned(production, path, ["commodity"])


def read_production(spark: SparkSession, path: str) -> DataFrame:
    """A production table stored by :func:`write_production` or the streaming sink."""
    return spark.read.schema(PRODUCTION_SCHEMA).parquet(path).select(*PRODUCTION_SCHEMA.fieldNames())
