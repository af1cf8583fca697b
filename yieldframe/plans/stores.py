"""Durable tables kept current as loads arrive.

:class:`IncrementalAnnual` keeps the consolidated table up to date load by
load; :class:`CurrentTable` keeps the latest version of every reported line.
Both store Parquet snapshots under a root folder and commit each one with a
small commit record written after the snapshot, so a stop at any point leaves
the last committed state readable and a restart resumes after it. A snapshot
without a commit record is ignored and rewritten by the next run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import ntz_literal
from ..operators.consolidate import annual_totals, merge_annual
from ..operators.production import current_lines, new_versions, with_reason
from ..schemas import ANNUAL_COLUMNS, MONTHLY_COMMODITIES, PRODUCTION_SCHEMA, RAW_COLUMNS
from ..session import write_partitioned

_COMMIT_SCHEMA = "version BIGINT, high_water TIMESTAMP_NTZ"


class Committed:
    """Versioned snapshots with commit records under one root folder.

    One writer works on a root at a time; it reads the last commit from storage
    once and then keeps it, so a restart (a new writer) resumes from storage.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last: tuple[int, dt.datetime | None] | None = None

    def _snapshot_path(self, version: int) -> str:
        return f"{self.root}/data/version={version}"

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/version={version}"

    def last_commit(self) -> tuple[int, dt.datetime | None]:
        """The last committed version and its high-water mark; (0, None) when empty."""
        if self._last is None:
            self._last = self._read_last_commit()
        return self._last

    def _read_last_commit(self) -> tuple[int, dt.datetime | None]:
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/commits")
            row = commits.agg(F.max_by(F.struct("version", "high_water"), "version").alias("c")).first()
        except Exception as exc:  # a missing folder means nothing was committed yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return 0, None
            raise
        if row is None or row["c"] is None:
            return 0, None
        return int(row["c"]["version"]), row["c"]["high_water"]

    def snapshot(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._snapshot_path(version))

    def commit(
        self,
        frame: DataFrame,
        version: int,
        high_water: dt.datetime | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        frame.write.mode("overwrite").partitionBy(*partition_by).parquet(self._snapshot_path(version))
        mark = F.lit(None) if high_water is None else ntz_literal(high_water)
        record = self.spark.range(0, 1, 1, 1).select(
            F.lit(version).cast("bigint").alias("version"), mark.cast("timestamp_ntz").alias("high_water")
        )
        record.write.mode("overwrite").parquet(self._commit_path(version))
        self._last = (version, high_water)


class IncrementalAnnual:
    """The consolidated table, kept current as production lines load.

    Lines are processed in loaded_at order. A call to :meth:`process` takes the
    lines loaded after the last committed high-water mark and up to ``until``,
    consolidates only those, merges the changed groups into the stored table
    and commits the new table with ``until`` as its high-water mark. After a
    commit the table equals the consolidation of every line loaded up to then.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        states: DataFrame,
        monthly: Sequence[str] = MONTHLY_COMMODITIES,
    ):
        self.store = Committed(spark, root)
        self.states = states
        self.monthly = tuple(monthly)

    @property
    def high_water(self) -> dt.datetime | None:
        return self.store.last_commit()[1]

    def table(self) -> DataFrame:
        """The stored table as of the last commit."""
        return self._table_at(self.store.last_commit()[0])

    def _table_at(self, version: int) -> DataFrame:
        if version == 0:
            return self.store.spark.createDataFrame([], ", ".join(
                ["State STRING", "Year INT", "commodity STRING", "total_production BIGINT"]
            ))
        return self.store.snapshot(version).select(*ANNUAL_COLUMNS)

    def process(self, production: DataFrame, until: dt.datetime) -> bool:
        """Merge the lines loaded after the high-water mark up to ``until``.

        Returns False when ``until`` is not after the committed mark (a load
        already processed), so repeating a load never counts it twice.
        """
        version, mark = self.store.last_commit()
        if mark is not None and until <= mark:
            return False
        window = F.col("loaded_at") <= ntz_literal(until)
        if mark is not None:
            window = window & (F.col("loaded_at") > ntz_literal(mark))
        delta = annual_totals(production.where(window), self.states, self.monthly)
        merged = delta if version == 0 else merge_annual(self._table_at(version), delta)
        self.store.commit(merged, version + 1, until)
        return True


def _decade(column: str):
    return (F.floor(F.year(column) / 10) * 10).cast("int")


class CurrentTable:
    """The latest version of every reported line, and the store of versions behind it.

    The version store is append-only: :meth:`upsert` writes, as one new committed
    segment, only the versions (commodity, record_id, loaded_at) the store does
    not hold yet. Loads can therefore be applied in any order and any number of
    times with the same result; :meth:`merge` then writes the table of each record's
    latest version with its number of versions. Segments are partitioned by the decade of
    loaded_at, so checking a load against the store reads only the decades the
    load touches. Segments left by an interrupted upsert carry no commit record
    and are ignored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = Committed(spark, root)
        self.merged = Committed(spark, f"{root.rstrip('/')}/current")

    def _segments(self, version: int) -> DataFrame:
        schema = T.StructType([
            *PRODUCTION_SCHEMA.fields,
            T.StructField("load_decade", T.IntegerType()),
            T.StructField("version", T.LongType()),
        ])
        segments = self.store.spark.read.schema(schema).parquet(f"{self.store.root}/data")
        return segments.where(F.col("version") <= version)

    def versions(self) -> DataFrame:
        version, _ = self.store.last_commit()
        if version == 0:
            return self.store.spark.createDataFrame([], PRODUCTION_SCHEMA)
        return self._segments(version).select(*PRODUCTION_SCHEMA.fieldNames())

    def upsert(self, production: DataFrame) -> None:
        version, _ = self.store.last_commit()
        batch = production.select(*PRODUCTION_SCHEMA.fieldNames())
        if version == 0:
            stored = self.store.spark.createDataFrame([], PRODUCTION_SCHEMA)
        else:
            # The decades a load covers: a handful of values.
            decades = [r[0] for r in batch.select(_decade("loaded_at")).distinct().collect()]
            stored = self._segments(version).where(F.col("load_decade").isin(decades))
        added = new_versions(stored, batch).withColumn("load_decade", _decade("loaded_at"))
        self.store.commit(added, version + 1, None, partition_by=("load_decade",))

    def merge(self) -> None:
        """Write the current table as of the last upsert."""
        self.merged.commit(current_lines(self.versions()), self.store.last_commit()[0], None)

    def current(self) -> DataFrame:
        """The table last written, or one computed from the versions if loads came since."""
        version = self.merged.last_commit()[0]
        if version and version == self.store.last_commit()[0]:
            return self.merged.snapshot(version)
        return current_lines(self.versions())


def write_validated(raw: DataFrame, states: DataFrame, path: str) -> None:
    """Write every raw line, in one pass, to the table ``production`` or, with its reason, to ``quarantine``."""
    place = F.when(F.col("reason").isNull(), "production").otherwise("quarantine")
    write_partitioned(with_reason(raw, states).withColumn("table", place), path, ["table", "commodity"])


def read_validated(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The raw lines of one of the tables that :func:`write_validated` wrote."""
    fields = [f if f.name != "Value" else T.StructField("Value", T.StringType()) for f in PRODUCTION_SCHEMA.fields if f.name in RAW_COLUMNS]
    schema = T.StructType([*fields, T.StructField("reason", T.StringType()), T.StructField("table", T.StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col("table") == table).select(*RAW_COLUMNS, "reason")


def load_cutoffs(production: DataFrame, years: int = 10) -> list[dt.datetime]:
    """Load boundaries every ``years`` calendar years of loaded_at, plus the last load.

    Returns at most one boundary per period of ``years`` years, computed by
    Spark; only these few timestamps reach the driver.
    """
    bucket = (F.floor(F.year("loaded_at") / years) * years).cast("int")
    rows = (
        production.groupBy(bucket.alias("_b"))
        .agg(F.max("loaded_at").alias("_last"))
        .orderBy("_b")
        .collect()
    )
    return [r["_last"] for r in rows]
