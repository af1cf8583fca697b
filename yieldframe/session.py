"""Session helpers: the shared checkpoint folder and lineage cuts.

The library never picks a machine-local folder. Lineage cuts and job outputs go
under the folder the cluster names in ``spark.checkpoint.dir``; a session
without one gets a clear error.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one job's outputs under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/yieldframe-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small derived tables that are read several times or whose size is
    checked before a broadcast, so a lost executor never re-runs the scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Partition folders into which a task writes at once; beyond these it sorts its remaining rows.
OPEN_FOLDERS = 16


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Store ``df`` as Parquet in one folder per value of a few columns with few values.

    A task keeps a file open in each folder, so it needn't hold and sort all its rows.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    conf = df.sparkSession.conf
    before = conf.get(setting)
    conf.set(setting, OPEN_FOLDERS)
    try:
        df.write.partitionBy(*by).parquet(path)
    finally:
        conf.set(setting, before)
