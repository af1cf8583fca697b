"""Contiguous shards of nearly equal size, cut by global prefix sums.

The documents are put in order once. Each partition sums up its own sizes; the
totals of the partitions before it turn those into positions in the whole
corpus, and equal distances along it are the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import stored

OVERHEAD = 16
"""Bytes that each document takes besides its text."""


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the partition, the bytes before each row in it and the row's number in it."""
    part, before, row = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        ends = before + np.cumsum(batch.column("size").to_numpy(), dtype=np.int64)
        sizes = batch.column("size").to_numpy()
        more = [np.full(len(ends), part, np.int32), ends - sizes, row + np.arange(len(ends), dtype=np.int64)]
        names = [*batch.schema.names, "part", "before", "row"]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, more)], names)
        before, row = int(ends[-1]) if len(ends) else before, row + len(ends)


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = OVERHEAD
) -> DataFrame:
    """Every row's ``id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards follow the order of the ids, rows without one first. A row goes where
    its middle byte lies, so a shard's bytes differ from an equal share by less
    than the largest document. ``slot`` numbers the rows of a shard from 0. A
    null text has no bytes and counts as empty. Rows with the same id are
    ordered by size and checksum; equal rows are interchangeable. With few or
    very long documents some shards stay empty. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    order = ["id", "size", "text_crc32"]
    in_order = sizes.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in sizes.schema)}, part int, before long, row long"
    summed = stored(in_order.mapInArrow(_running_totals, schema), "shard-sums")

    totals = summed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    middle = 2 * (F.col("before") + F.col("bytes_before")) + F.col("size")
    placed = summed.join(F.broadcast(offsets), "part").select(
        *order,
        (F.col("row") + F.col("rows_before")).alias("row"),
        F.least(F.lit(shards - 1), F.floor(middle / (2 * F.col("all_bytes")) * shards)).cast("int").alias("shard"),
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(*order, "shard", (F.col("row") - F.col("first_row")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """``docs`` as Parquet with one folder per shard, each in order of its slots.

    Ids must be unique. A shard is written by as many tasks as its size needs.
    """
    placed = assign_shards(docs, shards, id_col, text_col).select(F.col("id").alias("_id"), "shard", "slot")
    rows = docs.join(placed, docs[id_col].eqNullSafe(placed["_id"])).drop("_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
