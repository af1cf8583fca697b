"""What the corpus operators share: Arrow batches through Python, and stored results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ..session import scratch_dir

ROWS_AT_A_TIME = 256

FILTER_WORDS = 1 << 20
"""Words of 64 bits in the filter that tells rows a join can't touch; it has so many rows at most."""


def keyed_bytes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and the UTF-8 bytes of the text; every other column is left behind."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))


def map_rows(
    df: DataFrame,
    rows: Callable[..., Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """``df`` through a Python function, a few rows at a time.

    ``rows`` gets one list per column and gives tuples in the order of
    ``schema``. Only ``ROWS_AT_A_TIME`` rows are held as Python objects at once,
    so long texts do not add up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                made = list(zip(*rows(*(c.to_pylist() for c in part.columns)), strict=True))
                columns = made or [[] for _ in schema]
                arrays = [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def keep_rows(df: DataFrame, text_col: str, wanted: Callable[[list[bytes | None]], list[bool]]) -> DataFrame:
    """The rows of ``df`` whose text ``wanted`` accepts, with all their columns.

    Nothing is shuffled, and rows need no id.
    """
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                texts = part.column(at).cast(pa.binary()).to_pylist()
                yield part.filter(pa.array(wanted(texts), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def rewrite_text(df: DataFrame, text_col: str, rewrite: Callable[[bytes | None, object], bytes | None]) -> DataFrame:
    """``df`` with new texts, made from the old ones and the last column, which goes."""
    at, kept = df.columns.index(text_col), df.schema[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                *columns, last = batch.slice(start, ROWS_AT_A_TIME).columns
                texts = columns[at].cast(pa.binary()).to_pylist()
                made = [rewrite(t, x) for t, x in zip(texts, last.to_pylist())]
                columns[at] = pa.array(made, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return df.mapInArrow(run, kept)


def arrow_type(df: DataFrame, column: str) -> pa.DataType:
    """The Arrow type of a column, for ids that pass through Python unchanged."""
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, as a table in the cluster's shared folder.

    Later steps read the table, so a lost executor costs them no more than a
    read, and the planner knows its size.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def apart(df: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose 64-bit ``key`` is surely not in ``keys``, and all others.

    Joins of long texts with a few keys need to shuffle only the second part. Each key
    sets one bit in a filter of bounded size, which every task gets. Keys that share a
    bit only put more rows into the second part.
    """
    word = lambda k: F.pmod(F.shiftright(k, 6), F.lit(FILTER_WORDS))
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), k.bitwiseAND(F.lit(63)).cast("int"))
    (only,) = keys.columns
    bits = stored(keys.groupBy(word(F.col(only)).alias("_word")).agg(F.bit_or(bit(F.col(only))).alias("_bits")), "key-filter")
    marked = df.join(F.broadcast(bits), word(key) == bits["_word"], "left")
    found = F.coalesce(bits["_bits"].bitwiseAND(bit(key)) != 0, F.lit(False))
    part = lambda rows: marked.where(rows).select(*[df[c] for c in df.columns])
    return part(~found), part(found)
