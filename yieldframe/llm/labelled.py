"""A bounded training sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import arrow_type, map_rows, stored

SAMPLE_ROWS = 8_000
"""Labelled documents that a model is fitted on at most."""

SAMPLE_BYTES = 256 << 20
"""Bytes of features that reach the driver at most."""


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    columns: list[str],
    features: Callable[[bytes | None], tuple[np.ndarray, np.ndarray]],
    id_col: str = "doc_id",
    text_col: str = "text",
    rows: int = SAMPLE_ROWS,
    size: int = SAMPLE_BYTES,
) -> list[tuple]:
    """Features and labels of up to ``rows`` labelled documents, for a fit on the driver.

    The sample is the same in every run: the labelled ids in the order of their
    hash, until there are ``rows`` of them or their features take ``size`` bytes.
    ``features`` gives the hashed features of a text and their weights, so whole
    texts never reach the driver. An id counts once, however many rows have it: with
    the highest of its labels, and one of its texts. Labels without an id, a
    document or any value are left out.
    """
    known = F.coalesce(*[F.col(c).cast("double") for c in columns]).isNotNull()
    chosen = (
        labels.where(F.col(id_col).isNotNull() & known)
        .groupBy(F.col(id_col).alias("label_id"))
        .agg(*[F.max(F.col(c).cast("double")).alias(f"label_{i}") for i, c in enumerate(columns)])
        .orderBy(F.xxhash64("label_id"), "label_id")
        .limit(rows)
    )
    texts = docs.select(F.col(id_col).alias("label_id"), F.col(text_col).cast("binary").alias("text"))
    found = texts.join(F.broadcast(chosen), "label_id")
    made = [("at", pa.binary()), ("weights", pa.binary()), *[(f"label_{i}", pa.float64()) for i in range(len(columns))]]
    schema = pa.schema([("label_id", arrow_type(found, "label_id")), *made])

    def packed(ids, texts, *labels):
        for i, text, *values in zip(ids, texts, *labels):
            at, weights = features(text)
            yield i, at.astype(np.uint32).tobytes(), weights.astype(np.float32).tobytes(), *values

    one = map_rows(found, packed, schema).groupBy("label_id").agg(F.min(F.struct(*[name for name, _ in made])).alias("made"))
    one = stored(one.select("label_id", "made.*"), "training-features")
    taken = F.sum(F.octet_length("at") + F.octet_length("weights")).over(Window.orderBy(F.xxhash64("label_id"), "label_id"))
    fitting = one.select("label_id", taken.alias("taken")).where(F.col("taken") <= size).select("label_id")
    table = one.join(F.broadcast(fitting), "label_id").drop("label_id").toArrow()
    sample = []
    for batch in table.to_batches(max_chunksize=256):
        at, weights, *values = (column.to_pylist() for column in batch.columns)
        sample += [(np.frombuffer(a, np.uint32), np.frombuffer(w, np.float32), v) for a, w, *v in zip(at, weights, *values)]
    return sorted(sample, key=lambda row: row[0].tobytes())
