"""Passages that repeat anywhere in a corpus, by the suffixes that start with them.

Two places share a passage of some length when the suffixes there have equal
beginnings of that length. Comparing those of all positions would sort the whole
corpus, so the content first selects a few positions (minimisers of short word
runs): equal passages select the same ones. Only passages around a selected run
that occurs twice can repeat, and all of those are compared, each with every
other, by their hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .decontaminate import merged_spans
from .frames import arrow_type, map_rows, stored

WORDS = 50
"""Words that a passage needs at least."""

SEED_WORDS = 16
"""Words that a selected position is chosen by."""

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes | None) -> np.ndarray:
    """A hash of each word; words end at white space."""
    return np.array([xxhash.xxh3_64_intdigest(w) for w in (text or b"").split()], np.uint64)


def _mixed(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of several columns of hashes."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = (total ^ column) * _MIX
        total ^= total >> np.uint64(32)
    return total


def passages(words: np.ndarray, length: int = WORDS, seed: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every ``length`` consecutive words: the selected position, its seed's hash and the hash of them all.

    Of all seeds that lie in the passage, the one with the smallest hash is selected.
    """
    if len(words) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    size, count, span = len(words) - seed + 1, len(words) - length + 1, length - seed + 1
    seeds = _mixed([words[i : i + size] for i in range(seed)])
    at = np.empty(count, np.int64)
    for start in range(0, count, 1 << 14):
        part = np.lib.stride_tricks.sliding_window_view(seeds[start : start + (1 << 14) + span - 1], span)
        at[start : start + len(part)] = start + np.arange(len(part)) + part.argmin(axis=1)
    covering = [*range(0, length - seed, seed), length - seed]
    whole = _mixed([seeds[i : i + count] for i in covering])
    return at, seeds[at].view(np.int64), whole.view(np.int64)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WORDS, seed: int = SEED_WORDS
) -> DataFrame:
    """``id``, ``n_words`` and ``spans`` of each document that shares a passage with another place.

    A passage is ``length`` or more consecutive words that also stand in another
    document or elsewhere in the same one; ``spans`` has the merged word ranges
    (end excluded). Documents without any are left out, so are null and short
    texts. Rows with the same id and text count as one document. Other columns
    are ignored.
    """
    key = [("id", arrow_type(docs, id_col)), ("digest", pa.int64())]
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).cast("binary").alias("text"))

    def select(ids, digests, texts):
        for i, d, text in zip(ids, digests, texts):
            at, seeds, _ = passages(word_hashes(text), length, seed)
            if len(at):
                yield i, d, seeds[np.unique(at, return_index=True)[1]].tolist()

    chosen = pa.schema([*key, ("seeds", pa.list_(pa.int64()))])
    marks = stored(map_rows(texts, select, chosen).select("id", "digest", F.explode("seeds").alias("seed")), "passage-seeds")
    twice = stored(marks.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "passage-shared")
    shared = marks.join(twice, "seed").groupBy("id", "digest").agg(F.collect_set("seed").alias("seeds"))
    shared = stored(shared, "passage-documents").select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "seeds")
    found = texts.join(shared, texts["id"].eqNullSafe(shared["_id"]) & (texts["digest"] == shared["_digest"]))

    def hash_passages(ids, digests, texts, shared):
        for i, d, text, known in zip(ids, digests, texts, shared):
            _, seeds, whole = passages(word_hashes(text), length, seed)
            starts = np.flatnonzero(np.isin(seeds, known))
            yield i, d, starts.tolist(), whole[starts].tolist()

    hashed = pa.schema([*key, ("start", pa.list_(pa.int32())), ("passage", pa.list_(pa.int64()))])
    packed = stored(map_rows(found.select("id", "digest", "text", "seeds"), hash_passages, hashed), "passage-hashes")
    placed = packed.select("id", "digest", F.inline(F.arrays_zip("start", "passage")))
    place = F.xxhash64("id", "digest", "start")
    several = placed.groupBy("passage").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high")
    repeats = placed.join(stored(several.select("passage"), "passage-repeats"), "passage")
    gathered = repeats.groupBy("id", "digest").agg(F.collect_set("start").alias("starts"))
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def merge(ids, _, found):
        for i, starts in zip(ids, found):
            merged = merged_spans((start, start + length) for start in starts)
            yield i, sum(b - a for a, b in merged), [{"start": a, "end": b} for a, b in merged]

    return map_rows(gathered, merge, pa.schema([key[0], ("n_words", pa.int64()), ("spans", span)]))
