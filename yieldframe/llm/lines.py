"""Deleting runs of lines that an earlier document, or an earlier place, already has.

Lines are hashed, and in every few consecutive ones the smallest hash is a
fingerprint. Two equal runs of that many lines choose the same fingerprint, so
only runs around fingerprints that occur twice can repeat. Those are extended to
both sides and compared, the first one stays, and later ones go. Long passages can
stand on fewer lines; such runs are compared whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import apart, arrow_type, map_rows, rewrite_text, stored

RUN = 3
"""Lines that must repeat together to be deleted."""

WORDS = 50
"""Words with which fewer lines are deleted too."""

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _places(text: bytes | None) -> tuple[list[bytes], list[int]]:
    """The lines of a text, and where those with more than white space are."""
    lines = (text or b"").split(b"\n")
    return lines, [i for i, line in enumerate(lines) if line.strip()]


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive lines."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, size)
    runs = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        runs = (runs ^ column) * _MIX
        runs ^= runs >> np.uint64(32)
    return runs.view(np.int64)


def run_fingerprints(text: bytes | None, run: int = RUN, words: int = WORDS) -> list[tuple[int, int, int, list[int]]]:
    """The chosen fingerprints of a text.

    Each has its hash, where the first run of lines with it starts, how many lines
    its runs have, and a hash of every such run, from there on. Runs have ``run``
    lines, or fewer with at least ``words`` words together. Lines count without
    outer white space, and empty ones don't count.
    """
    lines, filled = _places(text)
    hashes = np.array([xxhash.xxh3_64_intdigest(lines[i].strip()) for i in filled], np.uint64)
    total = np.cumsum([0, *(len(lines[i].split()) for i in filled)])
    found = []
    for size in range(1, min(run, len(filled) + 1)):
        long = np.flatnonzero(total[size:] - total[:-size] >= words).tolist()
        if long:
            runs = _run_hashes(hashes, size)
            found += [(int(runs[at]), at, size, [int(runs[at])]) for at in long]
    if len(filled) < run:
        return found
    windows = np.lib.stride_tricks.sliding_window_view(hashes, run)
    chosen = np.unique(np.arange(len(windows)) + run - 1 - np.argmin(windows[:, ::-1], axis=1)).tolist()
    runs, signed = _run_hashes(hashes, run), hashes.view(np.int64)
    starts = [max(0, at - run + 1) for at in chosen]
    return found + [(int(signed[at]), start, run, runs[start : at + 1].tolist()) for at, start in zip(chosen, starts)]


def repeated_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN, words: int = WORDS
) -> DataFrame:
    """Where later repeats are: ``id``, ``digest`` of the text and ``repeats``, one row per document that has any.

    Every run of ``run`` lines, or of fewer with at least ``words`` words, has a
    first occurrence, in the order of ids and, within a document, of lines; all
    others that don't overlap it are repeats, each with its ``start`` and ``size``
    in lines. Documents with the same id and text count as one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).cast("binary").alias("text"))
    key = [("id", arrow_type(docs, id_col)), ("digest", pa.int64())]
    schema = pa.schema([*key, ("fingerprint", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("runs", pa.list_(pa.int64()))])

    def rows(ids, digests, texts):
        for i, d, text in zip(ids, digests, texts):
            for found in run_fingerprints(text, run, words):
                yield i, d, *found

    marks = stored(map_rows(texts, rows, schema), "line-fingerprints")
    twice = stored(marks.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint"), "line-shared")
    around = marks.join(twice, "fingerprint").select("id", "digest", "start", "size", F.posexplode("runs").alias("at", "run"))
    placed = stored(around.select("run", "id", "digest", (F.col("start") + F.col("at")).alias("start"), "size").distinct(), "line-runs")
    place = F.struct("id", "digest", "start")
    first = placed.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("run", "first")
    same_text = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("digest") == F.col("first.digest"))
    later = placed.join(stored(first, "line-firsts"), "run").where(~same_text | (F.col("start") >= F.col("first.start") + F.col("size")))
    return later.groupBy("id", "digest").agg(F.collect_set(F.struct("start", "size")).alias("repeats"))


def without_runs(text: bytes | None, repeats: list[dict[str, int]] | None) -> bytes | None:
    """A text without the runs of lines that have the given starts and sizes."""
    if not repeats:
        return text
    lines, filled = _places(text)
    gone = {filled[at] for r in repeats for at in range(r["start"], r["start"] + r["size"])}
    return b"\n".join(line for i, line in enumerate(lines) if i not in gone)


def drop_repeated_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN, words: int = WORDS
) -> DataFrame:
    """``docs`` with every later repeat of ``run`` or more lines, or of whole lines with ``words`` or more words, deleted from the texts.

    No row is dropped, though a text may end up empty. Null texts stay null,
    texts without repeats stay as they are to the byte, and all columns are kept.
    """
    repeats = stored(repeated_runs(docs, id_col, text_col, run, words), "line-repeats")
    key = lambda i, digest: F.xxhash64(i, digest)
    clean, others = apart(docs, key(docs[id_col], F.xxhash64(docs[text_col])), repeats.select(key("id", "digest").alias("key")))
    same = others[id_col].eqNullSafe(repeats["id"]) & (F.xxhash64(others[text_col]) == repeats["digest"])
    unused = "_" * (1 + max(map(len, docs.columns)))
    marked = others.join(repeats, same, "left").select(*[others[c] for c in docs.columns], repeats["repeats"].alias(unused))
    return clean.union(rewrite_text(marked, text_col, without_runs))
