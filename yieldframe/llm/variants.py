"""Grouping the spelling variants of a corpus by products of letter-count matrices.

Two words that differ by one letter have nearly the same letter counts: the squared
distance of the counts is at most two. NumPy gets these distances for two blocks of
words at once from one matrix product. Only pairs within the bound have their letters
compared.

A block holds words of one length that also agree in how many of their letters fall
into each of ``GROUPS`` groups. One edit moves a word to one of few neighbouring
blocks, of the same length or one letter longer, so a block meets only those.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored

GROUPS = 5
BLOCK_BYTES = 1 << 16
"""Size of a block, counting 24 bytes a word beside its letters."""

WORDS_AT_ONCE = 1 << 19
"""Distinct words that a task counts before it passes the counts on."""

_LETTERS = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
_LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_DIMENSION = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)])
"""Letters beyond ASCII share six dimensions, which never adds to the distance of words one edit apart."""


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and of the letters from À to ÿ in Latin-1, lower-cased in ASCII only."""
    return (text or "").encode("latin-1", "replace").translate(_LETTER_BYTES).split()


def count_words(docs: DataFrame, text_col: str, letters: int) -> DataFrame:
    """How often each word of at least ``letters`` letters occurs: ``word``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update([w for w in letter_runs(text.as_py()) if len(w) >= letters])
                if len(counts) >= WORDS_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(words: DataFrame) -> DataFrame:
    """Words of one length and equal letter groups, in parts of bounded size."""
    size = F.length("word")
    groups = ["".join(_LETTERS[g::GROUPS]) for g in range(GROUPS)]
    placed = words.withColumn("cell", F.array(*[size - F.length(F.translate("word", g, "")) for g in groups]))
    parts = placed.groupBy("cell").agg(F.ceil(F.sum(size + 24) / BLOCK_BYTES).alias("parts"))
    return (
        placed.join(parts, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("word"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("word", "n")).alias("words"))
        .select("cell", "part", F.array_join("words.word", "").alias("letters"), F.col("words.n").alias("n"))
    )


def _moves() -> list[list[int]]:
    """How an edit can change the letter groups, each pair of blocks named once."""
    unit = np.eye(GROUPS, dtype=int)
    replaced = [unit[i] - unit[j] for i in range(GROUPS) for j in range(i + 1, GROUPS)]
    return [[int(x) for x in move] for move in (unit[0] * 0, *unit, *replaced)]


def _matrix(letters: str, words: int) -> np.ndarray:
    return np.frombuffer(letters.encode("latin-1"), np.uint8).reshape(words, -1)


def _counts(words: np.ndarray) -> np.ndarray:
    """Letter counts, a row for each word."""
    rows = np.arange(len(words))[:, None] * 32
    return np.bincount((rows + _DIMENSION[words]).ravel(), minlength=32 * len(words)).reshape(-1, 32)


def near_pairs(a: np.ndarray, b: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Where words of ``a`` and ``b`` are one edit apart; ``b`` is as long or one letter longer.

    Without ``b``, pairs within ``a``, each once.
    """
    same, b = b is None, a if b is None else b
    x, y = _counts(a), _counts(b)
    exact = np.float32 if b.shape[1] < 2048 else np.float64
    squares = lambda m: (m * m).sum(axis=1)[:, None]
    left = np.hstack([x, squares(x), np.ones((len(x), 1), int)]).astype(exact)
    right = np.hstack([2 * y, np.full((len(y), 1), -1), -squares(y)]).astype(exact)
    i, j = np.nonzero(left @ right.T >= -2)  # minus the squared distance
    if same:
        i, j = i[i < j], j[i < j]
    near = [np.zeros(0, bool)]
    step = max(1, (1 << 22) // b.shape[1])
    for start in range(0, len(i), step):
        v, w = a[i[start : start + step]], b[j[start : start + step]]
        if v.shape[1] == w.shape[1]:
            near.append((v != w).sum(axis=1) == 1)
        else:
            end = np.ones((len(v), 1), bool)  # stops the search where all letters agree
            head = np.argmax(np.hstack([v != w[:, :-1], end]), axis=1)
            tail = np.argmax(np.hstack([(v != w[:, 1:])[:, ::-1], end]), axis=1)
            near.append(head + tail >= v.shape[1])
    near = np.concatenate(near)
    return i[near], j[near]


def _neighbours(words: DataFrame) -> DataFrame:
    """Each word beside every word one edit away: ``word``, ``near``, ``near_n``."""
    blocks = stored(_blocks(words), "word-blocks")
    moved = [F.array(*[F.get("cell", F.lit(g)) + d for g, d in enumerate(move)]) for move in _moves()]
    first = blocks.withColumn("other", F.explode(F.array(*moved)))
    other = blocks.select(F.col("cell").alias("other"), *[F.col(c).alias(f"{c}_2") for c in ("part", "letters", "n")])
    pairs = first.join(other, "other").where("cell <> other OR part <= part_2").select(
        "letters", "n", F.expr("IF(cell = other AND part = part_2, NULL, letters_2)").alias("letters_2"), "n_2"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, n, second, n_2 = (c[row].as_py() for c in batch.columns)
                a = _matrix(first, len(n))
                b = None if second is None else _matrix(second, len(n_2))
                i, j = near_pairs(a, b)
                if not len(i):
                    continue
                named = lambda text, size, at: [text[k * size : (k + 1) * size] for k in at.tolist()]
                v = named(first, a.shape[1], i)
                w = named(*((first, a.shape[1]) if b is None else (second, b.shape[1])), j)
                many = np.concatenate([np.array(n_2)[j], np.array(n)[i]])
                yield pa.RecordBatch.from_arrays([pa.array(v + w), pa.array(w + v), pa.array(many)], names)

    names = ["word", "near", "near_n"]
    return pairs.mapInArrow(run, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Where each word arrives that follows its ``form`` to the end; the steps double each time."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(reached.join(ahead, "root", "left").select("word", "root", "next"), "word-roots")
        if not further.where("next IS NOT NULL").limit(1).count():
            return reached
        reached = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_groups(
    docs: DataFrame, text_col: str = "text", letters: int = 7, occurrences: int = 2, ratio: int = 10
) -> DataFrame:
    """The words of a corpus, each with the usual spelling that it is a variant of.

    Words have at least ``letters`` letters and occur ``occurrences`` times or more. A
    word's ``form`` is the most frequent word one edit away (of equally frequent ones the
    first in code-point order), if it is ``ratio`` times as frequent, else null; ``form_n``
    is how often that occurs. ``root`` is where following the forms ends, the word itself
    without a form. ``n`` and ``n_near`` count occurrences and words one edit away. Null
    and empty texts have no words; repeated rows count each time.
    """
    words = stored(count_words(docs, text_col, letters).where(F.col("n") >= occurrences), "words")
    best = _neighbours(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    usual = F.col("best.n") * -1 >= F.col("n") * ratio
    judged = stored(
        words.join(best, "word", "left").select(
            "word", F.when(usual, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
