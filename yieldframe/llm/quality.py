"""Document quality by supervised subword embeddings.

Words and character n-grams are hashed to learned vectors. Their mean is the
document's vector, and a softmax over two outputs gives the probability of good
quality. Vectors and outputs are fitted together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from .frames import arrow_type, keyed_bytes, map_rows
from .labelled import training_sample

BITS = 17
DIMENSIONS = 8
GRAMS = (3, 4, 5)
STEPS = 24_000
"""Documents that training looks at, over as many epochs as that takes."""

RATE = 0.5

SAMPLE_ROWS = 5_000
"""Labelled documents that the model is fitted on at most."""

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PART = 1 << 20


def _buckets(keys: np.ndarray) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint64(31))) * _MIX
    return (mixed >> np.uint64(64 - BITS)).astype(np.uint32)


def _parts(text: bytes) -> list[bytes]:
    """The words of a text in runs of bounded length, so that long texts take no more memory."""
    words, parts, start, size = text.split(), [], 0, 0
    for i, word in enumerate(words):
        size += len(word) + 1
        if size >= _PART:
            parts.append(words[start : i + 1])
            start, size = i + 1, 0
    return [*parts, words[start:]]


def _found(text: bytes | None) -> Iterator[np.ndarray]:
    """The buckets of a text, repeats included: its words, the n-grams within them, and one constant.

    A word that follows itself also counts as a word of its own kind. The space on
    either side of a word is part of its n-grams.
    """
    yield np.zeros(1, np.uint32)
    for words in _parts(text or b""):
        if not words:
            continue
        halves = np.array(words, "S16").view("<u8").reshape(-1, 2)
        whole = halves[:, 0] ^ (halves[:, 1] + np.uint64(1)) * _MIX
        longer = [i for i, word in enumerate(words) if len(word) > 16]
        whole[longer] = [xxhash.xxh3_64_intdigest(words[i]) for i in longer]
        yield _buckets(whole)
        again = whole[1:] == whole[:-1]
        yield np.ones(np.count_nonzero(again), np.uint32)
        letters = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
        inner = letters != 32
        keys, within = letters, np.ones(len(letters), bool)
        for n in range(2, max(GRAMS) + 1):
            keys = (keys[:-1] << np.uint64(8)) | letters[n - 1 :]
            within = within[:-1] & inner[n - 2 : -1] if n > 2 else within[:-1]
            if n in GRAMS:
                yield _buckets(keys[within])


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the share of each."""
    total = sum(np.bincount(found, minlength=1 << BITS) for found in _found(text))
    at = np.flatnonzero(total)
    return at, total[at] / total.sum()


def probability(text: bytes | None, model: np.ndarray) -> float:
    """The probability of label 1 for a text."""
    total = number = 0
    for found in _found(text):
        total += float(model[found].sum())
        number += len(found)
    return float(1 / (1 + np.exp(-total / number)))


def fit(sample: list[tuple[np.ndarray, np.ndarray, float]]) -> np.ndarray:
    """What each bucket adds to the log-odds of label 1.

    The sample has buckets, shares and a label of 0 or 1 per document. As the
    document's vector is a mean, vectors and softmax outputs reduce to one number
    per bucket once they are fitted. An empty sample gives zeros.
    """
    random = np.random.default_rng(11)
    vectors = random.uniform(-1, 1, (1 << BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    outputs = np.zeros((2, DIMENSIONS), np.float32)
    steps = STEPS if sample else 0
    order = np.concatenate([random.permutation(len(sample)) for _ in range(-(-steps // max(1, len(sample))))] or [[]])
    for step, i in enumerate(order[:steps].astype(int)):
        at, shares, label = sample[i]
        document = shares @ vectors[at]
        told = np.exp(outputs @ document)
        error = told / told.sum()
        error[int(label)] -= 1
        rate = RATE * (1 - step / steps)
        back = rate * (error @ outputs)
        outputs -= rate * np.outer(error, document)
        # Divided by the root of its share, or rare parts of long texts would hardly learn.
        vectors[at] -= np.sqrt(shares)[:, None] * back
    return vectors @ (outputs[1] - outputs[0])


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> np.ndarray:
    """A model of the 0/1 column ``label_col``, fitted on at most ``sample_rows`` documents."""
    sample = training_sample(docs, labels, [label_col], features, id_col, text_col, sample_rows)
    return fit([(at, shares, known[0]) for at, shares, known in sample])


def score(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id`` and ``score``, the probability of label 1.

    Null and empty texts only have the constant and get its score. Rows stay as
    they are, repeated or without an id; other columns are ignored.
    """
    schema = pa.schema([("id", arrow_type(docs, id_col)), ("score", pa.float64())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(ids, texts):
        return [(i, probability(t, shared.value)) for i, t in zip(ids, texts)]

    return map_rows(keyed_bytes(docs, id_col, text_col), rows, schema)
