"""Toxicity by a classifier chain of sparse linear models.

The categories have an order. The model of a category sees the words of the text
and what the chain said about the categories before it. While fitting, those
earlier probabilities come from models that have not seen the document, so later
models learn how far the earlier ones can be trusted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from .decontaminate import words_of
from .frames import arrow_type, keep_rows, keyed_bytes, map_rows
from .labelled import SAMPLE_ROWS, training_sample

BITS = 20
PREFIXES = (3, 4, 5, 6)
"""Bytes at the start of a word that are features besides the whole word."""

PIECES = (2, 3)
"""Characters of the overlapping pieces of runs beyond ASCII, as some scripts put no spaces between words."""

FOLDS = 3
EPOCHS = 4
THRESHOLD = 0.5

NOISE = 0.1
"""How strong a word's evidence must be, against chance in a sample of this size, to get a weight."""

_MIX = np.uint64(0x9E3779B97F4A7C15)


_BEYOND_ASCII = re.compile(rb"[\x80-\xff]+")


def _long_words_and_pieces(words: list[bytes]) -> np.ndarray:
    """Hashes of the words with more than 16 bytes, and of all pieces of runs beyond ASCII."""
    found: set[bytes | str] = {w for w in words if len(w) > 16}
    for run in {run for w in words if not w.isascii() for run in _BEYOND_ASCII.findall(w)}:
        characters = run.decode("utf-8", "replace")
        for n in PIECES:
            found.update(characters[i : i + n] for i in range(len(characters) - n + 1))
    return np.array([xxhash.xxh3_64_intdigest(x) for x in found], np.uint64)


def features(text: bytes | None) -> np.ndarray:
    """The hashed words, word beginnings and pieces of runs beyond ASCII that occur in a text, each once.

    Words longer than 16 bytes count as a whole and by their first 16.
    """
    words = list(set(words_of(text)))
    if not words:
        return np.empty(0, np.int64)
    halves = np.array(words, "S16").view("<u8").reshape(-1, 2)
    keys = [(halves[:, 0] & np.uint64((1 << 8 * n) - 1)) + np.uint64(n << 56) for n in PREFIXES]
    keys.append(halves[:, 0] ^ (halves[:, 1] + np.uint64(1)) * _MIX)
    keys.append(_long_words_and_pieces(words))
    mixed = np.concatenate(keys)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
    return np.unique(mixed >> np.uint64(64 - BITS)).astype(np.int64)


class SparseLogistic:
    """Logistic regression fitted online (FTRL-proximal); most weights stay exactly zero.

    Zero weights matter here: a long text has thousands of harmless words, whose
    small weights would otherwise drown the few that count.
    """

    rate, smoothing, l2 = 0.3, 1.0, 0.1

    def __init__(self, extra: int, rows: int) -> None:
        self.l1 = NOISE * np.sqrt(rows)
        size = (1 << BITS) + extra + 1
        self.gradients, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.gradients[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        slope = (_sigmoid(weights @ values) - label) * values
        squares = self.squares[at]
        self.gradients[at] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) * self.rate**-1 * weights
        self.squares[at] = squares + slope**2


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _with_earlier(at: np.ndarray, earlier: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Adds a constant and the earlier categories' probabilities to the word features."""
    more = (1 << BITS) + np.arange(len(earlier) + 1)
    return np.concatenate([at, more]), np.concatenate([np.ones(len(at) + 1), earlier])


def _fold(at: np.ndarray) -> int:
    """The fold of a document; equal texts share one, so no model is asked about a text that it has seen."""
    return xxhash.xxh3_64_intdigest(at.tobytes()) % FOLDS


def _fit(sample: list, told: list[list[float]], category: int, skip: int | None = None) -> np.ndarray:
    """Weights for one category, without the documents of the fold ``skip``."""
    rows = [i for i, (at, labels) in enumerate(sample) if labels[category] is not None and (skip is None or _fold(at) != skip)]
    model, order = SparseLogistic(category, len(rows)), np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(rows):
            at, labels = sample[i]
            model.learn(*_with_earlier(at, told[i]), labels[category])
    return model.weights().astype(np.float32)


def _probability(weights: np.ndarray, at: np.ndarray, earlier: list[float]) -> float:
    constant, *factors = weights[1 << BITS :].tolist()
    return _sigmoid(weights[at].sum() + constant + sum(w * p for w, p in zip(factors, earlier)))


@dataclass
class Chain:
    """One weight vector per category, in the order of the chain."""

    weights: list[np.ndarray]

    def probabilities(self, text: bytes | None) -> list[float]:
        at, told = features(text), []
        for weights in self.weights:
            told.append(_probability(weights, at, told))
        return told


def fit_chain(sample: list[tuple[np.ndarray, list[float | None]]], categories: int) -> Chain:
    """The chain for documents given by their features and a 0/1 label per category.

    A document without a label for a category doesn't train that category's
    model, but still gets its out-of-fold probability. Without any label a
    category has probability 0.5.
    """
    told: list[list[float]] = [[] for _ in sample]
    chain = Chain([])
    for category in range(categories):
        chain.weights.append(_fit(sample, told, category))
        if category + 1 < categories:
            held_out = [_fit(sample, told, category, fold) for fold in range(FOLDS)]
            told = [[*t, _probability(held_out[_fold(at)], at, t)] for (at, _), t in zip(sample, told)]
    return chain


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> Chain:
    """A chain for the 0/1 columns ``categories`` of ``labels``, fitted on at most ``sample_rows`` documents."""
    presence = lambda text: (at := features(text), np.empty(0))
    sample = training_sample(docs, labels, categories, presence, id_col, text_col, sample_rows)
    return fit_chain([(at, known) for at, _, known in sample], len(categories))


def score(docs: DataFrame, chain: Chain, categories: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id`` and its probability for each category.

    Null and empty texts have no words and get what the constant says. Rows stay
    as they are, repeated or without an id; other columns are ignored.
    """
    schema = pa.schema([("id", arrow_type(docs, id_col)), *[(f"p_{c}", pa.float64()) for c in categories]])
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def rows(ids, texts):
        return [(i, *shared.value.probabilities(t)) for i, t in zip(ids, texts)]

    return map_rows(keyed_bytes(docs, id_col, text_col), rows, schema)


def drop_toxic(docs: DataFrame, chain: Chain, category: int = -1, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose probability for one category is above ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    return keep_rows(docs, text_col, lambda texts: [shared.value.probabilities(t)[category] <= threshold for t in texts])
