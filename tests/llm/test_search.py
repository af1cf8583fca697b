"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from yieldframe.llm import search


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Every item against every document."""
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for i, counts in counted:
            m = 10 + 90 * counts.total() * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in wanted if t in counts}
            score = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t, w in weight.items())
            if score:
                scores.append((-score, i is not None, i or 0))
        out += [(item, rank + 1, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("postings", [40, search.POSTINGS])
def test_search_equals_scoring_everything(spark, monkeypatch, postings):
    monkeypatch.setattr(search, "POSTINGS", postings)
    monkeypatch.setattr(search, "QUERIES", 7)
    rng = random.Random(postings)
    word = lambda: rng.choice(["Ab", "c1", "É", "é", "日本", "the", "the", f"w{rng.randrange(60)}"])
    text = lambda n: rng.choice([" ", "\n", "-", "_ "]).join(word() for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(25)]  # equal scores
    docs += [(5, docs[5][1]), (5, text(9)), (None, text(7)), (None, None), (7, ""), (8, " _\t"), (9, text(4000))]
    items = [(i, text(rng.randrange(1, 12))) for i in range(25)]
    items += [(3, "w1 w2"), (50, None), (51, "nowhere"), (None, "the w5"), (52, docs[3][1])]
    table = spark.createDataFrame([(i, t, 1, b"x") for i, t in docs], "doc_id long, text string, item int, term binary")
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, df int")
    found = search.search(search.build_index(table.repartition(4)), queries, k=6)
    assert sorted((tuple(r) for r in found.collect()), key=str) == ranked(docs, items, 6)


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([("a", "one two"), ("b", None)], "doc_id string, text string")
    items = spark.createDataFrame([("q", "Two"), (None, "")], "item_id string, text string")
    assert [tuple(r)[:3] for r in search.search(search.build_index(docs), items).collect()] == [("q", 1, "a")]
    assert search.search(search.build_index(docs.limit(0)), items).collect() == []
    assert search.search(search.build_index(docs), items.limit(0)).collect() == []
