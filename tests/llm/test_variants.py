"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from yieldframe.llm import variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(texts: list[str | None], letters: int, occurrences: int, ratio: int) -> dict[str, tuple]:
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= letters)
    n = {w: c for w, c in counts.items() if c >= occurrences}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    return out


def test_groups_equal_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(variants, "BLOCK_BYTES", 400)
    monkeypatch.setattr(variants, "WORDS_AT_ONCE", 50)
    rng = random.Random(4)
    usual = ["".join(rng.choice("abcdéÉz") for _ in range(rng.randrange(4, 8))) for _ in range(60)]

    def edited(word: str) -> str:
        at, new = rng.randrange(len(word)), rng.choice("abzé")
        return rng.choice([word[:at] + word[at + 1 :], word[:at] + new + word[at:], word[:at] + new + word[at + 1 :]])

    words = [w for w in usual for _ in range(rng.choice([1, 4, 16, 60]))]
    words += [edited(w) for w in usual for _ in range(8)]
    words += [edited(edited(w)) for w in usual for _ in range(3)]
    words += ["x" * 3000, "x" * 3000, "x" * 3001, "x" * 3001, "Longword", "LONGWORD", "ÀÉabc", "ÀÉabc", "àéabc"]
    words += ["kettles"] * 60 + ["kettlez"] * 15 + ["kettyez"] * 4  # the last leads to the first by way of the second
    rng.shuffle(words)
    texts = [rng.choice([" ", "1", "_", "日", "\n"]).join(words[i : i + 9]) for i in range(0, len(words), 9)]
    texts += [None, "", texts[0]]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in variants.spelling_groups(docs, letters=4, ratio=3).collect()}
    expected = grouped(texts, 4, 2, 3)
    assert found == expected
    assert expected["kettyez"][:2] == ("kettlez", "kettles")
    assert variants.spelling_groups(docs.limit(0)).collect() == []
