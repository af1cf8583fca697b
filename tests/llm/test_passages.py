"""Repeated passages, repeated lines and benchmark passages against plain searches."""

from __future__ import annotations

import itertools
import random

import pytest

from yieldframe.llm import decontaminate, frames, lines, suffixes


def slow_passages(rows, length):
    """Words that lie in ``length`` words which stand at more than one place."""
    texts = {(i, t): (t or "").split() for i, t, _ in rows}
    places = {}
    for key, words in texts.items():
        for at in range(len(words) - length + 1):
            places.setdefault(tuple(words[at : at + length]), []).append((key, at))
    hit = {}
    for found in places.values():
        for key, at in found if len(found) > 1 else ():
            hit.setdefault(key, set()).update(range(at, at + length))
    return sorted((k[0], len(v)) for k, v in hit.items())


def shared_texts(seed, length):
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(5000)}"
    passages = [[word() for _ in range(rng.choice([length - 1, length, length + 1, 3 * length]))] for _ in range(12)]
    rows = [(None, None, "x"), (1000, "", "x"), (1001, "only a few words", "x")]
    for i in range(120):
        words = [word() for _ in range(rng.randrange(2 * length))]
        for passage in rng.sample(passages, rng.randrange(3)):
            words += passage + [word() for _ in range(rng.randrange(20))]
        rows.append((i, " ".join(words), "x"))
    return [*rows, rows[9], (500, rows[20][1], "x"), (501, " ".join(f"v{j}" for j in range(400)), "x")]


@pytest.mark.parametrize("length, seed", [(50, 16), (12, 5)])
def test_repeated_passages(spark, length, seed):
    rows = shared_texts(length, length)
    docs = spark.createDataFrame(rows, "doc_id long, text string, at string").repartition(5)
    found = suffixes.repeated_passages(docs, length=length, seed=seed).collect()
    assert sorted((r.id, r.n_words) for r in found) == slow_passages(rows, length)
    assert suffixes.repeated_passages(docs.limit(0)).collect() == []


def test_passages_among_longer_partial_matches(spark):
    """Many texts match one side of a shared passage further than the other copy does, but none has all of it."""
    own = (f"o{n}" for n in itertools.count())
    some = lambda n: list(itertools.islice(own, n))
    texts = []
    for _ in range(20):
        passage = some(50)
        for _ in range(2):
            before, after = some(5), some(5)
            texts.append([*before, *passage, *after])
            for _ in range(12):
                texts += [[*some(30), *passage[10:], *after, *some(9)], [*some(9), *before, *passage[:40], *some(30)]]
    rows = [(i, " ".join(text), "x") for i, text in enumerate(texts)]
    found = suffixes.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, at string").repartition(5))
    assert sorted((r.id, r.n_words) for r in found.collect()) == slow_passages(rows, 50)


def slow_line_dedup(rows, run, words=50):
    """Deletes runs whose first occurrence lies earlier and doesn't overlap them; shorter runs need many words."""
    order = sorted({(r[0] is not None, r[0] or 0, r[1] or "") for r in rows})
    first, kept = {}, {}
    for _, i, text in order:
        parts = text.split("\n")
        filled = [n for n, line in enumerate(parts) if line.strip()]
        gone = set()
        for size in range(1, run + 1):
            for at in range(len(filled) - size + 1):
                key = tuple(parts[n].strip() for n in filled[at : at + size])
                if size < run and len(" ".join(key).split()) < words:
                    continue
                doc, start = first.setdefault(key, ((i, text), at))
                if doc != (i, text) or at >= start + size:
                    gone |= set(filled[at : at + size])
        kept[i, text] = "\n".join(line for n, line in enumerate(parts) if n not in gone)
    return [None if r[1] is None else kept[r[0] or 0, r[1]] for r in rows]


@pytest.mark.parametrize("filter_words", [1, frames.FILTER_WORDS])
def test_line_dedup(spark, monkeypatch, filter_words):
    monkeypatch.setattr(frames, "FILTER_WORDS", filter_words)  # one word is full of false matches
    rng = random.Random(8)
    rows = [(900, None, 1), (901, "", 2), (902, "a\na\na\na\na\na\na\n", 3), (903, "\n\n\n\n", 4)]
    blocks = [[f"block {b} line {n}" for n in range(rng.randrange(2, 7))] for b in range(8)]
    for i in range(80):
        text = [f"own {i} {n}" for n in range(rng.randrange(4))]
        for block in rng.sample(blocks, rng.randrange(3)):
            text += [*block, "", f"  {rng.randrange(30)} "]
        rows.append((i, "\n".join(text), i))
    rows.append(rows[30])
    docs = spark.createDataFrame(rows, "doc_id long, text string, _repeats long").repartition(4)
    made = lines.drop_repeated_runs(docs)
    assert made.columns == docs.columns
    expected = [(r[0], text, r[2]) for r, text in zip(rows, slow_line_dedup(rows, 3))]
    assert sorted(map(tuple, made.collect())) == sorted(expected, key=lambda r: r[0])
    assert lines.drop_repeated_runs(docs.limit(0)).collect() == []


def test_long_passages_on_few_lines(spark):
    rng = random.Random(3)
    line = lambda n: " ".join(f"w{rng.randrange(900)}" for _ in range(n))
    blocks = [[line(n) for n in sizes] for sizes in [(50,), (49,), (125,), (30, 20), (30, 19), (1, 60), (60, 2), (70, 70)]]
    rows = [(0, f"{blocks[0][0]}\n{blocks[0][0]}"), (1, blocks[2][0]), (2, f" {blocks[2][0]} ")]
    for i in range(3, 60):
        text = [line(3)]
        for block in rng.sample(blocks, 2):
            text += [*block, "", line(4)]
        rows.append((i, "\n".join(text)))
    made = lines.drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    texts = dict(map(tuple, made.collect()))
    assert (texts[0], texts[1], texts[2]) == (blocks[0][0], blocks[2][0], "")
    assert [texts[i] for i, _ in rows] == slow_line_dedup(rows, 3)


def slow_hits(text, items, window):
    words = decontaminate.words_of((text or "").encode())
    hit, names = set(), set()
    for name, item in items:
        wanted = decontaminate.words_of((item or "").encode())
        size = min(window, len(wanted))
        for start in range(len(wanted) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == wanted[start : start + size]:
                    hit |= set(range(at, at + size))
                    names.add(name)
    return len(words), len(hit), sorted(map(str, names - {None}))


@pytest.mark.parametrize("set_bytes", [1 << 20, 60])
def test_benchmark_passages(spark, set_bytes):
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["red", "Blue", "größe", "x1", "the", "of"]) for _ in range(n))
    items = [(n, some(rng.choice([3, 5, 6, 9, 14]))) for n in range(12)] + [(90, ""), (91, None), (None, "lonely words here")]
    items += [(2, "Blue! one-word"), (10, items[3][1])]
    rows = [(n, some(rng.randrange(60)), "x") for n in range(60)]
    rows += [(70, None, "x"), (71, "", "x"), (72, "so LONELY, words; here_ now", "x"), (None, items[4][1], "x"), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(docs, benchmark, window=6, set_bytes=set_bytes)
    got = found.select("id", "n_words", decontaminate.n_hit().alias("hit"), "items").collect()
    expected = [(i, *slow_hits(t, items, 6)) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    clean = decontaminate.drop_contaminated(docs, benchmark, window=6, set_bytes=set_bytes)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted((r for r, e in zip(rows, expected) if not e[2]), key=str)
    none = decontaminate.find_passages(docs, benchmark.limit(0)).collect()
    assert len(none) == len(rows) and not any(r.spans for r in none)
