"""Groups of near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from yieldframe.llm import simhash
from yieldframe.llm.components import components


def slow_simhash(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(ids: list, prints: list[int], distance: int) -> list:
    """The smallest id reachable from each row, by spreading ids until nothing changes."""
    named = [(i is None, i) for i in ids]
    while True:
        now = [
            min(named[b] for b in range(len(ids)) if (prints[a] ^ prints[b]).bit_count() <= distance)
            for a in range(len(ids))
        ]
        if now == named:
            return [i for _, i in now]
        named = now


def rows_of_texts() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(0, None, "x"), (1, "", "x"), (2, " \t\n", None), (3, "One", "x"), (4, "ONE ", "x"), (5, "a b", "x")]
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([40, 200, 900]))
        rows.append((10 * base + 10, " ".join(words), "x"))
        for copy in range(1, 6):
            changed = list(words)
            changed[rng.randrange(len(words))] = "Éd it"
            rows.append((10 * base + 10 + copy, "\n".join(changed).upper() if copy == 5 else " ".join(changed), "y"))
    return [*rows, rows[8], (None, rows[9][1], "x"), (None, "nobody else has this", "x")]


@pytest.mark.parametrize("crowded", [64, 1])
def test_groups_are_those_of_all_pairs(spark, crowded):
    rows = rows_of_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicates(docs, crowded=crowded).collect()
    prints = [slow_simhash(t) for _, t, _ in rows]
    expected = slow_groups([r[0] for r in rows], prints, 3)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    wanted = [(r[0], p, c) for r, p, c in zip(rows, signed, expected)]
    assert sorted(map(tuple, got), key=key) == sorted(wanted, key=key)
    assert len(set(expected)) < len(rows) - 20


@pytest.mark.parametrize("crowded", [64, 0])
def test_links_of_close_numbers(spark, crowded):
    rng = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(8):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(25)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3, crowded)
    roots = {r.node: r.root for r in components(links).collect()}
    unsigned = [p % (1 << 64) for p in prints]
    assert [roots.get(p, p) for p in prints] == slow_groups(prints, unsigned, 3)


def test_long_text_is_hashed_whole():
    text = " ".join(str(i % 7000) for i in range(70_000))
    assert simhash.simhash(text.encode()) % (1 << 64) == slow_simhash(text)


def test_empty_table_and_one_document_per_group(spark):
    docs = spark.createDataFrame(rows_of_texts(), "doc_id long, text string, source string")
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    firsts = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert {r.doc_id for r in kept.collect()} == firsts


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(40)] + [(7, 7), (100, 101), (101, 100)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(path, "x long, y long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}
