"""Shards, URL verdicts, MinHash groups and the classifiers on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from yieldframe.llm import hosts, labelled, minhash, quality, sharding, toxicity
from yieldframe.llm.queries import URL_RULES


def test_shards_are_contiguous_and_even(spark, scratch):
    rng = random.Random(2)
    rows = [(i, "é" * rng.randrange(300), 0) for i in rng.sample(range(5000), 900)] + [(6000, None, 0), (6001, "x" * 900, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(6)
    made = sorted(sharding.assign_shards(docs, 7).collect())
    sizes = {i: len((t or "").encode()) + 16 for i, t, _ in rows}
    assert {r.id: r.size for r in made} == sizes
    assert [r.shard for r in made] == sorted(r.shard for r in made)
    target = sum(sizes.values()) / 7
    for shard in range(7):
        own = [r for r in made if r.shard == shard]
        assert abs(sum(r.size for r in own) - target) <= max(sizes.values())
        assert [r.slot for r in own] == list(range(len(own)))
    assert sharding.assign_shards(docs.limit(0), 7).collect() == []
    odd = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    assert [r.slot for r in sorted(sharding.assign_shards(odd, 1).collect(), key=lambda r: r.slot)] == [0, 1, 2, 3]
    sharding.write_shards(docs.drop("shard"), f"{scratch}/shards", 7)
    assert spark.read.parquet(f"{scratch}/shards").where("shard = 3").count() == sum(r.shard == 3 for r in made)


def test_url_rules_and_links(spark):
    link = '<a HREF="https://bad.net/x">x</a>'
    pages = [
        (1, "http://WWW.Example.com/en/a?b#c", None, "allow", "www.example.com/en/"),
        (2, "http://x.example.com/en/a", None, "block", "example.com/en/"),
        (3, "https://shop.com/", "", "allow", "com/"),
        (4, "https://notexample.com/en/", "", "allow", "com/"),
        (5, "https://bad.net/es/1", "", "block", "net/es/"),
        (6, "https://bad.net/de/1", "", "block", None),
        (7, "https://friend.org/1", link, "block", None),
        (8, "https://clean.org", link.replace("bad.net", "far.org"), "allow", None),
        (9, None, link, "allow", None),
        (10, "no address", "", "allow", None),
        (None, "ftp://a.b?c://d/", "", "allow", None),
    ]
    table = spark.createDataFrame([(i, u, h, "x") for i, u, h, *_ in pages], "page_id long, url string, html string, host string")
    judged = {r.id: r for r in hosts.judge(table, URL_RULES).collect()}
    assert {i: (r.verdict, r.rule) for i, r in judged.items()} == {i: (v, rule) for i, _, _, v, rule in pages}
    assert (judged[1].host, judged[1].path) == ("www.example.com", "/en/a")
    assert (judged[8].host, judged[8].path, judged[9].host, judged[10].path) == ("clean.org", "", "", "")
    assert judged[None].host == "a.b"
    assert hosts.judge(table.limit(0), URL_RULES).collect() == []


def test_trust_matches_a_matrix(spark):
    links = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 3), ("d", "c", 1)]
    frame = spark.createDataFrame(links, "source string, target string, links long")
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("c", 0.0, 1.0)], "host string, trust double, distrust double")
    got = {r.host: (r.trust, r.distrust) for r in hosts.spread(frame, seeds, tolerance=1e-4, damping=0.5).collect()}
    names = "abcd"
    step = np.zeros((4, 4))
    for s, t, n in links:
        step[names.index(t), names.index(s)] = n
    for column, matrix, start in ((0, step, [1, 0, 0, 0]), (1, step.T, [0, 0, 1, 0])):
        moves = matrix / np.maximum(matrix.sum(axis=0), 1)
        rank = np.linalg.solve(np.eye(4) - 0.5 * moves, 0.5 * np.array(start, float))
        assert [got.get(n, (0, 0))[column] for n in names] == pytest.approx(rank.tolist(), abs=1e-4)


def test_distrust_reaches_far_hosts_and_all_levels_of_a_domain(spark):
    """Ten links lead from the first host to a blocked one; a deep subdomain has only its domain in common with another."""
    link = lambda host: f'<a href="https://{host}/">x</a>'
    rows = [(n, f"https://h{n}.org/", link(f"h{n + 1}.org")) for n in range(9)] + [(9, "https://h9.org/", link("bad.net"))]
    rows += [(20, "https://bad.net/es/", ""), (21, "https://a.b.c.kin.org/", ""), (22, "https://d.kin.org/", link("bad.net"))]
    rows += [(23, "https://e..org/", ""), (24, f"https://{'x.' * 5000}org/", "")]
    judged = hosts.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), URL_RULES).collect()
    assert {r.id for r in judged if r.verdict == "allow"} == {23, 24}


def test_training_sample_is_bounded(spark):
    """Repeated ids and long texts don't enlarge what reaches the driver."""
    docs = spark.createDataFrame([(i % 5, f"text {i}") for i in range(100)], "doc_id long, text string")
    labels = spark.createDataFrame([(i % 5, i % 2, None) for i in range(20)], "doc_id long, good int, label_id int")
    features = lambda text: (np.arange(10), np.ones(10))
    sample = lambda **bounds: labelled.training_sample(docs, labels, ["good"], features, **bounds)
    assert [len(sample()), len(sample(rows=1)), len(sample(size=200)), len(sample(size=79))] == [5, 1, 2, 0]
    assert all(known == [1.0] for *_, known in sample())


def test_quality_sees_whole_words():
    one, other = (set(quality.features(b"averyveryverylong" + end)[0].tolist()) for end in (b"ending", b"endingending"))
    whole = lambda text: next(b for i, b in enumerate(quality._found(text)) if i == 1).tolist()
    assert one != other and whole(b"averyveryverylonga") != whole(b"averyveryverylongb")


def test_minhash_groups(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(900)}"
    rows = [(1, None), (2, ""), (3, "short text"), (4, "Short  text"), (None, "alone")]
    for base in range(10, 200, 10):
        words = [word() for _ in range(250)]
        for copy in range(4):
            changed = list(words)
            changed[rng.randrange(250)] = "new"
            rows.append((base + copy, " ".join(changed)))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, digest int")
    groups = {r.id: r.component_id for r in minhash.near_duplicates(docs).collect()}
    assert groups == {i: {None: None, 1: 1, 2: 1, 3: 3, 4: 3}.get(i, (i or 0) // 10 * 10) for i, _ in rows}
    assert minhash.near_duplicates(docs.limit(0)).collect() == []
    a, b = rows[-1][1].encode(), rows[-2][1].encode()
    assert abs(minhash.likeness(minhash.signature(a), minhash.signature(b)) - minhash.jaccard(a, b)) < 0.2


def test_minhash_pairs_in_a_family_of_alike_texts(spark):
    """Texts from one template are no near-duplicates of each other, but each has one copy that is."""
    template, rows = [f"t{n}" for n in range(436)], []
    for pair in range(200):
        text = [*template, *(f"o{pair}_{n}" for n in range(20))]
        rows += [(2 * pair + copy, " ".join([*text, *(f"e{pair}_{copy}_{n}" for n in range(44))])) for copy in range(2)]
    texts = [t.encode() for _, t in rows]
    assert minhash.jaccard(texts[0], texts[1]) > 0.8 > minhash.jaccard(texts[0], texts[2])
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.id: r.component_id for r in found} == {i: i // 2 * 2 for i, _ in rows}


def labelled_rows():
    """Made-up texts: a few rude words decide toxicity, symbols decide quality."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice(["ta", "lo", "mi", "ren", "du", "sol"]) for _ in range(rng.randrange(1, 4)))
    rows = []
    for i in range(700):
        words = [word() for _ in range(rng.choice([10, 60, 400]))]
        toxic, good = rng.random() < 0.3, rng.random() < 0.7
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["gruk", "Grukka!", "blarg"]))
        rows.append((i, " ".join(words if good else [w + "%%" for w in words]), int(good), int(toxic)))
    return rows


def test_classifiers_on_held_out_rows(spark):
    rows = labelled_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t, *_ in rows] + [(None, None, "x"), (900, "", "x")], "doc_id long, text string, p_toxic string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows if i < 500] + [(None, 1, 1), (901, 0, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    held = {i: (q, t) for i, _, q, t in rows if i >= 500}
    chain = toxicity.train(docs, labels, ["quality", "toxic"])
    told = {r.id: r.p_toxic for r in toxicity.score(docs, chain, ["quality", "toxic"]).collect()}
    assert np.mean([(told[i] > 0.5) == t for i, (_, t) in held.items()]) > 0.95
    kept = toxicity.drop_toxic(docs, chain)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, p in told.items() if p <= 0.5}
    model = quality.train(docs, labels)
    scores = {r.id: r.score for r in quality.score(docs, model).collect()}
    assert np.mean([(scores[i] > 0.5) == q for i, (q, _) in held.items()]) > 0.95
    assert scores[None] == scores[900]


def test_toxic_words_in_text_without_spaces():
    """Made-up sentences of random characters; one made-up word somewhere in them decides."""
    rng = random.Random(5)
    some = lambda n: "".join(chr(rng.randrange(0x4E00, 0x4F00)) for _ in range(n))
    rows = [(some(20) + ("\u6241\u6242" if i % 2 else "") + some(10), float(i % 2)) for i in range(400)]
    seen = [(toxicity.features(t.encode()), [label]) for t, label in rows[:300]]
    chain = toxicity.fit_chain(seen, 1)
    assert np.mean([(chain.probabilities(t.encode())[0] > 0.5) == label for t, label in rows[300:]]) > 0.95
    one, other = (set(toxicity.features(b"averyveryverylongword" + end).tolist()) for end in (b"a", b"b"))
    assert one != other


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.drop_toxic(docs, toxicity.train(docs, none, ["toxic"])).count() == 1
    assert [r.score for r in quality.score(docs, quality.train(docs, none)).collect()] == [0.5]
