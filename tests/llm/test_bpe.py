"""The transducer against the tokenizers library, and against itself with tiny buffers."""

from __future__ import annotations

import os
import random
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from yieldframe.llm import bpe, queries

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

FILE = queries.tokenizer_file()
ENCODER = bpe.Encoder(bpe.Vocabulary(FILE))

PARTS = ["the", " The", "ing", "'re", "'", "'r", "e", " ", "  ", "\n", "\n\n", "\t", "é", "日本", "😀", "½", "7", "123", "%%%", "<|endoftext|>", "<|end", " ", "\u0085", "　", "é", "\x00", "\x1c", "ß"]


@pytest.fixture(scope="module")
def library():
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_str(FILE)


def ids(text) -> list[int]:
    return array("I", b"".join(ENCODER.encode(text))).tolist()


def back(text) -> str:
    return "".join(bpe.decode(ENCODER.vocabulary, ENCODER.encode(text)))


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(), st.lists(st.sampled_from(PARTS)).map("".join)))
def test_same_ids_as_the_library(library, text):
    assert ids(text) == library.encode(text, add_special_tokens=False).ids
    assert back(text) == text


@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from(PARTS)).map("".join), segment=st.integers(4, 9))
def test_small_segments_change_nothing(text, segment):
    whole, bpe_segment = ids(text), bpe.SEGMENT
    bpe.SEGMENT = segment
    try:
        assert ids(text) == whole
    finally:
        bpe.SEGMENT = bpe_segment


def test_endless_pieces(library):
    rng = random.Random(1)
    letters = "".join(rng.choice(["tion", "guarantee", "ing", "a", "xq", "é", "the"]) for _ in range(30_000))
    for text in (letters, " " * 100_000 + "x", "=" * 99_999, "ab " + letters[:70_000] + "\n" * 70_000):
        assert ids(text) == library.encode(text, add_special_tokens=False).ids
        assert back(text) == text


def test_lookahead_of_small_merge_lists():
    assert bpe.merge_lookahead([]) == 0
    assert bpe.merge_lookahead([(b"b", b"c"), (b"a", b"b")]) == 2 + 2
    assert bpe.merge_lookahead([(b"a", b"b"), (b"b", b"c")]) == 1 + 2


def test_characters_split_over_parts():
    euro = "€".encode()
    one = lambda b: array("I", [ENCODER.vocabulary.id_of_byte[b]]).tobytes()
    assert list(bpe.decode(ENCODER.vocabulary, map(one, euro))) == ["", "", "€", ""]
    assert "".join(bpe.decode(ENCODER.vocabulary, [one(euro[0]), one(65)])) == "�A"


def test_table(spark):
    rows = [(1, None, "a"), (2, "", "b"), (None, "Hello  world", "c"), (2, "", "b"), (3, "日本 <|endoftext|>", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    made = bpe.transcode(docs, FILE).select("id", bpe.as_array("ids").alias("ids"), bpe.n_tokens("ids"), "decoded")
    expected = [(i, ids(t), len(ids(t)), t or "") for i, t, _ in rows]
    assert sorted(map(tuple, made.collect()), key=str) == sorted(expected, key=str)
    assert bpe.transcode(docs.limit(0), FILE).collect() == []
