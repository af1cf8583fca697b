"""Document fingerprints by MinHash, and near-duplicates by bands of them.

Each of many universal hash functions puts the word shingles of a text in another
order; the fingerprint keeps the first shingle of every order. Two texts agree in
as many places as their shingles overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .components import components
from .frames import arrow_type, map_rows, stored

WORDS = 5
ORDERS = 64
BANDS = 16
SIMILARITY = 0.8

BLOCK = 128
"""Texts of a group that are compared with as many others at once."""

_AT_A_TIME = 1 << 14

_random = np.random.default_rng(2024)
_FACTORS = _random.integers(0, 1 << 31, (ORDERS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, (ORDERS, 1), np.uint32)


def shingles(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """The distinct hashed runs of ``words`` words; a shorter text is one run, an empty one too."""
    parts = np.array([xxhash.xxh3_64_intdigest(w) for w in (text or b"").lower().split()], np.uint64)
    size = max(1, len(parts) - words + 1)
    total = np.full(size, min(len(parts), words), np.uint64)
    for i in range(min(words, len(parts))):
        total = (total ^ parts[i : i + size]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return np.unique(total)


def signature(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """The smallest value of each hash function over the shingles of a text."""
    keys = (shingles(text, words) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(ORDERS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), _AT_A_TIME):
        ordered = keys[start : start + _AT_A_TIME] * _FACTORS + _OFFSETS
        np.minimum(lowest, ordered.min(axis=1), out=lowest)
    return lowest


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated Jaccard similarity of two texts by their signatures."""
    return float(np.mean(a == b))


def as_hex(fingerprint: np.ndarray) -> str:
    """A signature as text."""
    return fingerprint.tobytes().hex()


def jaccard(a: bytes | None, b: bytes | None, words: int = WORDS) -> float:
    """The share of shingles that two texts have in common."""
    one, other = shingles(a, words), shingles(b, words)
    common = len(np.intersect1d(one, other, assume_unique=True))
    return common / (len(one) + len(other) - common)


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _links_between(block: pa.Table, words: int, similarity: float) -> pa.Table:
    """Links between the texts of the parts ``p`` and ``q`` of a group, where they have different roots."""
    digests, roots, parts = (block[c].to_numpy() for c in ("digest", "root", "part"))
    sets = [shingles(t, words) for t in block["text"].to_pylist()]
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    own = np.split(codes, np.cumsum(sizes)[:-1])
    first, second = (np.flatnonzero(parts == block[c][0].as_py()) for c in ("p", "q"))
    others, starts = np.concatenate([own[j] for j in second]), np.cumsum([0, *sizes[second][:-1]])
    present, a, b = np.zeros(codes.max() + 1, np.int32), [], []
    for i in first:
        present[own[i]] = 1
        common = np.add.reduceat(present[others], starts)
        present[own[i]] = 0
        alike = common / (sizes[i] + sizes[second] - common) >= similarity
        linked = second[alike & (roots[second] != roots[i])]
        a += [digests[i]] * len(linked)
        b += digests[linked].tolist()
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=_LINKS)


def _links_left(keyed: DataFrame, roots: DataFrame, whole: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links between texts that share a ``band`` but have different roots so far.

    Groups are cut into parts in the order of roots, and every two parts are
    compared unless all their texts have the same root.
    """
    rooted = keyed.join(roots, "digest", "left").select("digest", "band", F.coalesce("root", "digest").alias("root"))
    apart = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    place = F.row_number().over(Window.partitionBy("band").orderBy("root", "digest")) - 1
    members = stored(rooted.join(apart, "band").withColumn("part", F.floor(place / BLOCK).cast("int")), "minhash-members")
    parts = stored(members.groupBy("band", "part").agg(F.min("root").alias("low"), F.max("root").alias("high")), "minhash-parts")
    one = parts.select("band", F.col("part").alias("p"), "low")
    other = parts.select("band", F.col("part").alias("q"), "high")
    blocks = one.join(other, "band").where("p <= q and low <> high").select("band", "p", "q", F.explode(F.array_distinct(F.array("p", "q"))).alias("part"))
    compared = blocks.join(members, ["band", "part"]).join(whole, "digest")
    find = lambda block: _links_between(block, words, similarity)
    return compared.groupBy("band", "p", "q").applyInArrow(find, from_arrow_schema(_LINKS))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Every row's ``id`` and ``component_id``, the smallest id among its near-duplicates.

    Texts whose signatures agree in a whole band meet in a group. Every text is
    first compared with the leaders of its groups, which joins most near-duplicates
    without a comparison of all pairs. Texts of a group that are still apart are
    then all compared with each other, so the work grows with the pairs only where
    many texts are alike but no near-duplicates. A link needs a true Jaccard similarity of at least ``similarity``. Equal
    texts are always together; null and empty texts are equal. Rows stay as they
    are, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), text.cast("binary").alias("text"))
    schema = pa.schema([("id", arrow_type(docs, id_col)), ("digest", pa.int64()), ("signature", pa.binary())])

    def sign(ids, digests, texts):
        return [(i, d, signature(t, words).tobytes()) for i, d, t in zip(ids, digests, texts)]

    signed = stored(map_rows(texts, sign, schema), "minhash-signatures")
    distinct = stored(signed.groupBy("digest").agg(F.min("id").alias("first_id"), F.min("signature").alias("signature")), "minhash-distinct")
    width = 4 * ORDERS // BANDS
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", b * width + 1, width)) for b in range(BANDS)])
    keyed = distinct.select("digest", F.explode(bands).alias("band"))
    leader = F.min_by("digest", F.xxhash64("digest", "band")).alias("leader")
    leaders = stored(keyed.groupBy("band").agg(leader, F.count("*").alias("n")).where("n > 1").select("band", "leader"), "minhash-leaders")
    pairs = stored(keyed.join(leaders, "band").where("digest <> leader").select("digest", "leader").distinct(), "minhash-pairs")

    whole = texts.dropDuplicates(["digest"]).select("digest", "text")
    led = whole.select(F.col("digest").alias("leader"), F.col("text").alias("leader_text"))
    both = pairs.join(whole, "digest").join(led, "leader").select("digest", "leader", "text", "leader_text")

    def verify(a, b, texts, others):
        return [(x, y) for x, y, t, o in zip(a, b, texts, others) if jaccard(t, o, words) >= similarity]

    led_to = components(map_rows(both, verify, _LINKS))
    left = _links_left(keyed, led_to.withColumnRenamed("node", "digest"), whole, words, similarity)
    roots = components(led_to.select(F.col("node").alias("a"), F.col("root").alias("b")).union(left)).withColumnRenamed("node", "digest")
    rooted = distinct.join(roots, "digest", "left").select("digest", "first_id", F.coalesce("root", "digest").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(lowest, "root").select("digest", "component_id"), "minhash-components")
    return signed.join(named, "digest").select("id", "component_id")
