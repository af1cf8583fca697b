"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits.

A fingerprint sums up the word shingles of a text in 64 bits, so that similar
texts differ in few of them. Pairs are found by the pigeonhole principle: the
bits are cut into blocks, and two fingerprints that differ in at most ``d`` bits
agree on all but ``d`` blocks, so they meet in one of the joins on the others.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .frames import apart, arrow_type, keyed_bytes, map_rows, stored

SEED = 42
BITS = 64
CROWDED = 64
"""Fingerprints that share a block key beyond which they meet at midpoints instead of in pairs."""

_SHINGLES_AT_A_TIME = 1 << 16


def simhash(text: bytes | None, words: int = 3) -> int:
    """The fingerprint of a text in UTF-8, as a signed 64-bit number.

    ASCII letters are lower-cased and words end at ASCII white space. Each run of
    ``words`` words, repeats included, is hashed; a bit is set where more than
    half of the hashes have it. A shorter text is one shingle, one without words
    gives 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][min(words, len(parts)) - 1 :]
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), _SHINGLES_AT_A_TIME):
        spans = zip(starts[at:], ends[at : at + _SHINGLES_AT_A_TIME])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""
    schema = pa.schema([("id", arrow_type(docs, id_col)), ("fingerprint", pa.int64())])

    def rows(ids, texts):
        return [(i, simhash(t, words)) for i, t in zip(ids, texts)]

    return map_rows(keyed_bytes(docs, id_col, text_col), rows, schema)


def as_hex(fingerprint: str | Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _block_masks(distance: int) -> list[int]:
    """The bits of every choice of ``distance`` blocks out of twice as many."""
    cuts = [round(i * BITS / (2 * distance)) for i in range(2 * distance + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, distance)]


def _by_pairs(members: DataFrame, distance: int) -> DataFrame:
    """Links between the fingerprints that share a block key."""
    left = members.select("choice", "key", F.col("fingerprint").alias("a"))
    right = members.select("choice", "key", F.col("fingerprint").alias("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return left.join(right, ["choice", "key"]).where(close).select("a", "b")


def _by_midpoints(crowd: DataFrame, distance: int) -> DataFrame:
    """Links that join the same fingerprints as all close pairs would, without the pairs.

    Two fingerprints at most ``distance`` bits apart have a point between them
    that is within half of that of one (its near side) and within the rest of the
    other. Everything around a point is close to each fingerprint on its near
    side, so a link to the lowest of those is enough. Few fingerprints fit around
    one point, whatever the size of the crowd.
    """
    near, far = distance // 2, distance - distance // 2
    flips = [_signed(sum(1 << b for b in bits)) for n in range(far + 1) for bits in combinations(range(BITS), n)]
    around = crowd.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "fingerprint",
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"),
        (F.bit_count("flip") <= near).alias("is_near"),
    )
    hub = F.min(F.when(F.col("is_near"), F.col("fingerprint"))).over(Window.partitionBy("point"))
    return around.select(F.col("fingerprint").alias("a"), hub.alias("b")).where("a <> b").distinct()


def links(distinct: DataFrame, distance: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all fingerprints at most ``distance`` bits apart.

    ``distinct`` has one row per ``fingerprint``. Every pair is close; pairs that
    others already connect may be missing.
    """
    if distance == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("a <> b")
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _block_masks(distance)])
    keyed = distinct.select("fingerprint", F.posexplode(keys).alias("choice", "key"))
    shared = keyed.groupBy("choice", "key").agg(F.count("*").alias("sharing")).where("sharing > 1")
    members = stored(keyed.join(shared, ["choice", "key"]), "simhash-blocks")
    crowd = members.where(F.col("sharing") > crowded).select("fingerprint").distinct()
    pairs = _by_pairs(members.where(F.col("sharing") <= crowded), distance)
    return pairs.union(_by_midpoints(crowd, distance)).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 3,
    distance: int = 3,
    crowded: int = CROWDED,
) -> DataFrame:
    """Every row's ``id``, ``fingerprint`` and ``component_id``.

    Rows are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable over links, a row's own
    included. Equal texts always share it. A null text counts as empty, and all
    empty texts are linked. A null id is never the smallest; a group of rows
    without ids has a null ``component_id``. Repeated rows stay repeated. Other
    columns are ignored.
    """
    marked = stored(fingerprints(docs, id_col, text_col, words), "simhash-fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    roots = components(links(distinct.select("fingerprint"), distance, crowded))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(lowest, "root").select("fingerprint", "component_id"), "simhash-components")
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` without near-duplicates: of each group only the row with the smallest id.

    Rows with the same id count as one document and stay or go together; so do
    rows without an id, which stay only if no row of their group has one.
    """
    is_first = F.col("id").eqNullSafe(F.col("component_id"))
    copies = near_duplicates(docs, id_col, text_col, **how).groupBy("id").agg(F.max(is_first).alias("stays"))
    gone = stored(copies.where("not stays").select(F.col("id").alias("_gone_id")), "simhash-copies")
    others, maybe = apart(docs, F.xxhash64(docs[id_col]), gone.select(F.xxhash64("_gone_id").alias("key")))
    return others.union(maybe.join(gone, maybe[id_col].eqNullSafe(gone["_gone_id"]), "left_anti"))
