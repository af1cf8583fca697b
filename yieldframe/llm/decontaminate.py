"""Finding benchmark passages in documents by Wu-Manber search over words.

All windows of the benchmark are searched for at once. A table says for the last
two words read how many words no window can end in, so most of a text is never
looked at; where a window may end, a bucket names the few windows that end
in these words, and a direct comparison decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import arrow_type, keep_rows, keyed_bytes, map_rows

WINDOW = 10
BLOCK = 2
"""Words that are looked up at once."""

SET_BYTES = 4 << 20
"""Benchmark text whose windows are searched for in one pass over the documents."""

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(_WORD_BYTES).split()


class WuManber:
    """Search for many word sequences of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set]) -> None:
        self.length, self.block = length, min(BLOCK, length)
        self.longest_shift = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(length - end, self.shift.get(block, self.longest_shift))
            bucket = self.buckets.setdefault(pattern[-self.block :], {})
            bucket.setdefault(pattern[0], []).append((pattern, items))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Where each occurrence starts, in order, with the items it comes from."""
        end, size, block, length = self.length, len(words), self.block, self.length
        shift, longest = self.shift, self.longest_shift
        while end <= size:
            last = tuple(words[end - block : end])
            if skip := shift.get(last, longest):
                end += skip
                continue
            start = end - length
            for pattern, items in self.buckets[last].get(words[start], ()):
                if pattern == tuple(words[start:end]):
                    yield start, items
            end += 1


def searches(items: Iterable[tuple[str | None, bytes | None]], window: int = WINDOW) -> list[WuManber]:
    """One search for each length of the items' windows.

    An item with fewer words than a window is one window of its own length; one
    without words has none.
    """
    patterns: dict[int, dict[tuple[bytes, ...], set]] = {}
    for name, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            patterns.setdefault(length, {}).setdefault(tuple(words[start : start + length]), set()).add(name)
    return [WuManber(length, found) for length, found in sorted(patterns.items())]


def occurrences(text: bytes | None, all_searches: list[WuManber]) -> tuple[int, list[tuple[int, int]], set]:
    """The number of words, the merged spans of hit words (end excluded) and the items found."""
    words = words_of(text)
    found, items = [], set()
    for search in all_searches:
        for start, names in search.search(words):
            found.append((start, start + search.length))
            items |= names
    return len(words), merged_spans(found), items


def merged_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that overlap or touch, joined and in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search_sets(benchmark: DataFrame, item_col: str, text_col: str, window: int, set_bytes: int) -> list:
    """The searches as broadcasts, each for a set of items of bounded size."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = 1 + total // set_bytes
    context = benchmark.sparkSession.sparkContext
    chosen = lambda n: items.where(F.pmod(F.xxhash64("item", "text"), F.lit(sets)) == n).toLocalIterator()
    return [context.broadcast(searches(map(tuple, chosen(n)), window)) for n in range(sets)]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    set_bytes: int = SET_BYTES,
) -> DataFrame:
    """Every row's ``id``, ``n_words``, ``spans`` of hit words and ``items`` that they come from.

    A word is hit when it lies in ``window`` consecutive words of an item, or in
    a whole shorter item. ``items`` holds each item's name once, in the order of
    strings; an item without a name still hits words. Null texts have no words.
    The benchmark may have any size: it is searched for in sets of about
    ``set_bytes``, with one pass over the documents for each. Repeated rows stay
    repeated and other columns are ignored.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    result = [("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]
    schema = pa.schema([("id", arrow_type(docs, id_col)), *result])
    as_row = lambda spans: [{"start": a, "end": b} for a, b in spans]
    texts = keyed_bytes(docs, id_col, text_col)
    sets = _search_sets(benchmark, item_col, item_text_col, window, set_bytes)

    def rows_for(shared):
        def rows(ids, texts):
            for key, text in zip(ids, texts):
                n_words, spans, items = occurrences(text, shared.value)
                yield key, n_words, as_row(spans), sorted(items - {None})

        return rows

    if len(sets) == 1:
        return map_rows(texts, rows_for(sets[0]), schema)

    numbered = texts.select(F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text")
    keyed = pa.schema([("id", arrow_type(numbered, "id")), *result])
    passes = [map_rows(numbered, rows_for(shared), keyed) for shared in sets]
    union = passes[0]
    for more in passes[1:]:
        union = union.union(more)
    joined = union.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.flatten(F.collect_list("items"))).alias("items"),
    )

    def merge(ids, counts, spans, items):
        for key, n_words, found, names in zip(ids, counts, spans, items):
            yield key, n_words, as_row(merged_spans((s["start"], s["end"]) for s in found)), sorted(set(names))

    return map_rows(joined.select("id.id", "n_words", "spans", "items"), merge, schema)


def n_hit(spans: str = "spans"):
    """How many words the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    set_bytes: int = SET_BYTES,
) -> DataFrame:
    """``docs`` without the rows in which any benchmark passage occurs, all columns kept."""
    for shared in _search_sets(benchmark, item_col, item_text_col, window, set_bytes):

        def clean(texts, shared=shared):
            found = shared.value
            return [not any(next(s.search(words), None) for s in found) for words in map(words_of, texts)]

        docs = keep_rows(docs, text_col, clean)
    return docs
