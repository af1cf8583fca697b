"""Ranked word search over an index whose documents are grouped by their length.

A document's length enters its score only through a whole number, the normaliser
``m``. Documents of equal ``m`` form a stratum. Within a stratum a term's share of
the score, its impact, depends on nothing but how often the document holds it, so
it is computed once per such count. The best score that a stratum could give a
query follows from the highest counts in it: strata are visited from the best bound
down, and those that can't reach a query's best documents so far are left out.

The index is cut into segments of a bounded number of postings. Each segment is
searched on its own, for a block of queries at once, and only its best documents
go on to the final ranking.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .decontaminate import words_of
from .frames import arrow_type, keyed_bytes, map_rows, stored

POSTINGS = 1 << 21
"""Pairs of a document and a term that one segment holds, beyond its last document."""

QUERIES = 256
"""Queries that are answered at once, about."""

BROADCAST_BYTES = 32 << 20
"""Size up to which the queries' terms are sent to every task."""


@dataclass(frozen=True)
class Index:
    """Postings by segment and term, and how many documents have any term.

    A segment also has one row without a term, whose ``ids`` name its documents.
    """

    rows: DataFrame
    documents: int


def _lengths(docs: DataFrame) -> tuple[int, int]:
    """The number of documents with a term, and the number of all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        for batch in batches:
            for text in batch.column(0):
                if n := len(words_of(text.as_py())):
                    documents, terms = documents + 1, terms + n
        yield pa.RecordBatch.from_pydict({"documents": [documents], "terms": [terms]})

    counts = docs.select("text").mapInArrow(run, "documents long, terms long")
    return tuple(x or 0 for x in counts.agg(F.sum("documents"), F.sum("terms")).first())


class _Segment:
    """Postings in the making."""

    def __init__(self) -> None:
        self.number: dict[bytes, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.terms, self.tf = array("q"), array("q")
        self.ids: list = []
        self.m: list[int] = []
        self.sizes: list[int] = []

    def add(self, name, m: int, counts: Counter) -> None:
        self.terms.extend(map(self.number.__getitem__, counts))
        self.tf.extend(counts.values())
        self.ids.append(name)
        self.m.append(m)
        self.sizes.append(len(counts))

    def rows(self, segment: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """A row for each term, postings ordered by stratum, count and document, then the documents' ids."""
        by_id = sorted(range(len(self.ids)), key=lambda i: (self.ids[i] is not None, self.ids[i]))
        place = np.empty(len(by_id), np.int64)
        place[by_id] = np.arange(len(by_id))
        term, tf = np.array(self.terms), np.array(self.tf)
        m, doc = np.repeat(np.array(self.m), self.sizes), np.repeat(place, self.sizes)
        order = np.lexsort((doc, tf, m, term))
        df = np.bincount(term, minlength=len(self.number))
        ends = pa.array(np.concatenate([[0], df.cumsum()]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (m, tf, doc)]
        n = len(self.number)
        table = pa.RecordBatch.from_arrays(
            [pa.repeat(segment, n), pa.array(list(self.number), pa.binary()), pa.array(df), *lists,
             pa.nulls(n, schema.field("ids").type)], schema=schema,
        )
        for start in range(0, n, 1 << 14):
            yield table.slice(start, 1 << 14)
        last = [[segment], [None], [None], [None], [None], [None], [[self.ids[i] for i in by_id]]]
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(last, schema)], schema=schema)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """An index of all terms of all documents, stored in the shared folder.

    Terms are the runs of ASCII letters, digits and all characters beyond ASCII,
    lower-cased in ASCII only. A null or empty text has no term and is no document
    of the index. Repeated rows and ids are documents of their own.
    """
    keyed = keyed_bytes(docs, id_col, text_col)
    documents, terms = _lengths(keyed)
    longs = pa.list_(pa.int64())
    schema = pa.schema({
        "segment": pa.int64(), "term": pa.binary(), "df": pa.int64(), "m": longs, "tf": longs, "docs": longs,
        "ids": pa.list_(arrow_type(docs, id_col)),
    })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, made = TaskContext.get().partitionId() << 32, _Segment()
        for batch in batches:
            for name, text in zip(*batch.columns):
                words = words_of(text.as_py())
                if not words:
                    continue
                made.add(name.as_py(), 10 + 90 * len(words) * documents // terms, Counter(words))
                if len(made.terms) >= POSTINGS:
                    yield from made.rows(segment, schema)
                    segment, made = segment + 1, _Segment()
        if made.ids:
            yield from made.rows(segment, schema)

    return Index(stored(keyed.mapInArrow(run, from_arrow_schema(schema)), "search-index"), documents)


def best_documents(hits: pa.Table, k: int) -> pa.Table:
    """The best documents of one segment for each query of a block; all that tie for the last place compete by number.

    A row of ``hits`` has a term's weight ``w``, the ``items`` that ask for it and its
    postings ``m``, ``tf`` and ``docs``.
    """
    column = lambda name: hits.column(name).combine_chunks()
    spread = lambda name: column(name).flatten().to_numpy(zero_copy_only=False)
    lengths = lambda name: column(name).value_lengths().to_numpy(zero_copy_only=False)
    asked = column("items").flatten().dictionary_encode(null_encoding="encode")
    weight = np.zeros((len(asked.dictionary), hits.num_rows))
    row_of = np.arange(hits.num_rows)
    asked_by = lengths("items")
    weight[asked.indices.to_numpy(), np.repeat(row_of, asked_by)] = np.repeat(column("w").to_numpy(), asked_by)

    by_stratum = np.argsort(m := spread("m"), kind="stable")
    m, tf, docs = m[by_stratum], spread("tf")[by_stratum], spread("docs")[by_stratum]
    term = np.repeat(row_of, lengths("docs"))[by_stratum]
    cuts = np.flatnonzero(np.diff(m, prepend=-1, append=-1))
    strata = []
    for start, end in zip(cuts, cuts[1:]):
        counts, at = np.unique(tf[start:end], return_inverse=True)
        impact = (10**9 * counts // (1000 * counts + 8 * m[start])).astype(float)
        terms, first = np.unique(term[start:end], return_index=True)
        highest = np.append(first[1:], end - start) - 1  # counts rise within a term
        strata.append((weight[:, terms] @ impact[at[highest]], terms, term[start:end], docs[start:end], impact[at]))

    least = np.zeros(len(weight))  # the score to reach, by query
    top = np.zeros((len(weight), k))
    found: list[tuple[np.ndarray, ...]] = []
    kept = 0
    for bound, terms, term, docs, impact in sorted(strata, key=lambda s: -s[0].max()):
        open_ = np.flatnonzero((bound > 0) & (bound >= least))
        if not len(open_):
            continue
        names, at = np.unique(docs, return_inverse=True)
        row, asks = np.searchsorted(terms, term), weight[np.ix_(open_, terms)]
        for start in range(0, len(names), 1024):
            here = (at >= start) & (at < start + 1024)
            impacts = np.zeros((len(terms), min(1024, len(names) - start)))
            impacts[row[here], at[here] - start] = impact[here]
            scores = asks @ impacts  # whole numbers below 2**53, so exact
            query, doc = np.nonzero((scores > 0) & (scores >= least[open_, None]))
            found.append((open_[query], names[start + doc], scores[query, doc]))
            kept += len(query)
            top[open_] = np.partition(np.hstack([top[open_], scores]), -k, axis=1)[:, -k:]
            least = top.min(axis=1)
            if kept > 1 << 20:
                found = [_first(found, k)]
                kept = len(found[0][0])
    query, doc, score = _first(found, k) if found else (np.zeros(0, np.int64),) * 3
    segment = column("segment")[0].as_py() if hits.num_rows else 0
    return pa.table({
        "segment": pa.repeat(segment, len(query)), "doc": pa.array(doc, pa.int64()),
        "item": asked.dictionary.take(pa.array(query, pa.int64())), "score": pa.array(score.astype(np.int64)),
    })


def _first(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, equal ones by document."""
    query, doc, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((doc, -score, query))
    query = query[order]
    start = np.searchsorted(query, query)
    first = order[np.arange(len(query)) - start < k]
    return tuple(np.concatenate(x)[first] for x in zip(*found))


def _query_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """The distinct terms of each query."""
    schema = pa.schema({"item": arrow_type(items, item_col), "term": pa.binary()})

    def rows(names: list, texts: list[bytes | None]) -> Iterator[tuple]:
        return ((name, term) for name, text in zip(names, texts) for term in set(words_of(text)))

    return stored(map_rows(keyed_bytes(items, item_col, text_col), rows, schema).distinct(), "search-queries")


def _sent_if_small(terms: DataFrame, size: F.Column) -> DataFrame:
    """``terms`` marked for broadcast if all its rows together are small."""
    return F.broadcast(terms) if (terms.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES else terms


def search(index: Index, items: DataFrame, k: int = 10, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: ``item``, ``rank``, ``id``, ``score``.

    Each term counts once per item. Rarer terms weigh more, and a document gains less
    from each further occurrence and from a greater length. Equal scores rank by id,
    null first. Items without terms or matches have no rows; rows with the same item
    id are one query.
    """
    asked = _query_terms(items, item_col, text_col)
    blocks = -(-asked.select("item").distinct().count() // QUERIES) or 1
    term_bytes = F.octet_length("term") + 64
    wanted = _sent_if_small(asked.select("term").distinct(), term_bytes)
    n = float(2 * index.documents + 2)
    df = index.rows.select("term", "df").join(wanted, "term").groupBy("term").agg(F.sum("df").alias("df"))
    weights = df.select("term", F.floor(1000 * F.ln(F.lit(n) / (2 * F.col("df") + 1))).alias("w"))
    by_term = asked.groupBy(F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"), "term").agg(
        F.collect_list(F.struct("item")).alias("items")
    )
    terms = stored(by_term.withColumn("items", F.col("items.item")).join(weights, "term"), "search-terms")
    hits = index.rows.drop("ids", "df").join(_sent_if_small(terms, term_bytes + 40 * F.size("items")), "term")
    best = hits.groupBy("segment", "block").applyInArrow(
        lambda table: best_documents(table, k),
        from_arrow_schema(pa.schema({
            "segment": pa.int64(), "doc": pa.int64(), "item": arrow_type(items, item_col), "score": pa.int64(),
        })),
    )
    ids = index.rows.where("term IS NULL").select("segment", F.posexplode("ids").alias("doc", "id"))
    ranked = best.join(ids, ["segment", "doc"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id", "segment", "doc"))
    )
    return ranked.where(F.col("rank") <= k).select("item", "rank", "id", "score")
