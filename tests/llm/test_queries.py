"""The queries over whole tables: their columns and types, and one row for each input row."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root
from yieldframe.llm import queries

# Columns, and the table whose rows the result has one by one.
RESULTS = {
    queries.simhash_groups: ("doc_id bigint, fingerprint string, component_id bigint", "documents"),
    queries.bpe_round_trip: ("doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", "documents"),
    queries.benchmark_passages: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean", "documents",
    ),
    queries.quality_scores: ("doc_id bigint, held_out boolean, score double, predicted int", "documents"),
    queries.balanced_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int", "documents",
    ),
    queries.url_verdicts: ("page_id bigint, host string, path string, rule string, verdict string", "pages"),
    queries.main_texts: ("page_id bigint, url string, text string, n_chars bigint", "pages"),
    queries.lexical_search: ("item_id bigint, rank int, doc_id bigint, score bigint", None),
}


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("query", RESULTS, ids=lambda q: q.__name__)
def test_query_results(spark, folder, query):
    columns, table = RESULTS[query]
    result = query(spark, folder)
    types = dict(result.dtypes)
    assert {c.split()[0]: types[c.split()[0]] for c in columns.split(", ")} == dict(c.split() for c in columns.split(", "))
    if table:
        ids = spark.read.parquet(f"{folder}/{table}.parquet").select(F.col(result.columns[0]))
        found = result.select(result.columns[0])
        assert found.exceptAll(ids).isEmpty() and ids.exceptAll(found).isEmpty()
    else:
        best = result.groupBy("item_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"), F.min("score").alias("least"))
        assert best.where("n <> last OR n > 10 OR least <= 0").isEmpty() and not best.isEmpty()


def test_pipeline_keeps_the_columns_until_the_last_stage(spark, folder):
    docs = kept = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.dtypes == docs.dtypes, name
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert 0.5 * docs.count() < tokens.count() < docs.count()
    assert tokens.join(docs, "doc_id", "left_anti").isEmpty()
