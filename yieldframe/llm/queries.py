"""The corpus operators applied to whole tables, each with its production parameters.

Every function takes the session and the folder that holds ``documents``,
``pages``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, decontaminate, hosts, lines, quality, search, sharding, simhash, suffixes, templates, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), words=3, distance=3)
    return groups.select(F.col("id").alias("doc_id"), simhash.as_hex("fingerprint").alias("fingerprint"), "component_id")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """How many BPE tokens each document has, with digests of the ids and of the text decoded from them."""
    tokens = bpe.transcode(_table(spark, folder, "documents"), tokenizer_file())
    return tokens.select(
        F.col("id").alias("doc_id"),
        bpe.n_tokens("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items those are."""
    found = decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        decontaminate.n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty contiguous shards of the documents with nearly the same number of bytes."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), shards=40)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


TOXICITY_CHAIN = ["quality", "toxic"]
"""Judged labels in the order of the classifier chain; the last one decides."""


def toxicity_chain(spark: SparkSession, folder: str) -> toxicity.Chain:
    """The classifier chain fitted on the labelled documents."""
    return toxicity.train(_table(spark, folder, "documents"), _table(spark, folder, "labels"), TOXICITY_CHAIN)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, and whether that rejects it."""
    chain = toxicity_chain(spark, folder)
    scores = toxicity.score(_table(spark, folder, "documents"), chain, TOXICITY_CHAIN)
    return scores.select(
        F.col("id").alias("doc_id"), "p_toxic", (F.col("p_toxic") > toxicity.THRESHOLD).alias("toxic")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that has not seen the held-out quarter of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = _table(spark, folder, "documents")
    model = quality.train(documents, _table(spark, folder, "labels").where(~held_out))
    return quality.score(documents, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


URL_RULES = [
    hosts.Rule(True, "com/"),
    hosts.Rule(False, "example.com/en/"),
    hosts.Rule(True, "www.example.com/en/"),
    hosts.Rule(False, "net/es/"),
    hosts.Rule(False, "net/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the longest rule for its url or else by its host's links."""
    judged = hosts.judge(_table(spark, folder, "pages"), URL_RULES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "trust", "distrust")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus, and how much that took away."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    cleaned = lines.drop_repeated_runs(documents)
    return cleaned.select("doc_id", "text", (F.col("chars_before") - F.length("text")).alias("removed_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share passages of 50 or more words with another place, and where those are."""
    return suffixes.repeated_passages(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = search.search(search.build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and how many parts of it were site templates."""
    pages = _table(spark, folder, "pages")
    texts = templates.extract_texts(pages, "page_id", "url", "html")
    return texts.select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"), "template_parts"
    )
