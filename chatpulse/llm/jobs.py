"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

Tables: `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text), `labels`
(doc_id, quality, toxic) and `embeddings` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import (
    decontaminate,
    embeddings,
    filter_audit,
    language,
    packing,
    passages,
    repeats,
    secrets,
    sharding,
    simhash,
    toxicity,
)
from chatpulse.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is word for word in the benchmark, and which items."""
    documents, benchmark = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.contamination(documents, benchmark)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels."""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return toxicity.score_toxicity(documents, labels)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of each document."""
    return simhash.near_copies(_table(spark, tables_dir, "documents"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings that nearly point the same way."""
    return embeddings.near_vectors(_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents have."""
    found = passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of near equal size."""
    return sharding.balanced_shards(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, predicted from its text."""
    return language.predict_languages(_table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without long strings that occur more than once."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return secrets.secret_report(_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes, in every order in which they can run."""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return filter_audit.audit_filters(documents, labels)
