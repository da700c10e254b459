"""Highlight jobs: reactions, response times, important messages, timeline, artefacts, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import highlights, sentiment
from chatpulse.plans.inputs import lexicon, message_tasks, messages
from chatpulse.session import run_folder
from chatpulse.sources.store import write_day_partitions


def reaction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return highlights.reaction_counts(messages(spark, tables_dir))


def time_to_response(spark: SparkSession, tables_dir: str, horizon: str = "24 hours") -> DataFrame:
    return highlights.time_to_response(messages(spark, tables_dir), horizon, tasks=message_tasks(spark, tables_dir))


def response_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return highlights.response_time_quantiles(messages(spark, tables_dir))


def channel_response_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return highlights.channel_response_summary(messages(spark, tables_dir))


def important_messages(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    tasks = message_tasks(spark, tables_dir)
    return highlights.important_messages(messages(spark, tables_dir), lexicon(spark, tables_dir), k, tasks=tasks)


def message_timeline(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-31") -> DataFrame:
    m = messages(spark, tables_dir)
    scored = sentiment.score_messages(m, lexicon(spark, tables_dir), emoji=True)
    return highlights.message_timeline(scored, as_of)


def artefact_gallery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return highlights.artefact_gallery(messages(spark, tables_dir))


def message_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    return highlights.message_clusters(messages(spark, tables_dir), k)


def reaction_leaders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return highlights.reaction_leaders(messages(spark, tables_dir), k)


def response_time_by_user(spark: SparkSession, tables_dir: str, horizon: str = "24 hours") -> DataFrame:
    return highlights.response_time_by_user(messages(spark, tables_dir), horizon)


def channel_digest_job(spark: SparkSession, tables_dir: str, k: int = 5, store: str | None = None) -> DataFrame:
    """Publish the digests as a table by day under `store`; a rerun replaces the days it covers."""
    store = store or run_folder(spark, "channel_digest_job") + "/digests"
    tasks = message_tasks(spark, tables_dir)
    digests = highlights.channel_digest(messages(spark, tables_dir), lexicon(spark, tables_dir), k, tasks)
    write_day_partitions(digests, store)
    return spark.read.parquet(store).select(digests.columns)
