"""Ingestion jobs over the message feed: typed messages, rejects, per-form readers, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import ingest
from chatpulse.plans.inputs import messages, table


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record in any wire form as one typed row per distinct message."""
    return messages(spark, tables_dir)


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records that cannot become messages, with the first failing reason."""
    return ingest.feed_rejects(table(spark, tables_dir, "feed_records"))


def ingest_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_json(table(spark, tables_dir, "feed_records"))


def ingest_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_key_value(table(spark, tables_dir, "feed_records"))


def ingest_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_envelope(table(spark, tables_dir, "feed_records"))


def message_day_key(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    return ingest.message_day_key(messages(spark, tables_dir), tz)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.normalize_text(messages(spark, tables_dir))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late messages reach the feed per day (first deliveries only)."""
    return ingest.arrival_lateness(messages(spark, tables_dir, keep_arrival=True))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_quality_report(table(spark, tables_dir, "feed_records"))
