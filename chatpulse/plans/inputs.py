"""Shared inputs of the batch jobs, built from the raw tables under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import activity, ingest, sentiment
from chatpulse.session import use_utc
from chatpulse.sources.tables import read_table, spread_narrow_input, tasks_for


# Inputs whose rows each carry heavy per-row work (JSON parsing, tokenising).
_HEAVY = {"feed_records", "history_pages", "landing_lines"}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    df = read_table(spark, tables_dir, name)
    return spread_narrow_input(df) if name in _HEAVY else df


def messages(spark: SparkSession, tables_dir: str, keep_arrival: bool = False) -> DataFrame:
    """Typed, validated, de-duplicated messages of the feed."""
    return ingest.feed_messages(table(spark, tables_dir, "feed_records"), keep_arrival, message_tasks(spark, tables_dir))


def message_tasks(spark: SparkSession, tables_dir: str) -> int | None:
    """Over how many tasks to spread the messages of the feed."""
    return tasks_for(read_table(spark, tables_dir, "feed_records"))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.lexicon_load(table(spark, tables_dir, "lexicon_lines"))


def scored(spark: SparkSession, tables_dir: str, emoji: bool = False) -> DataFrame:
    """Messages with their lexicon score."""
    return sentiment.score_messages(messages(spark, tables_dir), lexicon(spark, tables_dir), emoji)


def measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored messages without their text: time, team and people only."""
    columns = ["ts", "day", "team_id", "channel_name", "user_name"]
    return sentiment.score_measures(messages(spark, tables_dir), lexicon(spark, tables_dir), columns)


def daily(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """The daily metrics table per team and day: the one stored under `stored`, or computed anew."""
    if stored:
        use_utc(spark)
        return spark.read.parquet(stored)
    return activity.daily_kpis(measures(spark, tables_dir))
