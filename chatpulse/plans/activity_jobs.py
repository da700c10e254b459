"""Activity jobs: daily metrics, per-bucket counts and users, weekly and monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import activity, topics
from chatpulse.plans.inputs import daily, measures, messages


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team and day: messages, distinct users, total sentiment and latest message time."""
    return daily(spark, tables_dir)


def channel_daily_kpis(spark: SparkSession, tables_dir: str, channels: list[str] | None = None) -> DataFrame:
    return activity.channel_daily_kpis(measures(spark, tables_dir), channels)


def message_count(spark: SparkSession, tables_dir: str, every: str = "15 seconds") -> DataFrame:
    return activity.message_count(messages(spark, tables_dir), every)


def messages_per_user(spark: SparkSession, tables_dir: str, every: str = "15 seconds") -> DataFrame:
    return activity.messages_per_user(messages(spark, tables_dir), every)


def active_users(spark: SparkSession, tables_dir: str, every: str = "15 seconds") -> DataFrame:
    return activity.active_users(messages(spark, tables_dir), every)


def active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.active_users_approx(messages(spark, tables_dir))


def latest_message_time(spark: SparkSession, tables_dir: str, every: str = "15 seconds") -> DataFrame:
    return activity.latest_message_time(messages(spark, tables_dir), every)


def activity_metrics_union(spark: SparkSession, tables_dir: str, every: str = "15 seconds") -> DataFrame:
    return activity.activity_metrics_union(messages(spark, tables_dir), every)


def weekly_messages(spark: SparkSession, tables_dir: str, n: int = 9) -> DataFrame:
    return activity.weekly_messages(messages(spark, tables_dir), n)


def monthly_messages(spark: SparkSession, tables_dir: str, n: int = 9) -> DataFrame:
    return activity.monthly_messages(messages(spark, tables_dir), n)


def team_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.team_hourly_activity(messages(spark, tables_dir))


def weekly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_active_users(messages(spark, tables_dir))


def channel_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.channel_heatmap(messages(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_retention(messages(spark, tables_dir))


def channel_topics(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return topics.channel_topics(messages(spark, tables_dir), k)
