"""People jobs: influence within a team, and what each person missed in a channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import people
from chatpulse.plans.inputs import lexicon, message_tasks, messages


def user_influence(spark: SparkSession, tables_dir: str, horizon: str = "24 hours") -> DataFrame:
    return people.user_influence(messages(spark, tables_dir), horizon)


def member_catchup_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    tasks = message_tasks(spark, tables_dir)
    return people.member_catchup(messages(spark, tables_dir), lexicon(spark, tables_dir), k, tasks=tasks)
