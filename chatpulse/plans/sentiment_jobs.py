"""Sentiment jobs: lexicon, message scores, unknown words, learned lexicon, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import sentiment
from chatpulse.plans.inputs import lexicon, measures, message_tasks, messages, scored, table
from chatpulse.session import run_folder
from chatpulse.sources.store import detach, load_learned, save_learned, write_day_partitions


def lexicon_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon(spark, tables_dir)


def sentiment_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the way the original scorer code computes them."""
    return sentiment.score_measures(messages(spark, tables_dir), lexicon(spark, tables_dir), ["day", "user_name"])


def sentiment_score_emoji(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with emoji shortcodes looked up whole."""
    return sentiment.message_scores(messages(spark, tables_dir), lexicon(spark, tables_dir), emoji=True)


def unknown_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.unknown_terms(scored(spark, tables_dir), lexicon(spark, tables_dir))


def learn_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.learn_lexicon(unknown_terms(spark, tables_dir))


def merge_learned_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    old = table(spark, tables_dir, "learned_state")
    return sentiment.merge_learned_lexicon(old, learn_lexicon(spark, tables_dir))


def learned_lexicon_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Save the merged learned lexicon and return what a later start loads back."""
    store = store or run_folder(spark, "learned_lexicon") + "/store"
    save_learned(merge_learned_lexicon(spark, tables_dir), store)
    return load_learned(spark, store)


def learned_term_candidates(
    spark: SparkSession, tables_dir: str, min_occurrences: int = 5, k: int = 50
) -> DataFrame:
    return sentiment.learned_term_candidates(
        merge_learned_lexicon(spark, tables_dir), min_occurrences, k
    )


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.daily_sentiment(measures(spark, tables_dir))


def user_sentiment(spark: SparkSession, tables_dir: str, channels: list[str] | None = None) -> DataFrame:
    return sentiment.user_sentiment(measures(spark, tables_dir), channels)


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.lexicon_coverage(messages(spark, tables_dir), lexicon(spark, tables_dir))


def lexicon_rescore_job(spark: SparkSession, tables_dir: str, min_occurrences: int = 5, store: str | None = None) -> DataFrame:
    """Score all messages again with the learned terms added, and show each team's daily mood both ways.

    Both scores of every message are written to a table of their own under `store`; the lexicon and
    the stored scores stay as they are.
    """
    store = store or run_folder(spark, "lexicon_rescore_job") + "/scores"
    terms = lexicon(spark, tables_dir)
    messages_once = detach(scored(spark, tables_dir).select("channel_id", "msg_id", "team_id", "day", "text", "score"))
    learned = sentiment.merge_learned_lexicon(
        table(spark, tables_dir, "learned_state"), sentiment.learn_lexicon(sentiment.unknown_terms(messages_once, terms))
    )
    rescored = sentiment.rescore_with_learned(messages_once, terms, learned, min_occurrences, message_tasks(spark, tables_dir))
    write_day_partitions(rescored.drop("text"), store)
    return sentiment.mood_change(spark.read.parquet(store))
