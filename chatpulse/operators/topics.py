"""What a channel talked about in a week: the terms that set it apart from other channels and weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.columns import ascii_lower, split_words
from chatpulse.sources.store import detach

# Characters at the ends of a word that are not part of it.
_EDGES = r"^[^\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}]+$"


def topic_terms(text: Column) -> Column:
    """The different terms of a text: words without links, mentions and outer punctuation."""
    words = F.filter(split_words(text), lambda w: ~(w.startswith("<@") | w.startswith("http://") | w.startswith("https://")))
    return F.array_remove(F.array_distinct(F.transform(words, lambda w: ascii_lower(F.regexp_replace(w, _EDGES, "")))), "")


def channel_topics(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k most telling terms per channel and week (from Monday).

    A term weighs as many messages as have it, times the logarithm of how few channels and weeks use
    it.  A channel and week without any term still counts as one, but has no row.
    """
    group = ["channel_id", "week_start"]
    terms = messages.select(
        "channel_id", F.trunc("day", "week").alias("week_start"), F.explode_outer(topic_terms(F.col("text"))).alias("term")
    )
    # Counted once and kept: the messages are parsed for this, and two sums follow.
    counts = detach(terms.groupBy(*group, "term").agg(F.count(F.lit(1)).alias("messages")))
    groups = counts.select(*group).distinct().count()
    used = counts.where(F.col("term").isNotNull()).groupBy("term").agg(F.count(F.lit(1)).alias("used"))
    score = F.round(F.col("messages") * F.log(F.lit(groups) / F.col("used")), 6)
    ranking = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("messages"), "term")
    ranked = counts.join(used, "term").withColumn("score", score).withColumn("rank", F.row_number().over(ranking))
    return ranked.where(F.col("rank") <= k).select(*group, "rank", "term", "messages", "score")
