"""A large feed is spread over more tasks, with the same results.  All chats are made up."""

from __future__ import annotations

import pytest
from helpers import epoch, feed, flat, lexicon_lines
from pyspark.sql import functions as F

from chatpulse.operators import highlights, ingest, people, sentiment
from chatpulse.plans import inputs
from chatpulse.sources import tables

WORDS = ["great", "slow <@Uann>", "nice https://example.org/a", "new", "thanks <@Ubob|bob>", None]


def _values(n: int) -> list[str]:
    """Messages a few minutes apart; one person writes most of them."""
    users = ["ann", "ann", "ann", "bob", "ann", "cy", "dan"]
    return [flat(epoch(i * 170), users[i % 7], WORDS[i % 6], channel=f"C{i % 2}") for i in range(n)]


@pytest.fixture()
def chat(spark):
    return ingest.feed_messages(feed(spark, _values(120))), sentiment.lexicon_load(lexicon_lines(spark))


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_no_task_scores_more_messages_when_the_feed_grows(spark, workdir, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 20, raising=False)
    feed(spark, _values(600)).write.parquet(workdir + "/feed_records.parquet")
    lexicon_lines(spark).write.parquet(workdir + "/lexicon_lines.parquet")
    shares = inputs.scored(spark, workdir).groupBy(F.spark_partition_id()).count().collect()
    assert sum(share["count"] for share in shares) == 600
    assert max(share["count"] for share in shares) < 60


def test_catchup_over_many_tasks(chat):
    assert _rows(people.member_catchup(*chat, k=2, tasks=9)) == _rows(people.member_catchup(*chat, k=2))


def test_digest_over_many_tasks(chat):
    assert _rows(highlights.channel_digest(*chat, k=2, tasks=9)) == _rows(highlights.channel_digest(*chat, k=2))


def test_rescoring_over_many_tasks(chat):
    messages, lexicon = chat
    scored = sentiment.score_messages(messages, lexicon)
    learned = sentiment.learn_lexicon(sentiment.unknown_terms(scored, lexicon))
    spread = sentiment.rescore_with_learned(scored, lexicon, learned, tasks=9)
    assert spread.where("touched").count() > 0
    assert _rows(spread) == _rows(sentiment.rescore_with_learned(scored, lexicon, learned))
