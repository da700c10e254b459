"""Topics, retention, rescoring, answer times and charts against results computed by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from helpers import epoch, feed, flat, lexicon_lines

from chatpulse.operators import activity, highlights, ingest, sentiment, topics

DAY, WEEK = 86400, 7 * 86400
MONDAY = dt.date(2024, 1, 1)


def _messages(spark, values):
    return ingest.feed_messages(feed(spark, values))


def test_topics_set_a_channel_apart(spark):
    values = [
        flat(epoch(1), "a", "Deploy deploy, (deploy) <@U1> https://x.example all"),
        flat(epoch(2), "b", "DEPLOY all!"),
        flat(epoch(3), "c", "lunch all", channel="C2"),
        flat(epoch(WEEK), "c", None, channel="C2"),  # no terms, but a third channel and week
        flat(epoch(4), "d", "-- ** all é", channel="C2"),
    ]
    rows = topics.channel_topics(_messages(spark, values), k=2).orderBy("channel_id", "rank").collect()
    one, both = round(math.log(3), 6), round(2 * math.log(3), 6)
    assert [tuple(r) for r in rows] == [
        ("C1", MONDAY, 1, "deploy", 2, both),
        ("C1", MONDAY, 2, "all", 2, round(2 * math.log(1.5), 6)),
        ("C2", MONDAY, 1, "lunch", 1, one),
        ("C2", MONDAY, 2, "é", 1, one),
    ]


def test_retention_counts_people_not_names(spark):
    values = [
        flat(epoch(1), "ann", "x"),
        flat(epoch(2), "bob", "x", user_id=""),
        flat(epoch(2 * WEEK), "anna", "x", user_id="Uann"),  # renamed, still the same person
        flat(epoch(2 * WEEK + 1), "cy", "x"),
        flat(epoch(3), "ann", "x", team="T2"),
    ]
    rows = activity.user_retention(_messages(spark, values)).orderBy("team_id", "cohort_week", "weeks_after").collect()
    third = MONDAY + dt.timedelta(days=14)
    assert [tuple(r) for r in rows] == [
        ("T1", MONDAY, 0, 2, 2, 1.0), ("T1", MONDAY, 1, 2, 0, 0.0), ("T1", MONDAY, 2, 2, 1, 0.5),
        ("T1", third, 0, 1, 1, 1.0), ("T2", MONDAY, 0, 1, 1, 1.0),
    ]


def test_learned_terms_add_to_scores(spark):
    """The lexicon knows "thanks" (2), so "thanks!" keeps that although it was learned too."""
    texts = ["thanks! rollout rollout", "rollout! rare", "great", None]
    messages = _messages(spark, [flat(epoch(i), "a", text) for i, text in enumerate(texts)])
    lexicon = sentiment.lexicon_load(lexicon_lines(spark))
    learned = spark.createDataFrame(
        [("thanks!", 50, 10, 5.0), ("rollout", 5, 10, 0.5), ("rare", 9, 4, 2.25), ("great", 90, 10, 9.0)],
        "term string, score_sum long, occurrences long, mean_score double",
    )
    scored = sentiment.score_messages(messages, lexicon)
    found = sentiment.rescore_with_learned(scored, lexicon, learned)
    rows = found.orderBy("msg_id").select("score", "extended_score", "touched").collect()
    assert [tuple(r) for r in rows] == [(2, 3.0, True), (0, 0.0, False), (3, 3.0, False), (0, 0.0, False)]
    assert [tuple(r) for r in sentiment.mood_change(found).collect()] == [("T1", MONDAY, 4, 1, 5, 6.0)]


def test_answer_times_lie_between_answers(spark):
    """Made-up questions that bo answers after 10, 20, 40 and 80 seconds."""
    values = []
    for i, wait in enumerate((10, 20, 40, 80)):
        values += [flat(epoch(1000 * i), "ask", "?", channel=f"C{i}"), flat(epoch(1000 * i + wait), "bo", "!", channel=f"C{i}")]
    rows = highlights.response_time_by_user(_messages(spark, values)).collect()
    assert [(r.team_id, r.week_start, r.user_name, r.answered) for r in rows] == [("T1", MONDAY, "bo", 4)]
    assert (rows[0].p50_s, rows[0].p90_s) == (30.0, pytest.approx(68.0))


def test_digest_of_a_channel_day(spark):
    """Figures, top messages and shared things of one day; the next day has nothing to show."""
    values = [
        flat(epoch(1), "a", "great https://one.example"),
        flat(epoch(2), "a", None, reactions=[{"name": "tada", "count": 9}], files=[{"name": "plan", "kind": "pdf"}]),
        flat(epoch(DAY), "b", "slow", channel_name="renamed"),
    ]
    lexicon = sentiment.lexicon_load(lexicon_lines(spark))
    first, second = highlights.channel_digest(_messages(spark, values), lexicon, k=1).orderBy("day").collect()
    ids = [epoch(i) for i in (1, 2, DAY)]
    assert tuple(first)[:6] == ("C1", MONDAY, "general", 2, 1, 3)
    assert [tuple(m) for m in first.top_messages] == [(1, ids[1], "a", 18, None)]
    assert [tuple(a) for a in first.artefacts] == [(ids[1], 1, "a", "pdf", "plan"), (ids[0], 1, "a", "link", "https://one.example")]
    assert tuple(second)[2:6] == ("renamed", 1, 1, -1)
    assert [tuple(m) for m in second.top_messages] == [(1, ids[2], "b", 1, "slow")] and second.artefacts == []
