"""Response times against a brute-force reading, rankings, timeline and artefacts."""

from __future__ import annotations

import random

import pytest
from helpers import epoch, feed, flat, lexicon_lines

from chatpulse.operators import highlights, ingest, sentiment


def _brute_force(rows, horizon_s):
    """rows: (channel, msg_id, seconds, user).  The first later message by another user."""
    out = {}
    for ch in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == ch), key=lambda r: (r[2], r[1]))
        for i, (c, m, t, u) in enumerate(seq):
            ans = next(((t2, u2) for (_, _, t2, u2) in seq[i + 1:] if u2 != u), None)
            if ans and ans[0] - t <= horizon_s:
                out[(c, m)] = (round(ans[0] - t, 6), ans[1])
            else:
                out[(c, m)] = (None, None)
    return out


@pytest.mark.parametrize(
    "bucket, stickiness", [("15 minutes", 0.0), ("7 minutes", 0.0), ("1 hour", 0.8), ("3 days", 0.0), ("2 minutes", 0.9)]
)
def test_time_to_response_matches_brute_force(spark, bucket, stickiness):
    rnd = random.Random(5)
    rows, values, t, user = [], [], 0.0, "a"
    for i in range(300):
        t += rnd.choice([1, 30, 200, 900, 4000]) + rnd.random()
        ch = rnd.choice(["C1", "C1", "C1", "C2"])
        # Long runs by one user make answers cross several buckets.
        user = user if rnd.random() < stickiness else rnd.choice(["a", "a", "b", "c"])
        ts = epoch(t)
        values.append(flat(ts, user, "x", channel=ch))
        rows.append((ch, ts, float(ts) - float(epoch(0)), user))
    msgs = ingest.feed_messages(feed(spark, values))
    got = {
        (r["channel_id"], r["msg_id"]): (None if r["response_s"] is None else round(r["response_s"], 6), r["responder"])
        for r in highlights.time_to_response(msgs, "30 minutes", bucket).collect()
    }
    want = _brute_force(rows, 1800)
    assert got.keys() == want.keys()
    for k, (s, u) in want.items():
        gs, gu = got[k]
        assert gu == u, k
        assert (gs is None and s is None) or abs(gs - s) < 1e-5, k


def test_reactions_ranking_timeline_and_artefacts(spark):
    values = [
        flat(epoch(0), "ada", "great work https://x.test/a.png|label and http://y.test/b>",
             reactions=[{"name": "thumbsup", "count": 2}, {"name": "tada", "count": None}, {"name": "thumbsup", "count": 1}],
             files=[{"name": "a.txt", "kind": "snippet"}]),
        flat(epoch(60), "bo", "thanks :smile:"),
        flat(epoch(120), "ada", "  <@U1|ada> has joined the channel  "),
        flat(epoch(86400), "cy", "broken :cry:"),
    ]
    msgs = ingest.feed_messages(feed(spark, values))
    rc = {r["msg_id"]: (r["reactions_total"], r["reaction_kinds"]) for r in highlights.reaction_counts(msgs).collect()}
    assert rc[epoch(0)] == (3, 2) and rc[epoch(60)] == (0, 0)

    lex = sentiment.lexicon_load(lexicon_lines(spark))
    top = highlights.important_messages(msgs, lex, k=2).collect()
    day1 = sorted((r for r in top if r["day"].day == 1), key=lambda r: r["rank"])
    assert [r["msg_id"] for r in day1] == [epoch(0), epoch(60)]
    assert day1[0]["importance"] == 2 * 3 + 3 + 3

    scored = sentiment.score_messages(msgs, lex, emoji=True)
    tl = {r["msg_id"]: r for r in highlights.message_timeline(scored, "2024-01-02").collect()}
    assert tl[epoch(120)]["badge"] == "info" and tl[epoch(86400)]["badge"] == "down"
    assert tl[epoch(86400)]["day_label"] == "Today" and tl[epoch(0)]["day_label"] == "Yesterday"
    assert tl[epoch(60)]["hhmm"] == "00:01" and tl[epoch(120)]["seq"] == 3

    art = sorted(highlights.artefact_gallery(msgs).collect(), key=lambda r: r["ordinal"])
    assert [(r["kind"], r["name"]) for r in art] == [
        ("snippet", "a.txt"), ("link", "https://x.test/a.png"), ("link", "http://y.test/b")]


def test_clusters_assign_each_message_once(spark):
    texts = ["deploy failed again", "deploy failed", "lunch today?", "lunch plans today", "great release", None]
    msgs = ingest.feed_messages(feed(spark, [flat(epoch(i), "a", t) for i, t in enumerate(texts)]))
    out = highlights.message_clusters(msgs, k=3).collect()
    assert len(out) == len(texts)
    assert all(0 <= r["cluster"] < 3 for r in out)


def test_position_in_day_matches_row_number(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rnd = random.Random(9)
    values, t = [], 0.0
    for i in range(400):
        t += rnd.choice([1, 20, 300, 5000]) + rnd.random()
        values.append(flat(epoch(t), "a", "x", channel=rnd.choice(["C1", "C1", "C2"])))
    msgs = ingest.feed_messages(feed(spark, values)).select("channel_id", "msg_id", "day", "ts")
    got = highlights.with_position_in_day(msgs, "1 minute")
    want = msgs.withColumn(
        "seq", F.row_number().over(Window.partitionBy("channel_id", "day").orderBy("ts", "msg_id"))
    )

    def key(df):
        return sorted(map(tuple, df.select("channel_id", "msg_id", "seq").collect()))

    assert key(got) == key(want)
