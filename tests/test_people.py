"""Influence against a direct solution, and missed messages worked out by hand.  All chats are made up."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import epoch, feed, flat, lexicon_lines

from chatpulse.operators import ingest, people, sentiment


def test_influence_solves_the_equations(spark):
    values = [
        flat(epoch(0), "ann", "<@Ubob> and <@Ubob|bob>, see <@Ucy|the boss> <@Uann>"),  # one link each, none to oneself
        flat(epoch(10), "bob", "yes"),  # answers ann
        flat(epoch(11), "bob", None),
        flat(epoch(20), "dan", "<@Ucy", user_id=""),  # unknown person and a broken mention
        flat(epoch(5), "eve", "<@Ufay>", channel="C2", team=None),
    ]
    rows = people.user_influence(ingest.feed_messages(feed(spark, values))).collect()
    found = {(r.team_id, r.user_id): (r.received, r.given, r.influence) for r in rows}
    # ann turns to bob and cy, bob to ann; cy turns to nobody, so cy's part is spread over all three.
    hands_on = np.array([[0, 1, 1 / 3], [1 / 2, 0, 1 / 3], [1 / 2, 0, 1 / 3]])
    ann, bob, cy = np.linalg.solve(np.eye(3) - 0.85 * hands_on, np.full(3, 0.05))
    eve, fay = np.linalg.solve(np.eye(2) - 0.85 * np.array([[0, 1 / 2], [1, 1 / 2]]), np.full(2, 0.075))
    want = {
        ("T1", "Uann"): (1, 2, ann), ("T1", "Ubob"): (1, 1, bob), ("T1", "Ucy"): (1, 0, cy),
        (None, "Ueve"): (0, 1, eve), (None, "Ufay"): (1, 0, fay),
    }
    assert found.keys() == want.keys()
    for key, row in want.items():
        assert found[key] == pytest.approx(row, abs=1e-9)


def test_links_need_the_messages_only_once(spark, workdir):
    feed(spark, [flat(epoch(0), "ann", "<@Ucy>"), flat(epoch(10), "bob", "yes")]).write.parquet(workdir + "/feed")
    links = people.attention_links(ingest.feed_messages(spark.read.parquet(workdir + "/feed")))
    assert links.inputFiles() == []  # all that is left to do starts from stored rows, not from the feed
    assert sorted((r.source, r.target, r.links) for r in links.collect()) == [("Uann", "Ucy", 1), ("Ubob", "Uann", 1)]


def test_nobody_links_to_anybody(spark):
    assert people.user_influence(ingest.feed_messages(feed(spark, [flat(epoch(0), "ann", "hello")]))).count() == 0


def test_missed_messages_across_buckets(spark):
    values = [
        flat(epoch(0), "ann", "hello"),
        flat(epoch(4000), "bob", "great <@Uann>"),  # 3 for its mood
        flat(epoch(8000), "bob", "nice <@Uann|ann> <@Uann>"),  # 2, and 3 for a quick answer
        flat(epoch(8001), "cy", "broken", user_id=""),  # 3, and 3 for a quick answer
        flat(epoch(8002), "bob", "great"),
    ]
    lexicon = sentiment.lexicon_load(lexicon_lines(spark))
    rows = people.member_catchup(ingest.feed_messages(feed(spark, values)), lexicon, k=2).collect()
    found = {r.user_id: (r.missed, r.mentions, [(m.rank, m.user_name, m.importance) for m in r.top_missed]) for r in rows}
    assert found["Ubob"] == (0, 0, [])
    assert found["Uann"] == (4, 2, [(1, "cy", 6), (2, "bob", 5)])
    assert found.keys() == {"Uann", "Ubob"}
