"""Streams equal batch results, survive restarts and replays, and follow the window cases."""

from __future__ import annotations

import datetime as dt
import os
import time

from helpers import T0, epoch, flat, lexicon_lines
from pyspark.sql import functions as F
from chatpulse.sources.tables import FEED_SCHEMA, LANDING_LINES_SCHEMA
from chatpulse.streaming import jobs


def _land(spark, folder, batches, start=T0):
    """Write feed records as one Parquet file per batch, in order (distinct file times)."""
    offset = 0
    for values in batches:
        rows = []
        for v in values:
            rows.append((None, v, "chat", 0, offset, start + dt.timedelta(seconds=offset)))
            offset += 1
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def _tables(spark, workdir):
    """A tables folder with only the lexicon (the feed comes from a landing folder)."""
    tables = workdir + "/tables"
    lexicon_lines(spark).coalesce(1).write.parquet(tables + "/lexicon_lines.parquet")
    return tables


SIX = [(1, "a"), (4, "b"), (9, "a"), (15, "c"), (21, "a"), (29, "a")]


def test_sliding_windows_on_time(spark, workdir):
    _land(spark, workdir + "/feed", [[flat(epoch(s), u, "x") for s, u in SIX]])
    counts = jobs.sliding_message_count(spark, workdir, work=workdir + "/w1", feed_folder=workdir + "/feed")
    users = jobs.sliding_active_users(spark, workdir, work=workdir + "/w2", feed_folder=workdir + "/feed")

    def start(s):
        return (T0 + dt.timedelta(seconds=s)).replace(tzinfo=None)

    assert {r["window_start"]: r["messages"] for r in counts.collect()} == {
        start(-10): 3, start(0): 4, start(10): 3, start(20): 2}
    assert {r["window_start"]: r["users"] for r in users.collect()} == {
        start(-10): 2, start(0): 3, start(10): 2, start(20): 1}


def test_tumbling_stream_with_late_and_repeated_rows(spark, workdir):
    first = [flat(epoch(s), u, "x") for s, u in SIX]
    later = [flat(epoch(3600 + s), u, "y") for s, u in SIX]
    late = [flat(epoch(2), "z", "late"), first[0]]  # a late message and a redelivery
    _land(spark, workdir + "/feed", [first, later, late])
    out = jobs.stream_activity(spark, workdir, work=workdir + "/w", feed_folder=workdir + "/feed").collect()
    rows = {r["window_start"]: r for r in out}
    assert len(rows) == 4  # each window written once
    w0 = rows[(T0).replace(tzinfo=None)]
    assert w0["messages"] in (3, 4) and w0["users"] in (2, 3)
    again = jobs.stream_activity(spark, workdir, work=workdir + "/w", feed_folder=workdir + "/feed")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, out))


def _at(seconds: int) -> dt.datetime:
    return (T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def test_early_messages_count_and_restart_changes_nothing(spark, workdir):
    """A message stamped two hours ahead counts, and so does what arrives after it in time."""
    feed = workdir + "/feed"
    _land(spark, feed, [[flat(epoch(1), "a", "x"), flat(epoch(2), "b", "x"), flat(epoch(7200), "a", "early")]])

    def rows(job, name, **options):
        return sorted(tuple(r) for r in job(spark, workdir, work=f"{workdir}/{name}", feed_folder=feed, **options).collect())

    everything = [(_at(0), _at(15), 2, 2, _at(2)), (_at(7200), _at(7215), 1, 1, _at(7200))]
    assert rows(jobs.stream_activity, "tumbling") == everything
    assert rows(jobs.stream_activity, "tumbling") == everything  # a restart without new data
    assert rows(jobs.activity_stream_job, "job") == everything
    assert rows(jobs.stream_active_users_approx, "approximate") == [(_at(0), _at(3600), 2), (_at(7200), _at(10800), 1)]
    assert rows(jobs.sliding_user_counts, "users") == [
        (_at(-10), _at(10), "a", 1), (_at(-10), _at(10), "b", 1), (_at(0), _at(20), "a", 1), (_at(0), _at(20), "b", 1),
        (_at(7190), _at(7210), "a", 1), (_at(7200), _at(7220), "a", 1)]
    assert rows(jobs.sliding_latest_time, "latest") == [
        (_at(-10), _at(10), _at(2)), (_at(0), _at(20), _at(2)), (_at(7190), _at(7210), _at(7200)), (_at(7200), _at(7220), _at(7200))]
    # New messages of an open window, a redelivery and a late one arrive before the next start.
    _land(spark, feed, [[flat(epoch(7201), "c", "x"), flat(epoch(7200), "a", "early"), flat(epoch(3), "z", "late")]])
    assert rows(jobs.stream_activity, "tumbling") == [everything[0], (_at(7200), _at(7215), 2, 2, _at(7201))]


def test_learned_stream_without_saved_state(spark, workdir):
    tables = _tables(spark, workdir)
    _land(spark, workdir + "/feed", [[flat(epoch(1), "a", "great rollout")], [flat(epoch(2), "b", "slow rollout!")]])
    learned = jobs.learned_lexicon_stream_job(spark, tables, work=workdir + "/l", feed_folder=workdir + "/feed")
    assert sorted(tuple(r) for r in learned.collect()) == [("rollout", 3, 1, 3.0), ("rollout!", -1, 1, -1.0)]


def test_streams_read_a_table_that_is_a_folder_of_files(spark, workdir):
    _land(spark, workdir + "/feed_records.parquet", [[flat(epoch(1), "a", "x"), flat(epoch(2), "b", "x")], [flat(epoch(3), "a", "x")]])
    lines = spark.createDataFrame([("2024-01-01/a", n, f"line {n}") for n in range(4)], LANDING_LINES_SCHEMA)
    lines.repartition(2).write.parquet(workdir + "/landing_lines.parquet")
    lines.withColumn("line", F.lit("of another table")).write.parquet(workdir + "/old_landing_lines.parquet")
    assert sorted(r.line for r in jobs.text_batch_sink(spark, workdir).collect()) == [f"line {n}" for n in range(4)]
    counted = jobs.stream_activity(spark, workdir, "1 hour").collect()
    assert [(r.messages, r.users) for r in counted] == [(3, 2)]


def test_landed_object_without_a_channel_counts_once(spark, workdir, monkeypatch):
    monkeypatch.setattr(jobs, "LANDING_GLOB", "*.parquet")
    line = '{"ts": "1704067200.000100", "user": "a", "text": "hello"}'
    for name in ("2024-01-01/a", "2024-01-01/b"):
        rows = spark.createDataFrame([(name, 1, line)], LANDING_LINES_SCHEMA).coalesce(1)
        rows.write.mode("append").parquet(workdir + "/landing")
        time.sleep(1.1)
    out = jobs.landing_folder_stream(spark, workdir + "/landing", work=workdir + "/landed").collect()
    assert [(r.channel_name, r.msg_id, r.text) for r in out] == [(None, "1704067200.000100", "hello")]
