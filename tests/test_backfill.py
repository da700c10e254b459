"""Correction of stored daily metrics with messages from the history; all messages are made up."""

from __future__ import annotations

import datetime as dt

from helpers import epoch, feed, flat
from pyspark.sql import functions as F

from chatpulse.operators import backfill, cells, history, ingest
from chatpulse.plans import history_jobs

NAMED = "channel_id string, msg_id string, ts_utc timestamp, user_id string, user_name string, is_bot boolean, text string"
DAILY = "team_id string, day date, total_msgs long, unique_users long, total_sentiment long, latest_ts timestamp"
DAY = dt.date(2024, 1, 1)


def _past(second: int, micro: int, user: str | None, text: str | None, channel: str = "C1") -> tuple:
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    stamp = f"{int(start.timestamp()) + second}.{micro:06d}"
    when = start + dt.timedelta(seconds=second, microseconds=micro)
    return channel, stamp, when, user and f"U{user}", user, False, text


def test_messages_missing_from_the_feed_are_recovered_once(spark):
    messages = ingest.feed_messages(
        feed(
            spark,
            [
                flat(epoch(1), "ann", "one"),
                flat(epoch(2), "bob", None),
                flat(epoch(3), "cy", "moved", channel="C2", team="T1"),
                flat(epoch(4), "cy", "moved", channel="C2", team="T2"),
            ],
        )
    )
    assert {r.msg_id[-7:] for r in messages.collect()} == {".000000"}
    past = [
        _past(1, 250, "ann", "one"),  # delivered, with whole seconds only
        _past(2, 9, "bob", None),  # the same without text
        _past(1, 300, "ann", "other"),  # lost; ann is known that day
        _past(9, 0, "dee", "late"),  # lost; dee is new
        _past(8, 1, "eve", "x", channel="C2"),  # lost; the channel belongs to T2 by now
        _past(8, 1, "eve", "x", channel="C3"),  # no team is known
    ]
    rows = history.archive_rows(messages, spark.createDataFrame(past, NAMED))
    complete = backfill.complete_messages(messages, rows)
    found = sorted((r.team_id, r.text or "", r.user_name or "") for r in complete.collect())
    assert found == [
        ("T1", "", "bob"), ("T1", "late", "dee"), ("T1", "moved", "cy"), ("T1", "one", "ann"), ("T1", "other", ""),
        ("T2", "moved", "cy"), ("T2", "x", "eve"),
    ]


def test_corrections_win_over_every_stored_version(spark):
    latest = dt.datetime(2024, 1, 1, 9, tzinfo=dt.timezone.utc)
    right = spark.createDataFrame([("T1", DAY, 5, 2, -1, latest)], DAILY)
    same = cells.daily_as_cells(right, F.lit(3)).where("qualifier in ('latestTimestamp', 'totalSentiment')")
    odd = [
        ("T1/2024-1-1", "tsa", "totalMsgs", 90, "4"),  # newest, under the other way to write the date
        ("T1/2024-01-01", "tsa", "totalMsgs", 7, "5"),
        ("T1/2024-01-01", "tsa", "uniqueUsers", 7, "many"),
        ("T1/2023-12-31", "tsa", "totalMsgs", 7, "8"),  # a day without messages stays
    ]
    stored = spark.createDataFrame(odd, "row_key string, family string, qualifier string, version long, value string").unionByName(same)
    changes = backfill.changed_cells(stored, right)
    assert sorted(tuple(r)[:4] for r in changes.collect()) == [
        ("T1/2024-01-01", "totalMsgs", "4", "5"),
        ("T1/2024-01-01", "uniqueUsers", None, "2"),
    ]
    after = stored.unionByName(backfill.corrections_as_cells(changes))
    assert backfill.changed_cells(after, right).count() == 0
    assert cells.cells_to_daily(after).where("day = '2023-12-31'").first().total_msgs == 8
    assert backfill.changed_cells(stored.limit(0), right).count() == 4


def test_running_again_changes_nothing(spark, data_dir, workdir):
    tables, store = f"{data_dir}/sf0.001", f"{workdir}/cells"
    first = history_jobs.kpi_backfill_job(spark, tables, store)
    assert first.count() > 0
    assert first.select("row_key", "qualifier").distinct().count() == first.count()
    assert history_jobs.kpi_backfill_job(spark, tables, store).count() == 0
