"""Channel streams: the same result whatever the batches, arrival order, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from helpers import T0, epoch, flat, lexicon_lines
from chatpulse.sources.tables import FEED_SCHEMA, LANDING_LINES_SCHEMA
from chatpulse.streaming import jobs

DAY = 86400


def _land(spark, folder: str, values: list, start: int = 0) -> None:
    rows = [(None, v, "chat", 0, start + i, T0 + dt.timedelta(seconds=start + i)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def _rows(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def _tables(spark, workdir: str) -> str:
    lexicon_lines(spark).coalesce(1).write.parquet(workdir + "/tables/lexicon_lines.parquet")
    return workdir + "/tables"


def test_closed_windows_stand_once(spark, workdir):
    """A window is published when ten minutes have passed, and later messages do not change it."""
    feed, work = workdir + "/feed", workdir + "/w"

    def at(seconds):
        return (T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=None)

    def run():
        return sorted(map(tuple, jobs.activity_stream_job(spark, workdir, work=work, feed_folder=feed).collect()))

    _land(spark, feed, [flat(epoch(1), "a", "x"), flat(epoch(2), "b", "x"), flat(epoch(500), "a", "x")])
    opened = [(at(0), at(15), 2, 2, at(2)), (at(495), at(510), 1, 1, at(500))]
    assert run() == opened and jobs.closed_windows(spark, work).count() == 0
    _land(spark, feed, [flat(epoch(3), "c", "in time"), flat(epoch(700), "a", "x"), "rejected"], 10)
    first = (at(0), at(15), 3, 3, at(3))
    assert run() == [first, opened[1], (at(690), at(705), 1, 1, at(700))]
    assert _rows(jobs.closed_windows(spark, work)) == [first]
    _land(spark, feed, [flat(epoch(4), "d", "too late"), flat(epoch(501), "d", "in time")], 20)
    assert run() == [first, (at(495), at(510), 2, 2, at(501)), (at(690), at(705), 1, 1, at(700))]
    assert run()[0] == first and _rows(jobs.closed_windows(spark, work)) == [first]


def test_carriage_returns_do_not_end_a_landed_line(spark, workdir, monkeypatch):
    monkeypatch.setattr(jobs, "LANDING_GLOB", "*.parquet")
    rows = [("2024-01-01/a", 1, "a\rb"), ("2024-01-01/a", 2, ""), ("2024-01-01/a", 3, "c")]
    spark.createDataFrame(rows, LANDING_LINES_SCHEMA).write.parquet(workdir + "/landing")
    lines = jobs.text_batch_sink(spark, workdir + "/landing", work=workdir + "/w").collect()
    assert sorted(r.line for r in lines) == ["", "a\rb", "c"]
