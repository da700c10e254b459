"""Builders of small input frames for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from chatpulse.sources.tables import FEED_SCHEMA, LEXICON_LINES_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# A small lexicon made up for the tests.
TEST_LEXICON = [
    ("great", 3),
    ("nice", 2),
    ("thanks", 2),
    ("smile", 1),
    ("slow", -1),
    ("cry", -1),
    ("broken", -3),
    ("well-done", 3),
    ("not nice", -2),
    (":smile:", 2),
    (":cry:", -2),
    (":ship_it:", 2),
]


def lexicon_lines(spark: SparkSession, entries=TEST_LEXICON) -> DataFrame:
    rows = [(i + 1, f"{t}\t{s}") for i, (t, s) in enumerate(entries)]
    return spark.createDataFrame(rows, LEXICON_LINES_SCHEMA)


def flat(ts: str, user: str | None, text: str | None, channel: str = "C1", team: str = "T1", **extra) -> str:
    """A flat webhook payload (made-up values, including a fake token)."""
    body = {
        "timestamp": ts,
        "channel_name": "general",
        "service_id": "1",
        "team_domain": "example",
        "text": text,
        "token": "FAKE-TOKEN",
        "Content-Type": "application/x-www-form-urlencoded",
        "team_id": team,
        "channel_id": channel,
    }
    if user is not None:
        body["user_name"] = user
        body["user_id"] = "U" + user
    if text is None:
        body.pop("text")
    body.update(extra)
    return json.dumps(body)


def feed(spark: SparkSession, values, start: dt.datetime = T0, step_s: float = 1.0) -> DataFrame:
    """Feed records in arrival order: one partition, offsets 0.., arrivals `step_s` apart."""
    rows = [
        (None, v, "chat", 0, i, start + dt.timedelta(seconds=step_s * i)) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def epoch(seconds_after_t0: float) -> str:
    return f"{T0.timestamp() + seconds_after_t0:.6f}"
