"""History pages, TSV round trip, member names; landed JSON lines."""

from __future__ import annotations

import json

from chatpulse.operators import history
from chatpulse.sources.store import read_history_tsv, write_history_tsv
from chatpulse.sources.tables import HISTORY_PAGES_SCHEMA, MEMBERS_SCHEMA


def _page(page_id, channel, fetched, msgs):
    import datetime as dt

    return (page_id, channel, dt.datetime(2024, 4, 1, fetched), None, json.dumps({"ok": True, "messages": msgs, "has_more": False}))


def test_pages_dedup_names_and_tsv_round_trip(spark, workdir):
    m1 = {"type": "message", "user": "U1", "text": "old copy", "ts": "1704067201.000100"}
    m1_new = dict(m1, text="tab\there\nnew \"quoted\" naïve ☕", reactions=[{"name": "x", "count": 2}, {"name": "y", "count": 3}])
    bot = {"type": "message", "subtype": "bot_message", "username": "deploybot", "bot_id": "B1", "text": "", "ts": "1704067202.5"}
    stranger = {"type": "message", "user": "U9", "text": None, "ts": "1704067203"}
    pages = spark.createDataFrame(
        [_page(1, "C1", 1, [m1, bot]), _page(2, "C1", 2, [stranger, m1_new]), (3, "C1", None, None, "not json")],
        HISTORY_PAGES_SCHEMA,
    )
    hist = history.history_messages(pages)
    rows = {r["ts"]: r for r in hist.collect()}
    assert len(rows) == 3
    assert rows["1704067201.000100"]["text"] == m1_new["text"] and rows["1704067201.000100"]["reactions_total"] == 5
    assert rows["1704067202.5"]["user"] is None and rows["1704067202.5"]["bot_name"] == "deploybot"

    members = spark.createDataFrame([("U1", "T1", "ada", None, False, False, None)], MEMBERS_SCHEMA)
    named = {r["msg_id"]: r for r in history.history_named_messages(hist, members).collect()}
    assert named["1704067201.000100"]["user_name"] == "ada"
    assert named["1704067202.500000"]["user_name"] == "deploybot" and named["1704067202.500000"]["is_bot"]
    assert named["1704067203.000000"]["user_name"] == "U9" and not named["1704067203.000000"]["is_bot"]

    path = workdir + "/tsv"
    write_history_tsv(hist, path)
    back = sorted((tuple(r) for r in read_history_tsv(spark, path).collect()), key=repr)
    want = sorted((tuple(r) for r in hist.select("type", "user", "text", "ts").collect()), key=repr)
    assert back == want  # null user stays null, empty text stays empty


def test_archive_is_sql_queryable_and_rerunnable(spark, data_dir, workdir):
    from chatpulse.plans import history_jobs

    sf = data_dir + "/sf0.001"
    first = history_jobs.message_archive_job(spark, sf, workdir + "/archive", "chat_archive_test").count()
    again = history_jobs.message_archive_job(spark, sf, workdir + "/archive", "chat_archive_test")
    assert again.count() == first
    n = spark.sql("SELECT count(*) AS n FROM chat_archive_test WHERE source IN ('feed', 'history')").first()["n"]
    assert n == first
    keys = again.groupBy("channel_id", "msg_id").count().where("count > 1").count()
    assert keys == 0
