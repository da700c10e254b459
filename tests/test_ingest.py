"""Feed ingestion: wire forms, validation, rejects and de-duplication."""

from __future__ import annotations

import datetime as dt

from helpers import T0, feed, flat

from chatpulse.operators import ingest


def _by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_four_wire_forms_and_rejects(spark):
    values = [
        flat("1704067201.00001", "ada", "nice"),
        '{"headers":{"timestamp":1704067201.000010,"user_name":"ada","channel_id":"C2"},"body":[]}',
        "{ headers:{timestamp=1704067202.000001, user_name=bo, text=hi, all a=b, channel_id=C1} body: }",
        '"timestamp=1704067203.000001","user_name=cy","channel_id=C1"',
        flat("soon", "ada", "x"),
        flat("1704067204.000001", None, "x"),
        "garbage",
        "",
        None,
        '{"timestamp": "1704067205.000001", "user_name": "dee"}',
        flat("1704067206.1234567", "ada", "seven decimals"),
        flat("1704067207", "ada", "whole seconds"),
        '{"timestamp": "1704067208.5", "user_name": "ed", "channel_id": "C1", "text": "x"',
    ]
    checked = _by_offset(ingest.checked_records(feed(spark, values)))
    assert [checked[i]["form"] for i in range(4)] == ["json", "envelope", "dump", "pairs"]
    assert checked[0]["msg_id"] == "1704067201.000010"
    assert checked[0]["day"] == dt.date(2024, 1, 1)
    assert checked[0]["ts"] == dt.datetime(2024, 1, 1, 0, 0, 1, 10)
    assert checked[1]["msg_id"] == "1704067201.000010" and checked[1]["text"] is None
    assert checked[2]["text"] == "hi, all a=b"
    assert checked[3]["user_name"] == "cy" and checked[3]["text"] is None
    reasons = {i: checked[i]["reason"] for i in checked}
    assert reasons[0] is None and reasons[1] is None and reasons[2] is None and reasons[3] is None
    assert reasons[4] == "bad_timestamp"
    assert reasons[5] == "no_user"
    assert reasons[6] == reasons[7] == reasons[8] == "unparsable"
    assert reasons[9] == "no_channel"
    assert reasons[10] == "bad_timestamp"
    assert reasons[11] is None and checked[11]["msg_id"] == "1704067207.000000"
    assert reasons[12] == "unparsable"


def test_token_is_dropped_and_columns_fixed(spark):
    msgs = ingest.feed_messages(feed(spark, [flat("1704067201.5", "ada", "hi")]))
    assert msgs.columns == ingest.MESSAGE_COLUMNS
    assert "token" not in msgs.columns
    row = msgs.collect()[0]
    assert row["service_id"] == 1 and row["msg_id"] == "1704067201.500000"


def test_redelivery_keeps_first_arrival(spark):
    first = flat("1704067201.5", "ada", "first copy")
    again = flat("1704067201.5", "ada", "second copy")
    other_channel = flat("1704067201.5", "ada", "other", channel="C9")
    msgs = ingest.feed_messages(feed(spark, [first, again, other_channel])).collect()
    assert len(msgs) == 2
    texts = {r["channel_id"]: r["text"] for r in msgs}
    assert texts == {"C1": "first copy", "C9": "other"}


def test_accepted_rejects_and_repeats_cover_input(spark):
    values = [flat(f"17040672{i:02d}.5", "ada", "x") for i in range(10)]
    values += values[:3] + ["junk", None]
    f = feed(spark, values)
    n_msgs = ingest.feed_messages(f).count()
    n_rej = ingest.feed_rejects(f).count()
    report = ingest.ingest_quality_report(f).collect()
    assert n_msgs == 10 and n_rej == 2
    assert sum(r["accepted"] for r in report) == n_msgs
    assert sum(r["repeats"] for r in report) == 3
    assert sum(r["records"] for r in report) == len(values)


def test_dump_text_with_commas_and_unicode(spark):
    dump = (
        "{ headers:{timestamp=1704067202.000001, channel_name=dev, user_name=zoë, "
        "text=a, b = c, café ☕, token=FAKE, user_id=U1, team_id=T1, channel_id=C1} body: }"
    )
    row = ingest.checked_records(feed(spark, [dump])).collect()[0]
    assert row["text"] == "a, b = c, café ☕"
    assert row["user_name"] == "zoë" and row["channel_id"] == "C1" and row["reason"] is None


def test_message_day_key_time_zone(spark):
    late_evening = f"{(T0 + dt.timedelta(hours=23, minutes=30)).timestamp():.6f}"
    msgs = ingest.feed_messages(feed(spark, [flat(late_evening, "ada", "x")]))
    utc = ingest.message_day_key(msgs, "UTC").collect()[0]
    tokyo = ingest.message_day_key(msgs, "Asia/Tokyo").collect()[0]
    assert utc["day_key"] == "2024-01-01" and tokyo["day_key"] == "2024-01-02"


def test_normalize_text(spark):
    msgs = ingest.feed_messages(feed(spark, [flat("1704067201.5", "ada", "Größe\tcafé ok")]))
    row = ingest.normalize_text(msgs).collect()[0]
    assert row["ascii_text"] == "Gre\tcaf ok"
    assert row["upper_text"] == "GRÖSSE\tCAFÉ OK"


def test_nested_timestamps_do_not_stand_in(spark):
    """Made-up payloads whose own time is a bare number behind another timestamp."""
    own = "1704067201.000010"
    values = [
        '{"edited":{"timestamp":9},"timestamp":%s,"user_name":"a","channel_id":"C"}' % own,
        '{"edited":{"timestamp":"9"},"timestamp":%s,"user_name":"b","channel_id":"C"}' % own,
        '{"timestamp":7,"headers":{"edited":{"timestamp":9},"timestamp":%s,"user_name":"c","channel_id":"C"}}' % own,
        '{"edited":{"timestamp":%s},"user_name":"d","channel_id":"C"}' % own,
    ]
    parsed = ingest.parse_records(feed(spark, values)).orderBy("offset").collect()
    assert [r.msg_id for r in parsed] == [own, own, own, None]
