"""Payloads and texts at the edge of what the readers and writers accept (all made up)."""

from __future__ import annotations

import pytest
from helpers import T0, epoch, flat, lexicon_lines
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StructField, StructType

from chatpulse.operators import activity, ingest, sentiment
from chatpulse.sources import store
from chatpulse.sources.tables import FEED_SCHEMA


def _messages(spark, *values):
    rows = [(None, v, "chat", 0, k, T0) for k, v in enumerate(values)]
    return ingest.feed_messages(spark.createDataFrame(rows, FEED_SCHEMA)).collect()


def test_nested_timestamp_does_not_name_the_message(spark):
    value = flat(epoch(5), "a", "x").replace("{", '{"extra": {"timestamp": "9"}, ', 1)
    assert [r.msg_id for r in _messages(spark, value)] == [epoch(5)]
    envelope = (
        '{"timestamp": 9, "headers": {"timestamp": 1704067205.000100, "user_name": "a", "channel_id": "C1"}, "body": []}'
    )
    assert [r.msg_id for r in _messages(spark, envelope)] == ["1704067205.000100"]


def test_two_objects_in_one_value_are_no_message(spark):
    one, other = flat(epoch(1), "a", "x"), flat(epoch(2), "b", "y")
    assert _messages(spark, one + other, one + " , " + other) == []
    assert len(_messages(spark, flat(epoch(1), "a", "braces } , { in text"))) == 1


def test_history_tsv_keeps_every_line_end(spark, workdir):
    texts = ["a\rb", "a\r\nb", "a\nb", 'tab\tand "quote"', "", None]
    rows = [("message", "u", text, str(k)) for k, text in enumerate(texts)]
    store.write_history_tsv(spark.createDataFrame(rows, store.HISTORY_TSV_SCHEMA), workdir + "/tsv")
    back = store.read_history_tsv(spark, workdir + "/tsv").collect()
    assert {r.ts: r.text for r in back} == {str(k): text for k, text in enumerate(texts)}


def test_only_a_missing_path_reads_as_empty(spark, workdir):
    assert store.read_or_empty(spark, workdir + "/nothing", FEED_SCHEMA).count() == 0
    spark.range(1).write.parquet(workdir + "/table")
    twice = StructType([StructField("id", LongType()), StructField("id", LongType())])
    with pytest.raises(AnalysisException):
        store.read_or_empty(spark, workdir + "/table", twice)


def test_daily_metrics_sum_scores_without_a_sort(spark):
    rows = [(None, flat(epoch(k), "a", "great slow nice"), "chat", 0, k, T0) for k in range(3)]
    messages = ingest.feed_messages(spark.createDataFrame(rows, FEED_SCHEMA))
    columns = ["ts", "day", "team_id", "user_name"]
    daily = activity.daily_kpis(sentiment.score_measures(messages, sentiment.lexicon_load(lexicon_lines(spark)), columns))
    assert [(r.total_msgs, r.total_sentiment) for r in daily.collect()] == [(3, 12)]
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "posexplode" in plan and "SortAggregate" not in plan
