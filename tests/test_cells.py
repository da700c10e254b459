"""Metrics store: scan dump, upsert, pivot to the daily series, cell-set round trips."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from chatpulse.operators import cells
from chatpulse.sources.tables import CELLSET_DOCS_SCHEMA, KPI_PUTS_SCHEMA, KPI_SCAN_SCHEMA


def _line(q, ts, v, row="T1/2024-01-07"):
    return json.dumps({"qualifier": q, "timestamp": str(ts), "value": v, "columnFamily": "tsa", "type": "Put", "row": row})


def test_scan_upsert_pivot(spark):
    scan = spark.createDataFrame(
        [
            ("T1/2024-01-07", "\n".join([
                _line("totalMsgs", 10, "5"), _line("totalMsgs", 20, " 7 "), _line("uniqueUsers", 10, "n/a"),
                _line("latestTimestamp", 10, "2024-01-07T22:35:30:123Z"), "not json", _line("totalSentiment", "x", "1"), "",
            ])),
            ("T1/2024-1-8", _line("totalMsgs", 10, "9", row="T1/2024-1-8")),
        ],
        KPI_SCAN_SCHEMA,
    )
    scanned = cells.cell_scan(scan)
    assert scanned.count() == 5
    daily = {r["day"]: r for r in cells.cells_to_daily(scanned).collect()}
    d7 = daily[dt.date(2024, 1, 7)]
    assert d7["total_msgs"] == 7 and d7["unique_users"] is None and d7["total_sentiment"] is None
    assert d7["latest_ts"] == dt.datetime(2024, 1, 7, 22, 35, 30, 123000)
    assert daily[dt.date(2024, 1, 8)]["team_id"] == "T1"

    puts = spark.createDataFrame(
        [(1, "T1/2024-01-07", "tsa:uniqueUsers", "4", 30), (2, "T1/2024-01-07", "tsa:totalMsgs", "8", 20),
         (3, "T1/2024-01-07", "tsa:totalMsgs", "8", 20), (4, "T1/2024-01-09", "tsa:totalMsgs", "1", 5),
         (5, "T1/2024-01-09", "nocolon", "1", 5)],
        KPI_PUTS_SCHEMA,
    )
    once = cells.cell_upsert(scanned, puts)
    twice = cells.cell_upsert(once, puts)

    def as_set(df):
        return sorted(tuple(r) for r in df.collect())

    assert as_set(once) == as_set(twice)
    got = {(r["row_key"], r["qualifier"]): (r["version"], r["value"]) for r in once.collect()}
    assert got[("T1/2024-01-07", "totalMsgs")] == (20, "8")
    assert got[("T1/2024-01-07", "uniqueUsers")] == (30, "4")
    assert ("T1/2024-01-09", "totalMsgs") in got and len([k for k in got if k[1] == "nocolon"]) == 0

    lookup = {r["row_key"]: r["values"] for r in cells.cell_row_lookup(once, ["T1/2024-01-07", "nope"]).collect()}
    assert list(lookup) == ["T1/2024-01-07"] and lookup["T1/2024-01-07"]["totalMsgs"] == "8"


def test_cellset_round_trip_with_awkward_values(spark):
    # Values made up for the test: tabs, newlines, quotes, Unicode and a long text.
    values = ["tab\there", "line\nbreak", 'quote " and \\', "naïve ☕ 😀", "x" * 500, ""]
    rows = [("T1/2024-01-0%d" % (i + 1), "tsa", f"q{i}", 100 + i, v) for i, v in enumerate(values)]
    stored = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, value string")
    docs = cells.cellset_docs(stored)
    for d in docs.collect():
        assert "\n" not in d["doc"]
    back = cells.cellset_import(docs.select(F.col("row_key").alias("export_file"), F.col("doc").alias("body")))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_cellset_import_skips_bad_input(spark):
    good = {"Row": [{"key": "VDEvMjAyNC0wMS0wMQ==", "Cell": [
        {"column": "dHNhOnRvdGFsTXNncw==", "timestamp": 5, "$": "MTI="},
        {"column": "bm9jb2xvbg==", "timestamp": 6, "$": "MQ=="},
        {"column": "dHNhOnRvdGFsTXNncw==", "timestamp": 7, "$": "%%%"}]}]}
    docs = spark.createDataFrame([("a", json.dumps(good)), ("a", json.dumps(good)), ("b", "{not json")], CELLSET_DOCS_SCHEMA)
    out = sorted((tuple(r) for r in cells.cellset_import(docs).collect()), key=str)
    assert out == sorted([("T1/2024-01-01", None, "nocolon", 6, "1"), ("T1/2024-01-01", "tsa", "totalMsgs", 5, "12")], key=str)


def test_daily_as_cells_layout(spark):
    daily = spark.createDataFrame(
        [("T1", dt.date(2024, 1, 7), 3, 2, -1, dt.datetime(2024, 1, 7, 9, 5, 30, 123456))],
        "team_id string, day date, total_msgs long, unique_users long, total_sentiment long, latest_ts timestamp",
    )
    got = {r["qualifier"]: r["value"] for r in cells.daily_as_cells(daily, F.lit(1)).collect()}
    assert got == {"totalMsgs": "3", "uniqueUsers": "2", "totalSentiment": "-1",
                   "latestTimestamp": "2024-01-07T09:05:30:123Z"}
