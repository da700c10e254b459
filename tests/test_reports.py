"""Dashboard reports on a short daily series."""

from __future__ import annotations

import datetime as dt

import pytest
from chatpulse.plans import report_jobs

# Five daily rows: messages, users, sentiment.
FIVE = [
    (dt.date(2024, 2, 1), 40, 7, 12),
    (dt.date(2024, 2, 2), 30, 4, -6),
    (dt.date(2024, 2, 3), 33, 5, 30),
    (dt.date(2024, 2, 4), 44, 9, 21),
    (dt.date(2024, 2, 5), 11, 2, 5),
]
COLS = ["team_id", "day", "total_msgs", "unique_users", "total_sentiment", "latest_ts"]


def _daily(spark, rows, team="T1"):
    return spark.createDataFrame(
        [(team, d, m, u, s, dt.datetime.combine(d, dt.time(9, 5, 30))) for d, m, u, s in rows], COLS
    )


def test_reports_from_the_stored_table(spark, data_dir, workdir):
    tables, stored = data_dir + "/sf0.001", workdir + "/daily"
    assert report_jobs.store_daily_kpis(spark, tables, stored).count() > 0
    for report in (
        report_jobs.day_over_day,
        report_jobs.week_vs_week_series,
        report_jobs.week_over_week_users,
        report_jobs.sentiment_mtd_avg,
        report_jobs.sentiment_wtd_avg,
        report_jobs.latest_day_summary,
        report_jobs.last_n_days,
        report_jobs.sentiment_trend,
    ):
        served = report(spark, tables_dir="", stored=stored)
        assert sorted(map(str, served.collect())) == sorted(map(str, report(spark, tables).collect()))
