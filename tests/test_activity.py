"""Bucketed activity, daily metrics and the incremental daily merge."""

from __future__ import annotations

import datetime as dt

from helpers import T0, epoch, feed, flat, lexicon_lines

from chatpulse.operators import activity, ingest, sentiment

# Six messages as (seconds after 2024-01-01 00:00:00 UTC, user).
SIX = [(1, "a"), (4, "b"), (9, "a"), (15, "c"), (21, "a"), (29, "a")]


def _six(spark):
    return ingest.feed_messages(feed(spark, [flat(epoch(s), u, "x") for s, u in SIX]))


def _at(seconds: int) -> dt.datetime:
    return (T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def test_tumbling_buckets(spark):
    m = _six(spark)
    counts = {r["window_start"]: r["messages"] for r in activity.message_count(m).collect()}
    users = {r["window_start"]: r["users"] for r in activity.active_users(m).collect()}
    latest = {r["window_start"]: r["latest_ts"] for r in activity.latest_message_time(m).collect()}
    assert counts == {_at(0): 3, _at(15): 3}
    assert users == {_at(0): 2, _at(15): 2}
    assert latest == {_at(0): _at(9), _at(15): _at(29)}
    per_user = {(r["window_start"], r["user_name"]): r["messages"] for r in activity.messages_per_user(m).collect()}
    assert per_user == {(_at(0), "a"): 2, (_at(0), "b"): 1, (_at(15), "c"): 1, (_at(15), "a"): 2}
    union = {(r["window_start"], r["metric"]): r["value"] for r in activity.activity_metrics_union(m).collect()}
    assert union[(_at(15), "messages")] == 3 and union[(_at(15), "users")] == 2
    assert union[(_at(15), "latest")] == int((T0.timestamp() + 29) * 1_000_000)


def _scored(spark, values):
    lex = sentiment.lexicon_load(lexicon_lines(spark))
    return sentiment.score_messages(ingest.feed_messages(feed(spark, values)), lex)


def test_daily_kpis_and_null_team(spark):
    day = 86400
    values = [
        flat(epoch(10), "ada", "great", team="T1"),
        flat(epoch(20), "Ada", "slow", team="T1"),
        flat(epoch(30), "ada", "nice", team="T1"),
        flat(epoch(day + 5), "bo", "broken", team="T1"),
        flat(epoch(40), "cy", "x", team=None),
    ]
    rows = {(r["team_id"], r["day"]): r for r in activity.daily_kpis(_scored(spark, values)).collect()}
    d1 = rows[("T1", dt.date(2024, 1, 1))]
    assert (d1["total_msgs"], d1["unique_users"], d1["total_sentiment"]) == (3, 2, 4)
    assert d1["latest_ts"] == _at(30)
    assert rows[("T1", dt.date(2024, 1, 2))]["total_sentiment"] == -3
    assert rows[(None, dt.date(2024, 1, 1))]["total_msgs"] == 1


def test_merge_equals_full_recompute(spark):
    values = [flat(epoch(3600 * i), f"u{i % 4}", "great slow" if i % 3 else "nice", team="T1" if i % 5 else None)
              for i in range(60)]
    scored = _scored(spark, values)
    cut = _at(3600 * 30)
    import pyspark.sql.functions as F

    old, new = scored.where(F.col("ts") < F.lit(cut)), scored.where(F.col("ts") >= F.lit(cut))
    stored = activity.daily_kpis(old)
    pairs = old.select("team_id", "day", "user_name").distinct()
    merged = activity.daily_kpi_merge(stored, pairs, new)
    full = activity.daily_kpis(scored)

    def key(df):
        cols = ["team_id", "day", "total_msgs", "unique_users", "total_sentiment", "latest_ts"]
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)

    assert key(merged) == key(full)


def test_weekly_and_monthly_totals_fill_gaps(spark):
    day = 86400
    # 2024-01-01 is a Monday; messages in week 1 and week 4 only.
    values = [flat(epoch(0), "a", "x"), flat(epoch(1), "b", "x"), flat(epoch(22 * day), "a", "x")]
    m = ingest.feed_messages(feed(spark, values))
    weeks = sorted((r["week_start"], r["total_msgs"]) for r in activity.weekly_messages(m).collect())
    assert len(weeks) == 9 and weeks[-1] == (dt.date(2024, 1, 22), 1)
    assert weeks[-4] == (dt.date(2024, 1, 1), 2) and weeks[-2] == (dt.date(2024, 1, 15), 0)
    months = sorted((r["month_start"], r["total_msgs"]) for r in activity.monthly_messages(m).collect())
    assert len(months) == 9 and months[0][0] == dt.date(2023, 5, 1) and months[-1] == (dt.date(2024, 1, 1), 3)
    wau = activity.weekly_active_users(m).collect()
    for r in wau:
        assert r["distinct_users"] <= r["user_days"] <= 7 * r["distinct_users"]


def test_hourly_sums_to_daily(spark):
    values = [flat(epoch(600 * i), f"u{i % 3}", "x") for i in range(30)]
    scored = _scored(spark, values)
    hourly = activity.team_hourly_activity(scored).groupBy("team_id").sum("messages").collect()
    daily = activity.daily_kpis(scored).groupBy("team_id").sum("total_msgs").collect()
    assert hourly[0][1] == daily[0][1] == 30


def test_approx_users_close_to_exact(spark):
    values = [flat(epoch(i), f"user{i % 80}", "x") for i in range(400)]
    m = ingest.feed_messages(feed(spark, values))
    approx = activity.active_users_approx(m).collect()[0]["users_approx"]
    assert abs(approx - 80) <= 8
