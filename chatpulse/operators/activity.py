"""Activity metrics: message counts, active users and latest message time per bucket and day.

All metrics of one grouping are computed in one aggregate, so Spark combines them map-side before
the shuffle; a hot team, channel or bucket is pre-aggregated rather than shipped row by row.
Buckets are event-time windows aligned to the epoch (``window(ts, every)``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.columns import utc_day
from chatpulse.functions.joins import join_keys_null_safe

KPI_COLUMNS = ["total_msgs", "unique_users", "total_sentiment", "latest_ts"]


def _bucketed(messages: DataFrame, every: str) -> DataFrame:
    return messages.withColumn("_w", F.window("ts", every))


def _window_cols() -> list[Column]:
    return [F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")]


def message_count(messages: DataFrame, every: str = "15 seconds") -> DataFrame:
    """Messages per fixed bucket; empty buckets give no row."""
    return (
        _bucketed(messages, every)
        .groupBy("_w")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(*_window_cols(), "messages")
    )


def messages_per_user(messages: DataFrame, every: str = "15 seconds") -> DataFrame:
    """Messages per user name and bucket."""
    return (
        _bucketed(messages, every)
        .groupBy("_w", "user_name")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(*_window_cols(), "user_name", "messages")
    )


def active_users(messages: DataFrame, every: str = "15 seconds") -> DataFrame:
    """Exact distinct user names per bucket."""
    return (
        _bucketed(messages, every)
        .groupBy("_w")
        .agg(F.count_distinct("user_name").alias("users"))
        .select(*_window_cols(), "users")
    )


def latest_message_time(messages: DataFrame, every: str = "15 seconds") -> DataFrame:
    """Latest message time per bucket, with its UTC day."""
    return (
        _bucketed(messages, every)
        .groupBy("_w")
        .agg(F.max("ts").alias("latest_ts"))
        .select(*_window_cols(), "latest_ts", utc_day(F.col("latest_ts")).alias("latest_day"))
    )


def bucket_activity(messages: DataFrame, every: str = "15 seconds") -> DataFrame:
    """Messages, distinct users and latest time per bucket, in one aggregate."""
    return (
        _bucketed(messages, every)
        .groupBy("_w")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("user_name").alias("users"),
            F.max("ts").alias("latest_ts"),
        )
        .select(*_window_cols(), "messages", "users", "latest_ts")
    )


def activity_metrics_union(messages: DataFrame, every: str = "15 seconds") -> DataFrame:
    """One long feed of (window_start, metric, value): messages, users and latest (epoch us)."""
    wide = bucket_activity(messages, every).select(
        "window_start",
        F.col("messages").cast("bigint").alias("messages"),
        F.col("users").cast("bigint").alias("users"),
        F.unix_micros("latest_ts").alias("latest"),
    )
    return wide.unpivot("window_start", ["messages", "users", "latest"], "metric", "value")


def daily_kpis(scored: DataFrame, by: Sequence[str] = ("team_id",)) -> DataFrame:
    """The four daily metrics per `by` columns and UTC day.

    total_msgs, unique_users (exact distinct user_name), total_sentiment (sum of scores) and
    latest_ts.  A null in a `by` column is its own group.
    """
    return scored.groupBy(*by, "day").agg(
        F.count(F.lit(1)).alias("total_msgs"),
        F.count_distinct("user_name").alias("unique_users"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_sentiment"),
        F.max("ts").alias("latest_ts"),
    )


def channel_daily_kpis(scored: DataFrame, channels: Sequence[str] | None = None) -> DataFrame:
    """Daily metrics per channel, limited to the named channels (all when empty)."""
    if channels:
        scored = scored.where(F.col("channel_name").isin(list(channels)))
    return daily_kpis(scored, by=("team_id", "channel_id", "channel_name"))


def active_users_approx(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct user names per team and day (HyperLogLog++, constant memory)."""
    return messages.groupBy("team_id", "day").agg(
        F.greatest(F.approx_count_distinct("user_name", rsd), F.lit(1)).cast("bigint").alias(
            "users_approx"
        )
    )


def team_hourly_activity(messages: DataFrame) -> DataFrame:
    """Messages, distinct users and latest time per team and UTC hour."""
    return (
        messages.groupBy("team_id", F.date_trunc("hour", "ts").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("user_name").alias("users"),
            F.max("ts").alias("latest_ts"),
        )
    )


def _last_periods(
    messages: DataFrame, unit: str, n: int, step: Column, out_col: str, total: Column | None = None
) -> DataFrame:
    """Message totals per team over the n periods ending with the team's latest period.

    One pass: totals per (team, period) are gathered per team (one entry per period with
    messages) and laid out on the n periods, zeros where a period has none.
    """
    per_period = messages.groupBy("team_id", F.trunc("day", unit).alias("_p")).agg(
        (F.count(F.lit(1)) if total is None else total).alias("_n")
    )
    per_team = per_period.groupBy("team_id").agg(
        F.max("_p").alias("_last"), F.collect_list(F.struct("_p", "_n")).alias("_totals")
    )
    if unit == "week":
        first = F.date_sub("_last", 7 * (n - 1))
    else:
        first = F.add_months("_last", -(n - 1))
    frame = per_team.select(
        "team_id", "_totals", F.explode(F.sequence(first, F.col("_last"), step)).alias(out_col)
    )
    hit = F.filter("_totals", lambda t: t["_p"] == F.col(out_col))
    return frame.select(
        "team_id",
        out_col,
        F.coalesce(F.try_element_at(hit, F.lit(1))["_n"], F.lit(0)).cast("bigint").alias("total_msgs"),
    )


def weekly_messages(messages: DataFrame, n: int = 9) -> DataFrame:
    """Message totals per team for its last n calendar weeks (Monday starts), zeros included."""
    return _last_periods(messages, "week", n, F.expr("interval 7 days"), "week_start")


def monthly_messages(messages: DataFrame, n: int = 9) -> DataFrame:
    """Message totals per team for its last n calendar months, zeros included."""
    return _last_periods(messages, "month", n, F.expr("interval 1 month"), "month_start")


def weekly_totals(daily: DataFrame, n: int = 9) -> DataFrame:
    """`weekly_messages` from stored daily metrics."""
    return _last_periods(daily, "week", n, F.expr("interval 7 days"), "week_start", F.sum("total_msgs"))


def monthly_totals(daily: DataFrame, n: int = 9) -> DataFrame:
    """`monthly_messages` from stored daily metrics."""
    return _last_periods(daily, "month", n, F.expr("interval 1 month"), "month_start", F.sum("total_msgs"))


def weekly_active_users(messages: DataFrame) -> DataFrame:
    """Per team and week: true distinct users, and the sum of daily distinct users.

    Both come from the distinct (team, week, day, user) set in one pass: the user-days of a week
    are its distinct (day, user) pairs.
    """
    pairs = messages.select(
        "team_id", F.trunc("day", "week").alias("week_start"), "day", "user_name"
    ).distinct()
    return pairs.groupBy("team_id", "week_start").agg(
        F.count_distinct("user_name").alias("distinct_users"),
        F.count(F.lit(1)).alias("user_days"),
    )


def daily_kpi_merge(
    stored: DataFrame, stored_users: DataFrame, batch: DataFrame
) -> DataFrame:
    """Fold a batch of new scored messages into a stored daily table.

    stored: (team_id, day, total_msgs, unique_users, total_sentiment, latest_ts).
    stored_users: the stored distinct (team_id, day, user_name) pairs.
    Counts and sentiment add up, latest_ts takes the greater, and unique users are recounted
    from the union of stored and new pairs, so a returning user counts once.  Only the days the
    batch touches are recomputed; the others pass through unchanged.
    """
    key = ["team_id", "day"]
    added = batch.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("_s"),
        F.max("ts").alias("_t"),
    )
    touched = added.select(*key)
    pairs = (
        join_keys_null_safe(stored_users.select(*key, "user_name"), touched, key, "left_semi")
        .unionByName(batch.select(*key, "user_name"))
        .distinct()
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_u"))
    )
    merged = join_keys_null_safe(
        join_keys_null_safe(stored, added, key, "full_outer"), pairs, key, "left"
    ).select(
            *key,
            (F.coalesce("total_msgs", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("total_msgs"),
            F.when(F.col("_n").isNull(), F.col("unique_users"))
            .otherwise(F.col("_u"))
            .cast("bigint")
            .alias("unique_users"),
            (F.coalesce("total_sentiment", F.lit(0)) + F.coalesce("_s", F.lit(0)))
            .cast("bigint")
            .alias("total_sentiment"),
            F.greatest("latest_ts", "_t").alias("latest_ts"),
    )
    return merged


def add_people(rows: DataFrame) -> DataFrame:
    """Add up `people_days` rows of the same people, such as those of several batches."""
    return rows.groupBy("team_id", "channel_id", "user_name", "day").agg(
        F.sum("messages").alias("messages"), F.sum("sentiment").alias("sentiment"), F.max("latest").alias("latest")
    )


def people_days(scored: DataFrame) -> DataFrame:
    """What each person did per channel and day: messages, sentiment and the last message.

    These rows add up: daily metrics of any grouping follow from them with exact user counts, and
    rows of new messages are simply added to stored ones.
    """
    return add_people(
        scored.select(
            "team_id",
            "channel_id",
            "user_name",
            F.lit(1).cast("bigint").alias("messages"),
            F.col("score").alias("sentiment"),
            F.struct("ts", "msg_id", "channel_name").alias("latest"),
            "day",
        )
    )


def daily_of_people(people: DataFrame, by: Sequence[str] = ("team_id",)) -> DataFrame:
    """The daily metrics of `daily_kpis` from `people_days` rows, and the last message's channel name."""
    return people.groupBy(*by, "day").agg(
        F.sum("messages").alias("total_msgs"),
        F.count_distinct("user_name").alias("unique_users"),
        F.sum("sentiment").alias("total_sentiment"),
        F.max("latest.ts").alias("latest_ts"),
        F.max("latest")["channel_name"].alias("channel_name"),
    )


def channel_panes(messages: DataFrame, pane: int) -> DataFrame:
    """Messages and latest time per channel, person and pane of `pane` seconds."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / pane) * pane)
    return messages.groupBy("channel_id", "user_name", start.alias("pane_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("ts").alias("latest_ts")
    )


def windows_of_pane(length: int, slide: int) -> Column:
    """Starts of all windows of `length` seconds, one every `slide` seconds, that hold a pane."""
    at = F.unix_seconds("pane_start")
    last = F.floor(at / slide) * slide
    first = (F.floor((at - length) / slide) + 1) * slide
    return F.transform(F.sequence(first, last, F.lit(slide).cast("bigint")), F.timestamp_seconds)


def channel_windows(panes: DataFrame, length: int, slide: int) -> DataFrame:
    """Messages, distinct users and latest time per channel and window, from panes that fit in them."""
    held = panes.withColumn("window_start", F.explode(windows_of_pane(length, slide)))
    return (
        held.groupBy("channel_id", "window_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.count_distinct("user_name").alias("users"),
            F.max("latest_ts").alias("latest_ts"),
        )
        .withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(length)))
    )


def channel_heatmap(messages: DataFrame) -> DataFrame:
    """Messages and distinct users per channel, UTC weekday (1 = Monday) and UTC hour.

    The activity monitor's busiest-times view; one aggregate, combined map-side.
    """
    return messages.groupBy(
        "channel_id",
        ((F.dayofweek("day") + 5) % 7 + 1).cast("int").alias("weekday"),
        F.hour("ts").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_name").alias("users"),
    )


def user_retention(messages: DataFrame) -> DataFrame:
    """Of the people who first posted in a week, how many posted in each week after it, per team.

    A person is a user id within a team, or a user name where the id is missing.  Every week up to
    the team's latest message has a row, also when nobody of the cohort was active.
    """
    by_id = F.nullif("user_id", F.lit("")).isNotNull()
    weeks = messages.select(
        "team_id",
        F.struct(by_id.alias("by_id"), F.when(by_id, F.col("user_id")).otherwise(F.col("user_name")).alias("name")).alias("person"),
        F.trunc("day", "week").alias("week"),
    ).distinct()
    cohort = F.min("week").over(Window.partitionBy("team_id", "person"))
    active = weeks.withColumn("cohort_week", cohort).groupBy("team_id", "cohort_week", "week").agg(F.count(F.lit(1)).alias("n"))
    latest = F.max("week").over(Window.partitionBy("team_id"))
    cohorts = active.withColumn("latest", latest).groupBy("team_id", "cohort_week", "latest").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("by_week")
    )
    last = F.floor(F.date_diff("latest", "cohort_week") / 7).cast("int")
    size = F.col("by_week")[F.col("cohort_week")]
    rows = cohorts.select("*", size.alias("cohort_size"), F.explode(F.sequence(F.lit(0), last)).alias("weeks_after"))
    found = F.coalesce(F.try_element_at("by_week", F.date_add("cohort_week", F.col("weeks_after") * 7)), F.lit(0).cast("bigint"))
    return rows.select(
        "team_id", "cohort_week", "weeks_after", "cohort_size", found.alias("active"), (found / F.col("cohort_size")).alias("share")
    )
