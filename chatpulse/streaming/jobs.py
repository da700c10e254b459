"""Structured Streaming jobs over the message topic and the landing folder.

Every job keeps its checkpoint and tables under one work folder (by default a fresh folder under the
shared work root).  The jobs that take a tables folder run to the end of the feed and return what
they wrote, read back; the `start_...` functions run the same work as a service on any stream of feed
records, such as a Kafka topic, with any trigger.

* Windowed activity jobs parse each record once, keep accepted messages, de-duplicate redeliveries
  within the 10-minute watermark, and aggregate by event-time window and user.  Each micro-batch
  writes the rows it changed; the newest row of each window and user counts.
* Table-keeping jobs (sentiment, daily metrics, learned lexicon, landed messages) accept any
  lateness.  What a batch adds is stored under its number, so a replayed batch replaces exactly what
  it wrote before, and the tables are merged every hundred batches (see `tables`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatpulse.functions.columns import utc_day
from chatpulse.functions.joins import join_keys_null_safe
from chatpulse.operators import activity, cells, ingest, landing, sentiment
from chatpulse.session import run_folder, use_utc
from chatpulse.sources.store import detach, load_learned, save_learned
from chatpulse.sources.tables import read_table, spread_narrow_input, table_path
from chatpulse.streaming.messages import (
    KEYS,
    SLIM_MESSAGES,
    ScoredMessages,
    days_of,
    merge_committed,
    only_new,
    rejects_table,
    seconds_of,
    start_batches,
    take_messages,
)
from chatpulse.streaming.sources import feed_stream, landing_stream
from chatpulse.streaming.tables import TARGET_BYTES, BatchTable, newest

WATERMARK = "10 minutes"
_NEVER = dt.datetime(1970, 1, 1)
FEED_GLOB = "feed_records.parquet"
LANDING_GLOB = "landing_lines.parquet"

SCORED_COLUMNS = ["channel_id", "msg_id", "ts", "day", "team_id", "user_name", "text", "score"]


# ---------------------------------------------------------------------------------------------
# Shared pieces


def accepted_messages(feed: DataFrame) -> DataFrame:
    """Stateless part of ingestion: accepted records with their message columns."""
    checked = ingest.checked_records(feed)
    return checked.where(F.col("reason").isNull()).select(
        *ingest.MESSAGE_COLUMNS, *ingest.ARRIVAL_ORDER
    )


def _source_folder(tables_dir: str, feed_folder: str | None = None) -> tuple[str, str | None]:
    """Where the feed lands: a folder of feed files, or the feed table inside a tables folder."""
    if feed_folder:
        return feed_folder, None
    return tables_dir.rstrip("/"), FEED_GLOB


def landed_feed(spark: SparkSession, tables_dir: str, feed_folder: str | None = None) -> DataFrame:
    """The stream of feed records that have landed as files."""
    use_utc(spark)
    return feed_stream(spark, *_source_folder(tables_dir, feed_folder))


# ---------------------------------------------------------------------------------------------
# Windowed activity


def _window_table(spark: SparkSession, work: str, approximate: bool) -> BatchTable:
    """The rows per window, and per user unless `approximate`, that batches have changed."""
    times = "window_start timestamp, window_end timestamp"
    values, keys = "user_name string, messages bigint, latest_ts timestamp", ["user_name"]
    if approximate:
        values, keys = "users bigint, messages bigint", []
    fold = newest("window_start", "window_end", *keys, "day")
    return BatchTable(spark, work + "/changes", f"{times}, {values}, version bigint, day date", fold=fold)


def start_windowed_activity(
    feed: DataFrame,
    work: str,
    length: str,
    slide: str | None = None,
    approximate: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start counting messages per event-time window and user of the stream `feed`.

    The state holds one small row per window and user, so users are counted without keeping a list
    of them; with `approximate` it holds a sketch of a few KB per window instead.  Each micro-batch
    writes the rows it changed under its batch id, which makes a replay overwrite itself; windows of
    the future are written like any other, and a window stays as it is once the 10-minute watermark
    has passed it.  `trigger` is what `trigger()` of a stream takes; without one, the query ends with
    the input.  Read the result with `window_rows`.
    """
    messages = (
        accepted_messages(feed)
        .withWatermark("ts", WATERMARK)
        .dropDuplicatesWithinWatermark(KEYS)
    )
    window = (F.window("ts", length, slide) if slide else F.window("ts", length)).alias("_w")
    count = F.count(F.lit(1)).alias("messages")
    if approximate:
        counted = messages.groupBy(window).agg(F.approx_count_distinct("user_name", 0.01).alias("users"), count)
    else:
        counted = messages.groupBy(window, "user_name").agg(count, F.max("ts").alias("latest_ts"))
    rows = counted.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *[c for c in counted.columns if c != "_w"],
        utc_day(F.col("_w.start")).alias("day"),
    )
    table = _window_table(feed.sparkSession, work, approximate)

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        table.write(changed.withColumn("version", F.lit(batch_id).cast("bigint")), batch_id)

    return start_batches(rows, work, on_batch, [table], trigger, "update")


def window_rows(spark: SparkSession, work: str, approximate: bool = False) -> DataFrame:
    """The newest row of each window and user that `start_windowed_activity` has written."""
    return _window_table(spark, work, approximate).read().drop("version", "day")


def windowed_activity(
    spark: SparkSession,
    feed_folder: str,
    file_glob: str | None,
    work: str,
    length: str,
    slide: str | None,
    approximate: bool = False,
) -> DataFrame:
    """Count the windows of a landed feed up to its end; one row per window and user."""
    use_utc(spark)
    # Landed files are read one task per row group; spread the records so the parse runs on
    # every core (a Kafka source would already arrive in many partitions).
    feed = feed_stream(spark, feed_folder, file_glob).repartition(spark.sparkContext.defaultParallelism)
    start_windowed_activity(feed, work, length, slide, approximate).awaitTermination()
    return window_rows(spark, work, approximate)


def stream_activity(
    spark: SparkSession, tables_dir: str, every: str = "15 seconds", work: str | None = None,
    feed_folder: str | None = None
) -> DataFrame:
    """Tumbling-window messages, distinct users and latest time over the live feed."""
    folder, glob = _source_folder(tables_dir, feed_folder)
    work = work or run_folder(spark, "stream_activity")
    return activity_of_windows(windowed_activity(spark, folder, glob, work, every, None))


def activity_of_windows(by_user: DataFrame) -> DataFrame:
    """Messages, distinct users and latest time per window, from one row per window and user."""
    return by_user.groupBy("window_start", "window_end").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("users"), F.max("latest_ts").alias("latest_ts")
    )


def _closing_tables(spark: SparkSession, work: str) -> tuple[BatchTable, ...]:
    """What the activity service keeps: messages, counts per window and user, the newest
    message time, closed windows and rejects."""

    def add(counts: DataFrame) -> DataFrame:
        grouped = counts.groupBy("window_start", "window_end", "user_name", "day")
        return grouped.agg(F.sum("messages").alias("messages"), F.max("latest_ts").alias("latest_ts"))

    window = "window_start timestamp, window_end timestamp"
    return (
        BatchTable(spark, work + "/messages", SLIM_MESSAGES, order="at"),
        BatchTable(spark, work + "/counts", f"{window}, user_name string, messages bigint, latest_ts timestamp, day date", fold=add),
        BatchTable(
            spark, work + "/newest", "ts timestamp, kind string", "kind", lambda rows: rows.groupBy("kind").agg(F.max("ts").alias("ts"))
        ),
        BatchTable(spark, work + "/closed", f"{window}, messages bigint, users bigint, latest_ts timestamp, day date"),
        rejects_table(spark, work),
    )


def start_activity_stream(feed: DataFrame, work: str, every: str = "15 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Publish each window's messages, distinct users and latest time once, when it closes.

    A window closes when a message is seen that is ten minutes newer than its end.  It then stands in
    `work`/closed and never changes: messages that come later still are left out.  Every record is
    parsed once, and rejects are set aside.  Read the result with `closed_windows` and `open_windows`.
    """
    spark = feed.sparkSession
    use_utc(spark)
    messages, counts, newest_time, closed, rejects = tables = _closing_tables(spark, work)

    def horizon(before: int) -> dt.datetime:
        """Windows that end up to this time are closed once the batches before this one are done."""
        seen = newest_time.read(before=before).select(F.col("ts") - F.expr(f"interval {WATERMARK}")).first()
        return seen[0] if seen else _NEVER

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        take_messages(batch, batch_id, messages, rejects, lambda new: messages.write(new, batch_id))
        new = messages.batch(batch_id)
        newest_time.write(new.groupBy().agg(F.max("ts").alias("ts")).where("ts is not null").withColumn("kind", F.lit("message")), batch_id)
        start, end = horizon(batch_id), horizon(batch_id + 1)
        rows = new.select("user_name", "ts", F.window("ts", every).alias("w")).where(F.col("w.end") > F.lit(start))
        per_user = rows.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_name").agg(
            F.count(F.lit(1)).alias("messages"), F.max("ts").alias("latest_ts")
        )
        counts.write(per_user.withColumn("day", utc_day(F.col("window_start"))), batch_id)
        # A window lies in the day in which it ends, or starts as much earlier as it is long.
        days = [end.date() - dt.timedelta(days=k) for k in range((end - start).days + 3)] if start > _NEVER else None
        closing = counts.read(days, before=batch_id + 1).where((F.col("window_end") > F.lit(start)) & (F.col("window_end") <= F.lit(end)))
        closed.write(activity_of_windows(closing).withColumn("day", utc_day(F.col("window_start"))), batch_id)

    return start_batches(feed, work, on_batch, tables, trigger)


def closed_windows(spark: SparkSession, work: str) -> DataFrame:
    """The final windows that an activity service has published."""
    return _closing_tables(spark, work)[3].read().drop("day")


def open_windows(spark: SparkSession, work: str) -> DataFrame:
    """The windows of an activity service that may still change, as they are now."""
    _, counts, newest_time, _, _ = _closing_tables(spark, work)
    horizon = newest_time.read().select((F.col("ts") - F.expr(f"interval {WATERMARK}")).alias("horizon"))
    still_open = counts.read().join(F.broadcast(horizon), F.col("window_end") > F.col("horizon"))
    return activity_of_windows(still_open)


def activity_stream_job(
    spark: SparkSession, tables_dir: str, every: str = "15 seconds", work: str | None = None,
    feed_folder: str | None = None
) -> DataFrame:
    """Live activity job: quarantine rejects, publish per-window counts, users and latest time.

    Runs to the end of the feed.  The windows that are open then are written beside the closed ones.
    """
    work = work or run_folder(spark, "activity_stream_job")
    start_activity_stream(landed_feed(spark, tables_dir, feed_folder), work, every).awaitTermination()
    open_windows(spark, work).write.mode("overwrite").parquet(work + "/open")
    return closed_windows(spark, work).unionByName(spark.read.parquet(work + "/open"))


def sliding_message_count(
    spark: SparkSession,
    tables_dir: str,
    length: str = "20 seconds",
    slide: str = "10 seconds",
    work: str | None = None,
    feed_folder: str | None = None,
) -> DataFrame:
    """Messages per sliding window."""
    folder, glob = _source_folder(tables_dir, feed_folder)
    rows = windowed_activity(spark, folder, glob, work or run_folder(spark, "sliding_message_count"), length, slide)
    return activity_of_windows(rows).select("window_start", "window_end", "messages")


def sliding_user_counts(
    spark: SparkSession,
    tables_dir: str,
    length: str = "20 seconds",
    slide: str = "10 seconds",
    work: str | None = None,
    feed_folder: str | None = None,
) -> DataFrame:
    """Messages per user name in each sliding window."""
    folder, glob = _source_folder(tables_dir, feed_folder)
    rows = windowed_activity(spark, folder, glob, work or run_folder(spark, "sliding_user_counts"), length, slide)
    return rows.select("window_start", "window_end", "user_name", "messages")


def sliding_active_users(
    spark: SparkSession,
    tables_dir: str,
    length: str = "20 seconds",
    slide: str = "10 seconds",
    work: str | None = None,
    feed_folder: str | None = None,
) -> DataFrame:
    """Distinct user names per sliding window."""
    folder, glob = _source_folder(tables_dir, feed_folder)
    rows = windowed_activity(spark, folder, glob, work or run_folder(spark, "sliding_active_users"), length, slide)
    return activity_of_windows(rows).select("window_start", "window_end", "users")


def sliding_latest_time(
    spark: SparkSession,
    tables_dir: str,
    length: str = "20 seconds",
    slide: str = "10 seconds",
    work: str | None = None,
    feed_folder: str | None = None,
) -> DataFrame:
    """Latest message time per sliding window."""
    folder, glob = _source_folder(tables_dir, feed_folder)
    rows = windowed_activity(spark, folder, glob, work or run_folder(spark, "sliding_latest_time"), length, slide)
    return activity_of_windows(rows).select("window_start", "window_end", "latest_ts")


def stream_active_users_approx(
    spark: SparkSession, tables_dir: str, every: str = "1 hour", work: str | None = None,
    feed_folder: str | None = None
) -> DataFrame:
    """Approximate distinct users per window with HyperLogLog++ state (a few KB per window)."""
    folder, glob = _source_folder(tables_dir, feed_folder)
    work = work or run_folder(spark, "stream_active_users_approx")
    rows = windowed_activity(spark, folder, glob, work, every, None, approximate=True)
    users = F.least(F.greatest(F.col("users"), F.lit(1)), F.col("messages"))
    return rows.select("window_start", "window_end", users.alias("users_approx"))


# ---------------------------------------------------------------------------------------------
# Table-keeping jobs


def load_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = sentiment.lexicon_load(read_table(spark, tables_dir, "lexicon_lines")).cache()
    lex.count()
    return lex


def start_sentiment_stream(
    feed: DataFrame, lexicon: DataFrame, root: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run the sentiment job as a service on any stream of feed records, such as a Kafka topic.

    `trigger` is what `trigger()` of a stream takes, e.g. {"processingTime": "15 seconds"}.  Read the
    scored messages with `scored_messages`.
    """
    use_utc(feed.sparkSession)
    store = ScoredMessages(feed.sparkSession, root, lexicon)
    return start_batches(feed, root, store.add, store.tables, trigger)


def scored_messages(spark: SparkSession, root: str) -> DataFrame:
    """The messages that a sentiment stream has stored so far."""
    return ScoredMessages(spark, root).scored.read().select(*SCORED_COLUMNS)


def sentiment_stream_job(spark: SparkSession, tables_dir: str, work: str | None = None,
    feed_folder: str | None = None) -> DataFrame:
    """Live sentiment job: validate, quarantine rejects, score each new message, keep the table."""
    root = work or run_folder(spark, "sentiment_stream_job")
    feed = landed_feed(spark, tables_dir, feed_folder)
    start_sentiment_stream(feed, load_lexicon(spark, tables_dir), root).awaitTermination()
    return scored_messages(spark, root)


def merge_scored_messages(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files that a sentiment stream has left, and report what changed per day.

    Only batches that the stream has committed are merged, so it may go on writing meanwhile.
    Returned: day, messages, total_score, files_before, files_after and bytes_after.  The services
    merge all their tables every hundred batches themselves; this is for streams that ended early.
    """
    store = ScoredMessages(spark, root)
    before = detach(store.scored.files().select("day", F.col("files").alias("files_before")))
    merge_committed(root, store.tables, target_bytes)
    after = store.scored.files().select("day", F.col("files").alias("files_after"), F.col("bytes").alias("bytes_after"))
    totals = store.scored.read().groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("score").alias("total_score")
    )
    report = totals.join(before, "day").join(after, "day")
    return report.select("day", "messages", "total_score", "files_before", "files_after", "bytes_after")


def start_daily_stream(feed: DataFrame, lexicon: DataFrame, root: str, trigger: dict | None = None, by: tuple = ("team_id",)) -> StreamingQuery:
    """Keep daily metrics current as messages stream in, late ones included.

    Each batch adds its rows per person, channel and day to the stored ones; the metrics of the days
    it touched are then computed anew from those rows, so a returning user counts once.  A batch costs
    what its days hold in people, not in messages.  `by` groups the metrics, by team or by team and
    channel.  Read them with `stored_daily`.
    """
    spark = feed.sparkSession
    use_utc(spark)
    store = ScoredMessages(spark, root, lexicon)
    people = BatchTable(spark, root + "/people", _PEOPLE, fold=activity.add_people)
    daily = _daily_table(spark, root, by)
    as_cells = BatchTable(
        spark, root + "/daily_cells", "row_key string, family string, qualifier string, value string, version bigint, day date",
        fold=newest("row_key", "family", "qualifier", "day"),
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        people.write(activity.people_days(store.add(batch, batch_id)), batch_id)
        touched = people.batch(batch_id).select(*by, "day").distinct()
        stored = people.read(days_of(touched), before=batch_id + 1)
        current = join_keys_null_safe(activity.daily_of_people(stored, by), touched, [*by, "day"], "left_semi")
        daily.write(current.withColumn("version", F.lit(batch_id).cast("bigint")), batch_id)
        if "channel_id" not in by:  # the metrics store has one row per team and day
            rows = cells.daily_as_cells(daily.batch(batch_id), F.lit(batch_id))
            day = F.to_date(F.regexp_extract("row_key", r"([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1))
            as_cells.write(rows.withColumn("day", day), batch_id)

    return start_batches(feed, root, on_batch, [*store.tables, people, daily, as_cells], trigger)


_PEOPLE = """team_id string, channel_id string, user_name string, messages bigint, sentiment bigint,
latest struct<ts: timestamp, msg_id: string, channel_name: string>, day date"""


def _daily_table(spark: SparkSession, root: str, by: tuple) -> BatchTable:
    schema = ", ".join(f"{c} string" for c in by) + """, total_msgs bigint, unique_users bigint,
    total_sentiment bigint, latest_ts timestamp, channel_name string, version bigint, day date"""
    return BatchTable(spark, root + "/daily", schema, fold=newest(*by, "day"))


def stored_daily(spark: SparkSession, root: str, by: tuple = ("team_id",)) -> DataFrame:
    """The daily metrics that `start_daily_stream` has stored so far."""
    return _daily_table(spark, root, by).read().drop("version")


def daily_kpi_stream_job(
    spark: SparkSession,
    tables_dir: str,
    work: str | None = None,
    feed_folder: str | None = None,
) -> DataFrame:
    """Keep the stored daily metrics per team current up to the end of the feed; also as cells."""
    root = work or run_folder(spark, "daily_kpi_stream_job")
    feed = landed_feed(spark, tables_dir, feed_folder)
    start_daily_stream(feed, load_lexicon(spark, tables_dir), root).awaitTermination()
    return stored_daily(spark, root).select("team_id", "day", *activity.KPI_COLUMNS)


def start_learning_stream(feed: DataFrame, lexicon: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep running totals per unknown term; read them with `learned_totals`."""
    spark = feed.sparkSession
    use_utc(spark)
    store = ScoredMessages(spark, root, lexicon)
    totals = _term_totals(spark, root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        learned = sentiment.learn_lexicon(sentiment.unknown_terms(store.add(batch, batch_id), lexicon))
        totals.write(learned.withColumn("bucket", F.pmod(F.hash("term"), F.lit(16))), batch_id)

    return start_batches(feed, root, on_batch, [*store.tables, totals], trigger)


def _term_totals(spark: SparkSession, root: str) -> BatchTable:
    def add(rows: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in ("score_sum", "occurrences")]
        return rows.groupBy("term", "bucket").agg(*sums)

    schema = "term string, score_sum bigint, occurrences bigint, bucket int"
    return BatchTable(spark, root + "/learned_batches", schema, "bucket", add)


def learned_totals(spark: SparkSession, root: str) -> DataFrame:
    """(term, score_sum, occurrences) of all messages that a learning stream has read."""
    return _term_totals(spark, root).read().drop("bucket")


def learned_lexicon_stream_job(
    spark: SparkSession, tables_dir: str, work: str | None = None,
    feed_folder: str | None = None
) -> DataFrame:
    """Running learned totals per unknown term across batches and restarts.

    Each batch's totals are written under its batch id (a replay overwrites them); on stop the
    saved learned_state plus all batch totals are folded and saved as the new state.
    """
    root = work or run_folder(spark, "learned_lexicon_stream_job")
    feed = landed_feed(spark, tables_dir, feed_folder)
    start_learning_stream(feed, load_lexicon(spark, tables_dir), root).awaitTermination()
    start = load_learned(spark, table_path(tables_dir, "learned_state"))
    merged = sentiment.merge_learned_lexicon(start, learned_totals(spark, root))
    save_learned(detach(merged), root + "/learned_store")
    return sentiment.with_mean(spark.read.parquet(root + "/learned_store"))


def landing_folder_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Typed messages from landed files of comma-separated JSON objects, first copy kept."""
    use_utc(spark)
    root = work or run_folder(spark, "landing_folder_stream")
    schema = "channel_name string, msg_id string, ts timestamp, user_name string, text string, at bigint, day date"
    table = BatchTable(spark, root + "/messages", schema, order="at")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        objects = landing.landed_objects(spread_narrow_input(batch))
        messages = landing.first_landed(landing.landed_messages(objects)).withColumn("at", seconds_of("ts"))
        table.write(only_new(messages, table, batch_id, ["channel_name", "msg_id"]), batch_id)

    lines = landing_stream(spark, tables_dir.rstrip("/"), LANDING_GLOB)
    start_batches(lines, root, on_batch, [table]).awaitTermination()
    return table.read().select("channel_name", "msg_id", "ts", "day", "user_name", "text")


def text_batch_sink(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Write each micro-batch of landed lines to its own text directory; read all back."""
    root = work or run_folder(spark, "text_batch_sink")
    lines = landing_stream(spark, tables_dir.rstrip("/"), LANDING_GLOB)

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df.select("line").write.mode("overwrite").text(f"{root}/batches/batch_id={batch_id}")

    start_batches(lines, root, on_batch, []).awaitTermination()
    # Only line feeds end a line; by default the reader would also split at carriage returns.
    back = spark.read.option("lineSep", "\n").text(root + "/batches")
    return back.select(F.col("batch_id").cast("bigint").alias("batch_id"), F.col("value").alias("line"))
