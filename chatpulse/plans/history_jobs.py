"""History backfill jobs: flatten pages, names, TSV export, reconcile with the feed, archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.columns import utc_day
from chatpulse.functions.joins import broadcast_if_small
from chatpulse.operators import activity, backfill, cells, history, sentiment
from chatpulse.plans.inputs import lexicon, messages, table
from chatpulse.session import run_folder
from chatpulse.sources.store import (
    detach,
    read_history_tsv,
    read_or_empty,
    register_table,
    write_day_partitions,
    write_history_tsv,
)


def history_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_messages(table(spark, tables_dir, "history_pages"))


def history_tsv_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write history as header-less TSV and read it back with the fixed schema."""
    path = path or run_folder(spark, "history_tsv") + "/tsv"
    write_history_tsv(history_messages(spark, tables_dir), path)
    return read_history_tsv(spark, path)


def history_named_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_named_messages(
        history_messages(spark, tables_dir), table(spark, tables_dir, "members")
    )


def history_feed_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_feed_reconcile(
        history_named_messages(spark, tables_dir), messages(spark, tables_dir)
    )


ARCHIVE_COLUMNS = ["channel_id", "msg_id", "ts", "day", "team_id", "user_id", "user_name", "text", "source"]


def merge_into_archive(spark: SparkSession, rows: DataFrame, archive: str) -> None:
    """Merge archive rows into a day-partitioned archive on (channel_id, msg_id).

    Only the days the new rows touch are read, merged (a feed row wins over a history row, a
    stored row over an equal new one) and replaced; the merged days are checkpointed first, so
    the write never reads the files it replaces.  The new rows serve both to find the days and to
    merge, so pass them materialised.
    """
    existing = read_or_empty(spark, archive, rows.select(*ARCHIVE_COLUMNS).schema)
    days = rows.select("day").distinct()
    touched = existing.join(broadcast_if_small(days, 100_000), "day", "left_semi")
    merged = history.prefer_first_source(
        touched.select(*ARCHIVE_COLUMNS).unionByName(rows.select(*ARCHIVE_COLUMNS))
    )
    write_day_partitions(detach(merged), archive)


def message_archive_job(
    spark: SparkSession,
    tables_dir: str,
    archive: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Day-partitioned archive of feed and history messages, one row per message; rerunnable.

    With `table_name` the archive is also registered for SQL (partitions discovered).
    """
    archive = archive or run_folder(spark, "archive") + "/messages"
    rows = history.archive_rows(messages(spark, tables_dir), history_named_messages(spark, tables_dir))
    merge_into_archive(spark, detach(rows), archive)
    if table_name:
        return register_table(spark, table_name, archive).select(*ARCHIVE_COLUMNS)
    return spark.read.parquet(archive).select(*ARCHIVE_COLUMNS)


def history_backfill_job(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Flatten pages, resolve names, export TSV, and return (and archive) what the feed missed."""
    work = work or run_folder(spark, "history_backfill")
    pages = detach(history.history_messages(table(spark, tables_dir, "history_pages")))
    write_history_tsv(pages, work + "/tsv")
    # The export must read back as written; a mismatch stops the job before anything is archived.
    exported = read_history_tsv(spark, work + "/tsv").count()
    if exported != pages.count():
        raise RuntimeError(f"history TSV export read back {exported} rows, expected {pages.count()}")
    named = history.history_named_messages(pages, table(spark, tables_dir, "members"))
    missing = detach(history.history_missing_from_feed(named, messages(spark, tables_dir)))
    archive_rows = missing.select(
        "channel_id",
        "msg_id",
        "ts",
        utc_day(F.col("ts")).alias("day"),
        F.lit(None).cast("string").alias("team_id"),
        "user_id",
        "user_name",
        "text",
        F.lit("history").alias("source"),
    )
    merge_into_archive(spark, archive_rows, work + "/archive")
    return missing


def kpi_backfill_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Correct the stored daily metrics with messages the feed never delivered; return what changed.

    `store` is a folder of metric cells.  An empty one starts as a copy of the scanned metrics table.
    Corrections are added as newer versions, so no stored cell is rewritten, and running the job again
    finds nothing to correct.
    """
    store = store or run_folder(spark, "kpi_backfill") + "/cells"
    scanned = cells.cell_scan(table(spark, tables_dir, "kpi_scan")).select(*cells.CELL_COLUMNS)
    if read_or_empty(spark, store, scanned.schema).isEmpty():
        scanned.write.mode("append").parquet(store)
    feed = detach(messages(spark, tables_dir))
    complete = backfill.complete_messages(feed, history.archive_rows(feed, history_named_messages(spark, tables_dir)))
    scored = sentiment.score_measures(complete, lexicon(spark, tables_dir), ["ts", "day", "team_id", "user_name"])
    stored = read_or_empty(spark, store, scanned.schema)
    changes = detach(backfill.changed_cells(stored, activity.daily_kpis(scored)))
    backfill.corrections_as_cells(changes).write.mode("append").parquet(store)
    return changes.select("row_key", "qualifier", "old_value", "new_value")
