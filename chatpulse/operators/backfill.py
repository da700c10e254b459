"""Correct stored daily metrics with messages that only the channel history holds.

A feed can lose messages that the chat service still lists in its history.  The metrics computed from
both replace what the store holds, cell by cell, and only where they differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.joins import broadcast_if_small
from chatpulse.operators.cells import CELL_COLUMNS, KPI_FAMILY, cells_to_daily, daily_as_cells

CHANNELS_BROADCAST_ROWS = 1_000_000
_NEWEST = (1 << 63) - 1


def complete_messages(feed_messages: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """Feed messages and those of the history that were never delivered, each with its team.

    Some feed records carry whole seconds only, so a history row also counts as delivered if the feed
    has its channel, second and text under such an id.  History knows no team; a channel's newest
    feed message tells it.  Rows without a team are left out.

    `user_name` is null where a history row's person wrote to the feed that day: the feed may know
    them by another name, and they count once.
    """
    second = F.date_trunc("second", "ts")
    whole = feed_messages.where(F.col("msg_id").endswith(".000000")).select(
        F.col("channel_id").alias("_channel"), second.alias("_second"), F.col("text").alias("_text")
    )
    history = archive_rows.where(F.col("source") == "history").drop("team_id")
    same = (F.col("channel_id") == F.col("_channel")) & (second == F.col("_second")) & F.col("text").eqNullSafe(F.col("_text"))
    teams = feed_messages.groupBy("channel_id").agg(F.max_by("team_id", F.struct("ts", "msg_id")).alias("team_id"))
    missed = history.join(whole, same, "left_anti").join(broadcast_if_small(teams, CHANNELS_BROADCAST_ROWS), "channel_id")
    columns = ["channel_id", "msg_id", "ts", "day", "team_id", "user_name", "text"]
    delivered = feed_messages.where(F.col("team_id") != "")
    present = delivered.select("team_id", "day", "user_id", F.lit(True).alias("_present")).distinct()
    recovered = missed.where(F.col("team_id") != "").join(present, ["team_id", "day", "user_id"], "left")
    return delivered.select(*columns).unionByName(
        recovered.withColumn("user_name", F.when(F.col("_present").isNull(), F.col("user_name"))).select(*columns)
    )


def changed_cells(stored: DataFrame, daily: DataFrame) -> DataFrame:
    """Each cell of `daily` that the stored cells lack or hold with another value.

    row_key, qualifier, old_value, new_value, and a `version` above all stored ones of the same row,
    whichever way its key writes the date.  Stored days that `daily` lacks are left alone.
    """
    right = daily_as_cells(daily, F.lit(None)).select("row_key", "qualifier", F.col("value").alias("new_value"))
    old = daily_as_cells(cells_to_daily(stored), F.lit(None)).select("row_key", "qualifier", F.col("value").alias("old_value"))
    # One version above all cells of the store wins everywhere, so no key has to be matched for it.
    version = min(stored.agg(F.max("version")).first()[0] or 0, _NEWEST - 1) + 1
    return (
        right.join(old, ["row_key", "qualifier"], "left")
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("row_key", "qualifier", "old_value", "new_value", F.lit(version).cast("bigint").alias("version"))
    )


def corrections_as_cells(changes: DataFrame) -> DataFrame:
    """The new values in the layout of the store."""
    return changes.withColumns({"family": F.lit(KPI_FAMILY), "value": F.col("new_value")}).select(*CELL_COLUMNS)
