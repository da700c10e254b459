"""Channel history backfill: flatten landed history pages, resolve names, reconcile with the feed.

History pages overlap and may be fetched twice; one row per (channel_id, ts) is kept, from the
latest fetch.  History carries user ids only, so names come from the member directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from chatpulse.functions.columns import msg_id_from_epoch, ts_from_msg_id, utc_day
from chatpulse.functions.joins import broadcast_if_small
from chatpulse.sources.store import detach

MEMBERS_BROADCAST_ROWS = 1_000_000

# Leaves are read as text so that one odd value (a quoted count, a numeric flag) never makes a
# whole page unreadable; reactions are parsed on their own.
_PAGE_SCHEMA = StructType(
    [
        StructField("ok", StringType()),
        StructField(
            "messages",
            ArrayType(
                StructType(
                    [
                        StructField(name, StringType())
                        for name in ("type", "subtype", "user", "username", "bot_id", "text", "ts", "reactions")
                    ]
                )
            ),
        ),
        StructField("has_more", StringType()),
        StructField("_corrupt_record", StringType()),
    ]
)
_REACTIONS = ArrayType(
    StructType([StructField("name", StringType()), StructField("count", StringType())])
)

HISTORY_COLUMNS = ["channel_id", "ts", "type", "subtype", "user", "bot_name", "text", "reactions_total"]


def history_messages(pages: DataFrame) -> DataFrame:
    """One row per distinct (channel_id, ts) across pages; the latest fetch wins."""
    parsed = pages.select(
        "page_id",
        "channel_id",
        "fetched_at",
        F.from_json("payload", _PAGE_SCHEMA, {"mode": "PERMISSIVE"}).alias("p"),
    ).where(F.col("p._corrupt_record").isNull() & F.col("p.messages").isNotNull())
    msgs = parsed.select("page_id", "channel_id", "fetched_at", F.explode("p.messages").alias("m"))
    flat = msgs.select(
        "page_id",
        "fetched_at",
        "channel_id",
        F.col("m.ts").alias("ts"),
        F.col("m.type").alias("type"),
        F.col("m.subtype").alias("subtype"),
        F.col("m.user").alias("user"),
        F.col("m.username").alias("bot_name"),
        F.col("m.text").alias("text"),
        F.aggregate(
            F.coalesce(
                F.from_json(F.col("m.reactions"), _REACTIONS),
                F.array().cast("array<struct<name:string,count:string>>"),
            ),
            F.lit(0).cast("bigint"),
            lambda acc, r: acc + F.coalesce(r["count"].try_cast("bigint"), F.lit(0)),
        ).alias("reactions_total"),
    )
    w = Window.partitionBy("channel_id", "ts").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return (
        flat.withColumn("_k", F.row_number().over(w))
        .where(F.col("_k") == 1)
        .select(*HISTORY_COLUMNS)
    )


def history_named_messages(history: DataFrame, members: DataFrame) -> DataFrame:
    """History messages keyed like the feed, with names from the member directory.

    user_name: the member's name, else the bot name, else the user id.  is_bot: a bot message
    (no user, a bot name) or a member marked as a bot.
    """
    people = broadcast_if_small(
        members.select(
            F.col("user_id").alias("_uid"),
            F.col("user_name").alias("_member_name"),
            F.col("is_bot").alias("_member_bot"),
        ),
        MEMBERS_BROADCAST_ROWS,
    )
    joined = history.join(people, F.col("user") == F.col("_uid"), "left")
    msg_id = msg_id_from_epoch(F.col("ts"))
    return joined.select(
        "channel_id",
        msg_id.alias("msg_id"),
        ts_from_msg_id(msg_id).alias("ts_utc"),
        F.col("user").alias("user_id"),
        F.coalesce("_member_name", "bot_name", "user").alias("user_name"),
        (
            (F.col("user").isNull() & F.col("bot_name").isNotNull())
            | F.coalesce(F.col("_member_bot"), F.lit(False))
        ).alias("is_bot"),
        "text",
    )


def history_feed_reconcile(named: DataFrame, feed_messages: DataFrame) -> DataFrame:
    """Keys present on only one side, within each history channel's covered span."""
    # The history keys feed both the per-channel span and the comparison; materialise them once.
    hist = detach(
        named.where(F.col("msg_id").isNotNull()).select(
            "channel_id", "msg_id", F.col("ts_utc").alias("ts")
        )
    )
    span = hist.groupBy("channel_id").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    feed = feed_messages.select("channel_id", "msg_id", "ts").join(
        broadcast_if_small(span, 1_000_000), "channel_id"
    ).where(F.col("ts").between(F.col("_lo"), F.col("_hi")))
    h = hist.select("channel_id", "msg_id", F.lit(True).alias("_h")).distinct()
    f = feed.select("channel_id", "msg_id", F.lit(True).alias("_f"))
    both = h.join(f, ["channel_id", "msg_id"], "full_outer")
    return both.where(F.col("_h").isNull() | F.col("_f").isNull()).select(
        "channel_id",
        "msg_id",
        F.when(F.col("_f").isNull(), F.lit("history_only")).otherwise(F.lit("feed_only")).alias("side"),
    )


def history_missing_from_feed(named: DataFrame, feed_messages: DataFrame) -> DataFrame:
    """History messages whose (channel_id, msg_id) the feed never delivered."""
    missing = named.where(F.col("msg_id").isNotNull()).join(
        feed_messages.select("channel_id", "msg_id"), ["channel_id", "msg_id"], "left_anti"
    )
    return missing.select(
        "channel_id",
        "msg_id",
        F.col("ts_utc").alias("ts"),
        "user_id",
        "user_name",
        "text",
    )


def archive_rows(feed_messages: DataFrame, named: DataFrame) -> DataFrame:
    """Feed and history messages as archive rows; the feed wins on a shared key."""
    feed = feed_messages.select(
        "channel_id",
        "msg_id",
        "ts",
        "day",
        "team_id",
        "user_id",
        "user_name",
        "text",
        F.lit("feed").alias("source"),
    )
    hist = named.where(F.col("msg_id").isNotNull()).select(
        "channel_id",
        "msg_id",
        F.col("ts_utc").alias("ts"),
        utc_day(F.col("ts_utc")).alias("day"),
        F.lit(None).cast("string").alias("team_id"),
        "user_id",
        "user_name",
        "text",
        F.lit("history").alias("source"),
    )
    return prefer_first_source(feed.unionByName(hist))


def prefer_first_source(rows: DataFrame) -> DataFrame:
    """One row per (channel_id, msg_id), a feed row before a history row."""
    w = Window.partitionBy("channel_id", "msg_id").orderBy(
        F.when(F.col("source") == "feed", 0).otherwise(1)
    )
    return rows.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).drop("_k")
