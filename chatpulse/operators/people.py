"""People among each other: whom a team listens to, and what each person missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chatpulse.functions.joins import join_keys_null_safe
from chatpulse.operators.highlights import interval_micros, message_importance, time_to_response
from chatpulse.sources.store import detach
from chatpulse.sources.tables import spread_by

# A mention reads <@USER_ID> or <@USER_ID|shown name>.
MENTION = r"<@([^<>|]+)(?=>|\|[^>]*>)"
MENTION_START = r"<@([^<>|]+)(?=[>|])"  # also where a cut text has lost the end of the shown name

DAMPING = 0.85


def mentioned(text: Column, pattern: str = MENTION) -> Column:
    """The distinct user ids that a text mentions."""
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)))
    return F.coalesce(found, F.array().cast("array<string>"))


def attention_links(messages: DataFrame, horizon: str = "24 hours") -> DataFrame:
    """Who turns to whom: team_id, source, target and how often (`links`).

    A message links its author to everyone it mentions, and to the author of each message that it
    answers.  Messages of unknown people and links to oneself do not count.
    """
    asked = messages.withColumn("mentioned", mentioned(F.col("text")))
    timed = time_to_response(asked, horizon, carry=["team_id", "user_id", "mentioned"], answer=["team_id", "user_id"])

    def link(team: str, source: str, target: Column) -> Column:
        return F.struct(F.col(team).alias("team_id"), F.col(source).alias("source"), target.alias("target"))

    # Both kinds come from the same rows, so the messages are read once.
    mentions = F.transform("mentioned", lambda person: link("team_id", "user_id", person))
    answer = F.when(F.col("response_s").isNotNull(), link("answer_team_id", "answer_user_id", F.col("user_id")))
    links = timed.select(F.inline(F.array_compact(F.concat(mentions, F.array(answer)))))
    known = (F.col("source") != "") & (F.col("target") != "") & (F.col("source") != F.col("target"))
    return links.where(known).groupBy("team_id", "source", "target").agg(F.count(F.lit(1)).alias("links"))


def _hand_on(now: DataFrame, shares: DataFrame) -> DataFrame:
    """One step: everyone gets the `base` of their team and their part of others' influence."""
    got = join_keys_null_safe(shares, now, ["team_id", "source"])
    own = F.when(F.col("source") == F.col("target"), F.col("influence"))
    return got.groupBy("team_id", F.col("target").alias("source")).agg(
        (F.max("base") + F.sum(F.col("share") * F.col("influence"))).alias("influence"),
        F.max("base").alias("base"),
        F.max(own).alias("before"),
        *[F.max(c).alias(c) for c in ("received", "given")],
    )


def user_influence(
    messages: DataFrame, horizon: str = "24 hours", tolerance: float = 1e-10, steps_at_once: int = 5, max_rounds: int = 30
) -> DataFrame:
    """Influence of each person in a team: high for those whom influential people turn to.

    Everyone hands on 85% of their influence along their links; the rest of the team's total of 1,
    with what people without links of their own cannot hand on, is spread evenly.  Steps repeat until
    no influence moves by more than `tolerance`; a few of them run in one job, and its result is
    checkpointed.  The cost of a step follows the number of linked pairs, not of messages.
    """
    links = detach(attention_links(messages, horizon))
    person = ["team_id", "source"]
    ends = links.select(*person, F.lit(0).alias("received"), F.col("links").alias("given")).unionByName(
        links.select("team_id", F.col("target").alias("source"), F.col("links").alias("received"), F.lit(0).alias("given"))
    )
    people = detach(ends.groupBy(*person).agg(F.sum("received").alias("received"), F.sum("given").alias("given")))
    # A link of no weight from each person to themselves keeps everyone, and their totals, in every step.
    part = (F.col("links") / F.col("given") * DAMPING).alias("share")
    shares = join_keys_null_safe(links, people.select(*person, "given"), person).select(*person, "target", part)
    itself = people.select(*person, F.col("source").alias("target"), F.lit(0.0).alias("share"), "received", "given")
    shares = detach(shares.unionByName(itself, allowMissingColumns=True))

    handed = F.sum(F.when(F.col("given") > 0, F.col("influence") * DAMPING).otherwise(0.0))
    total = F.sum("influence")
    now = people.withColumn("influence", F.lit(1.0))
    for _ in range(max_rounds):
        teams = now.groupBy("team_id").agg(total.alias("total"), ((1 - handed / total) / F.count(F.lit(1))).alias("base"))
        now = join_keys_null_safe(now.select(*person, "influence"), teams, ["team_id"]).select(
            *person, (F.col("influence") / F.col("total")).alias("influence"), "base"
        )
        for _ in range(steps_at_once):
            now = _hand_on(now.select(*person, "influence", "base"), shares)
        now = detach(now)
        # What people without links hold back is only brought up to date between rounds.
        left = now.groupBy("team_id").agg(F.max(F.abs(F.col("influence") - F.col("before"))).alias("moved"), F.abs(1 - total).alias("off"))
        change = left.agg(F.max(F.greatest("moved", "off"))).first()[0]
        if change is None or change <= tolerance:
            break
    return now.select("team_id", F.col("source").alias("user_id"), "received", "given", "influence")


def _best_before(rows: DataFrame, item: Column, newest_first: WindowSpec, k: int) -> DataFrame:
    """`rows` with `_best`: the k smallest of `item` among the rows before each one, in order.

    The best so far is a running minimum.  Whatever it beats or replaces competes for the second
    place in the same way, and so on: k running minima over one sort, and no list ever grows.
    """
    before = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_item", item)
    for place in range(k):
        rows = rows.withColumn(f"_best_{place}", F.min("_item").over(before))
        both = F.col("_item").isNotNull() & F.col(f"_best_{place}").isNotNull()
        rows = rows.withColumn("_item", F.when(both, F.greatest("_item", f"_best_{place}")))
    best = F.array_compact(F.array(*[f"_best_{place}" for place in range(k)]))
    return rows.withColumn("_best", best).drop("_item", *[f"_best_{place}" for place in range(k)])


def member_catchup(
    messages: DataFrame, lexicon: DataFrame, k: int = 5, bucket: str = "15 minutes", tasks: int | None = None
) -> DataFrame:
    """What each person missed in a channel since their last message there.

    The number of later messages, how many of them mention the person, and the `k` most important
    ones (ties: the earlier first).  A channel is worked on in short time buckets, so a busy one
    spreads over many tasks; later buckets add their number of messages and their own best few.
    `tasks`: over how many tasks to spread many messages.
    """
    asked = messages.withColumn("mentioned", mentioned(F.col("text"), MENTION_START))
    rated = message_importance(asked, lexicon, ["ts", "user_id", "user_name", "mentioned"], tasks=tasks)
    width = interval_micros(bucket)
    rated = rated.withColumn("_bucket", F.floor(F.unix_micros("ts") / F.lit(width)).cast("bigint"))
    rated = spread_by(rated, tasks, "channel_id", "_bucket")
    newest_first = [F.desc("ts"), F.desc("msg_id")]
    own_last = F.row_number().over(Window.partitionBy("channel_id", "_bucket", "user_id").orderBy(*newest_first)) == 1
    rated = rated.withColumn("_own_last", own_last)
    item = F.struct((-F.col("importance")).alias("below"), "ts", "msg_id", "user_name")
    in_bucket = Window.partitionBy("channel_id", "_bucket").orderBy(*newest_first)
    local = _best_before(rated.withColumn("_own", item), F.col("_own"), in_bucket, k)
    local = detach(local.withColumn("_newer", F.row_number().over(in_bucket) - 1))

    def first_k(items: Column) -> Column:
        return F.slice(F.array_sort(items), 1, k)

    oldest = F.struct("ts", "msg_id")
    buckets = local.groupBy("channel_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_size"),
        F.min_by(first_k(F.concat("_best", F.array("_own"))), oldest).alias("_items"),
    )
    places = buckets.select("channel_id", "_bucket", "_size", F.posexplode("_items").alias("_place", "_own"))
    places = spread_by(places, tasks, "channel_id")
    in_channel = Window.partitionBy("channel_id").orderBy(F.desc("_bucket"), "_place")
    size = F.when(F.col("_place") == 0, F.col("_size"))
    later = F.coalesce(F.sum(size).over(in_channel.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    onward = _best_before(places.withColumn("_later", later), F.col("_own"), in_channel, k)
    onward = onward.where(F.col("_place") == 0).select("channel_id", "_bucket", "_later", F.col("_best").alias("_later_best"))

    last = F.max_by(F.struct("ts", "msg_id", "user_name", "_bucket", "_newer", "_best"), F.struct("ts", "msg_id"))
    # One row per person and bucket, so that someone who writes all the time does not fill a task.
    posted = spread_by(local.where((F.col("user_id") != "") & F.col("_own_last")), tasks, "channel_id", "user_id")
    people = posted.groupBy("channel_id", "user_id").agg(last.alias("_last"))
    people = people.select("channel_id", "user_id", "_last.*").withColumnRenamed("ts", "last_ts").withColumnRenamed("msg_id", "last_id")

    calls = local.select("channel_id", "ts", "msg_id", F.explode("mentioned").alias("user_id"))
    since = (F.col("ts") > F.col("last_ts")) | ((F.col("ts") == F.col("last_ts")) & (F.col("msg_id") > F.col("last_id")))
    mentions = (
        calls.join(people.select("channel_id", "user_id", "last_ts", "last_id"), ["channel_id", "user_id"])
        .where(since)
        .groupBy("channel_id", "user_id")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    top = F.transform(
        first_k(F.concat("_best", "_later_best")),
        lambda m, i: F.struct(
            (i + 1).cast("int").alias("rank"), m["msg_id"].alias("msg_id"), m["user_name"].alias("user_name"), (-m["below"]).alias("importance")
        ),
    )
    called = people.join(mentions, ["channel_id", "user_id"], "left")
    return (
        spread_by(called, tasks, "channel_id", "_bucket")
        .join(onward, ["channel_id", "_bucket"])
        .select(
            "channel_id",
            "user_id",
            "user_name",
            "last_ts",
            (F.col("_newer") + F.col("_later")).cast("bigint").alias("missed"),
            F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
            top.alias("top_missed"),
        )
    )
