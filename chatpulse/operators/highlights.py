"""Important messages and shared artefacts: reactions, response times, rankings, timelines, clusters.

Response time is a forward as-of match inside a channel.  A busy channel is split into short
time buckets; answers that cross a bucket edge come from a small per-bucket summary, so no task
holds a whole channel and no message is copied.  Timeline positions are counted the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.columns import utc_day
from chatpulse.operators.sentiment import score_messages
from chatpulse.sources.store import detach
from chatpulse.sources.tables import spread_by

MICROS = 1_000_000

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1000,
    "second": MICROS,
    "minute": 60 * MICROS,
    "hour": 3600 * MICROS,
    "day": 86400 * MICROS,
    "week": 7 * 86400 * MICROS,
}


def interval_micros(duration: str) -> int:
    """Length of a duration text such as '24 hours' or '300 seconds', in microseconds."""
    amount, unit = duration.strip().split()
    return int(float(amount) * _UNIT_MICROS[unit.lower().rstrip("s")])


def _reaction_total(reactions: Column) -> Column:
    """Sum of reaction counts (a null count is 0); 0 when there are no reactions."""
    return F.aggregate(
        F.coalesce(reactions, F.array().cast("array<struct<name:string,count:int>>")),
        F.lit(0).cast("bigint"),
        lambda acc, r: acc + F.coalesce(r["count"], F.lit(0)).cast("bigint"),
    )


def reaction_counts(messages: DataFrame) -> DataFrame:
    """Total reactions (a null count is 0) and number of distinct reaction names per message."""
    reactions = F.coalesce(F.col("reactions"), F.array().cast("array<struct<name:string,count:int>>"))
    names = F.filter(F.transform(reactions, lambda r: r["name"]), lambda n: n.isNotNull())
    return messages.select(
        "channel_id",
        "msg_id",
        _reaction_total(F.col("reactions")).alias("reactions_total"),
        F.size(F.array_distinct(names)).cast("int").alias("reaction_kinds"),
    )


def time_to_response(
    messages: DataFrame,
    horizon: str = "24 hours",
    bucket: str = "15 minutes",
    carry: list[str] | None = None,
    answer: list[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Seconds until the next message in the channel from a different user, within a horizon.

    Messages are ordered by (ts, msg_id) within a channel.  A message "starts a run" when its
    user differs from the previous message's; the answer to a message is the first run start
    after it.  The work is split into (channel, time bucket) groups, so a busy channel spreads
    over as many tasks as it has buckets, and nothing is copied between groups:

    1. Inside each bucket, newest first, every message picks up the nearest later run start of
       its own bucket (`last(..., ignorenulls)` over a frame that only grows).
    2. Only the bucket's last run has no answer inside it.  Its answer is the first run start
       after the bucket, found on a per-bucket summary (first and last user, first change of
       user) with one small window per channel: one row per non-empty bucket.

    `carry` names message columns to keep in the output, `answer` those of the answering message
    to add as `answer_<name>`.  `tasks`: over how many tasks to spread many messages.
    """
    answer = answer or []
    carry = [c for c in (carry or []) if c not in ("channel_id", "msg_id")]
    h = interval_micros(horizon)
    b = interval_micros(bucket)
    base = messages.select(
        "channel_id",
        "msg_id",
        F.col("user_name").alias("_user"),
        F.unix_micros("ts").alias("_us"),
        *carry,
        *[F.col(c).alias(f"_own_{c}") for c in answer],
    ).withColumn("_bucket", F.floor(F.col("_us") / F.lit(b)).cast("bigint"))
    base = spread_by(base, tasks, "channel_id", "_bucket")
    newest_first = Window.partitionBy("channel_id", "_bucket").orderBy(
        F.desc("_us"), F.desc("msg_id")
    )
    earlier_user = F.lead("_user").over(newest_first)
    point = F.struct(F.col("_us").alias("us"), F.col("_user").alias("user"), *[f"_own_{c}" for c in answer])
    marked = base.withColumn("_earlier", earlier_user).withColumn(
        "_change",
        F.when(F.col("_earlier").isNotNull() & (F.col("_earlier") != F.col("_user")), point),
    )
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    # These rows feed two branches (the rows and their per-bucket summary).  A reliable checkpoint
    # in the shared checkpoint folder keeps them once, after their only full shuffle: the summary
    # then combines each bucket where it lies, and a lost executor does not start from the feed.
    local = detach(marked.withColumn("_local", F.last("_change", ignorenulls=True).over(later)))

    # Per bucket: its first message, its last user and its first change of user.
    order = F.struct("_us", "msg_id")
    summary = local.groupBy("channel_id", "_bucket").agg(
        F.min_by(point, order).alias("_first"),
        F.max_by(F.col("_user"), order).alias("_last_user"),
        F.min_by(F.col("_change"), F.when(F.col("_change").isNotNull(), order)).alias("_first_change"),
    )
    by_channel = Window.partitionBy("channel_id").orderBy("_bucket")
    prev_last = F.lag("_last_user").over(by_channel)
    starts = summary.withColumn(
        "_start",
        F.when(
            prev_last.isNull() | (prev_last != F.col("_first.user")), F.col("_first")
        ).otherwise(F.col("_first_change")),
    )
    after = Window.partitionBy("channel_id").orderBy(F.desc("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    onward = starts.select(
        "channel_id",
        "_bucket",
        F.last("_start", ignorenulls=True).over(after).alias("_after"),
    )
    joined = spread_by(local, tasks, "channel_id", "_bucket").join(onward, ["channel_id", "_bucket"], "left")
    nxt = F.coalesce(F.col("_local"), F.col("_after"))
    wait_us = nxt["us"] - F.col("_us")
    within = wait_us <= F.lit(h)
    return joined.select(
        "channel_id",
        "msg_id",
        F.when(within, wait_us / F.lit(float(MICROS))).alias("response_s"),
        F.when(within, nxt["user"]).alias("responder"),
        *[F.when(within, nxt[f"_own_{c}"]).alias(f"answer_{c}") for c in answer],
        *carry,
    )


def response_time_quantiles(messages: DataFrame, accuracy: int = 10000, horizon: str = "24 hours") -> DataFrame:
    """Approximate median and 90th percentile of response time per channel and Monday week."""
    timed = time_to_response(messages, horizon, carry=["day"]).where(F.col("response_s").isNotNull())
    q = F.percentile_approx("response_s", [0.5, 0.9], accuracy)
    return (
        timed.groupBy("channel_id", F.trunc("day", "week").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("answered"), q.alias("_q"))
        .select(
            "channel_id",
            "week_start",
            "answered",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
        )
    )


def response_time_by_user(messages: DataFrame, horizon: str = "24 hours") -> DataFrame:
    """How fast each person answers: median and 90th percentile per team and week of the question.

    Quantiles are exact; a value between two answers lies proportionally between their times.
    """
    timed = time_to_response(messages, horizon, carry=["team_id", "day"]).where(F.col("response_s").isNotNull())
    return timed.groupBy("team_id", F.trunc("day", "week").alias("week_start"), F.col("responder").alias("user_name")).agg(
        F.count(F.lit(1)).alias("answered"),
        F.percentile("response_s", 0.5).alias("p50_s"),
        F.percentile("response_s", 0.9).alias("p90_s"),
    )


def channel_response_summary(messages: DataFrame, horizon: str = "24 hours", quick_s: float = 300.0) -> DataFrame:
    """Per channel and day: messages, answered, answered within five minutes, mean wait."""
    timed = time_to_response(messages, horizon, carry=["day"])
    return timed.groupBy("channel_id", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("response_s").alias("answered"),
        F.count(F.when(F.col("response_s") <= quick_s, 1)).alias("quick"),
        F.avg("response_s").alias("mean_response_s"),
    )


def message_importance(
    messages: DataFrame,
    lexicon: DataFrame,
    carry: list[str],
    quick_s: float = 300.0,
    horizon: str = "24 hours",
    tasks: int | None = None,
) -> DataFrame:
    """channel_id, msg_id, the columns `carry` and each message's importance.

    That is 2*reactions + |emoji score| + 3 if answered quickly.  One pass over the messages: the
    score and reaction total are computed per row, and the response time carries them along.
    """
    keys = ["channel_id", "msg_id"]
    needed = dict.fromkeys([*keys, "ts", "user_name", *carry])
    base = score_messages(messages.select(*needed, "reactions", "text"), lexicon, emoji=True)
    base = base.select(*needed, "score", _reaction_total(F.col("reactions")).alias("_reactions"))
    timed = time_to_response(base, horizon, carry=[*carry, "score", "_reactions"], tasks=tasks)
    importance = (
        F.lit(2) * F.col("_reactions")
        + F.abs(F.col("score"))
        + F.when(F.col("response_s") <= quick_s, F.lit(3)).otherwise(F.lit(0))
    )
    return timed.select(*keys, *carry, importance.cast("bigint").alias("importance"))


def important_messages(
    messages: DataFrame,
    lexicon: DataFrame,
    k: int = 5,
    quick_s: float = 300.0,
    horizon: str = "24 hours",
    tasks: int | None = None,
) -> DataFrame:
    """Top k messages per channel and day by importance (see message_importance).

    Ties go to the earlier ts, then the smaller msg_id.  Spark applies the rank limit inside each
    partition before the final window, so a busy channel-day never ships more than k rows.
    """
    rated = message_importance(messages, lexicon, ["day", "ts", "user_name"], quick_s, horizon, tasks)
    w = Window.partitionBy("channel_id", "day").orderBy(
        F.desc("importance"), F.asc("ts"), F.asc("msg_id")
    )
    ranked = rated.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "channel_id",
        "day",
        F.col("rank").cast("int").alias("rank"),
        "msg_id",
        "user_name",
        "importance",
    )


def message_timeline(scored: DataFrame, as_of: str = "2024-03-31") -> DataFrame:
    """Timeline rows: clock time, Today/Yesterday/date label, badge and position in the day."""
    as_of_day = F.to_date(F.lit(as_of))
    kept = scored.where(F.col("day") <= as_of_day)
    label = (
        F.when(F.col("day") == as_of_day, F.lit("Today"))
        .when(F.col("day") == F.date_sub(as_of_day, 1), F.lit("Yesterday"))
        .otherwise(F.date_format("day", "yyyy-MM-dd"))
    )
    trimmed = F.regexp_replace(
        F.col("text"), r"^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$", ""
    )
    badge = (
        F.when(F.coalesce(trimmed.endswith("has joined the channel"), F.lit(False)), F.lit("info"))
        .when(F.col("score") < 0, F.lit("down"))
        .otherwise(F.lit("up"))
    )
    labelled = kept.select(
        "channel_id",
        "msg_id",
        "day",
        "ts",
        F.date_format("ts", "HH:mm").alias("hhmm"),
        label.alias("day_label"),
        badge.alias("badge"),
        "user_name",
        "score",
    )
    return with_position_in_day(labelled).select(
        "channel_id", "msg_id", "day", "seq", "hhmm", "day_label", "badge", "user_name", "score"
    )


def with_position_in_day(rows: DataFrame, sub_bucket: str = "10 minutes") -> DataFrame:
    """Add `seq`: the position (from 1) of each row in its (channel_id, day) by (ts, msg_id).

    Counted in two levels so a busy channel-day is not one task: the position inside a short
    time bucket, plus the number of the day's rows in earlier buckets of the same channel (a
    running sum over a per-bucket count table with one row per non-empty bucket).
    """
    b = interval_micros(sub_bucket)
    keyed = rows.withColumn("_sub", F.floor(F.unix_micros("ts") / F.lit(b)).cast("bigint"))
    inner = Window.partitionBy("channel_id", "day", "_sub").orderBy("ts", "msg_id")
    # Materialised once (reliable checkpoint) after the full shuffle: it feeds rows and bucket counts.
    local = detach(keyed.withColumn("_local", F.row_number().over(inner)))
    counts = local.groupBy("channel_id", "day", "_sub").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("channel_id", "day").orderBy("_sub").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "channel_id", "day", "_sub", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    return (
        local.join(offsets, ["channel_id", "day", "_sub"])
        .withColumn("seq", (F.col("_local") + F.col("_before")).cast("int"))
        .drop("_sub", "_local", "_before")
    )


# A link: http:// or https:// up to white space, ">" or "|".
LINK = r"https?://[^\s\p{Z}\x0B\x1C-\x1F\x85>|]+"


def artefact_gallery(messages: DataFrame) -> DataFrame:
    """One row per shared file (as sent) and per link in the text, files first then links."""
    files = F.transform(
        F.coalesce(F.col("files"), F.array().cast("array<struct<name:string,kind:string>>")),
        lambda f: F.struct(f["kind"].alias("kind"), f["name"].alias("name")),
    )
    links = F.transform(
        F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit("(" + LINK + ")"), 1),
        lambda u: F.struct(F.lit("link").alias("kind"), u.alias("name")),
    )
    items = messages.select(
        "channel_id",
        "msg_id",
        "ts",
        "user_name",
        F.posexplode(F.concat(files, links)).alias("pos", "item"),
    )
    return items.select(
        "channel_id",
        "msg_id",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        "ts",
        "user_name",
        F.col("item.kind").alias("kind"),
        F.col("item.name").alias("name"),
    )


def channel_digest(messages: DataFrame, lexicon: DataFrame, k: int = 5, tasks: int | None = None) -> DataFrame:
    """One row per channel and day: traffic and mood, the k most important messages, all that was shared.

    `channel_name` is that of the day's last message.  Artefacts are listed newest first.  A day on
    which nothing was shared has an empty list.
    """
    # Scored once; figures, ranking and gallery each read the rows again.
    messages = detach(score_messages(messages, lexicon))
    group, keys = ["channel_id", "day"], ["channel_id", "msg_id"]
    figures = messages.groupBy(*group).agg(
        F.max_by("channel_name", F.struct("ts", "msg_id")).alias("channel_name"),
        F.count(F.lit(1)).alias("total_msgs"),
        F.count_distinct("user_name").alias("unique_users"),
        F.sum("score").alias("total_sentiment"),
    )
    top = important_messages(spread_by(messages.drop("score"), tasks, *keys), lexicon, k, tasks=tasks)
    top = top.join(spread_by(messages.select(*keys, "text"), tasks, *keys), keys)
    entry = F.struct("rank", "msg_id", "user_name", "importance", "text")
    top = top.groupBy(*group).agg(F.sort_array(F.collect_list(entry)).alias("top_messages"))
    place = F.struct((-F.unix_micros("ts")).alias("newest"), "msg_id", "ordinal", "user_name", "kind", "name")
    shared = artefact_gallery(messages).withColumn("day", utc_day(F.col("ts")))
    shared = shared.groupBy(*group).agg(F.sort_array(F.collect_list(place)).alias("artefacts"))
    without_time = F.transform("artefacts", lambda a: a.dropFields("newest"))
    none = F.array().cast("array<struct<msg_id:string,ordinal:int,user_name:string,kind:string,name:string>>")
    digest = figures.join(top, group).join(shared, group, "left")
    return digest.withColumn("artefacts", F.coalesce(without_time, none)).select(
        "channel_id", "day", "channel_name", "total_msgs", "unique_users", "total_sentiment", "top_messages", "artefacts"
    )


def message_clusters(messages: DataFrame, k: int = 8, seed: int = 7, features: int = 1 << 16) -> DataFrame:
    """Group messages into at most k clusters by the words of their text (TF-IDF + k-means).

    Words are the scorer's lower-cased letter tokens.  Runs on Spark ML; the model is fitted on
    all messages and every message gets exactly one cluster id in [0, k).  Fitting passes over the
    word counts many times, so these are materialised first and the messages are read once.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, HashingTF, Normalizer

    from chatpulse.functions.columns import split_words, word_key

    words = messages.select(
        "channel_id",
        "msg_id",
        F.filter(F.transform(split_words(F.col("text")), word_key), lambda w: w != "").alias(
            "words"
        ),
    )
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=features).transform(words)
    tf = detach(tf.drop("words"))
    idf = IDF(inputCol="tf", outputCol="tfidf").fit(tf).transform(tf)
    vec = Normalizer(inputCol="tfidf", outputCol="features").transform(idf)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select(
        "channel_id", "msg_id", F.col("cluster").cast("int").alias("cluster")
    )


def reaction_leaders(messages: DataFrame, k: int = 10) -> DataFrame:
    """Per team and Monday week, the k users whose messages gathered the most reactions.

    Ties go to more messages, then to the smaller user name.  The ranking keeps k rows per team
    and week before its final shuffle.
    """
    per_user = messages.groupBy(
        "team_id", F.trunc("day", "week").alias("week_start"), "user_name"
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(_reaction_total(F.col("reactions"))).cast("bigint").alias("reactions"),
    )
    w = Window.partitionBy("team_id", "week_start").orderBy(
        F.desc("reactions"), F.desc("messages"), F.asc("user_name")
    )
    return (
        per_user.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("team_id", "week_start", "rank", "user_name", "reactions", "messages")
    )
