"""Lexicon sentiment: load the lexicon, score messages, find unknown words and learn their scores.

Scoring explodes each message into its tokens, looks every token up in the lexicon with a
broadcast hash join (the lexicon has a fixed, checked size), and sums per message with a window
over the message key.  Messages arrive hash-partitioned on (channel_id, msg_id) from
de-duplication, so scoring adds no shuffle and reads each message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.columns import (
    SHORTCODE,
    ascii_lower,
    split_words,
    strip_ws,
    word_key,
)
from chatpulse.functions.joins import broadcast_if_small
from chatpulse.sources.tables import spread_by

# Default bound for a lexicon to be shipped to every task.
LEXICON_BROADCAST_ROWS = 2_000_000


def lexicon_load(lines: DataFrame) -> DataFrame:
    """term<TAB>integer lines -> one score per term; a later line wins.

    A line counts when it has exactly one tab, a non-empty term and an integer after the tab
    (surrounding white space ignored).  The term is kept exactly as written.
    """
    parts = F.split(F.col("line"), "\t", -1)
    score_text = strip_ws(F.element_at(parts, 2))
    counted = lines.select(
        "line_no",
        F.element_at(parts, 1).alias("term"),
        F.when(score_text.rlike(r"^[+-]?[0-9]+$"), score_text.try_cast("int")).alias("score"),
        F.size(parts).alias("_n"),
    ).where((F.col("_n") == 2) & (F.col("term") != "") & F.col("score").isNotNull())
    return counted.groupBy("term").agg(F.max_by("score", "line_no").alias("score"))


def tokens(messages: DataFrame, *carry: str) -> DataFrame:
    """One row per white-space token: position (from 1) and the token text.

    Messages with null or empty text give no rows.
    """
    return messages.select(
        "channel_id",
        "msg_id",
        *carry,
        F.posexplode(split_words(F.col("text"))).alias("pos", "token"),
    ).withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")


def _word_lexicon(lexicon: DataFrame) -> DataFrame:
    """Only terms a word token can ever equal (lower-case letters)."""
    return broadcast_if_small(
        lexicon.where(F.col("term").rlike("^[a-z]+$")).select(
            F.col("term").alias("_wkey"), F.col("score").alias("_wscore")
        ),
        LEXICON_BROADCAST_ROWS,
    )


def _shortcode_lexicon(lexicon: DataFrame) -> DataFrame:
    return broadcast_if_small(
        lexicon.where(F.col("term").rlike("^" + SHORTCODE + "$")).select(
            F.col("term").alias("_skey"), F.col("score").alias("_sscore")
        ),
        LEXICON_BROADCAST_ROWS,
    )


def _token_scores(messages: DataFrame, lexicon: DataFrame, emoji: bool, keep: list[str]) -> DataFrame:
    """One row per token (a row with a null token for a message without any), with its score.

    Columns: `keep`, _pos (null for a message without tokens), token, _score (null on a miss).
    """
    text = F.col("text")
    if emoji:
        # Shortcodes become tokens of their own: pad each match with spaces before splitting.
        text = F.regexp_replace(text, SHORTCODE, " $0 ")
    exploded = messages.select(
        *keep, F.posexplode_outer(split_words(text)).alias("_pos", "token")
    ).withColumn("_wkey", word_key(F.col("token")))
    scored = exploded.join(_word_lexicon(lexicon), "_wkey", "left")
    token_score = F.col("_wscore")
    if emoji:
        scored = scored.join(_shortcode_lexicon(lexicon), F.col("token") == F.col("_skey"), "left")
        token_score = F.coalesce(F.col("_sscore"), F.col("_wscore"))
    return scored.withColumn("_score", token_score)


def message_scores(messages: DataFrame, lexicon: DataFrame, emoji: bool = False) -> DataFrame:
    """(channel_id, msg_id, score) for every message; no hits, null or empty text give 0.

    emoji=False follows the scorer as written: tokens are split on white space, stripped to
    A-Z/a-z and lower-cased, so shortcodes read as words.  emoji=True first makes each
    :shortcode: its own token and looks it up whole, falling back to the word rule.
    """
    return score_measures(messages, lexicon, [], emoji)


def _message_parts(messages: DataFrame, lexicon: DataFrame, emoji: bool) -> DataFrame:
    """What a message's score is summed from: channel_id, msg_id, _message and _score.

    One row carries the message's other columns as `_message`, with the score of its first token.  Of
    the other tokens only those with a score have a row, which holds nothing but the key.
    """
    keys = ["channel_id", "msg_id"]
    others = [c for c in messages.columns if c not in keys]
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    tokens = _token_scores(messages, lexicon, emoji, messages.columns)
    return tokens.where(first | F.col("_score").isNotNull()).select(
        *keys, F.when(first, F.struct(*others)).alias("_message"), "_score"
    )


def score_messages(messages: DataFrame, lexicon: DataFrame, emoji: bool = False) -> DataFrame:
    """Messages with a `score` column (see message_scores), in one pass over the messages.

    The per-message sum is a window over (channel_id, msg_id).  Messages arrive hash-partitioned on
    that key from de-duplication, so neither the sum nor the lexicon lookup (a broadcast join) adds a
    shuffle, and the messages are read once.  Each message is sorted once, not once per word.
    """
    keys = ["channel_id", "msg_id"]
    total = F.coalesce(F.sum("_score").over(Window.partitionBy(*keys)), F.lit(0)).cast("bigint")
    whole = _message_parts(messages, lexicon, emoji).withColumn("score", total).where(F.col("_message").isNotNull())
    return whole.select(*[c if c in keys else F.col("_message")[c].alias(c) for c in messages.columns], "score")


def score_measures(messages: DataFrame, lexicon: DataFrame, columns: list[str], emoji: bool = False) -> DataFrame:
    """channel_id, msg_id, `columns` and the score of each message, for jobs that count messages.

    Without the text, the few columns of a message can be grouping keys.  The sum per message is
    then a hash aggregate on the partitioning that de-duplication left: no sort and no shuffle.
    """
    keys = ["channel_id", "msg_id", *columns]
    tokens = _token_scores(messages, lexicon, emoji, [*keys, "text"])
    total = F.coalesce(F.sum("_score"), F.lit(0)).cast("bigint")
    return tokens.groupBy(*keys).agg(total.alias("score"))


def unknown_terms(scored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each occurrence of a token whose A-Z-lower-cased form is not a lexicon term."""
    toks = tokens(scored, "score").withColumn("term", ascii_lower(F.col("token")))
    terms = broadcast_if_small(lexicon.select("term"), LEXICON_BROADCAST_ROWS)
    return toks.join(terms, "term", "left_anti").select(
        "channel_id", "msg_id", "position", "term", "score"
    )


def learn_lexicon(unknown: DataFrame) -> DataFrame:
    """Per unknown term: occurrences, the summed score of the messages it is in, and the mean."""
    return with_mean(
        unknown.groupBy("term").agg(
            F.sum("score").cast("bigint").alias("score_sum"),
            F.count(F.lit(1)).alias("occurrences"),
        )
    )


def with_mean(totals: DataFrame) -> DataFrame:
    return totals.select(
        "term",
        "score_sum",
        "occurrences",
        (F.col("score_sum") / F.col("occurrences")).alias("mean_score"),
    )


def merge_learned_lexicon(old: DataFrame, new: DataFrame) -> DataFrame:
    """Add this run's learned totals to the saved ones, term by term (exact match)."""
    both = old.select("term", "score_sum", "occurrences").unionByName(
        new.select("term", "score_sum", "occurrences")
    )
    return with_mean(
        both.groupBy("term").agg(
            F.sum("score_sum").cast("bigint").alias("score_sum"),
            F.sum("occurrences").cast("bigint").alias("occurrences"),
        )
    )


def learned_term_candidates(learned: DataFrame, min_occurrences: int = 5, k: int = 50) -> DataFrame:
    """The k best and k worst learned terms with at least min_occurrences occurrences.

    Ties go to more occurrences, then to the smaller term.  Each side is a top-k (Spark keeps
    k rows per partition before the final merge), so no task sees more than k rows per input
    partition.
    """
    kept = learned.where(F.col("occurrences") >= min_occurrences)
    sides = []
    for side, order in (("positive", F.desc("mean_score")), ("negative", F.asc("mean_score"))):
        ordering = [order, F.desc("occurrences"), F.asc("term")]
        top = kept.orderBy(*ordering).limit(k)
        w = Window.orderBy(*ordering)
        sides.append(
            top.select(
                F.lit(side).alias("side"),
                F.row_number().over(w).cast("int").alias("rank"),
                "term",
                "mean_score",
                "occurrences",
            )
        )
    return sides[0].unionByName(sides[1])


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Total and mean message score per team and day."""
    return scored.groupBy("team_id", "day").agg(
        F.sum("score").cast("bigint").alias("total_sentiment"),
        F.avg("score").alias("mean_sentiment"),
    )


def user_sentiment(scored: DataFrame, channels: list[str] | None = None) -> DataFrame:
    """Messages and sentiment per team and user name, optionally within some channels."""
    if channels:
        scored = scored.where(F.col("channel_name").isin(list(channels)))
    return scored.groupBy("team_id", "user_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("score").cast("bigint").alias("total_sentiment"),
        F.avg("score").alias("mean_sentiment"),
    )


def lexicon_coverage(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per UTC day: tokens, tokens the scorer matches, tokens unknown_terms lists, coverage.

    One pass: a day whose messages hold no tokens still appears, with zero tokens.
    """
    toks = messages.select(
        "day", F.explode_outer(split_words(F.col("text"))).alias("token")
    ).select(
        "day",
        "token",
        word_key(F.col("token")).alias("_wkey"),
        ascii_lower(F.col("token")).alias("_lower"),
    )
    hits = toks.join(_word_lexicon(lexicon), "_wkey", "left")
    terms = broadcast_if_small(
        lexicon.select(F.col("term").alias("_lower"), F.lit(True).alias("_known")),
        LEXICON_BROADCAST_ROWS,
    )
    hits = hits.join(terms, "_lower", "left")
    per_day = hits.groupBy("day").agg(
        F.count("token").alias("tokens"),
        F.count("_wscore").alias("matched"),
        F.count(F.when(F.col("token").isNotNull() & F.col("_known").isNull(), 1)).alias("unknown"),
    )
    return per_day.withColumn(
        "coverage", F.when(F.col("tokens") > 0, F.col("matched") / F.col("tokens"))
    )


def rescore_with_learned(
    scored: DataFrame, lexicon: DataFrame, learned: DataFrame, min_occurrences: int = 5, tasks: int | None = None
) -> DataFrame:
    """`scored` messages with `extended_score`, which adds learned terms, and `touched`.

    A learned term with enough occurrences is worth its mean score, each time a message has it.  The
    lexicon takes precedence: a token that the scorer finds there, such as "thanks!", is worth only
    that.  `touched` tells whether a message has any learned term.  `tasks`: over how many tasks to
    spread many messages.
    """
    worth = learned.where(F.col("occurrences") >= min_occurrences).select("term", "mean_score")
    worth = worth.withColumn("_wkey", word_key(F.col("term"))).join(_word_lexicon(lexicon), "_wkey", "left_anti")
    worth = broadcast_if_small(worth.select("term", "mean_score"), LEXICON_BROADCAST_ROWS)
    added = (
        unknown_terms(scored, lexicon)
        .join(worth, "term")
        .groupBy("channel_id", "msg_id")
        .agg(F.sum("mean_score").alias("_added"))
    )
    found = spread_by(scored, tasks, "channel_id", "msg_id").join(added, ["channel_id", "msg_id"], "left")
    return found.select(
        *scored.columns,
        (F.col("score") + F.coalesce("_added", F.lit(0.0))).alias("extended_score"),
        F.col("_added").isNotNull().alias("touched"),
    )


def mood_change(rescored: DataFrame) -> DataFrame:
    """Per team and day: messages, those touched by learned terms, and both sentiment totals."""
    return rescored.groupBy("team_id", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("touched"), 1)).alias("touched"),
        F.sum("score").alias("total_sentiment"),
        F.sum("extended_score").alias("extended_sentiment"),
    )
