"""Feed ingestion: turn raw message-topic records into typed, validated, de-duplicated messages.

A record's ``value`` arrives in one of four wire forms:

* ``json``     - a flat webhook JSON object of string fields;
* ``envelope`` - a JSON object whose fields sit under an object ``headers`` (bare-number time);
* ``dump``     - ``{ headers:{k=v, k=v, ...} body: }`` with unquoted values;
* ``pairs``    - ``"k=v","k=v"`` items.

Every form is read with an explicit schema or pattern in one narrow pass; nothing leaves the
JVM.  A record is accepted when its form is known, its time is a decimal epoch, it names a user
and a channel.  Others go to a rejects table with the first failing reason.  Redelivered
records collapse to one message, the first in (arrival_ts, partition, offset) order.  The
webhook ``token`` is never carried forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from chatpulse.functions.columns import msg_id_from_epoch, ts_from_msg_id, utc_day
from chatpulse.sources.tables import spread_by

# The webhook's field names, in the order the forwarder writes them.
KNOWN_KEYS = [
    "timestamp",
    "channel_name",
    "service_id",
    "team_domain",
    "user_name",
    "text",
    "token",
    "user_id",
    "Content-Type",
    "team_id",
    "channel_id",
]

# Fields carried into messages (the token and content type are dropped).
MESSAGE_FIELDS = [
    "channel_name",
    "service_id",
    "team_domain",
    "user_name",
    "text",
    "user_id",
    "team_id",
    "channel_id",
]

REACTIONS_TYPE = ArrayType(
    StructType([StructField("name", StringType()), StructField("count", IntegerType())])
)
FILES_TYPE = ArrayType(
    StructType([StructField("name", StringType()), StructField("kind", StringType())])
)

# First pass over JSON values: every field as text, so a valid object never fails on a type;
# nested parts (headers, reactions, files) come back as their JSON text.
_JSON_SCHEMA = StructType(
    [StructField(k, StringType()) for k in ["timestamp"] + MESSAGE_FIELDS]
    + [
        StructField("headers", StringType()),
        StructField("reactions", StringType()),
        StructField("files", StringType()),
        StructField("_corrupt_record", StringType()),
    ]
)
_HEADERS_SCHEMA = StructType([StructField(k, StringType()) for k in ["timestamp"] + MESSAGE_FIELDS])

_KEY_ALTERNATION = "|".join(k.replace("-", r"\-") for k in KNOWN_KEYS)

# The digits of a "timestamp" member that is a bare number, as written.
_BARE_JSON_TS = r'"timestamp"\s*:\s*(-?[0-9][0-9.eE+\-]*)'

MESSAGE_COLUMNS = [
    "channel_id",
    "msg_id",
    "ts",
    "day",
    "team_id",
    "team_domain",
    "service_id",
    "channel_name",
    "user_id",
    "user_name",
    "text",
    "reactions",
    "files",
]

ARRIVAL_ORDER = ["arrival_ts", "partition", "offset"]


# One "KEY=value" item of a header dump: the value runs to the next ", KNOWN_KEY=" or to the
# "} body:" that closes the headers, so it may hold commas and "=".
_DUMP_ITEM = (
    r"(?s)(?:^\{ headers:\{|, )((?:" + _KEY_ALTERNATION + r")=.*?)(?=, (?:"
    + _KEY_ALTERNATION
    + r")=|\} body:)"
)
# One quoted pair item: "KEY=value" followed by a comma and the next quote, or the end.
_PAIRS_ITEM = r'(?s)(?:^|,)"([A-Za-z_][A-Za-z0-9_\-]*=.*?)"(?=,"|$)'
_JSON_WS = " \t\n\r"


def classify(value: Column, parsed: Column) -> Column:
    """Wire form of a value: json, envelope, dump, pairs or none."""
    trimmed = F.btrim(value, F.lit(_JSON_WS))
    # The parser stops at the end of the first object; a second one after it makes no message.
    alone = F.when(
        value.rlike(r"\}\s*,?\s*\{"),
        F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False)),
    ).otherwise(True)
    is_json_object = (
        trimmed.startswith("{") & trimmed.endswith("}") & parsed["_corrupt_record"].isNull() & alone
    )
    return (
        F.when(value.isNull() | (value == ""), F.lit("none"))
        .when(value.startswith("{ headers:{"), F.lit("dump"))
        .when(
            value.startswith('"') & value.rlike(r'^"[A-Za-z_][A-Za-z0-9_\-]*='), F.lit("pairs")
        )
        .when(is_json_object & parsed["headers"].startswith("{"), F.lit("envelope"))
        .when(is_json_object, F.lit("json"))
        .otherwise(F.lit("none"))
    )


def parse_records(feed: DataFrame) -> DataFrame:
    """One row per feed record with its form, raw time text and message fields (no checks).

    Columns: partition, offset, topic, arrival_ts, value, form, raw_ts, msg_id, ts, day, the
    MESSAGE_FIELDS as text (service_id as long), reactions, files.

    Each value is scanned a fixed number of times: JSON-looking values are parsed once with an
    all-text schema; dump and pair values are cut into KEY=value items by one pattern scan, and
    every field is then the first item with its key.
    """
    value = F.col("value")
    looks_json = F.btrim(value, F.lit(_JSON_WS)).startswith("{") & ~value.startswith("{ headers:{")
    staged = feed.select(
        "partition",
        "offset",
        "topic",
        "arrival_ts",
        "value",
        F.when(looks_json, F.from_json(value, _JSON_SCHEMA, {"mode": "PERMISSIVE"})).alias("_j"),
    )
    j = F.col("_j")
    staged = staged.withColumn(
        "form",
        F.when(j.isNull() & looks_json, F.lit("none")).otherwise(classify(value, j)),
    )
    form = F.col("form")
    items = (
        F.when(form == "dump", F.regexp_extract_all(value, F.lit(_DUMP_ITEM), 1))
        .when(form == "pairs", F.regexp_extract_all(value, F.lit(_PAIRS_ITEM), 1))
    )
    staged = staged.select(
        "*",
        F.when(form == "envelope", F.from_json(j["headers"], _HEADERS_SCHEMA)).alias("_h"),
        items.alias("_items"),
    ).select(
        "*",
        F.transform("_items", lambda it: F.substring_index(it, "=", 1)).alias("_keys"),
        F.transform("_items", lambda it: F.substr(it, F.instr(it, "=") + 1)).alias("_vals"),
    )
    hdr = F.col("_h")

    def item(field: str) -> Column:
        pos = F.array_position(F.col("_keys"), F.lit(field))
        return F.nullif(F.when(pos > 0, F.element_at(F.col("_vals"), pos.cast("int"))), F.lit(""))

    def pick(field: str) -> Column:
        return (
            F.when(form == "json", j[field])
            .when(form == "envelope", hdr[field])
            .when(form.isin("dump", "pairs"), item(field))
        )

    def written(parsed: Column) -> Column:
        """The digits of a parsed timestamp as the payload has them.

        The parser may round a bare number, so its digits are taken from the text: from the timestamp
        there that has the parsed value, whatever others the payload holds.
        """
        bare = F.regexp_extract_all(value, F.lit(_BARE_JSON_TS), 1)
        same = F.filter(bare, lambda digits: digits.try_cast("double") == parsed.try_cast("double"))
        quoted = value.contains(F.concat(F.lit('"'), parsed, F.lit('"')))
        return F.when(quoted, parsed).when(parsed.isNotNull(), F.get(same, F.lit(0)))

    raw_ts = (
        F.when(form == "json", written(j["timestamp"]))
        .when(form == "envelope", written(hdr["timestamp"]))
        .when(form.isin("dump", "pairs"), item("timestamp"))
    )
    cols = {f: pick(f) for f in MESSAGE_FIELDS}
    cols["service_id"] = cols["service_id"].try_cast("bigint")
    out = staged.select(
        "partition",
        "offset",
        "topic",
        "arrival_ts",
        "value",
        "form",
        raw_ts.alias("raw_ts"),
        *[c.alias(n) for n, c in cols.items()],
        F.when(form == "json", F.from_json(j["reactions"], REACTIONS_TYPE)).alias("reactions"),
        F.when(form == "json", F.from_json(j["files"], FILES_TYPE)).alias("files"),
    )
    out = out.withColumn("msg_id", msg_id_from_epoch(F.col("raw_ts")))
    out = out.withColumn("ts", ts_from_msg_id(F.col("msg_id"))).withColumn(
        "day", utc_day(F.col("ts"))
    )
    # Materialise each parsed record once.  Without this barrier the optimizer pushes later
    # filters (on the reject reason, the form, the day) below the parse by substituting the
    # parse expressions into the predicate, and every record would be parsed several times.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def reject_reason() -> Column:
    """The first failing check of a parsed record, or null when it is accepted."""
    return (
        F.when(F.col("form") == "none", F.lit("unparsable"))
        .when(F.col("msg_id").isNull(), F.lit("bad_timestamp"))
        .when(F.col("user_name").isNull() | (F.col("user_name") == ""), F.lit("no_user"))
        .when(F.col("channel_id").isNull() | (F.col("channel_id") == ""), F.lit("no_channel"))
    )


def checked_records(feed: DataFrame) -> DataFrame:
    """parse_records plus the reject reason (null when accepted)."""
    return parse_records(feed).withColumn("reason", reject_reason())


def first_delivery(accepted: DataFrame, keys=("channel_id", "msg_id")) -> DataFrame:
    """Keep, per message key, the record first in (arrival_ts, partition, offset) order.

    One hash shuffle on the key; a hot channel does not matter because the key is per message.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in ARRIVAL_ORDER])
    return (
        accepted.withColumn("_first", F.row_number().over(w))
        .where(F.col("_first") == 1)
        .drop("_first")
    )


def feed_messages(feed: DataFrame, keep_arrival: bool = False, tasks: int | None = None) -> DataFrame:
    """Typed messages, one per (channel_id, msg_id); rejected records are left out.

    `tasks`: over how many tasks to spread a large feed (see tasks_for).
    """
    cols = MESSAGE_COLUMNS + (ARRIVAL_ORDER if keep_arrival else [])
    accepted = checked_records(feed).where(F.col("reason").isNull()).select(*dict.fromkeys([*cols, *ARRIVAL_ORDER]))
    deduped = first_delivery(spread_by(accepted, tasks, "channel_id", "msg_id"))
    return deduped.select(*cols)


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Feed records that cannot become messages, with the first failing reason."""
    return (
        checked_records(feed)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "value", "reason")
    )


def ingest_json(feed: DataFrame) -> DataFrame:
    """Flat webhook JSON records as typed rows (no validation, no de-duplication)."""
    return (
        parse_records(feed)
        .where(F.col("form") == "json")
        .select(
            "partition",
            "offset",
            "msg_id",
            "ts",
            "team_id",
            "team_domain",
            "service_id",
            "channel_id",
            "channel_name",
            "user_id",
            "user_name",
            "text",
        )
    )


def ingest_envelope(feed: DataFrame) -> DataFrame:
    """JSON envelope records, fields taken from headers, exact decimal time."""
    return (
        parse_records(feed)
        .where(F.col("form") == "envelope")
        .select(
            "partition",
            "offset",
            "msg_id",
            "ts",
            "team_id",
            "channel_id",
            "channel_name",
            "user_id",
            "user_name",
            "text",
        )
    )


def ingest_key_value(feed: DataFrame) -> DataFrame:
    """Header-dump and quoted-pair records as message fields."""
    return (
        parse_records(feed)
        .where(F.col("form").isin("dump", "pairs"))
        .select(
            "partition",
            "offset",
            "form",
            "msg_id",
            "ts",
            "channel_id",
            "channel_name",
            "team_id",
            "user_id",
            "user_name",
            "text",
        )
    )


def ingest_quality_report(feed: DataFrame) -> DataFrame:
    """Per arrival day and wire form: records, accepted, rejected and repeated deliveries."""
    checked = checked_records(feed).select(
        "partition", "offset", "arrival_ts", "form", "reason", "channel_id", "msg_id"
    )
    ok = F.col("reason").isNull()
    # Accepted records group by message key; each rejected record is its own group, so the
    # many rejects with null keys never pile into one partition.
    w = Window.partitionBy(
        F.when(ok, F.col("channel_id")),
        F.when(ok, F.col("msg_id")),
        F.when(~ok, F.col("partition")),
        F.when(~ok, F.col("offset")),
    ).orderBy(*[F.col(c).asc_nulls_last() for c in ARRIVAL_ORDER])
    ranked = checked.withColumn(
        "_repeat",
        F.when(F.col("reason").isNull(), F.row_number().over(w) > 1).otherwise(F.lit(False)),
    )
    return (
        ranked.groupBy(utc_day(F.col("arrival_ts")).alias("arrival_day"), "form")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
            F.count(F.when(F.col("_repeat"), 1)).alias("repeats"),
        )
        .withColumn("accepted", F.col("records") - F.col("rejected") - F.col("repeats"))
        .select("arrival_day", "form", "records", "accepted", "rejected", "repeats")
    )


def arrival_lateness(messages_with_arrival: DataFrame) -> DataFrame:
    """Per message day: how many messages arrived late (over 10 min, over 1 h) or early."""
    lag_s = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        messages_with_arrival.select("day", lag_s.alias("lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("lag") > 600, 1)).alias("late_10m"),
            F.count(F.when(F.col("lag") > 3600, 1)).alias("late_1h"),
            F.count(F.when(F.col("lag") < 0, 1)).alias("early"),
            F.max("lag").alias("max_lag_s"),
        )
    )


def message_day_key(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """Local calendar day of each message in an IANA zone, and its ISO row-key text."""
    local = F.to_date(F.from_utc_timestamp(F.col("ts"), tz))
    return messages.select(
        "channel_id",
        "msg_id",
        local.alias("day"),
        F.date_format(local, "yyyy-MM-dd").alias("day_key"),
    )


def normalize_text(messages: DataFrame) -> DataFrame:
    """Optional clean-ups before export: Unicode upper case, or ASCII only."""
    return messages.select(
        "channel_id",
        "msg_id",
        F.upper("text").alias("upper_text"),
        F.regexp_replace("text", r"[^\x00-\x7F]", "").alias("ascii_text"),
    )
