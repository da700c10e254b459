"""Column expressions shared by the jobs.  All are built-in Spark SQL expressions (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A message time on the wire: whole epoch seconds, optionally a dot and one to six decimals.
EPOCH_TEXT = r"^[0-9]+(\.[0-9]{1,6})?\z"

# Runs of white space as Python's str.split() sees them: ASCII white space, the Unicode space
# separators (no-break space included) and the control separators 0x1C-0x1F and 0x85.
WHITESPACE_RUN = r"[\s\p{Z}\x0B\x1C-\x1F\x85]+"

# An emoji shortcode such as :smile: or :+1:.
SHORTCODE = r":[a-z0-9_+\-]+:"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

MICROS_PER_DAY = 86_400_000_000


def msg_id_from_epoch(text: Column) -> Column:
    """'1704067201.00001' -> '1704067201.000010'; null unless the text is a decimal epoch."""
    return F.when(
        text.rlike(EPOCH_TEXT),
        F.concat(
            F.regexp_extract(text, r"^([0-9]+)", 1),
            F.lit("."),
            F.rpad(F.regexp_extract(text, r"\.([0-9]+)\z", 1), 6, "0"),
        ),
    )


def epoch_micros(msg_id: Column) -> Column:
    """Microseconds since the epoch of a six-decimal message id, without floating point."""
    return F.replace(msg_id, F.lit("."), F.lit("")).try_cast("bigint")


def ts_from_msg_id(msg_id: Column) -> Column:
    return F.timestamp_micros(epoch_micros(msg_id))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z only; every other character is kept as it is."""
    return F.translate(c, _UPPER, _LOWER)


def word_key(token: Column) -> Column:
    """The scorer's lookup key: delete every character outside A-Z/a-z, then lower-case."""
    return ascii_lower(F.regexp_replace(token, "[^A-Za-z]", ""))


def split_words(text: Column) -> Column:
    """Tokens of a text split on runs of white space, empty pieces dropped; null text -> []."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), WHITESPACE_RUN), lambda t: t != F.lit("")
    )


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, r"^[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+$", "")


def kpi_time_text(ts: Column) -> Column:
    """The metrics store's time text, e.g. 2024-01-07T22:35:30:123Z (UTC, ms truncated)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss:SSS"), F.lit("Z"))


def parse_kpi_time(text: Column) -> Column:
    """Inverse of kpi_time_text; null for anything else."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{3}Z$"),
        F.try_to_timestamp(
            F.regexp_replace(text, r"^(.{19}):([0-9]{3})Z$", "$1.$2"),
            F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS"),
        ),
    )


def parse_int_text(text: Column) -> Column:
    """A stored number: white space trimmed, read as an integer (optional sign), else null."""
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def b64(text: Column) -> Column:
    """Standard padded base64 of the UTF-8 bytes, with no line breaks."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")


def unb64_text(text: Column) -> Column:
    """UTF-8 text of a base64 string; null when the input is not base64."""
    ok = text.rlike(r"^[A-Za-z0-9+/]*={0,2}$") & (F.length(text) % 4 == 0)
    return F.when(ok, F.try_to_binary(text, F.lit("base64"))).cast("string")
