"""The wide-column metrics store in long form: cells of (row_key, family, qualifier, version, value).

Covers reading a scan dump, applying pending puts (newest version wins), pivoting cells into the
typed daily series, looking up rows, and REST cell-set documents with base64 leaves in both
directions.  Each cell set or row holds a handful of cells, so per-row collections stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
)

from chatpulse.functions.columns import b64, kpi_time_text, parse_int_text, parse_kpi_time, unb64_text

CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]
KPI_FAMILY = "tsa"
SCORED_FAMILY = "sa"

# Qualifiers of the daily metrics row and the daily columns they hold.
KPI_QUALIFIERS = {
    "totalMsgs": "total_msgs",
    "uniqueUsers": "unique_users",
    "totalSentiment": "total_sentiment",
    "latestTimestamp": "latest_ts",
}

_SCAN_LINE_SCHEMA = StructType(
    [
        StructField("row", StringType()),
        StructField("columnFamily", StringType()),
        StructField("qualifier", StringType()),
        StructField("timestamp", StringType()),
        StructField("type", StringType()),
        StructField("value", StringType()),
        StructField("_corrupt_record", StringType()),
    ]
)

_CELLSET_SCHEMA = StructType(
    [
        StructField(
            "Row",
            ArrayType(
                StructType(
                    [
                        StructField("key", StringType()),
                        StructField(
                            "Cell",
                            ArrayType(
                                StructType(
                                    [
                                        StructField("column", StringType()),
                                        StructField("timestamp", StringType()),
                                        StructField("$", StringType()),
                                    ]
                                )
                            ),
                        ),
                    ]
                )
            ),
        ),
        StructField("_corrupt_record", StringType()),
    ]
)


def cell_scan(scan: DataFrame) -> DataFrame:
    """One row per stored cell version of a scan dump (one JSON cell per line of `cells`)."""
    lines = scan.select(
        "row_key", F.explode(F.split(F.col("cells"), "\n")).alias("line")
    ).where(F.col("line").rlike(r"\S"))
    c = F.from_json(F.col("line"), _SCAN_LINE_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = lines.select("row_key", "line", c.alias("c")).where(
        F.col("c._corrupt_record").isNull()
        & F.col("line").rlike(r"^\s*\{")
        & F.col("c.timestamp").rlike(r"^-?[0-9]+$")
    )
    cells = parsed.select(
        "row_key",
        F.col("c.columnFamily").alias("family"),
        F.col("c.qualifier").alias("qualifier"),
        F.col("c.timestamp").try_cast("bigint").alias("version"),
        F.col("c.value").alias("value"),
    ).where(F.col("version").isNotNull())
    return cells.groupBy("row_key", "family", "qualifier", "version").agg(
        F.max("value").alias("value")
    )


def split_column(column: Column) -> tuple[Column, Column]:
    """'family:qualifier' split at the first ':'; without ':' the family is null."""
    has = F.instr(column, ":") > 0
    family = F.when(has, F.substring_index(column, ":", 1))
    qualifier = F.when(has, F.regexp_extract(column, r"(?s)^[^:]*:(.*)$", 1)).otherwise(column)
    return family, qualifier


def puts_as_cells(puts: DataFrame) -> DataFrame:
    """Pending puts in cell form, with their put_id; a column without ':' is skipped."""
    family, qualifier = split_column(F.col("column"))
    return puts.where(family.isNotNull()).select(
        "row_key",
        family.alias("family"),
        qualifier.alias("qualifier"),
        "version",
        "value",
        "put_id",
    )


def cell_upsert(stored: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply puts: per (row_key, family, qualifier) the greatest version wins.

    At equal versions a put beats a stored cell, and among puts the higher put_id wins, so
    replaying the same puts changes nothing.
    """
    both = stored.select(
        *CELL_COLUMNS, F.lit(0).alias("_is_put"), F.lit(None).cast("bigint").alias("put_id")
    ).unionByName(puts_as_cells(puts).withColumn("_is_put", F.lit(1)))
    return both.groupBy("row_key", "family", "qualifier").agg(
        F.max_by(
            F.struct("version", "value"), F.struct("version", "_is_put", "put_id")
        ).alias("_win")
    ).select("row_key", "family", "qualifier", "_win.version", "_win.value")


def _parse_row_key(row_key: Column) -> tuple[Column, Column, Column]:
    """(team_id, day, is_padded) of '<team_id>/<yyyy-M-d>'; null day when it does not parse."""
    pat = r"^(.*)/([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    ok = row_key.rlike(pat)
    team = F.when(ok, F.regexp_extract(row_key, pat, 1))
    iso = F.concat_ws(
        "-",
        F.regexp_extract(row_key, pat, 2),
        F.lpad(F.regexp_extract(row_key, pat, 3), 2, "0"),
        F.lpad(F.regexp_extract(row_key, pat, 4), 2, "0"),
    )
    day = F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))
    padded = row_key.rlike(r"/[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return team, day, padded


def cells_to_daily(cells: DataFrame, family: str = KPI_FAMILY) -> DataFrame:
    """Pivot daily-metric cells into one typed record per team and date.

    Per qualifier the value of the greatest version is taken (equal versions: the zero-padded
    key, then the greater value text), and only then parsed, so an older version never fills in
    for an unparsable newer one.
    """
    team, day, padded = _parse_row_key(F.col("row_key"))
    keyed = cells.where(F.col("family") == family).select(
        team.alias("team_id"),
        day.alias("day"),
        "qualifier",
        "value",
        F.struct("version", padded.alias("_padded"), "value").alias("_order"),
    ).where(F.col("day").isNotNull())
    aggs = []
    for qualifier, name in KPI_QUALIFIERS.items():
        is_q = F.col("qualifier") == qualifier
        aggs.append(
            F.max_by(F.when(is_q, F.col("value")), F.when(is_q, F.col("_order"))).alias(name)
        )
    wide = keyed.groupBy("team_id", "day").agg(*aggs)
    return wide.select(
        "team_id",
        "day",
        parse_int_text(F.col("total_msgs")).alias("total_msgs"),
        parse_int_text(F.col("unique_users")).alias("unique_users"),
        parse_int_text(F.col("total_sentiment")).alias("total_sentiment"),
        parse_kpi_time(F.col("latest_ts")).alias("latest_ts"),
    )


def cell_row_lookup(cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Current cells of the requested row keys as a qualifier -> value map (all keys if None)."""
    if keys is not None:
        cells = cells.where(F.col("row_key").isin(list(keys)))
    newest = (
        cells.where(F.col("qualifier").isNotNull())
        .groupBy("row_key", "qualifier")
        .agg(F.max_by("value", F.struct("version", "value")).alias("value"))
    )
    return newest.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("values")
    )


def daily_as_cells(daily: DataFrame, version: Column) -> DataFrame:
    """The four metrics of each daily row as 'tsa' cells under '<team_id>/<yyyy-MM-dd>'."""
    row_key = F.concat(F.coalesce(F.col("team_id"), F.lit("")), F.lit("/"), F.date_format("day", "yyyy-MM-dd"))
    wide = daily.select(
        row_key.alias("row_key"),
        F.col("total_msgs").cast("string").alias("totalMsgs"),
        F.col("unique_users").cast("string").alias("uniqueUsers"),
        F.col("total_sentiment").cast("string").alias("totalSentiment"),
        kpi_time_text(F.col("latest_ts")).alias("latestTimestamp"),
        version.cast("bigint").alias("version"),
    )
    return wide.unpivot(
        ["row_key", "version"], list(KPI_QUALIFIERS), "qualifier", "value"
    ).select(
        "row_key",
        F.lit(KPI_FAMILY).alias("family"),
        "qualifier",
        "value",
        "version",
    )


def scored_as_cells(scored: DataFrame) -> DataFrame:
    """Each scored message as 'sa' cells message, user and score under '<channel_id>/<msg_id>'."""
    wide = scored.select(
        F.concat_ws("/", "channel_id", "msg_id").alias("row_key"),
        F.coalesce(F.col("text"), F.lit("")).alias("message"),
        F.col("user_name").alias("user"),
        F.col("score").cast("string").alias("score"),
    )
    return wide.unpivot("row_key", ["message", "user", "score"], "qualifier", "value").select(
        "row_key", F.lit(SCORED_FAMILY).alias("family"), "qualifier", "value"
    )


def cellset_docs(cells: DataFrame, with_version: bool = True) -> DataFrame:
    """One REST cell-set document per row key, cells ordered by column text, leaves in base64."""
    column_text = F.concat_ws(":", "family", "qualifier")
    fields = [column_text.alias("_sort"), b64(column_text).alias("column")]
    if with_version:
        fields.append(F.col("version").alias("timestamp"))
    fields.append(b64(F.col("value")).alias("$"))
    per_row = cells.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("_cells")
    )
    keep = ["column", "timestamp", "$"] if with_version else ["column", "$"]
    cell_array = F.transform("_cells", lambda c: F.struct(*[c[k].alias(k) for k in keep]))
    doc = F.to_json(
        F.struct(
            F.array(F.struct(b64(F.col("row_key")).alias("key"), cell_array.alias("Cell"))).alias(
                "Row"
            )
        )
    )
    return per_row.select("row_key", doc.alias("doc"))


def cellset_import(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Unnest cell-set documents into distinct decoded cells; bad bodies and bad base64 skipped."""
    parsed = docs.select(
        F.from_json(F.col(body_col), _CELLSET_SCHEMA, {"mode": "PERMISSIVE"}).alias("d")
    ).where(F.col("d._corrupt_record").isNull())
    rows = parsed.select(F.explode("d.Row").alias("r"))
    cells = rows.select(F.col("r.key").alias("k"), F.explode("r.Cell").alias("c"))
    decoded = cells.select(
        unb64_text(F.col("k")).alias("row_key"),
        unb64_text(F.col("c.column")).alias("_column"),
        F.when(F.col("c.timestamp").rlike(r"^-?[0-9]+$"), F.col("c.timestamp").try_cast("bigint")).alias(
            "version"
        ),
        unb64_text(F.col("c.$")).alias("value"),
    ).where(
        F.col("row_key").isNotNull() & F.col("_column").isNotNull() & F.col("value").isNotNull()
    )
    family, qualifier = split_column(F.col("_column"))
    return decoded.select(
        "row_key",
        family.alias("family"),
        qualifier.alias("qualifier"),
        "version",
        "value",
    ).distinct()
