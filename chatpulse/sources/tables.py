"""Readers for the raw input tables, each with a fixed schema.

Every table is a Parquet file or folder named ``<name>.parquet`` under a tables folder given by
the caller.  Readers select only the columns a job asks for, so the scan reads no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

HISTORY_PAGES_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("channel_id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("latest", StringType()),
        StructField("payload", StringType()),
    ]
)

MEMBERS_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("team_id", StringType()),
        StructField("user_name", StringType()),
        StructField("real_name", StringType()),
        StructField("is_bot", BooleanType()),
        StructField("deleted", BooleanType()),
        StructField("updated_at", TimestampType()),
    ]
)

LEXICON_LINES_SCHEMA = StructType(
    [StructField("line_no", LongType()), StructField("line", StringType())]
)

LEARNED_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("score_sum", LongType()),
        StructField("occurrences", LongType()),
    ]
)

KPI_SCAN_SCHEMA = StructType(
    [StructField("row_key", StringType()), StructField("cells", StringType())]
)

KPI_PUTS_SCHEMA = StructType(
    [
        StructField("put_id", LongType()),
        StructField("row_key", StringType()),
        StructField("column", StringType()),
        StructField("value", StringType()),
        StructField("version", LongType()),
    ]
)

CELLSET_DOCS_SCHEMA = StructType(
    [StructField("export_file", StringType()), StructField("body", StringType())]
)

LANDING_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

SCHEMAS = {
    "feed_records": FEED_SCHEMA,
    "history_pages": HISTORY_PAGES_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "lexicon_lines": LEXICON_LINES_SCHEMA,
    "learned_state": LEARNED_SCHEMA,
    "kpi_scan": KPI_SCAN_SCHEMA,
    "kpi_puts": KPI_PUTS_SCHEMA,
    "cellset_docs": CELLSET_DOCS_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (columns outside it are not read)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


# Messages that one task sorts at a time; with their texts about 100 MB.
ROWS_PER_TASK = 100_000


def tasks_for(table: DataFrame) -> int | None:
    """Over how many tasks to spread the rows of a stored table, so that a task's share stays the same size.

    Parquet keeps its row counts beside the data, so counting reads no rows.  None for a table that
    the cluster's cores can share anyway: there Spark chooses.
    """
    tasks = -(-table.count() // ROWS_PER_TASK)
    return tasks if tasks > table.sparkSession.sparkContext.defaultParallelism else None


def spread_by(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """`df` shuffled by `keys` into `tasks` partitions; without a number, as it is.

    A window, grouping or join on the same keys that follows uses this shuffle instead of its own.
    """
    return df.repartition(tasks, *keys) if tasks else df


def spread_narrow_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    A small Parquet file with one row group is read by one task, which would pin the record
    parsing that follows to one core.  Such inputs are redistributed round-robin first; a
    large input already has many scan partitions and is returned as it is, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
