"""Sinks and stored tables: day-partitioned Parquet tables, the learned lexicon, history TSV.

Writes are idempotent: a day-partitioned table is replaced one day at a time (dynamic partition
overwrite), so rewriting the same input leaves the same table.  A job that reads a table and
writes it back first cuts the lineage with a reliable checkpoint, so the write never reads the
files it replaces.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chatpulse.session import work_root
from chatpulse.sources.tables import LEARNED_SCHEMA


def write_day_partitions(df: DataFrame, path: str, partition_cols=("day",)) -> None:
    """Replace only the partitions present in `df`; the others stay as they are.

    Rows are rebalanced on the partition columns first, so each partition is written by a few
    tasks instead of every task writing a small file into every partition; adaptive execution
    splits an oversized partition and merges small ones.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty frame of the same schema when nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def detach(df: DataFrame) -> DataFrame:
    """Materialise `df` with a reliable checkpoint in the shared checkpoint folder.

    Cuts the lineage: a later write may replace the sources, several branches may read the rows
    without recomputing them, and a lost executor does not recompute the whole lineage.
    """
    work_root(df.sparkSession)  # makes sure a checkpoint folder is set
    return df.checkpoint(eager=True)


def save_learned(learned: DataFrame, path: str) -> None:
    """Replace the stored learned lexicon (term, score_sum, occurrences)."""
    fixed = learned.select(*[learned[f.name].cast(f.dataType).alias(f.name) for f in LEARNED_SCHEMA])
    fixed.write.mode("overwrite").parquet(path)


def load_learned(spark: SparkSession, path: str) -> DataFrame:
    """The stored learned lexicon; a missing store reads as empty."""
    return read_or_empty(spark, path, LEARNED_SCHEMA)


HISTORY_TSV_SCHEMA = StructType(
    [
        StructField("type", StringType()),
        StructField("user", StringType()),
        StructField("text", StringType()),
        StructField("ts", StringType()),
    ]
)

# One layout for writing and reading: tab separated, no header, RFC-style quoting (a quote in a
# field is doubled), white space kept, null written bare and empty text quoted.
_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def write_history_tsv(history: DataFrame, path: str) -> None:
    """History messages as header-less TSV: type, user, text, ts."""
    (
        history.select("type", "user", "text", "ts")
        .write.mode("overwrite")
        .options(**_TSV_OPTIONS)
        .option("quoteAll", "false")
        .csv(path)
    )


# What the reader returns for a quoted empty field; turned back into an empty string.
_EMPTY_MARK = "\u0000"


def read_history_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read back history TSV with the fixed schema; quoted fields may span lines.

    A bare empty field is null and a quoted empty field is an empty string, as written.
    """
    raw = (
        spark.read.schema(HISTORY_TSV_SCHEMA)
        .options(**_TSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
            for c in raw.columns
        ]
    )


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = True) -> DataFrame:
    """Expose a stored Parquet table to SQL under `name` (an external table of the session
    catalog), with its day partitions discovered."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
