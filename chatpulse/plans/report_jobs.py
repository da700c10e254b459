"""Dashboard report jobs over the daily metrics series.

Each report takes `stored`, the folder of a daily table that `store_daily_kpis` wrote; without it
the series is computed from the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.joins import join_keys_null_safe
from chatpulse.operators import cells, reports
from chatpulse.plans.inputs import daily, table
from chatpulse.sources.store import detach


def store_daily_kpis(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Compute the daily metrics once and store them in the new folder `path` for the reports."""
    daily(spark, tables_dir).write.parquet(path)
    return daily(spark, tables_dir, path)


def day_over_day(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    return reports.day_over_day(daily(spark, tables_dir, stored))


def week_vs_week_series(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    return reports.week_vs_week_series(daily(spark, tables_dir, stored))


def week_over_week_users(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    return reports.week_over_week_users(daily(spark, tables_dir, stored))


def sentiment_mtd_avg(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    return reports.sentiment_mtd_avg(daily(spark, tables_dir, stored))


def sentiment_wtd_avg(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    return reports.sentiment_wtd_avg(daily(spark, tables_dir, stored))


def latest_day_summary(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    return reports.latest_day_summary(daily(spark, tables_dir, stored))


def last_n_days(spark: SparkSession, tables_dir: str, n: int = 7, stored: str | None = None) -> DataFrame:
    return reports.last_n_days(daily(spark, tables_dir, stored), n)


def sentiment_trend(spark: SparkSession, tables_dir: str, n: int = 10, stored: str | None = None) -> DataFrame:
    return reports.sentiment_trend(daily(spark, tables_dir, stored), n)


def dashboard_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard tiles per team from the stored cell-set export."""
    docs = table(spark, tables_dir, "cellset_docs")
    series = cells.cells_to_daily(cells.cellset_import(docs))
    return reports.dashboard_tiles(series)


def dashboard_charts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All chart series of the dashboard per team from the stored cell-set export."""
    series = cells.cells_to_daily(cells.cellset_import(table(spark, tables_dir, "cellset_docs")))
    # A few rows per team, read by eight charts.
    return reports.dashboard_charts(detach(series))


def daily_kpi_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every difference between the stored daily metrics and metrics recomputed from messages."""
    stored = cells.cells_to_daily(cells.cell_scan(table(spark, tables_dir, "kpi_scan")))
    computed = daily(spark, tables_dir)
    metrics = ["total_msgs", "unique_users", "total_sentiment"]
    s = stored.select("team_id", "day", *[F.col(m).alias(f"s_{m}") for m in metrics], F.lit(True).alias("_s"))
    c = computed.select("team_id", "day", *[F.col(m).alias(f"c_{m}") for m in metrics], F.lit(True).alias("_c"))
    both = join_keys_null_safe(s, c, ["team_id", "day"], "full_outer")
    long = both.select(
        "team_id",
        "day",
        "_s",
        "_c",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col(f"s_{m}").alias("stored"),
                        F.col(f"c_{m}").alias("computed"),
                    )
                    for m in metrics
                ]
            )
        ).alias("m"),
    )
    one_side = F.col("_s").isNull() | F.col("_c").isNull()
    differs = ~F.col("m.stored").eqNullSafe(F.col("m.computed"))
    return long.where(one_side | differs).select(
        "team_id", "day", "m.metric", "m.stored", "m.computed"
    )
