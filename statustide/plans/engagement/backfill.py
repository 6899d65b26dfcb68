"""Batch backfill of the streaming engagement metrics for several window sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.engagement import (
    LIVE_THRESHOLDS,
    MEASURE_DECIMALS,
    Thresholds,
    additive_engagement_metrics,
    engagement_measures,
)
from statustide.functions.time import HOUR_SECONDS, period_start, utc_date
from statustide.sinks.versioned import PartitionedTable
from statustide.sources.archive import read_statuses

WINDOW_HOURS = (1, 24, 168)
_WINDOW_COLUMNS = ("window_hours", "window_start", "window_end", "lang")


def engagement_by_window_size(
    statuses: DataFrame,
    window_hours: Sequence[int] = WINDOW_HOURS,
    thresholds: Thresholds = LIVE_THRESHOLDS,
) -> DataFrame:
    """Compute engagement metrics per window size, window and language.

    Statuses are aggregated once by hour, and the hourly totals are rolled up into longer windows.
    """
    metrics = additive_engagement_metrics(thresholds)
    hourly_totals = statuses.groupBy(
        period_start("event_time").alias("hour"), "lang"
    ).agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    window_seconds = F.col("window_hours") * HOUR_SECONDS
    return (
        hourly_totals.withColumn("window_hours", F.explode(F.lit(list(window_hours))))
        .withColumn("window_start", period_start("hour", window_seconds))
        .withColumn(
            "window_end",
            F.timestamp_seconds(F.unix_seconds("window_start") + window_seconds),
        )
        .groupBy(*_WINDOW_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .select(*_WINDOW_COLUMNS, *engagement_measures())
    )


def backfill_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the backfill table, partitioned by window size and start date."""
    return PartitionedTable(spark, path, ["window_hours", "start_date"])


def write_backfill(
    statuses: DataFrame,
    table: PartitionedTable,
    window_hours: Sequence[int] = WINDOW_HOURS,
) -> None:
    """Overwrite only the partitions affected by ``statuses``, which must contain all statuses for those partitions."""
    table.add(
        engagement_by_window_size(statuses, window_hours).withColumn(
            "start_date", utc_date("window_start")
        )
    )


def run_backfill(spark: SparkSession, data_dir: str, directory: str) -> DataFrame:
    """Write the archive's engagement metrics to a partitioned table. Reruns overwrite only affected partitions."""
    table = backfill_table(spark, directory)
    write_backfill(read_statuses(spark, data_dir), table)
    return table.read().select(*_WINDOW_COLUMNS, *MEASURE_DECIMALS)


def engagement_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly, daily and weekly engagement from the archive into a partitioned table."""
    return run_backfill(spark, data_dir, new_work_path(spark, "engagement-backfill"))
