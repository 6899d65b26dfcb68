"""Reconcile the streaming report against the full log to correct for late-arriving statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.functions.engagement import MEASURE_DECIMALS
from statustide.operators.joins import join_null_safe
from statustide.sources.tables import read_log
from statustide.streaming.report.engagement import (
    engagement_update_feed,
    labelled_engagement,
    parse_for_report,
)

_KEYS = ("window_start", "lang")


def compute_restatements(report_df: DataFrame, records: DataFrame) -> DataFrame:
    """Recompute the report from the full log ``records`` and return rows whose metrics differ from ``report_df``.

    Each row has all eleven metrics and replaces the reported row for its window and language. ``was_reported`` is
    false if the report has no such row, and ``missed_count_tweet`` is the number of statuses the report missed.
    """
    metrics = F.struct(*MEASURE_DECIMALS)
    reported_metrics_df = report_df.select(*_KEYS, metrics.alias("told"))
    joined_df = join_null_safe(
        labelled_engagement(parse_for_report(records)),
        reported_metrics_df,
        _KEYS,
        "left",
    )
    missed_count = (F.col("count_tweet") - F.zeroifnull("told.count_tweet")).alias(
        "missed_count_tweet"
    )
    mismatched_df = joined_df.where(~metrics.eqNullSafe(F.col("told")))
    return mismatched_df.select(
        *_KEYS,
        F.isnotnull("told").alias("was_reported"),
        missed_count,
        *MEASURE_DECIMALS
    )


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the report in daily batches and return corrections for the statuses it dropped as late."""
    return compute_restatements(
        engagement_update_feed(spark, data_dir), read_log(spark, data_dir)
    )
