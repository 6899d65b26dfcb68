"""Train/holdout split of statuses and model evaluation reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.functions.time import utc_date
from statustide.sources.archive import deduplicate_statuses, read_captures
from statustide.sources.messages import filter_valid_statuses

logger = logging.getLogger(__name__)


def hold_out_last_day(captures: DataFrame) -> DataFrame:
    """Deduplicate valid statuses and flag as ``held_out`` those first captured on the last UTC date in ``captures``."""
    last_date = captures.agg(utc_date(F.max("captured_at"))).first()[0]
    return deduplicate_statuses(filter_valid_statuses(captures)).withColumn(
        "held_out", utc_date("captured_at") == F.lit(last_date)
    )


def read_split_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's statuses with the last day flagged as the holdout set."""
    return hold_out_last_day(read_captures(spark, data_dir))


def write_report(spark: SparkSession, directory: str, **metrics: float | None) -> None:
    """Log a model's holdout ``metrics`` and write them as JSON to ``directory/report``."""
    logger.info("held-out results of %s: %s", directory, metrics)
    report = spark.range(0, 1, 1, 1).select(
        *(F.lit(value).cast("double").alias(name) for name, value in metrics.items())
    )
    report.write.json(f"{directory}/report")
