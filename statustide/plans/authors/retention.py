"""Author retention by cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statustide.functions.time import (
    corrected_epoch_millis,
    event_time,
    is_misdated,
    utc_date,
)
from statustide.sources.archive import read_observations


def compute_cohort_retention(observations: DataFrame) -> DataFrame:
    """Compute the count and share of active authors per ``cohort`` (date of first status) and ``days_later``.

    Statuses counted in ``misdated`` are attributed to the day they were observed.
    """
    day = utc_date(event_time(corrected_epoch_millis("created_at", "seen_at"))).alias(
        "day"
    )
    misdated_count = F.count_if(is_misdated("created_at", "seen_at")).alias("misdated")
    active_days = (
        observations.where("author_id IS NOT NULL")
        .groupBy("author_id", day)
        .agg(misdated_count)
    )
    # Both windows are safe from skew because each author or cohort has at most one row per day.
    with_cohort = active_days.withColumn(
        "cohort", F.min("day").over(Window.partitionBy("author_id"))
    )
    retention = with_cohort.groupBy(
        "cohort", F.datediff("day", "cohort").alias("days_later")
    ).agg(F.count("*").alias("authors"), F.sum("misdated").alias("misdated"))
    return retention.withColumn(
        "share", F.col("authors") / F.max("authors").over(Window.partitionBy("cohort"))
    )


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for daily cohorts of new authors across the archive and the log."""
    return compute_cohort_retention(
        read_observations(spark, data_dir, "author_id", "created_at")
    )
