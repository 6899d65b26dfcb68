"""Hashtag reach (distinct authors), estimated from materialized daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.columns import distinct_texts
from statustide.functions.sketches import distinct_sketch
from statustide.functions.time import utc_date
from statustide.operators.stored import materialize
from statustide.sources.archive import read_statuses


def sketch_daily_authors(statuses: DataFrame) -> DataFrame:
    """Count ``statuses`` and build a mergeable author ``sketch`` per hashtag and day, excluding null authors."""
    exploded = statuses.where("author_id IS NOT NULL").withColumn(
        "hashtag", F.explode(distinct_texts("hashtags"))
    )
    return exploded.groupBy("hashtag", utc_date("event_time").alias("day")).agg(
        F.count("*").alias("statuses"), distinct_sketch("author_id").alias("sketch")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each hashtag's daily and trailing seven-day distinct authors using only the daily sketches."""
    trailing_week = (
        Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "hashtag",
        "day",
        "statuses",
        F.hll_sketch_estimate("sketch").alias("day_authors"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_week)).alias(
            "week_authors"
        ),
    )


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sketch per hashtag and day from the archive, then estimate daily and weekly reach."""
    sketches = materialize(
        sketch_daily_authors(read_statuses(spark, data_dir)),
        new_work_path(spark, "hashtag-sketches"),
    )
    return estimate_reach(sketches.rows)
