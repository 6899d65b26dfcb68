"""Engagement growth and deletions of statuses after they are first observed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.functions.engagement import LIVE_THRESHOLDS, Thresholds
from statustide.functions.text import app_name
from statustide.functions.time import truncating_div_1000
from statustide.operators.ordered import exact_median
from statustide.operators.stored import materialize
from statustide.sources.archive import read_observations
from statustide.sources.tables import read_notices


def measure_engagement_growth(
    observations: DataFrame, thresholds: Thresholds = LIVE_THRESHOLDS
) -> DataFrame:
    """Compute favorites and retweets gained from first to last observation, per status observed at different times.

    ``turned_positive`` and ``turned_viral`` flag statuses that crossed the threshold between those observations.
    """
    observation = F.struct("seen_at", "favorite_count", "retweet_count")
    first_and_last = (
        observations.where("status_id IS NOT NULL")
        .groupBy("status_id")
        .agg(
            F.count("*").alias("sightings"),
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
        )
        .where("first.seen_at < last.seen_at")
    )

    def compute_delta(column: str) -> Column:
        return F.col(f"last.{column}").cast("bigint") - F.col(f"first.{column}")

    turned_positive = thresholds.positive("last.favorite_count") > thresholds.positive(
        "first.favorite_count"
    )
    turned_viral = thresholds.viral("last.retweet_count") > thresholds.viral(
        "first.retweet_count"
    )
    return first_and_last.select(
        "status_id",
        "sightings",
        F.col("first.seen_at").alias("first_seen"),
        F.col("last.seen_at").alias("last_seen"),
        compute_delta("favorite_count").alias("favorites_gained"),
        compute_delta("retweet_count").alias("retweets_gained"),
        turned_positive.alias("turned_positive"),
        turned_viral.alias("turned_viral"),
    )


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much initial counts understate engagement, using statuses that were captured more than once."""
    return measure_engagement_growth(
        read_observations(
            spark, data_dir, "status_id", "favorite_count", "retweet_count"
        )
    )


def measure_deletions(statuses: DataFrame, notices: DataFrame) -> DataFrame:
    """Compute distinct statuses, deletions, deletion rate and ``median_lifetime`` in seconds per posting app.

    Lifetime runs from posting to the first deletion notice. The median excludes negative values caused by clock skew.
    """
    # Deduplicate both sides by status before the join, so duplicates cannot cause skew or fan-out.
    posts = (
        statuses.where("status_id IS NOT NULL")
        .groupBy("status_id")
        .agg(
            F.min(F.struct("created_at", app_name("source").alias("app"))).alias("post")
        )
    )
    deletions = notices.groupBy("status_id").agg(F.min("msg_time").alias("deleted_at"))
    lifetime = (
        F.unix_seconds("deleted_at") - truncating_div_1000("post.created_at")
    ).alias("lifetime")
    lifetime_counts = materialize(
        posts.join(deletions, "status_id", "left").groupBy("post.app", lifetime).count()
    ).rows

    deleted_count = F.sum(
        F.when(F.col("lifetime").isNotNull(), F.col("count")).otherwise(0)
    )
    medians = exact_median(
        lifetime_counts.where("lifetime >= 0"), ["app"], "lifetime", weight="count"
    )
    return (
        lifetime_counts.unionByName(medians, allowMissingColumns=True)
        .groupBy("app")
        .agg(
            F.sum("count").alias("statuses"),
            deleted_count.alias("deleted"),
            (deleted_count / F.sum("count")).alias("deletion_rate"),
            F.max("median").alias("median_lifetime"),
        )
    )


def app_deletion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly each posting app's statuses are deleted, to help identify spam tools."""
    statuses = read_observations(spark, data_dir, "status_id", "created_at", "source")
    return measure_deletions(statuses, read_notices(spark, data_dir))
