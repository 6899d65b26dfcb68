"""Author profile history and follower growth."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statustide.functions.engagement import LIVE_THRESHOLDS, Thresholds
from statustide.functions.time import utc_date
from statustide.operators.ordered import (
    max_before,
    min_after,
    sum_after,
    sum_before,
    with_running_aggregates,
)
from statustide.operators.stored import materialize
from statustide.sources.archive import read_statuses

_POSTING_ORDER = ["created_at", "capture_id"]
_TRACKED_FIELDS = ["screen_name", "location", "verified"]


def build_profile_history(statuses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of author profiles, with version numbers, validity periods and status counts."""
    one = F.lit(1)
    posts = statuses.where("author_id IS NOT NULL").select(
        "author_id", *_POSTING_ORDER, F.struct(*_TRACKED_FIELDS).alias("profile")
    )
    with_previous = with_running_aggregates(
        posts,
        ["author_id"],
        _POSTING_ORDER,
        previous=max_before(F.struct(*_POSTING_ORDER, "profile")),
        later_posts=sum_after(one),
    )
    changes = materialize(
        with_previous.where(
            ~F.col("profile").eqNullSafe(F.col("previous.profile"))
        ).drop("previous")
    ).rows
    versions = with_running_aggregates(
        changes,
        ["author_id"],
        _POSTING_ORDER,
        earlier_versions=sum_before(one),
        following=min_after(F.struct(*_POSTING_ORDER, "later_posts")),
    )
    return versions.selectExpr(
        "author_id",
        "INT(earlier_versions + 1) AS version",
        "profile.*",
        "created_at AS valid_from",
        "following.created_at AS valid_to",
        "later_posts - coalesce(following.later_posts, -1) AS statuses",
    )


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each author's screen name, location and verified flag."""
    return build_profile_history(read_statuses(spark, data_dir))


def track_followers(
    statuses: DataFrame, thresholds: Thresholds = LIVE_THRESHOLDS
) -> DataFrame:
    """Return each author's latest follower count per active day and the change since their previous active day."""
    daily_followers = (
        statuses.dropna(subset=["author_id", "followers_count"])
        .groupBy("author_id", utc_date("event_time").alias("day"))
        .agg(F.max_by("followers_count", F.struct(*_POSTING_ORDER)).alias("followers"))
    )
    # This window is safe from skew because each author has at most one row per day.
    window = Window.partitionBy("author_id").orderBy("day")
    previous_followers = F.lag("followers").over(window)
    crossed_threshold = (previous_followers < thresholds.followers) & (
        F.col("followers") >= thresholds.followers
    )
    return daily_followers.withColumns(
        {
            "previous_day": F.lag("day").over(window),
            "growth": F.col("followers").cast("bigint") - previous_followers,
            "became_influencer": F.coalesce(crossed_threshold, F.lit(False)),
        }
    )


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily follower growth and flag authors who cross the influencer threshold."""
    return track_followers(read_statuses(spark, data_dir))
