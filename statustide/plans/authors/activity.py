"""Author posting volume, behaviour and frequency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.functions.columns import distinct_ids, distinct_texts, most_frequent
from statustide.functions.engagement import LIVE_THRESHOLDS, Thresholds
from statustide.functions.text import character_length
from statustide.functions.time import HOUR_SECONDS, utc_date
from statustide.operators.ordered import (
    exact_median,
    max_before,
    sum_before,
    with_running_aggregates,
)
from statustide.operators.stored import materialize
from statustide.sources.archive import read_unique_statuses


def build_author_features(
    statuses: DataFrame, thresholds: Thresholds = LIVE_THRESHOLDS
) -> DataFrame:
    """Build one feature row per author covering posting volume, behaviour, reach and mentions by others."""
    # Three aggregations read this, so materialize only the columns they need and drop the text.
    posts = materialize(
        statuses.select(
            "author_id",
            "lang",
            "retweet",
            "followers_count",
            utc_date("event_time").alias("day"),
            F.isnotnull("parent_id").alias("is_reply"),
            (~F.col("retweet") & (thresholds.viral() == 1)).alias("is_viral"),
            character_length("text").alias("characters"),
            distinct_texts("hashtags").alias("hashtags"),
            F.array_except(distinct_ids("mention_ids"), F.array("author_id")).alias(
                "mentioned_ids"
            ),
        )
    ).rows
    authored_posts = posts.where("author_id IS NOT NULL")
    counts = {
        "statuses": F.count("*"),
        "retweets": F.count_if("retweet"),
        "replies": F.count_if("is_reply"),
        "viral": F.count_if("is_viral"),
    }
    by_language = authored_posts.groupBy("author_id", "lang").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum("characters").alias("characters"),
        F.max("followers_count").alias("max_followers"),
    )
    author_stats = by_language.groupBy("author_id").agg(
        *(F.sum(name).alias(name) for name in counts),
        most_frequent("lang", "statuses").alias("main_lang"),
        (F.sum("characters") / F.sum("statuses")).alias("average_character"),
        F.max("max_followers").alias("max_followers"),
    )
    distinct_counts = (
        authored_posts.select(
            "author_id", "day", F.explode_outer("hashtags").alias("hashtag")
        )
        .groupBy("author_id")
        .agg(
            F.count_distinct("day").alias("active_days"),
            F.count_distinct("hashtag").alias("distinct_hashtags"),
        )
    )
    mentions = (
        posts.select(F.explode("mentioned_ids").alias("author_id"))
        .groupBy("author_id")
        .count()
    )
    return (
        author_stats.join(distinct_counts, "author_id")
        .join(mentions, "author_id", "left")
        .select(
            "author_id",
            "statuses",
            "active_days",
            "retweets",
            "replies",
            "viral",
            "distinct_hashtags",
            "main_lang",
            "average_character",
            "max_followers",
            F.zeroifnull("count").alias("mentioned"),
        )
    )


def author_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one feature row per author in the archive."""
    return build_author_features(read_unique_statuses(spark, data_dir))


def measure_bursts(
    statuses: DataFrame, window_millis: int = HOUR_SECONDS * 1000
) -> DataFrame:
    """Compute the peak sliding-window count and median posting interval per author with at least two statuses."""
    # Emit +1 when a status is posted and -1 when it leaves the window. The running sum of these
    # deltas gives the sliding-window count without a self-join.
    deltas = statuses.where("author_id IS NOT NULL").selectExpr(
        "author_id",
        f"stack(2, created_at, 1, try_add(created_at, {window_millis:d}), -1) AS (at, step)",
    )
    net_deltas = (
        deltas.where("at IS NOT NULL")
        .groupBy("author_id", "at")
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("posted")
        )
    )
    posting_time = F.when(F.col("posted") > 0, F.col("at"))
    cumulative = with_running_aggregates(
        net_deltas,
        ["author_id"],
        ["at"],
        open=sum_before("change"),
        last=max_before(posting_time),
    )
    window_stats = cumulative.selectExpr(
        "author_id", "at", "posted", "open + change AS in_span", "at - last AS gap"
    )
    posts = materialize(window_stats.where("posted > 0")).rows

    peaks = posts.groupBy("author_id").agg(
        F.sum("posted").alias("statuses"),
        F.max("in_span").alias("peak_statuses"),
        most_frequent("at", "in_span").alias("peak_end"),
    )
    gaps = posts.selectExpr(
        "author_id", "stack(2, gap, 1L, 0L, posted - 1) AS (gap, times)"
    ).where("times > 0")
    medians = exact_median(gaps, ["author_id"], "gap", weight="times")
    return peaks.join(medians.withColumnRenamed("median", "median_gap"), "author_id")


def posting_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's peak hourly rate and median interval, to detect automated accounts that distort counts."""
    return measure_bursts(read_unique_statuses(spark, data_dir))
