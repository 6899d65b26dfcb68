"""Hashtag rankings, trends, lifecycles and engagement."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statustide.functions.columns import (
    distinct_texts,
    most_frequent,
    with_null_sentinel,
)
from statustide.functions.engagement import LIVE_THRESHOLDS, Thresholds
from statustide.functions.time import HOUR_SECONDS, period_start, utc_date
from statustide.operators.ordered import exact_median
from statustide.operators.ranking import top_k
from statustide.operators.stored import materialize
from statustide.sources.archive import read_statuses


def rank_daily_hashtags(statuses: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` hashtags by status count per day and language, with author counts and share of statuses."""
    exploded = statuses.withColumn(
        "hashtag", F.explode(with_null_sentinel(distinct_texts("hashtags")))
    )
    counts = exploded.groupBy(
        utc_date("event_time").alias("day"), "lang", "hashtag"
    ).agg(
        F.count("*").alias("statuses"),
        F.count_distinct(
            F.when(F.col("hashtag").isNotNull(), F.col("author_id"))
        ).alias("authors"),
    )
    # The null sentinel row counts every status, so it ranks first and supplies the share's denominator without a join.
    top_hashtags = top_k(
        counts,
        ["day", "lang"],
        [F.desc("statuses"), F.asc_nulls_first("hashtag")],
        k + 1,
    )
    total_statuses = F.max("statuses").over(Window.partitionBy("day", "lang"))
    return (
        top_hashtags.withColumn("share", F.col("statuses") / total_statuses)
        .where("hashtag IS NOT NULL")
        .selectExpr(
            "day", "lang", "rank - 1 AS rank", "hashtag", "statuses", "authors", "share"
        )
    )


def top_hashtags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten hashtags per day and language."""
    return rank_daily_hashtags(read_statuses(spark, data_dir))


def find_trending_hashtags(
    statuses: DataFrame, k: int = 5, lookback_hours: int = 24
) -> DataFrame:
    """Return each hour's top ``k`` hashtags by count relative to their hourly mean over the prior ``lookback_hours``.

    Add-one smoothing of the mean keeps the score finite for hashtags with no history.
    """
    exploded = statuses.withColumn("hashtag", F.explode(distinct_texts("hashtags")))
    hourly_counts = exploded.groupBy(
        period_start("event_time").alias("window_start"), "hashtag"
    ).agg(F.count("*").alias("statuses"))
    # Hot keys do not skew this window: each hashtag has at most one row per hour.
    hashtag_window = Window.partitionBy("hashtag").orderBy(
        F.unix_seconds("window_start")
    )
    lookback_count = F.zeroifnull(
        F.sum("statuses").over(
            hashtag_window.rangeBetween(-lookback_hours * HOUR_SECONDS, -1)
        )
    )
    scored = hourly_counts.withColumn("previous", lookback_count).withColumn(
        "score",
        lookback_hours * F.col("statuses") / (F.col("previous") + lookback_hours),
    )
    top_hashtags = top_k(
        scored, ["window_start"], [F.desc("score"), F.desc("statuses"), "hashtag"], k
    )
    return top_hashtags.select(
        "window_start", "rank", "hashtag", "statuses", "previous", "score"
    )


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five trending hashtags per hour, each scored against its own previous 24 hours."""
    return find_trending_hashtags(read_statuses(spark, data_dir))


def summarise_hashtag_lifecycle(statuses: DataFrame) -> DataFrame:
    """Return each lowercased ``tag`` with its most frequent spelling, reach, first and last use, and peak hour."""
    # Each status emits one row per spelling, plus a null-spelling sentinel per tag so that it is counted once per tag.
    variants = F.transform(
        "spellings",
        lambda text: F.struct(F.lower(text).alias("tag"), text.alias("spelling")),
    )
    sentinels = F.array_distinct(
        F.transform(
            variants, lambda variant: variant.withField("spelling", F.lit(None))
        )
    )
    exploded = statuses.withColumn("spellings", distinct_texts("hashtags")).select(
        "author_id", "event_time", F.inline(F.concat(variants, sentinels))
    )
    is_sentinel = F.col("spelling").isNull()
    with_hour = exploded.withColumn(
        "hour", F.when(is_sentinel, period_start("event_time"))
    )
    counts = with_hour.groupingSets(
        [["tag", "spelling", "hour"], ["tag", "author_id"]],
        "tag",
        "spelling",
        "hour",
        "author_id",
    ).agg(
        F.count("*").alias("times"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    hourly_count = F.when(F.col("hour").isNotNull(), F.col("times"))
    return counts.groupBy("tag").agg(
        most_frequent("spelling", "times").alias("spelling"),
        F.sum(hourly_count).alias("statuses"),
        F.count("author_id").alias("authors"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.count("hour").alias("active_hours"),
        most_frequent("hour", "times").alias("peak_hour"),
        F.max(hourly_count).alias("peak_statuses"),
    )


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lifecycle of each hashtag in the archive, merging case variants."""
    return summarise_hashtag_lifecycle(read_statuses(spark, data_dir))


def measure_hashtag_engagement(
    statuses: DataFrame, thresholds: Thresholds = LIVE_THRESHOLDS
) -> DataFrame:
    """Compute median favorites, positive and viral rates, and viral lift per hashtag, excluding retweets."""
    exploded = statuses.where(~F.col("retweet")).withColumn(
        "hashtag", F.explode(with_null_sentinel(distinct_texts("hashtags")))
    )
    counts = exploded.groupBy("hashtag", "favorite_count").agg(
        F.count("*").alias("statuses"),
        F.sum(thresholds.viral()).alias("viral"),
        F.count("retweet_count").alias("viral_known"),
    )
    overall_totals = [
        F.sum(F.when(F.col("hashtag").isNull(), F.col(name)))
        for name in ("viral", "viral_known")
    ]
    materialized = materialize(counts, viral_rate=F.try_divide(*overall_totals))
    hashtag_counts = materialized.rows.where("hashtag IS NOT NULL")

    favorite_observations = F.sum(
        F.when(F.col("favorite_count").isNotNull(), F.col("statuses"))
    )
    rates = hashtag_counts.groupBy("hashtag").agg(
        F.sum("statuses").alias("statuses"),
        (
            F.sum(thresholds.positive() * F.col("statuses")) / favorite_observations
        ).alias("positive_rate"),
        F.try_divide(F.sum("viral"), F.sum("viral_known")).alias("viral_rate"),
    )
    medians = exact_median(
        hashtag_counts, ["hashtag"], "favorite_count", weight="statuses"
    )
    return rates.join(medians, "hashtag", "left").select(
        "hashtag",
        "statuses",
        F.col("median").alias("median_favorites"),
        "positive_rate",
        "viral_rate",
        F.try_divide("viral_rate", F.lit(materialized.metrics["viral_rate"])).alias(
            "viral_lift"
        ),
    )


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hashtags by the engagement of the original statuses that use them."""
    return measure_hashtag_engagement(read_statuses(spark, data_dir))
