"""Activity broken down by date, local time, source app and location."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statustide.functions.columns import (
    distinct_texts,
    most_frequent,
    with_null_sentinel,
)
from statustide.functions.engagement import (
    LIVE_THRESHOLDS,
    REPORT_THRESHOLDS,
    Thresholds,
)
from statustide.functions.languages import LANGUAGE_NAMES, language_name
from statustide.functions.text import app_name
from statustide.functions.time import HOUR_SECONDS, part_of_day, utc_date
from statustide.operators.joins import lookup_join
from statustide.operators.stored import materialize
from statustide.sources.archive import read_statuses
from statustide.sources.tables import read_language_names

MAX_UTC_OFFSET = 18 * HOUR_SECONDS


def roll_up_engagement(
    statuses: DataFrame,
    language_names: Mapping[str, str] = LANGUAGE_NAMES,
    thresholds: Thresholds = REPORT_THRESHOLDS,
) -> DataFrame:
    """Roll up engagement counts from date, part of day and language (``level`` 3) to the grand total (``level`` 0)."""
    flags = {
        "positive": thresholds.positive(),
        "viral": thresholds.viral(),
        "influenced": thresholds.influenced(),
    }
    # Pre-aggregate by author, because the rollup duplicates each input row once per level.
    by_author = statuses.groupBy(
        utc_date("event_time").alias("date"),
        part_of_day("event_time").alias("parts_of_day"),
        language_name("lang", language_names).alias("language"),
        "author_id",
    ).agg(
        F.count("*").alias("statuses"),
        *(F.count_if(flag == 1).alias(name) for name, flag in flags.items()),
    )
    rolled_up = by_author.rollup("date", "parts_of_day", "language").agg(
        (3 - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("statuses").alias("statuses"),
        F.count_distinct("author_id").alias("authors"),
        *(F.sum(name).alias(name) for name in flags),
    )
    return rolled_up.select(
        "level", "date", "parts_of_day", "language", "statuses", "authors", *flags
    )


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's engagement by date, part of day and language, with subtotals and a grand total."""
    return roll_up_engagement(
        read_statuses(spark, data_dir), read_language_names(spark, data_dir)
    )


def engagement_by_local_time(
    statuses: DataFrame, thresholds: Thresholds = LIVE_THRESHOLDS
) -> DataFrame:
    """Compute the volume and positive rate of original statuses per language, local weekday and local part of day."""
    valid_offset = F.when(
        F.col("utc_offset").between(-MAX_UTC_OFFSET, MAX_UTC_OFFSET),
        F.col("utc_offset"),
    )
    local_time = F.timestamp_seconds(F.unix_seconds("event_time") + valid_offset)
    daypart_stats = (
        statuses.where(~F.col("retweet"))
        .groupBy(
            "lang",
            (F.weekday(utc_date(local_time)) + 1).alias("weekday"),
            F.coalesce(part_of_day(local_time), F.lit("unknown")).alias("parts_of_day"),
        )
        .agg(
            F.count("*").alias("statuses"),
            F.avg(thresholds.positive()).alias("positive_rate"),
        )
    )
    # The window partitions stay small: each language has at most 36 rows after aggregation.
    share = F.col("statuses") / F.sum("statuses").over(Window.partitionBy("lang"))
    return daypart_stats.select(
        "lang",
        "weekday",
        "parts_of_day",
        "statuses",
        share.alias("share"),
        "positive_rate",
    )


def local_daypart_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report posting volume and engagement by the author's local time."""
    return engagement_by_local_time(read_statuses(spark, data_dir))


def daily_app_usage(statuses: DataFrame) -> DataFrame:
    """Count statuses, authors and retweets per day and source app, with each app's share of the day's statuses."""
    usage = statuses.groupBy(
        utc_date("event_time").alias("day"), app_name("source").alias("app")
    ).agg(
        F.count("*").alias("statuses"),
        F.count_distinct("author_id").alias("authors"),
        F.count_if("retweet").alias("retweets"),
    )
    app_counts = materialize(usage).rows
    daily_totals = app_counts.groupBy("day").agg(
        F.sum("statuses").alias("day_statuses"), F.count("*").alias("apps")
    )
    with_totals = lookup_join(
        app_counts, materialize(daily_totals), ["day"], size="apps"
    )
    return with_totals.select(
        *app_counts.columns, (F.col("statuses") / F.col("day_statuses")).alias("share")
    )


def source_app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily usage of the apps that statuses are posted from."""
    return daily_app_usage(read_statuses(spark, data_dir))


def aggregate_by_grid_cell(statuses: DataFrame) -> DataFrame:
    """Count statuses and authors per one-degree grid cell, with its most frequent hashtag and country.

    Out-of-range coordinates are excluded, as is (0, 0), which devices send when they have no GPS fix.
    """
    geotagged = statuses.where(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude != 0 OR longitude != 0)"
    )
    exploded = geotagged.withColumn(
        "hashtag", F.explode(with_null_sentinel(distinct_texts("hashtags")))
    )
    is_sentinel = F.col("hashtag").isNull()
    cell_rows = exploded.select(
        F.floor("latitude").cast("int").alias("cell_latitude"),
        F.floor("longitude").cast("int").alias("cell_longitude"),
        "hashtag",
        F.when(is_sentinel, F.col("author_id")).alias("author_id"),
        F.when(
            is_sentinel & (F.col("country_code") != ""), F.col("country_code")
        ).alias("country_code"),
    )
    cell_keys = ["cell_latitude", "cell_longitude"]
    dimensions = ["hashtag", "author_id", "country_code"]
    counts = cell_rows.groupingSets(
        [[*cell_keys, dimension] for dimension in dimensions], *cell_keys, *dimensions
    ).agg(F.count("*").alias("times"), (F.grouping("hashtag") == 0).alias("by_hashtag"))
    return counts.groupBy(*cell_keys).agg(
        F.sum(F.when(F.col("by_hashtag") & is_sentinel, F.col("times"))).alias(
            "statuses"
        ),
        F.count("author_id").alias("authors"),
        most_frequent("hashtag", "times").alias("top_hashtag"),
        most_frequent("country_code", "times").alias("country_code"),
    )


def geo_grid_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geotagged statuses on a one-degree grid."""
    return aggregate_by_grid_cell(read_statuses(spark, data_dir))
