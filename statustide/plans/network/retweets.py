"""Retweet amplification metrics per account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.sources.archive import read_unique_statuses

# Retweet text is prefixed with the original author's screen name.
_RETWEETED_NAME = r"\ART @(\w+):"


def measure_amplification(statuses: DataFrame) -> DataFrame:
    """Count retweets, distinct retweeters and their total followers per lowercased retweeted ``screen_name``.

    ``top_retweeter_share`` is the fraction of retweets from the most active retweeter; a value near 1 means
    a single account dominates. Retweets with a null author are excluded.
    """
    screen_name = F.lower(F.regexp_extract("text", _RETWEETED_NAME, 1))
    retweets = statuses.where("retweet AND author_id IS NOT NULL").withColumn(
        "screen_name", screen_name
    )
    retweeters = (
        retweets.where("screen_name != ''")
        .groupBy("screen_name", "author_id")
        .agg(F.count("*").alias("times"), F.max("followers_count").alias("followers"))
    )
    return retweeters.groupBy("screen_name").agg(
        F.sum("times").alias("retweets"),
        F.count("*").alias("retweeters"),
        F.zeroifnull(F.sum("followers")).alias("audience"),
        (F.max("times") / F.sum("times")).alias("top_retweeter_share"),
    )


def retweet_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each account's retweet reach and the share of retweets from its top retweeter."""
    return measure_amplification(read_unique_statuses(spark, data_dir))
