"""Quantiles of the counts that the engagement thresholds apply to."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.sources.archive import read_statuses

METRICS = {
    "favorites": "favorite_count",
    "retweets": "retweet_count",
    "followers": "followers_count",
}
PERCENTILES = (50, 90, 95, 99)


def estimate_quantiles(
    statuses: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 5000
) -> DataFrame:
    """Compute approximate percentiles per language and metric.

    Each estimate is an observed value with a relative rank error of at most 1/``accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(column).alias("observations"),
            F.percentile_approx(column, fractions, accuracy).alias("estimates"),
        )
        for metric, column in METRICS.items()
    )
    return (
        statuses.groupBy("lang")
        .agg(F.array(*summaries).alias("metrics"))
        .select("lang", F.inline("metrics"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), F.col("index")))
        .select("lang", "metric", "percentile", "observations", "estimate")
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of favorites, retweets and followers per language, to calibrate the thresholds."""
    return estimate_quantiles(read_statuses(spark, data_dir))
