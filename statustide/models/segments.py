"""Author segmentation by activity, audience and engagement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.columns import log_count
from statustide.functions.engagement import LIVE_THRESHOLDS
from statustide.operators.stored import materialize
from statustide.sources.archive import read_unique_statuses


def segment_authors(
    statuses: DataFrame, directory: str, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Run k-means on five standardized features and return each author's unscaled ``features`` and ``segment``.

    Segment sizes and centroids, in the original feature units, are written to ``directory/centres``.
    """
    features = {
        "activity": log_count(F.count("*")),
        "followers": log_count(F.max("followers_count")),
        "friends": log_count(F.max("friends_count")),
        "retweet_share": F.count_if("retweet") / F.count("*"),
        "positive_share": F.count_if(LIVE_THRESHOLDS.positive() == 1) / F.count("*"),
    }
    authors = materialize(
        statuses.where("author_id IS NOT NULL")
        .groupBy("author_id")
        .agg(*(feature.alias(name) for name, feature in features.items())),
        count=F.count("*"),
        **{f"mean_{name}": F.avg(name) for name in features},
        **{
            f"spread_{name}": F.when(F.max(name) > F.min(name), F.stddev_pop(name))
            for name in features
        },
    )
    standardized = (
        F.zeroifnull(
            (F.col(name) - authors.metrics[f"mean_{name}"])
            / authors.metrics[f"spread_{name}"]
        )
        for name in features
    )
    points = authors.rows.withColumn("point", array_to_vector(F.array(*standardized)))
    if authors.metrics["count"]:
        # Unlike the block solver, the row solver handles inputs with fewer distinct points than clusters.
        kmeans = KMeans(
            featuresCol="point",
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            maxIter=100,
            tol=0.02,
            solver="row",
        )
        clustered = kmeans.fit(points).transform(points)
    else:
        clustered = points.withColumn("segment", F.lit(0))

    centroid_cols = (F.avg(name).alias(name) for name in features)
    clustered.groupBy("segment").agg(
        F.count("*").alias("authors"), *centroid_cols
    ).write.parquet(f"{directory}/centres")
    return clustered.select(
        "author_id", F.array(*features).alias("features"), "segment"
    )


def author_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's authors into eight segments."""
    return segment_authors(
        read_unique_statuses(spark, data_dir), new_work_path(spark, "segments")
    )
