"""Infer authors' countries from their free-text profile locations."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statustide.functions.columns import (
    most_frequent_or_null,
    most_frequent,
    with_null_sentinel,
)
from statustide.functions.text import bigrams, content_words
from statustide.operators.joins import lookup_join
from statustide.operators.stored import materialize
from statustide.sources.archive import read_captures
from statustide.sources.tables import read_stop_words

# Votes are scaled to integers so that sums and ties do not depend on row order.
FEATURE_VOTE_SCALE = 10**12
PRIOR_VOTE_SCALE = 10**8


def _get_author_locations(captures: DataFrame) -> DataFrame:
    """Return each author's latest ``location``, with their most frequent geotag country as ``label``."""
    country = F.nullif("country_code", F.lit("")).alias("country")
    location_struct = F.when(
        F.col("location").isNotNull(), F.struct("capture_id", "location")
    )
    return (
        captures.where("author_id IS NOT NULL")
        .groupBy("author_id", country)
        .agg(F.count("*").alias("captures"), F.max(location_struct).alias("latest"))
        .groupBy("author_id")
        .agg(
            F.max("latest")["location"].alias("location"),
            most_frequent_or_null("country", "captures").alias("label"),
        )
    )


def infer_countries(captures: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return the ``predicted`` country of each author whose location contains a content word.

    Each word and bigram is a feature that votes for a country, weighted by the squared share of its labelled authors
    in that country. A weak prior over all authors handles locations with no known feature. Each author's own label
    is subtracted from the counts before voting, which gives exact leave-one-out predictions from a single model.
    """
    tokenized = _get_author_locations(captures).withColumn(
        "words", content_words("location", stop_words)
    )
    authors = materialize(tokenized).rows.where(F.size("words") > 0)
    features = with_null_sentinel(F.array_union("words", bigrams("words")))
    author_features = authors.select(
        "author_id", "location", "label", F.explode(features).alias("clue")
    )

    country_counts = (
        author_features.where("label IS NOT NULL")
        .groupBy("clue", F.col("label").alias("country"))
        .count()
    )
    model = materialize(
        country_counts.withColumn(
            "labelled", F.sum("count").over(Window.partitionBy("clue"))
        )
    )

    loo_count = F.expr("count - INT(label <=> country)")
    loo_total = F.expr("labelled - INT(label IS NOT NULL)")
    votes = (
        F.when(F.col("clue").isNull(), PRIOR_VOTE_SCALE).otherwise(FEATURE_VOTE_SCALE)
        * (loo_count / (loo_total + 1)) ** 2
    )
    return (
        lookup_join(author_features, model, ["clue"], "left")
        .groupBy(
            "author_id",
            "location",
            "label",
            F.when(loo_count > 0, F.col("country")).alias("candidate"),
        )
        .agg(F.sum(F.ceil(votes)).alias("votes"))
        .groupBy("author_id", "location", "label")
        .agg(most_frequent("candidate", "votes").alias("predicted"))
    )


def location_country_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each author's country from their profile location, using geotagged authors as training data."""
    return infer_countries(
        read_captures(spark, data_dir), read_stop_words(spark, data_dir)
    )
