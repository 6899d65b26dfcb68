"""Author similarity by word usage, and hashtag similarity by author overlap."""

from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.functions.columns import distinct_texts
from statustide.functions.text import content_words
from statustide.operators.neighbours import find_nearest_neighbours
from statustide.operators.set_similarity import find_similar_sets
from statustide.sources.archive import read_statuses, read_unique_statuses
from statustide.sources.tables import read_stop_words


def find_similar_authors(
    statuses: DataFrame, stop_words: Collection[str], k: int = 5, min_words: int = 20
) -> DataFrame:
    """Find up to ``k`` nearest neighbours by term frequency for each author with at least ``min_words`` content words.

    Cosine similarities are exact, but the search is approximate and may miss some of the nearest neighbours.
    """
    words = statuses.where("author_id IS NOT NULL").select(
        F.col("author_id").alias("item"),
        F.explode(content_words("text", stop_words)).alias("feature"),
    )
    neighbours = find_nearest_neighbours(
        words.groupBy("item", "feature").agg(F.count("*").alias("weight")), k, min_words
    )
    return neighbours.selectExpr(
        "item AS author_id", "neighbour AS neighbour_id", "rank", "cosine"
    )


def similar_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five authors with similar word usage for each author in the archive."""
    return find_similar_authors(
        read_unique_statuses(spark, data_dir), read_stop_words(spark, data_dir)
    )


def compare_audiences(
    statuses: DataFrame, min_jaccard: Fraction = Fraction(1, 5), min_authors: int = 5
) -> DataFrame:
    """Return pairs of hashtags with at least ``min_authors`` authors each and author overlap >= ``min_jaccard``."""
    audiences = statuses.where("author_id IS NOT NULL").select(
        F.explode(distinct_texts("hashtags")).alias("set"),
        F.col("author_id").alias("member"),
    )
    pairs = find_similar_sets(audiences.distinct(), min_jaccard, min_authors)
    return pairs.selectExpr(
        "set_a AS hashtag_a",
        "set_b AS hashtag_b",
        "shared AS shared_authors",
        "jaccard",
    )


def similar_hashtag_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of hashtags with similar author sets, even if they never co-occur in a status."""
    return compare_audiences(read_statuses(spark, data_dir))
