"""Vocabulary drift between the live stream and the archive used to fit vocabularies and models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.functions.columns import most_frequent
from statustide.functions.text import tokenize
from statustide.operators.joins import lookup_join
from statustide.operators.stored import materialize
from statustide.sources.archive import read_observations


def measure_word_drift(observations: DataFrame) -> DataFrame:
    """Compare the word distributions of live (``is_live``) and archived statuses for each language present in both.

    ``divergence`` is the Jensen-Shannon divergence in bits: 0 for identical distributions, 1 for disjoint ones.
    ``unseen_share`` is the fraction of live tokens absent from the archive; ``top_unseen`` is the most frequent one.
    """
    words = observations.select(
        "lang", "is_live", F.explode(tokenize("text")).alias("word")
    )
    count_exprs = (
        F.count_if(~F.col("is_live")).alias("archived"),
        F.count_if("is_live").alias("live"),
    )
    counts = materialize(words.groupBy("lang", "word").agg(*count_exprs)).rows
    totals = counts.groupBy("lang").agg(
        F.sum("archived").alias("archived_words"),
        F.sum("live").alias("live_words"),
        F.count("*").alias("vocabulary"),
    )
    with_totals = lookup_join(
        counts,
        materialize(totals.where("archived_words > 0 AND live_words > 0")),
        ["lang"],
        size="vocabulary",
    )
    archive_prob = F.col("archived") / F.col("archived_words")
    live_prob = F.col("live") / F.col("live_words")

    def kl_term(prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (archive_prob + live_prob))
        ).otherwise(0.0)

    is_unseen = F.col("archived") == 0
    return with_totals.groupBy("lang", "archived_words", "live_words").agg(
        (F.sum(kl_term(archive_prob) + kl_term(live_prob)) / 2).alias("divergence"),
        F.sum(F.when(is_unseen, live_prob).otherwise(0.0)).alias("unseen_share"),
        most_frequent(F.when(is_unseen, F.col("word")), "live").alias("top_unseen"),
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-language vocabulary drift between the live log and the archive, to decide when to refit."""
    return measure_word_drift(read_observations(spark, data_dir, "lang", "text"))
