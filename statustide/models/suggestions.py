"""Hashtag suggestions based on the words in a status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statustide.functions.columns import (
    distinct_texts,
    collect_in_rank_order,
    with_null_sentinel,
)
from statustide.functions.text import remove_hashtags, tokenize
from statustide.models.holdout import read_split_statuses
from statustide.operators.joins import lookup_join
from statustide.operators.ranking import top_k
from statustide.operators.stored import materialize
from statustide.session import get_shuffle_partitions

# Added to the denominator of each vote weight to down-weight rare words.
SMOOTHING = 10

# Votes are scaled to integers so that sums and ties do not depend on row order.
VOTES_PER_WORD = 10**9


def _explode_distinct_words() -> Column:
    """Explode the text into one row per distinct non-hashtag word, plus one sentinel row per status."""
    return F.explode_outer(
        with_null_sentinel(F.array_distinct(tokenize(remove_hashtags("text"))))
    ).alias("word")


def _fit_word_votes(train_df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Distribute each word's ``votes`` over the ``candidates`` (1-indexed) in proportion to co-occurrence counts."""
    candidate_array = F.lit(list(candidates)).cast("array<string>")
    tagged = train_df.withColumn(
        "hashtags", F.array_intersect("hashtags", candidate_array)
    ).where(F.size("hashtags") > 0)
    candidate_ids = F.transform(
        "hashtags",
        lambda hashtag: F.array_position(candidate_array, hashtag).cast("int"),
    )
    words = tagged.withColumn("numbers", candidate_ids).select(
        "numbers", _explode_distinct_words()
    )
    pair_counts = (
        words.select("word", F.explode("numbers").alias("candidate"))
        .groupBy("word", "candidate")
        .count()
    )
    weight = F.col("count") / (
        F.sum("count").over(Window.partitionBy("word")) + SMOOTHING
    )
    return pair_counts.select(
        "word", "candidate", F.ceil(weight * VOTES_PER_WORD).alias("votes")
    )


def suggest_hashtags(
    statuses: DataFrame, k: int = 3, num_candidates: int = 100
) -> DataFrame:
    """Suggest ``k`` of the most frequent training hashtags per held-out status; ``hit`` is true if it used any.

    Each word votes for hashtags in proportion to their co-occurrence in the training set, so the sentinel word
    acts as a popularity prior. Hashtags are stripped from the text to prevent label leakage.
    """
    posts = materialize(
        statuses.select(
            "capture_id",
            "status_id",
            "held_out",
            "text",
            distinct_texts("hashtags").alias("hashtags"),
        )
    ).rows
    train_df = posts.where("NOT held_out")
    holdout_df = posts.where("held_out")
    hashtag_counts = (
        train_df.select(F.explode("hashtags").alias("hashtag"))
        .groupBy("hashtag")
        .count()
    )
    candidates = [
        row.hashtag
        for row in hashtag_counts.orderBy(F.desc("count"), "hashtag").take(
            num_candidates
        )
    ]
    model = materialize(_fit_word_votes(train_df, candidates))

    # Repartition before exploding so that, with a broadcast model, votes are aggregated without another shuffle.
    repartitioned = holdout_df.repartition(
        get_shuffle_partitions(statuses.sparkSession), "capture_id"
    )
    votes = lookup_join(
        repartitioned.select("capture_id", _explode_distinct_words()),
        model,
        ["word"],
        "left",
    )
    scores = votes.groupBy("capture_id", "candidate").agg(F.sum("votes").alias("votes"))
    top_scores = top_k(
        scores, ["capture_id"], [F.desc_nulls_last("votes"), "candidate"], k
    )
    top_hashtags = top_scores.withColumn(
        "hashtag",
        F.try_element_at(F.lit(candidates).cast("array<string>"), "candidate"),
    )
    suggestions = top_hashtags.groupBy("capture_id").agg(
        collect_in_rank_order("hashtag").alias("suggestions")
    )
    hit = F.when(F.size("hashtags") > 0, F.arrays_overlap("hashtags", "suggestions"))
    return suggestions.join(holdout_df, "capture_id").select(
        "status_id", "suggestions", hit.alias("hit")
    )


def hashtag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three hashtags for each status on the archive's last day, based on its words."""
    return suggest_hashtags(read_split_statuses(spark, data_dir))
