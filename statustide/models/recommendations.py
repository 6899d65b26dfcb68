"""Hashtag recommendations for authors.

An author's peers are the authors with the same favourite hashtag. A hashtag's score is the number of peers who
use it plus a global popularity prior, which acts as a fallback for authors with few peers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.functions.columns import distinct_texts, collect_in_rank_order
from statustide.models.holdout import read_split_statuses
from statustide.operators.joins import lookup_join
from statustide.operators.ordered import sum_before, with_running_aggregates
from statustide.operators.ranking import top_k
from statustide.operators.stored import materialize
from statustide.session import get_shuffle_partitions

# Weight of the global popularity prior, expressed as an equivalent number of peers.
PRIOR_PEER_COUNT = 100
PLACES_PER_TASK = 10_000


def _offer(
    scores: DataFrame, authors: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Generate each author's candidates: the top ``known + k`` hashtags in the ranking that matches on ``keys``.

    This always includes the ranking's top ``k`` unused hashtags and keeps the cost linear in author-hashtag pairs.
    """
    ranking = materialize(
        with_running_aggregates(
            scores, keys, [-F.col("score"), "hashtag"], place=sum_before(F.lit(1))
        )
    )
    max_rank = F.col("known") + k - 1
    chunks = authors.withColumn(
        "first", F.explode(F.sequence(F.lit(0), max_rank, F.lit(PLACES_PER_TASK)))
    )
    ranks = F.sequence("first", F.least(max_rank, F.col("first") + PLACES_PER_TASK - 1))
    partitioned = chunks.repartition(
        get_shuffle_partitions(authors.sparkSession), "author_id", "first"
    )
    candidate_ranks = partitioned.select(
        "author_id", *keys, F.explode(ranks).alias("place")
    )
    return lookup_join(candidate_ranks, ranking, [*keys, "place"]).select(
        "author_id", "hashtag", "score"
    )


def recommend_hashtags(statuses: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the top ``k`` unused hashtags per author with a training hashtag; ``hit`` flags any holdout use."""
    tagged = statuses.where("author_id IS NOT NULL").withColumn(
        "hashtag", F.explode(distinct_texts("hashtags"))
    )
    usage = materialize(
        tagged.groupBy("author_id", "hashtag").agg(
            F.count_if(~F.col("held_out")).alias("statuses"),
            F.bool_or("held_out").alias("used_later"),
        )
    ).rows
    training_usage = usage.where("statuses > 0")
    popularity = materialize(
        training_usage.groupBy("hashtag").agg(F.count("*").alias("users"))
    )
    usage_with_popularity = lookup_join(
        training_usage, popularity, ["hashtag"], size="users"
    )
    favourite = F.max(F.struct("statuses", "users", "hashtag"))["hashtag"]
    authors = materialize(
        usage_with_popularity.groupBy("author_id").agg(
            F.count("*").alias("known"), favourite.alias("favourite")
        ),
        count=F.count("*"),
    )

    prior = F.col("users") * PRIOR_PEER_COUNT / max(authors.metrics["count"], 1)
    global_scores = popularity.rows.select("hashtag", prior.alias("score"))
    peer_scores = (
        lookup_join(usage_with_popularity, authors, ["author_id"], size="known")
        .groupBy("favourite", "hashtag")
        .agg((F.count("*") + F.max(prior)).alias("score"))
    )
    candidates = _offer(peer_scores, authors.rows, ["favourite"], k).unionByName(
        _offer(global_scores, authors.rows, [], k)
    )
    unused_candidates = (
        candidates.unionByName(usage, allowMissingColumns=True)
        .groupBy("author_id", "hashtag")
        .agg(*(F.max(name).alias(name) for name in ("score", "statuses", "used_later")))
        .where("score IS NOT NULL AND zeroifnull(statuses) = 0")
    )
    recommendations = (
        top_k(unused_candidates, ["author_id"], [F.desc("score"), "hashtag"], k)
        .groupBy("author_id")
        .agg(
            collect_in_rank_order("hashtag").alias("list"),
            F.bool_or("used_later").alias("hit"),
        )
    )
    return authors.rows.join(recommendations, "author_id", "left").selectExpr(
        "author_id",
        "known",
        "coalesce(list, array()) AS recommendations",
        "hit IS TRUE AS hit",
    )


def author_hashtag_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten hashtags that an author hasn't used yet, based on what similar authors use."""
    return recommend_hashtags(read_split_statuses(spark, data_dir))
