"""Co-occurrence of hashtags with other hashtags and with words."""

from collections.abc import Collection

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.functions.columns import distinct_texts, with_null_sentinel
from statustide.functions.text import content_words, remove_hashtags
from statustide.operators.baskets import find_frequent_pairs
from statustide.operators.graph.adjacency import symmetrize_edges
from statustide.operators.graph.contraction import modularity_communities
from statustide.operators.joins import lookup_join
from statustide.operators.ranking import top_k
from statustide.operators.stored import materialize
from statustide.session import get_shuffle_partitions
from statustide.sources.archive import read_statuses, read_texts, read_unique_statuses
from statustide.sources.tables import read_stop_words


def _build_baskets(statuses: DataFrame) -> DataFrame:
    return statuses.select(distinct_texts("hashtags").alias("hashtags"))


def find_hashtag_pairs(statuses: DataFrame, min_count: int = 2) -> DataFrame:
    """Find hashtag pairs that co-occur in at least ``min_count`` statuses; ``lift`` is 1 for independent hashtags."""
    return find_frequent_pairs(
        _build_baskets(statuses), "hashtags", min_count
    ).selectExpr(
        "item_a AS hashtag_a",
        "item_b AS hashtag_b",
        "together",
        "baskets_a AS statuses_a",
        "baskets_b AS statuses_b",
        "DOUBLE(together) * baskets / (DOUBLE(baskets_a) * baskets_b) AS lift",
    )


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive's co-occurring hashtag pairs and their lift."""
    return find_hashtag_pairs(read_statuses(spark, data_dir))


def detect_hashtag_communities(statuses: DataFrame, min_count: int = 2) -> DataFrame:
    """Cluster hashtags into high-modularity communities, each labeled by its lexicographically smallest hashtag.

    An edge connects hashtags that co-occur in at least ``min_count`` statuses; ``strength`` is the weighted degree.
    """
    pairs = find_frequent_pairs(_build_baskets(statuses), "hashtags", min_count)
    edges = materialize(
        symmetrize_edges(
            pairs.selectExpr(
                "item_a AS source", "item_b AS target", "together AS weight"
            )
        )
    )
    strengths = edges.rows.groupBy(F.col("source").alias("vertex")).agg(
        F.sum("weight").alias("strength")
    )
    communities = modularity_communities(edges).join(strengths, "vertex")
    return communities.selectExpr(
        "vertex AS hashtag", "strength", "group AS community", "size AS community_size"
    )


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the archive's hashtags into communities by co-occurrence."""
    return detect_hashtag_communities(read_unique_statuses(spark, data_dir))


def mine_hashtag_sets(
    statuses: DataFrame, min_count: int = 3, support_denominator: int = 10_000
) -> DataFrame:
    """Mine frequent itemsets of two or more hashtags.

    An itemset must occur in at least ``min_count`` statuses and at least 1/``support_denominator`` of tagged statuses.
    """
    baskets = materialize(
        _build_baskets(statuses).where(F.size("hashtags") > 0), statuses=F.count("*")
    )
    basket_count = baskets.metrics["statuses"]
    if basket_count < min_count:
        return statuses.sparkSession.createDataFrame(
            [], "hashtags array<string>, statuses bigint, support double"
        )
    # FP-growth rounds the support fraction up to a whole count; subtracting 0.5 keeps that threshold exact.
    min_support_count = max(min_count, -(-basket_count // support_denominator))
    fp_growth = FPGrowth(
        itemsCol="hashtags",
        minSupport=(min_support_count - 0.5) / basket_count,
        numPartitions=get_shuffle_partitions(statuses.sparkSession),
    )
    itemsets = fp_growth.fit(baskets.rows).freqItemsets.where(F.size("items") >= 2)
    return itemsets.select(
        F.sort_array("items").alias("hashtags"),
        F.col("freq").alias("statuses"),
        (F.col("freq") / basket_count).alias("support"),
    )


def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of hashtags that are frequently posted together, as is typical of campaigns."""
    return mine_hashtag_sets(read_unique_statuses(spark, data_dir))


def extract_hashtag_keywords(
    statuses: DataFrame, stop_words: Collection[str], k: int = 5, min_count: int = 2
) -> DataFrame:
    """Return each hashtag's top ``k`` words by ``overlap``, the Jaccard similarity of their sets of statuses.

    Hashtags in the text do not count as words. A word and hashtag must co-occur in at least ``min_count`` statuses.
    """
    words = F.array_distinct(content_words(remove_hashtags("text"), stop_words))
    # A null sentinel in both arrays gives the pair, hashtag and word counts in a single pass.
    tokenized = statuses.select(
        with_null_sentinel(distinct_texts("hashtags")).alias("hashtags"),
        with_null_sentinel(words).alias("words"),
    )
    pairs = tokenized.select(
        F.explode_outer("hashtags").alias("hashtag"), "words"
    ).select("hashtag", F.explode_outer("words").alias("word"))
    counts = materialize(
        pairs.groupBy("hashtag", "word").count().where(F.col("count") >= min_count)
    )
    hashtag_counts = counts.where(F.col("word").isNull()).select(
        "hashtag", F.col("count").alias("with_hashtag")
    )
    word_counts = counts.where(F.col("hashtag").isNull()).select(
        "word", F.col("count").alias("with_word")
    )

    pair_counts = counts.rows.dropna().withColumnRenamed("count", "together")
    pair_counts = lookup_join(
        lookup_join(pair_counts, word_counts, ["word"], size="with_word"),
        hashtag_counts,
        ["hashtag"],
        size="with_hashtag",
    )
    scored = pair_counts.withColumn(
        "overlap", F.expr("together / (with_hashtag + with_word - together)")
    )
    return top_k(scored, ["hashtag"], [F.desc("overlap"), "word"], k).select(
        "hashtag", "rank", "word", "together", "overlap"
    )


def hashtag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five words most strongly associated with each hashtag."""
    return extract_hashtag_keywords(
        read_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )
