"""Tokenization, top words and bigram analyses."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statustide.functions.text import (
    bigrams,
    content_words,
    remove_stop_words,
    tokenize,
)
from statustide.functions.time import utc_date
from statustide.operators.joins import lookup_join
from statustide.operators.ordered import sum_after, with_running_aggregates
from statustide.operators.ranking import top_k
from statustide.operators.stored import materialize
from statustide.plans.features import location_bigrams
from statustide.sources.archive import read_captures, read_texts
from statustide.sources.tables import read_stop_words


def tokenize_statuses(statuses: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return each capture's ``words``, the words after stop word removal (``filtered``), and their ``bigrams``."""
    return (
        statuses.select("capture_id", tokenize("text").alias("words"))
        .withColumn("filtered", remove_stop_words("words", stop_words))
        .withColumn("bigrams", bigrams("filtered"))
    )


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each archived status, remove stop words and form bigrams."""
    return tokenize_statuses(
        read_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )


def rank_daily_words(
    statuses: DataFrame, stop_words: Collection[str], k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent content words per day and language, with their previous day's counts."""
    words = statuses.select(
        utc_date("event_time").alias("day"),
        "lang",
        F.explode(content_words("text", stop_words)).alias("word"),
    )
    counts = words.groupBy("day", "lang", "word").agg(F.count("*").alias("occurrences"))
    # Each window partition has at most one row per day, so frequent words do not cause skew.
    prev_day_window = (
        Window.partitionBy("lang", "word")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-1, -1)
    )
    with_prev_day = counts.withColumn(
        "day_before", F.zeroifnull(F.sum("occurrences").over(prev_day_window))
    )
    top_words = top_k(
        with_prev_day, ["day", "lang"], [F.desc("occurrences"), "word"], k
    )
    return top_words.select("day", "lang", "rank", "word", "occurrences", "day_before")


def top_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words per day and language, excluding stop words."""
    return rank_daily_words(
        read_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )


def find_collocations(
    statuses: DataFrame, stop_words: Collection[str], min_count: int = 3
) -> DataFrame:
    """Find bigrams with at least ``min_count`` occurrences in a language; ``lift`` is 1 for independent words.

    Retweets are excluded because they duplicate existing text and would inflate the counts.
    """
    originals = statuses.where("retweet IS NOT TRUE")
    phrases = originals.select(
        "lang", F.explode(bigrams(content_words("text", stop_words))).alias("bigram")
    )
    counts = materialize(
        phrases.groupBy("lang", "bigram")
        .count()
        .select(
            "lang",
            F.substring_index("bigram", " ", 1).alias("first_word"),
            F.substring_index("bigram", " ", -1).alias("second_word"),
            F.col("count").alias("occurrences"),
        )
    ).rows
    marginal_keys = {
        "starting": ["lang", "first_word"],
        "ending": ["lang", "second_word"],
        "in_lang": ["lang"],
    }
    marginals = materialize(
        counts.groupingSets(
            list(marginal_keys.values()), "lang", "first_word", "second_word"
        ).agg(F.sum("occurrences").alias("total"))
    )
    frequent = counts.where(F.col("occurrences") >= min_count)
    for name, keys in marginal_keys.items():
        in_grouping_set = (F.isnotnull("first_word") == ("first_word" in keys)) & (
            F.isnotnull("second_word") == ("second_word" in keys)
        )
        frequent = lookup_join(
            frequent,
            marginals.where(in_grouping_set).select(*keys, F.col("total").alias(name)),
            keys,
            size=name,
        )
    return frequent.selectExpr(
        *counts.columns,
        "DOUBLE(occurrences) * in_lang / (DOUBLE(starting) * ending) AS lift"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations in status texts and score them by lift."""
    return find_collocations(
        read_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )


def rank_location_bigrams(
    profiles: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Count captures and distinct authors per profile location bigram; equal author counts share a ``rank``."""
    author_bigrams = location_bigrams(profiles, stop_words, keep=["author_id"]).select(
        "author_id", F.explode(F.array_distinct("ngrams")).alias("bigram")
    )
    counts = materialize(
        author_bigrams.groupBy("bigram").agg(
            F.count("*").alias("captures"),
            F.count_distinct("author_id").alias("authors"),
        )
    ).rows
    # Rank the small set of distinct author counts to avoid a global sort of the bigrams.
    offsets = with_running_aggregates(
        counts.groupBy("authors").count(), [], ["authors"], ahead=sum_after("count")
    )
    return lookup_join(
        counts, materialize(offsets), ["authors"], size="count"
    ).selectExpr(*counts.columns, "ahead + 1 AS rank")


def location_bigram_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank profile location bigrams by distinct author count."""
    return rank_location_bigrams(
        read_captures(spark, data_dir), read_stop_words(spark, data_dir)
    )
