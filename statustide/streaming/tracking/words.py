"""Approximate frequent words per language, using a fixed number of counters.

The counters form a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (PODS 2012). A summary
of size ``k`` never overestimates a word's count, and underestimates it by at most 1/k of its language's total.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.columns import with_null_sentinel
from statustide.functions.text import content_words
from statustide.operators.ranking import top_k
from statustide.sinks.versioned import VersionedTable
from statustide.sources.messages import parse_statuses
from statustide.sources.tables import read_stop_words
from statustide.sources.topics import Topic, recorded_topic
from statustide.streaming.runner import run_streams

SUMMARY_SIZE = 1000
SUMMARY_SCHEMA = "lang string, word string, estimate bigint"


def merge_into_summary(
    summary: DataFrame,
    statuses: DataFrame,
    stop_words: Collection[str],
    size: int = SUMMARY_SIZE,
) -> DataFrame:
    """Merge word counts from ``statuses`` into a summary. The null-word row holds each language's exact total."""
    words = statuses.select("lang", content_words("text", stop_words).alias("words"))
    with_lengths = words.select(
        "lang",
        F.size("words").alias("length"),
        with_null_sentinel("words").alias("words"),
    )
    increments = with_lengths.selectExpr(
        "lang", "length", "explode_outer(words) AS word"
    ).selectExpr("lang", "word", "IF(word IS NULL, length, 1L) AS estimate")
    merged = (
        increments.unionByName(summary)
        .groupBy("lang", "word")
        .agg(F.sum("estimate").alias("estimate"))
    )

    # The total row ranks first. Subtract the estimate at rank size + 1 from every word's counter.
    top_counters = top_k(
        merged, ["lang"], [F.desc("estimate"), F.asc_nulls_first("word")], size + 1
    )
    cutoff = F.max(F.when(F.col("rank") > size, F.col("estimate")).otherwise(0)).over(
        Window.partitionBy("lang")
    )
    decremented = F.col("estimate") - F.when(F.col("word").isNull(), 0).otherwise(
        cutoff
    )
    return top_counters.select("lang", "word", decremented.alias("estimate")).where(
        "estimate > 0"
    )


def frequent_words(
    summary: DataFrame, per_mille: int = 5, size: int = SUMMARY_SIZE
) -> DataFrame:
    """Return every word whose frequency in its language is at least ``per_mille`` per thousand.

    The result may include false positives whose frequency is at most 1/``size`` below the threshold.
    """
    with_totals = summary.withColumn(
        "total", F.max("estimate").over(Window.partitionBy("lang"))
    )
    may_reach_threshold = (F.col("estimate") * size + F.col("total")) / size >= F.col(
        "total"
    ) * per_mille / 1000
    return with_totals.where(F.col("word").isNotNull() & may_reach_threshold)


def run_word_summary(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    stop_words: Collection[str],
    size: int = SUMMARY_SIZE,
    trigger_interval: str | None = None,
) -> VersionedTable:
    """Maintain a summary of at most ``size`` rows per language in ``directory/output``, the job's only state."""
    summary = VersionedTable(spark, f"{directory}/output", SUMMARY_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary.replace(
            merge_into_summary(summary.read(), batch_df, stop_words, size), batch_id
        )

    statuses = parse_statuses(topic.stream(spark), "lang").select("lang", "text")
    # For rank limits up to this threshold, each map task prunes its words per language before the shuffle.
    settings = {"spark.sql.optimizer.windowGroupLimitThreshold": str(size + 1)}
    outputs = {"summary": statuses.writeStream.foreachBatch(merge_batch)}
    run_streams(
        spark, [topic], outputs, f"{directory}/checkpoint", trigger_interval, settings
    )
    return summary


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.5% of each language in the stream, using bounded state."""
    directory = new_work_path(spark, "frequent-words")
    stop_words = read_stop_words(spark, data_dir)
    return frequent_words(
        run_word_summary(spark, recorded_topic(data_dir), directory, stop_words).read()
    )
