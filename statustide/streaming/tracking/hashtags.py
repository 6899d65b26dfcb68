"""Streaming jobs for hashtags: sliding-window counts, an all-time leaderboard and new hashtag detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.columns import distinct_texts
from statustide.functions.engagement import LIVE_THRESHOLDS, Thresholds
from statustide.operators.joins import laid_out
from statustide.operators.ranking import top_k
from statustide.operators.stored import materialize
from statustide.plans.features import WindowConfig
from statustide.sinks.versioned import KeyedTable, VersionedTable
from statustide.sources.archive import read_captures
from statustide.sources.messages import POSITION_COLUMNS, parse_statuses
from statustide.sources.tables import table_path
from statustide.sources.topics import (
    BatchedReplay,
    Topic,
    by_arrival_date,
    recorded_topic,
)
from statustide.streaming.runner import run_streaming_upsert, run_streams

SLIDING_HOURLY = WindowConfig(size="1 hour", slide="15 minutes", watermark=None)


def _explode_hashtags(statuses: DataFrame) -> DataFrame:
    return statuses.withColumn("hashtag", F.explode(distinct_texts("hashtags")))


def sliding_counts(
    statuses: DataFrame,
    windows: WindowConfig = SLIDING_HOURLY,
    thresholds: Thresholds = LIVE_THRESHOLDS,
) -> DataFrame:
    """Count total and influenced statuses per window and hashtag."""
    influenced_count = F.count_if(thresholds.influenced() == 1).alias("influenced")
    return windows.aggregate(
        _explode_hashtags(statuses),
        ["hashtag"],
        F.count("*").alias("statuses"),
        influenced_count,
    )


def run_sliding_hashtags(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    windows: WindowConfig = SLIDING_HOURLY,
    trigger_interval: str | None = None,
) -> KeyedTable:
    """Upsert sliding-window hashtag counts into ``directory/output``."""
    counts = sliding_counts(
        parse_statuses(topic.stream(spark), "hashtags", "followers_count"), windows
    )
    return run_streaming_upsert(
        topic, counts, ["window_start", "hashtag"], directory, trigger_interval
    )


def stream_sliding_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags over one-hour windows that slide every fifteen minutes."""
    return run_sliding_hashtags(
        spark, recorded_topic(data_dir), new_work_path(spark, "sliding-hashtags")
    ).read()


def run_leaderboard(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    k: int = 20,
    trigger_interval: str | None = None,
) -> VersionedTable:
    """After every batch, write each language's top ``k`` hashtags by status count to ``directory/output``.

    The streaming state holds every hashtag's count. Counts only increase, so each refresh only needs to rank
    the previous top ``k`` and the hashtags updated by the batch.
    """
    leaderboard = VersionedTable(
        spark,
        f"{directory}/output",
        "lang string, rank int, hashtag string, statuses bigint",
    )

    def refresh_leaderboard(updated_counts: DataFrame, batch_id: int) -> None:
        candidates = updated_counts.unionByName(leaderboard.read().drop("rank"))
        totals = candidates.groupBy("lang", "hashtag").agg(
            F.max("statuses").alias("statuses")
        )
        top_hashtags = top_k(totals, ["lang"], [F.desc("statuses"), "hashtag"], k)
        leaderboard.replace(
            top_hashtags.select("lang", "rank", "hashtag", "statuses"), batch_id
        )

    occurrences = _explode_hashtags(
        parse_statuses(topic.stream(spark), "lang", "hashtags")
    )
    counts = occurrences.groupBy("lang", "hashtag").agg(F.count("*").alias("statuses"))
    writers = {
        "leaders": counts.writeStream.outputMode("update").foreachBatch(
            refresh_leaderboard
        )
    }
    run_streams(spark, [topic], writers, f"{directory}/checkpoint", trigger_interval)
    return leaderboard


def stream_hashtag_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the top 20 hashtags per language while replaying the topic day by day."""
    directory = new_work_path(spark, "leaderboard")
    replay = BatchedReplay(
        table_path(data_dir, "status_topic"), f"{directory}/replay", by_arrival_date
    )
    return run_leaderboard(spark, replay, directory).read()


def new_hashtags(statuses: DataFrame, known_hashtags: DataFrame) -> DataFrame:
    """Return the hashtags not in ``known_hashtags``, with their status count and the time and author of first use."""
    # Aggregate before the join to avoid skew: even the most frequent hashtag contributes one row.
    totals = (
        _explode_hashtags(statuses)
        .groupBy("hashtag")
        .agg(
            F.count("*").alias("statuses"),
            F.min(F.struct("created_at", *POSITION_COLUMNS, "author_id")).alias(
                "first"
            ),
        )
    )
    unmatched = totals.join(
        known_hashtags.withColumn("is_known", F.lit(True)), "hashtag", "left"
    ).where("is_known IS NULL")
    return unmatched.selectExpr(
        "hashtag",
        "statuses",
        "first.created_at AS first_at",
        "first.author_id AS first_user_id",
    )


def run_new_hashtags(
    spark: SparkSession,
    topic: Topic,
    captures: DataFrame,
    directory: str,
    trigger_interval: str | None = None,
) -> KeyedTable:
    """Upsert the hashtags that are absent from the archive's ``captures`` into ``directory/output``."""
    with laid_out(
        materialize(_explode_hashtags(captures).select("hashtag").distinct()), "hashtag"
    ) as known_hashtags:
        unseen_hashtags = new_hashtags(
            parse_statuses(topic.stream(spark), "hashtags", "author_id"), known_hashtags
        )
        return run_streaming_upsert(
            topic, unseen_hashtags, ["hashtag"], directory, trigger_interval
        )


def stream_new_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hashtags in the stream that are absent from the archive, and report who used them first."""
    captures = read_captures(spark, data_dir)
    return run_new_hashtags(
        spark, recorded_topic(data_dir), captures, new_work_path(spark, "new-hashtags")
    ).read()
