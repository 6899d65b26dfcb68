"""Streaming jobs for accounts: latest profiles, sessions, distinct author counts and mention spike alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.columns import distinct_ids
from statustide.functions.sketches import distinct_sketch
from statustide.functions.time import period_index, period_start
from statustide.operators.joins import laid_out, lookup_join
from statustide.operators.stored import materialize, temporary_tables
from statustide.plans.features import HOURLY_NO_WATERMARK, WindowConfig
from statustide.sinks.versioned import KeyedTable, VersionedTable
from statustide.sinks.writers import to_table
from statustide.sources.archive import read_captures
from statustide.sources.messages import POSITION_COLUMNS, parse_statuses
from statustide.sources.topics import Topic, recorded_topic
from statustide.streaming.runner import run_streaming_upsert, run_streams

SESSION_GAP_SECONDS = 1800
SESSION_SCHEMA = "user_id string, first_time timestamp, last_time timestamp, statuses bigint, retweets bigint"
_PROFILE_FIELDS = (
    "screen_name",
    "location",
    "followers_count",
    "friends_count",
    "statuses_count",
    "verified",
)

# Merge sessions within each partition first, so a high-volume account shuffles sessions rather than statuses.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def get_latest_profiles(statuses: DataFrame) -> DataFrame:
    """Return each author's latest profile by posting time, so a late-arriving older status never overwrites it."""
    latest = F.max(F.struct("created_at", *POSITION_COLUMNS, *_PROFILE_FIELDS)).alias(
        "latest"
    )
    return (
        statuses.where("author_id IS NOT NULL")
        .groupBy(F.col("author_id").alias("user_id"))
        .agg(latest)
        .selectExpr(
            "user_id",
            *(f"latest.{name}" for name in _PROFILE_FIELDS),
            "latest.created_at AS as_of",
        )
    )


def run_profile_upsert(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    trigger_interval: str | None = None,
) -> KeyedTable:
    """Upsert the profiles of each batch's authors into ``directory/output``."""
    profiles = get_latest_profiles(
        parse_statuses(topic.stream(spark), "author_id", *_PROFILE_FIELDS)
    )
    return run_streaming_upsert(
        topic, profiles, ["user_id"], directory, trigger_interval
    )


def author_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each author's latest profile from the stream."""
    return run_profile_upsert(
        spark, recorded_topic(data_dir), new_work_path(spark, "profiles")
    ).read()


def sessionize_statuses(
    statuses: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each author's statuses into sessions, split by inactivity gaps longer than ``gap_seconds``."""
    # Event times are whole seconds; the extra 500 ms keeps statuses exactly gap_seconds apart in the same session.
    session = F.session_window("event_time", f"{gap_seconds * 1000 + 500} milliseconds")
    return (
        statuses.where("author_id IS NOT NULL")
        .groupBy(session, F.col("author_id").alias("user_id"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("statuses"),
            F.count_if("retweet").alias("retweets"),
        )
        .drop("session_window")
    )


def compute_session_changes(
    statuses: DataFrame, sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the sessions that new ``statuses`` create or extend.

    A session that is merged into another is returned as a tombstone with a status count of zero.
    """
    # Statuses in the same gap-sized time bucket share a session. Pre-aggregating them leaves at most two rows per
    # author per hour, so a window partitioned by author is safe from skew.
    by_period = statuses.where("author_id IS NOT NULL").groupBy(
        "author_id", period_index("event_time", gap_seconds)
    )
    period_stats = by_period.agg(
        F.min("event_time"), F.max("event_time"), F.count("*"), F.count_if("retweet")
    )
    partial_sessions = materialize(
        period_stats.toDF(
            "user_id", "period", "first_time", "last_time", "statuses", "retweets"
        )
    )
    existing_sessions = lookup_join(
        sessions, partial_sessions.select("user_id"), ["user_id"], "semi"
    )

    user_window = Window.partitionBy("user_id").orderBy("first_time", "period")
    previous_end = F.max(F.unix_seconds("last_time")).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.unix_seconds("first_time") - previous_end <= gap_seconds
    superseded_start = F.when(
        F.isnull("period") & (F.col("first_time") > F.col("start")), F.col("first_time")
    )
    merged = (
        partial_sessions.rows.unionByName(existing_sessions, allowMissingColumns=True)
        .withColumn("start", F.when(is_within_gap, None).otherwise(F.col("first_time")))
        .withColumn("start", F.max("start").over(user_window))
        .groupBy("user_id", "start")
        .agg(
            F.max("last_time"),
            F.sum("statuses"),
            F.sum("retweets"),
            F.count("period"),
            F.collect_list(superseded_start),
        )
        .toDF(
            "user_id",
            "start",
            "last_time",
            "statuses",
            "retweets",
            "new_pieces",
            "absorbed",
        )
    )
    affected_start = F.explode(F.array_append("absorbed", F.col("start")))
    changes = merged.where("new_pieces > 0").withColumn("first_time", affected_start)
    status_count_expr = "IF(first_time = start, statuses, 0) AS statuses"
    return changes.selectExpr(
        "user_id", "first_time", "last_time", status_count_expr, "retweets"
    )


def run_sessions(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    watermark: str | None = None,
    trigger_interval: str | None = None,
) -> VersionedTable:
    """Maintain the posting sessions in ``directory/output``.

    Without a ``watermark`` all sessions stay open, and a late status may merge two of them; each batch upserts
    only the sessions that it changes. With one, each session is appended when it closes and its state is evicted.
    """

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            table.add(
                compute_session_changes(batch_df, table.read(batch_id - 1)), batch_id
            )

    path = f"{directory}/output"
    statuses = parse_statuses(topic.stream(spark), "author_id", "retweet")
    if watermark:
        table = VersionedTable(spark, path)
        writer = to_table(
            sessionize_statuses(statuses.withWatermark("event_time", watermark)),
            "append",
            table,
        )
    else:
        table = KeyedTable(
            spark,
            path,
            ["user_id", "first_time"],
            SESSION_SCHEMA,
            deleted=F.col("statuses") == 0,
        )
        writer = statuses.select(
            "author_id", "event_time", "retweet"
        ).writeStream.foreachBatch(upsert_sessions)
    writers = {"sessions": writer}
    run_streams(
        spark,
        [topic],
        writers,
        f"{directory}/checkpoint",
        trigger_interval,
        _MERGE_BEFORE_SHUFFLE,
    )
    return table


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each author's statuses into posting sessions as they stream in."""
    return run_sessions(
        spark, recorded_topic(data_dir), new_work_path(spark, "sessions")
    ).read()


def estimate_distinct_authors(
    statuses: DataFrame, windows: WindowConfig = HOURLY_NO_WATERMARK
) -> DataFrame:
    """Count ``statuses`` and estimate distinct ``authors`` per window and language, with bounded state per group."""
    approx_authors = F.hll_sketch_estimate(distinct_sketch("author_id"))
    return windows.aggregate(
        statuses,
        ["lang"],
        F.count("*").alias("statuses"),
        approx_authors.alias("authors"),
    )


def run_author_estimates(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    windows: WindowConfig = HOURLY_NO_WATERMARK,
    trigger_interval: str | None = None,
) -> KeyedTable:
    """Upsert approximate distinct author counts into ``directory/output``."""
    estimates = estimate_distinct_authors(
        parse_statuses(topic.stream(spark), "lang", "author_id"), windows
    )
    return run_streaming_upsert(
        topic,
        estimates,
        ["window_start", "lang"],
        directory,
        trigger_interval,
        small_state=True,
    )


def approx_hourly_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per hour and language from the stream."""
    return run_author_estimates(
        spark, recorded_topic(data_dir), new_work_path(spark, "hourly-authors")
    ).read()


def compute_mention_baseline(captures: DataFrame) -> DataFrame:
    """Count the captures that mention each account, along with the total number of ``hours`` with any capture."""
    hour_count = captures.agg(F.count_distinct(period_start("captured_at"))).scalar()
    mentions = captures.select(
        F.explode(distinct_ids("mention_ids")).alias("account_id")
    )
    return (
        mentions.groupBy("account_id")
        .agg(F.count("*").alias("captures"))
        .withColumn("hours", hour_count)
    )


def mention_alerts(
    statuses: DataFrame,
    baseline: DataFrame,
    watermark: str | None = None,
    min_mentions: int = 3,
    spike_factor: int = 3,
) -> DataFrame:
    """Return the hours in which an account's mentions reach ``min_mentions`` and ``spike_factor`` times its baseline."""
    mentions = statuses.select(
        "event_time", F.explode(distinct_ids("mention_ids")).alias("account_id")
    )
    # Aggregate before the join to avoid skew: even the most mentioned account contributes one row per hour.
    hourly_counts = WindowConfig(watermark=watermark).aggregate(
        mentions, ["account_id"], F.count("*").alias("statuses")
    )
    return (
        hourly_counts.where(F.col("statuses") >= min_mentions)
        .join(baseline, "account_id", "left")
        .where(
            F.col("captures").isNull()
            | (F.col("statuses") * F.col("hours") >= spike_factor * F.col("captures"))
        )
        .selectExpr(
            "window_start",
            "account_id",
            "statuses",
            "coalesce(captures / hours, 0D) AS usual",
        )
    )


def run_mention_alerts(
    spark: SparkSession,
    topic: Topic,
    captures: DataFrame,
    directory: str,
    watermark: str | None = None,
    trigger_interval: str | None = None,
) -> KeyedTable:
    """Upsert alerts into ``directory/output``, using a baseline computed from the archive's ``captures`` at startup."""
    with laid_out(
        materialize(compute_mention_baseline(captures)), "account_id"
    ) as baseline:
        alerts = mention_alerts(
            parse_statuses(topic.stream(spark), "mention_ids"), baseline, watermark
        )
        return run_streaming_upsert(
            topic, alerts, ["window_start", "account_id"], directory, trigger_interval
        )


def stream_mention_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an account's hourly mentions far exceed its baseline in the archive."""
    captures = read_captures(spark, data_dir)
    return run_mention_alerts(
        spark,
        recorded_topic(data_dir),
        captures,
        new_work_path(spark, "mention-alerts"),
    ).read()
