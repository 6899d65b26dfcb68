"""Streaming jobs for individual statuses: deduplicating redeliveries and matching deletion notices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.time import DAY_SECONDS, HOUR_SECONDS, truncating_div_1000
from statustide.operators.joins import fits_broadcast, lookup_join
from statustide.operators.ranking import first_per_key
from statustide.operators.stored import Stored, materialize, temporary_tables
from statustide.sinks.versioned import VersionedTable
from statustide.sources.messages import POSITION_COLUMNS, parse_notices, parse_statuses
from statustide.sources.topics import Topic, recorded_topic
from statustide.streaming.runner import run_streams

_POSITION_SCHEMA = "msg_partition bigint, msg_offset bigint"
DEDUPLICATED_SCHEMA = (
    f"{_POSITION_SCHEMA}, id string, created_at bigint, lang string, favorite_count int"
)
PENDING_SCHEMA = (
    f"{_POSITION_SCHEMA}, micros bigint, id string, account string, is_notice boolean"
)
MATCH_SCHEMA = f"{_POSITION_SCHEMA}, notice_partition bigint, notice_offset bigint, id string, delay_ms bigint, by_author boolean"

_DEDUPLICATED_COLUMNS = ("created_at", "lang", "favorite_count")
_LEAST_DELAY_MICROS = -HOUR_SECONDS * 10**6
_GREATEST_DELAY_MICROS = DAY_SECONDS * 10**6


def first_deliveries(statuses: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate a batch, keeping the earliest record of each ``id`` not in ``existing`` and all null-id records.

    Duplicates are partially aggregated before the shuffle. Only the existing ids within the batch's id range are
    read, and they are not shuffled unless the batch is too large to broadcast.
    """
    keyed = statuses.withColumn(
        "own_key", F.when(F.isnull("id"), F.struct(*POSITION_COLUMNS))
    )
    deduped = materialize(
        first_per_key(keyed, ["id", "own_key"], ["msg_time", *POSITION_COLUMNS]),
        low=F.min("id"),
        high=F.max("id"),
    )
    incoming_ids = deduped.rows.select("id")
    existing_ids = existing.select("id").where(
        F.col("id").between(deduped.metrics["low"], deduped.metrics["high"])
    )
    duplicate_ids = existing_ids.join(
        F.broadcast(incoming_ids) if fits_broadcast(deduped) else incoming_ids,
        "id",
        "semi",
    )
    new_records = deduped.rows.where("id IS NOT NULL").join(duplicate_ids, "id", "anti")
    return new_records.unionByName(deduped.rows.where("id IS NULL")).select(
        *existing.columns
    )


def run_redelivery_filter(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    trigger_interval: str | None = None,
) -> VersionedTable:
    """Append each status once to ``directory/output``. That table is the job's only deduplication state."""
    table = VersionedTable(spark, f"{directory}/output", DEDUPLICATED_SCHEMA)

    def append_deduplicated(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            table.add(
                first_deliveries(
                    batch_df, table.read(batch_id - 1)
                ).sortWithinPartitions("id"),
                batch_id,
            )

    statuses = parse_statuses(topic.stream(spark), "status_id", *_DEDUPLICATED_COLUMNS)
    records = statuses.selectExpr(
        *POSITION_COLUMNS, "msg_time", "status_id AS id", *_DEDUPLICATED_COLUMNS
    )
    writers = {"passed": records.writeStream.foreachBatch(append_deduplicated)}
    run_streams(spark, [topic], writers, f"{directory}/checkpoint", trigger_interval)
    return table


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the status stream so that redelivered messages don't inflate the features."""
    return run_redelivery_filter(
        spark, recorded_topic(data_dir), new_work_path(spark, "first-deliveries")
    ).read()


def match_deletions(incoming: Stored, pending: DataFrame) -> DataFrame:
    """Join each status record to its deletion notices that arrive from an hour before to a day after it.

    Both inputs hold statuses and notices. Only pairs with at least one ``incoming`` record are returned. A small
    batch is broadcast; otherwise only hot ids are salted, in proportion to their record count.
    """
    record = F.struct(*POSITION_COLUMNS, "micros", "account")
    is_notice = F.col("is_notice")
    statuses = (
        incoming.rows.unionByName(pending)
        .where(~is_notice)
        .select("id", record.alias("status"))
    )
    new_notice_pairs = lookup_join(
        statuses, incoming.where(is_notice).select("id", record.alias("notice")), ["id"]
    )
    pending_notices = pending.where(is_notice).select("id", record.alias("notice"))
    new_statuses = incoming.rows.where(~is_notice).select("id", record.alias("status"))
    matched_notices = materialize(
        pending_notices.join(new_statuses.select("id").distinct(), "id", "semi")
    )
    pairs = new_notice_pairs.unionByName(
        lookup_join(new_statuses, matched_notices, ["id"])
    )

    delay = F.col("notice.micros") - F.col("status.micros")
    return pairs.where(
        delay.between(_LEAST_DELAY_MICROS, _GREATEST_DELAY_MICROS)
    ).select(
        "status.msg_partition",
        "status.msg_offset",
        F.col("notice.msg_partition").alias("notice_partition"),
        F.col("notice.msg_offset").alias("notice_offset"),
        "id",
        truncating_div_1000(delay).alias("delay_ms"),
        (F.col("notice.account") == F.col("status.account")).alias("by_author"),
    )


def _can_still_match(records: DataFrame, disorder_seconds: int) -> Column:
    """Return a predicate that holds until the other stream's watermark passes a record's join window.

    Records are retained while that watermark is unknown.
    """
    watermarks = dict(
        records.groupBy("is_notice")
        .agg(F.max("micros") - disorder_seconds * 10**6)
        .collect()
    )
    can_match_status = F.col("micros") - _LEAST_DELAY_MICROS >= watermarks.get(False)
    can_match_notice = F.col("micros") + _GREATEST_DELAY_MICROS >= watermarks.get(True)
    return F.coalesce(
        F.when(F.col("is_notice"), can_match_status).otherwise(can_match_notice),
        F.lit(True),
    )


def run_deletion_match(
    spark: SparkSession,
    topic: Topic,
    deletions: Topic,
    directory: str,
    disorder_seconds: int = HOUR_SECONDS,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append each match once to ``directory/output`` and return all matches.

    Each record is buffered once in ``directory/waiting`` and evicted when it can no longer match,
    allowing for arrival times that are out of order by up to ``disorder_seconds``.
    """
    pending_table = VersionedTable(spark, f"{directory}/waiting", PENDING_SCHEMA)
    matches_table = VersionedTable(spark, f"{directory}/output", MATCH_SCHEMA)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            incoming = materialize(batch_df)
            pending = pending_table.read(batch_id - 1)
            matches_table.add(match_deletions(incoming, pending), batch_id)
            should_retain = _can_still_match(
                pending.unionByName(incoming.rows), disorder_seconds
            )
            pending_table.add_and_forget(incoming.rows, batch_id, should_retain)

    common_columns = (
        *POSITION_COLUMNS,
        "unix_micros(msg_time) AS micros",
        "status_id AS id",
    )
    statuses = parse_statuses(topic.stream(spark), "status_id", "author_id").where(
        "status_id IS NOT NULL"
    )
    records = statuses.selectExpr(
        *common_columns, "author_id AS account", "false AS is_notice"
    ).union(
        parse_notices(deletions.stream(spark)).selectExpr(
            *common_columns, "user_id", "true"
        )
    )
    writers = {"matches": records.writeStream.foreachBatch(match_batch)}
    run_streams(
        spark, [topic, deletions], writers, f"{directory}/checkpoint", trigger_interval
    )
    return matches_table.read()


def stream_deletion_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the status stream with the deletion stream to find the statuses deleted within a day."""
    deletions = recorded_topic(data_dir, "deletion_topic")
    return run_deletion_match(
        spark,
        recorded_topic(data_dir),
        deletions,
        new_work_path(spark, "deletion-match"),
    )
