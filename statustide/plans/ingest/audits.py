"""Audits of a recorded status log: schema drift, offset gaps and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.functions.columns import let
from statustide.functions.time import (
    HOUR_SECONDS,
    is_misdated,
    period_index,
    period_start,
)
from statustide.operators.ordered import (
    exact_median,
    max_before,
    with_running_aggregates,
)
from statustide.operators.stored import materialize
from statustide.sources.messages import (
    POSITION_COLUMNS,
    decode_raw,
    json_type,
    parse_statuses,
    raw_json_text,
)
from statustide.sources.schema import STATUS
from statustide.sources.tables import read_log, read_table

CANDIDATE_DELAY_MINUTES = (0, 10, 60, 360, 1440)


def _deduplicate_json_keys(json_map: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping only the last occurrence of each key."""

    def deduplicate_entries(keys: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            )

        entries = F.map_entries(json_map)
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(F.filter(entries, is_last_occurrence))

    return let(F.map_keys(json_map), deduplicate_entries)


def measure_schema_drift(records: DataFrame) -> DataFrame:
    """Count messages per top-level payload key and JSON type, and flag the keys declared in the schema."""
    payloads = decode_raw(records).where("payload IS NOT NULL")
    entries = payloads.select(
        "msg_time",
        F.posexplode_outer(_deduplicate_json_keys(F.col("payload"))).alias(
            "index", "member"
        ),
    )
    field_stats = entries.groupBy(
        "member.key", json_type(F.col("member.value")).alias("json_type")
    ).agg(
        F.count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("messages_opened"),
    )
    materialized = materialize(field_stats, messages=F.sum("messages_opened"))
    field_name = raw_json_text(F.col("key"))
    return materialized.rows.where("key IS NOT NULL").select(
        field_name.alias("field"),
        "json_type",
        "messages",
        (F.col("messages") / materialized.metrics["messages"]).alias("share"),
        field_name.isin(STATUS.names).alias("declared"),
        "first_seen",
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare producer payloads with the declared schema to reveal unknown keys and type mismatches."""
    return measure_schema_drift(read_log(spark, data_dir))


def audit_offsets(records: DataFrame) -> DataFrame:
    """Compute each log partition's offset range, offset gaps, duplicate value count and share of all records."""
    positions = records.select(*POSITION_COLUMNS)
    offsets = with_running_aggregates(
        positions, ["msg_partition"], ["msg_offset"], before=max_before("msg_offset")
    )
    gap = F.coalesce(F.col("msg_offset") - F.col("before") - 1, F.lit(0))
    offset_stats = offsets.groupBy("msg_partition").agg(
        F.count("*").alias("records"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(gap > 0).alias("gaps"),
        F.sum(gap).alias("missing_offsets"),
        F.max(gap).alias("largest_gap"),
    )
    # Compare values by SHA-256 digest to shuffle 32 bytes per record instead of the whole message.
    digests = records.select(
        "msg_partition", F.unhex(F.sha2("msg_value", 256)).alias("digest")
    )
    duplicate_counts = digests.groupBy("msg_partition").agg(
        (F.count("digest") - F.count_distinct("digest")).alias("repeated_values")
    )
    total_records = records.agg(F.count("*")).scalar()
    return offset_stats.join(duplicate_counts, "msg_partition").withColumn(
        "share", F.col("records") / total_records
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the recorded log for offset gaps, redeliveries and partition skew."""
    return audit_offsets(read_table(spark, data_dir, "status_topic"))


def count_late_statuses(
    statuses: DataFrame, delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES
) -> DataFrame:
    """For each non-negative watermark delay, count the statuses that arrived after their hourly window closed.

    A window closes once the watermark reaches its end. The watermark is the maximum event time of all strictly
    earlier arrivals, minus the delay.
    """
    hour_end = (period_index("event_time", HOUR_SECONDS) + 1) * HOUR_SECONDS
    arrivals = statuses.groupBy("msg_time", hour_end.alias("hour_end")).agg(
        F.count("*").alias("statuses"),
        F.max(F.unix_seconds("event_time")).alias("latest"),
    )
    # Break ties in arrival time by hour. Preceding tied rows then belong to earlier windows and cannot close
    # the current row's window, so treating them as earlier arrivals does not affect the result.
    with_max_event_time = with_running_aggregates(
        arrivals, [], ["msg_time", "hour_end"], frontier=max_before("latest")
    )

    def count_dropped(minutes: int) -> Column:
        return F.sum(
            F.when(
                F.col("hour_end") <= F.col("frontier") - 60 * minutes, F.col("statuses")
            )
        )

    hourly_counts = with_max_event_time.groupBy("hour_end").agg(
        F.sum("statuses").alias("statuses"),
        *(count_dropped(delay).alias(f"lost_{delay}") for delay in delay_minutes),
    )
    delay_summaries = (
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.zeroifnull(F.sum("statuses")).alias("statuses"),
            F.zeroifnull(F.sum(f"lost_{delay}")).alias("lost"),
            (F.zeroifnull(F.sum(f"lost_{delay}")) / F.sum("statuses")).alias(
                "lost_share"
            ),
            F.count(f"lost_{delay}").alias("hours_affected"),
        )
        for delay in delay_minutes
    )
    return hourly_counts.agg(F.array(*delay_summaries).alias("outcomes")).select(
        F.inline("outcomes")
    )


def watermark_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many statuses each candidate watermark delay would drop, to tune the delay on real arrivals."""
    return count_late_statuses(parse_statuses(read_log(spark, data_dir), "created_at"))


def measure_arrival_lag(
    statuses: DataFrame, late_threshold_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Compute the median and maximum ingestion lag in seconds per arrival hour, and count early and late statuses.

    An ``early`` status arrives before its posting time, which suggests producer clock skew. A ``misdated`` status
    is counted but excluded from the lag statistics.
    """
    raw_lag = F.unix_seconds("msg_time") - F.unix_seconds("event_time")
    lag = F.when(~is_misdated("created_at", "msg_time"), raw_lag).alias("lag")
    lag_counts = materialize(
        statuses.groupBy(period_start("msg_time").alias("arrival_hour"), lag).count()
    ).rows
    hourly_stats = lag_counts.groupBy("arrival_hour").agg(
        F.sum("count").alias("statuses"),
        F.sum(F.when(F.col("lag") < 0, F.col("count")).otherwise(0)).alias("early"),
        F.sum(
            F.when(F.col("lag") > late_threshold_seconds, F.col("count")).otherwise(0)
        ).alias("late"),
        F.sum(F.when(F.col("lag").isNull(), F.col("count")).otherwise(0)).alias(
            "misdated"
        ),
        F.max("lag").alias("greatest_lag"),
    )
    medians = exact_median(lag_counts, ["arrival_hour"], "lag", weight="count")
    return hourly_stats.join(
        medians.withColumnRenamed("median", "median_lag"), "arrival_hour", "left"
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion lag, to distinguish outages from isolated late statuses."""
    return measure_arrival_lag(parse_statuses(read_log(spark, data_dir), "created_at"))
