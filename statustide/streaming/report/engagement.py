"""The engagement report: labelled metrics using the stricter thresholds, written to CSV and a change feed."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from statustide.files import new_work_path
from statustide.functions.engagement import (
    ENGAGEMENT_INPUTS,
    REPORT_THRESHOLDS,
    Thresholds,
)
from statustide.functions.languages import LANGUAGE_NAMES, language_name
from statustide.functions.time import part_of_day, utc_date
from statustide.plans.features import HOURLY, WindowConfig, engagement
from statustide.sinks.versioned import VersionedTable
from statustide.sinks.writers import (
    get_latest_changes,
    read_csv,
    to_change_log,
    to_console,
    to_csv,
)
from statustide.sources.messages import parse_statuses
from statustide.sources.tables import read_language_names, table_path
from statustide.sources.topics import (
    BatchedReplay,
    Topic,
    by_arrival_date,
    last_date_apart,
    recorded_topic,
)
from statustide.streaming.runner import NO_EMPTY_BATCHES, run_streams

_PARTITION_COLUMNS = ("date", "parts_of_day")


def parse_for_report(records: DataFrame) -> DataFrame:
    """Parse valid statuses from topic records, selecting only the columns that the report needs."""
    return parse_statuses(records, "lang", *ENGAGEMENT_INPUTS).select(
        "event_time", "text", "lang", *ENGAGEMENT_INPUTS
    )


def labelled_engagement(
    statuses: DataFrame,
    windows: WindowConfig = HOURLY,
    languages: Mapping[str, str] = LANGUAGE_NAMES,
    thresholds: Thresholds = REPORT_THRESHOLDS,
    strict: bool = False,
) -> DataFrame:
    """Compute engagement metrics, labelled with the window's ``date`` and the ``language`` name.

    If ``strict`` is set, an unmapped language code fails the job.
    """
    labels = {
        "date": utc_date("window_start"),
        "language": language_name("lang", languages, strict),
    }
    return engagement(statuses, windows, thresholds).withColumns(labels)


def change_feed(spark: SparkSession, directory: str) -> VersionedTable:
    """Return the change feed table under ``directory``, which holds every emitted row and its ``batch``."""
    return VersionedTable(spark, f"{directory}/changes")


def _build_change_writers(
    report_df: DataFrame, feed: VersionedTable, console: bool
) -> dict[str, DataStreamWriter]:
    return (
        {"console": to_console(report_df, "update")}
        if console
        else {"changes": to_change_log(report_df, feed)}
    )


def run_report(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    windows: WindowConfig = HOURLY,
    languages: Mapping[str, str] = LANGUAGE_NAMES,
    console: bool = False,
    trigger_interval: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append each closed window once to CSV, partitioned by date and part of day, and return the output.

    Files are written under ``directory/output``. A second sink writes each batch's changed rows to the
    ``change_feed``, or prints them if ``console`` is set. Open windows and the watermark are restored on restart.
    """
    report_df = labelled_engagement(
        parse_for_report(topic.stream(spark)), windows, languages, strict=strict
    )
    csv_df = report_df.withColumn("parts_of_day", part_of_day("window_start"))
    writers = {"csv": to_csv(csv_df, f"{directory}/output", _PARTITION_COLUMNS)}
    writers |= _build_change_writers(report_df, change_feed(spark, directory), console)
    run_streams(
        spark,
        [topic],
        writers,
        f"{directory}/checkpoint",
        trigger_interval,
        small_state=True,
    )
    return read_csv(spark, f"{directory}/output", csv_df.schema, _PARTITION_COLUMNS)


def run_update_feed(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    windows: WindowConfig = HOURLY,
    languages: Mapping[str, str] = LANGUAGE_NAMES,
    console: bool = False,
    trigger_interval: str | None = None,
    strict: bool = False,
) -> VersionedTable:
    """Emit only the report's changed rows. Once a window closes, its state is evicted and late statuses are dropped."""
    feed = change_feed(spark, directory)
    report_df = labelled_engagement(
        parse_for_report(topic.stream(spark)), windows, languages, strict=strict
    )
    writers = _build_change_writers(report_df, feed, console)
    checkpoint_dir = f"{directory}/checkpoint"
    run_streams(
        spark,
        [topic],
        writers,
        checkpoint_dir,
        trigger_interval,
        NO_EMPTY_BATCHES,
        small_state=True,
    )
    return feed


def engagement_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report over the recorded topic and read the closed hourly windows from its CSV output."""
    languages = read_language_names(spark, data_dir)
    return run_report(
        spark,
        recorded_topic(data_dir),
        new_work_path(spark, "report"),
        languages=languages,
    )


def engagement_report_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report on all but the log's last date, then restart from the checkpoint to process that date."""
    directory = new_work_path(spark, "resumed-report")
    languages = read_language_names(spark, data_dir)
    replay = BatchedReplay(
        table_path(data_dir, "status_topic"), f"{directory}/replay", last_date_apart
    )
    run_report(spark, replace(replay, last_batch=0), directory, languages=languages)
    return run_report(spark, replay, directory, languages=languages)


def engagement_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in daily batches and return the latest row and ``updates`` count per hour and language."""
    directory = new_work_path(spark, "update-feed")
    replay = BatchedReplay(
        table_path(data_dir, "status_topic"), f"{directory}/replay", by_arrival_date
    )
    feed = run_update_feed(
        spark, replay, directory, languages=read_language_names(spark, data_dir)
    )
    return get_latest_changes(feed.read(), ["window_start", "window_end", "lang"])
