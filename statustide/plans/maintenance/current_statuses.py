"""A table that holds the latest version of every status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.operators.ranking import first_per_key
from statustide.sinks.versioned import KeyedTable
from statustide.sources.archive import read_statuses
from statustide.sources.messages import parse_statuses
from statustide.sources.tables import read_log

_CONTENT_COLUMNS = (
    "status_id",
    "created_at",
    "text",
    "lang",
    "author_id",
    "favorite_count",
    "retweet_count",
)

# Versions are ordered by seen_at. Ties are broken by source (topic over archive), then by highest row position.
_ARCHIVE_VERSION = "struct(captured_at AS seen_at, false AS from_topic, 0L AS part, capture_id AS position)"
_TOPIC_VERSION = "struct(msg_time AS seen_at, true AS from_topic, msg_partition AS part, msg_offset AS position)"


def current_status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that stores each status's content, ``version`` and the ``action`` that wrote it."""
    return KeyedTable(spark, path, ["status_id"])


def _get_latest_versions(statuses: DataFrame, version_expr: str) -> DataFrame:
    versions = statuses.where("status_id IS NOT NULL").selectExpr(
        *_CONTENT_COLUMNS, f"{version_expr} AS version"
    )
    return first_per_key(versions, ["status_id"], [F.desc("version")])


def load_archive(table: KeyedTable, archived_statuses: DataFrame) -> None:
    """Overwrite ``table`` with the latest capture of each archived status."""
    table.replace(
        _get_latest_versions(archived_statuses, _ARCHIVE_VERSION).withColumn(
            "action", F.lit("kept")
        )
    )


def merge_arrivals(table: KeyedTable, incoming_statuses: DataFrame) -> None:
    """Upsert parsed messages into ``table``, writing only new statuses and newer versions of existing ones."""
    stored_versions = table.read().selectExpr(
        "status_id", "version AS stored_version", "action AS stored_action"
    )
    table.add(
        _get_latest_versions(incoming_statuses, _TOPIC_VERSION)
        .join(stored_versions, "status_id", "left")
        .where("stored_version IS NULL OR version > stored_version")
        .selectExpr(
            *_CONTENT_COLUMNS,
            "version",
            "IF(stored_action IN ('kept', 'updated'), 'updated', 'inserted') AS action",
        )
    )


def run_upsert(spark: SparkSession, data_dir: str, directory: str) -> DataFrame:
    """Upsert the status log into the current-status table, bootstrapping the table from the archive on the first run."""
    table = current_status_table(spark, directory)
    if table.version < 0:
        load_archive(table, read_statuses(spark, data_dir))
    merge_arrivals(table, parse_statuses(read_log(spark, data_dir), *_CONTENT_COLUMNS))
    return table.read().select(*_CONTENT_COLUMNS, "version.seen_at", "action")


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-status table from the archive, merge the status log into it, and return it."""
    return run_upsert(spark, data_dir, new_work_path(spark, "current-statuses"))
