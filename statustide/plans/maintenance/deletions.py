"""Apply deletion notices to the archive and to aggregates derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.columns import distinct_texts
from statustide.functions.time import utc_date
from statustide.operators.joins import lookup_join
from statustide.operators.stored import materialize
from statustide.sinks.versioned import KeyedTable, VersionedTable
from statustide.sources.archive import ARCHIVE_TABLE, read_statuses
from statustide.sources.tables import read_notices, read_table


def _find_deleted_captures(captures: DataFrame, notices: DataFrame) -> DataFrame:
    """Return the IDs of captures whose status has a deletion notice.

    A status can have a very large number of captures, but capture IDs are unique, so joins on them cannot skew.
    """
    deleted_ids = materialize(notices.select("status_id").distinct())
    capture_keys = captures.select("capture_id", "status_id").where(
        "status_id IS NOT NULL"
    )
    return lookup_join(capture_keys, deleted_ids, ["status_id"], "semi").select(
        "capture_id"
    )


def purge_archive(archive: DataFrame, notices: DataFrame, directory: str) -> DataFrame:
    """Write the archive without deleted statuses to ``directory/archive``, and return that copy.

    The IDs of the removed captures are written to ``directory/removed``, without any of their content.
    """
    removed_ids = materialize(
        _find_deleted_captures(archive, notices), f"{directory}/removed"
    ).rows
    remaining = archive.join(removed_ids, "capture_id", "anti").select(*archive.columns)
    return materialize(remaining, f"{directory}/archive").rows


def run_purge(spark: SparkSession, data_dir: str, directory: str) -> DataFrame:
    """Copy the archive to a new directory, keeping all columns and dropping deleted statuses."""
    return purge_archive(
        read_table(spark, data_dir, ARCHIVE_TABLE),
        read_notices(spark, data_dir),
        directory,
    )


def archive_apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every capture of a deleted status from a stored copy of the archive."""
    purged = run_purge(spark, data_dir, new_work_path(spark, "purged-archive"))
    return purged.selectExpr(
        "capture_id", "status_id", "author.id AS author_id", "created_at", "text"
    )


def _count_daily_hashtags(statuses: DataFrame) -> DataFrame:
    tags = statuses.select(
        utc_date("event_time").alias("day"),
        F.explode(distinct_texts("hashtags")).alias("hashtag"),
    )
    return tags.groupBy("day", "hashtag").count()


class DailyHashtagCounts:
    """Persisted status counts per day and hashtag, with exactly-once retraction of deleted captures.

    Deleted captures are recorded in a write-ahead ledger, then the counts are committed with the same version.
    If a run fails between the two writes, the next run applies the pending ledger entries.
    """

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self.counts = KeyedTable(
            spark,
            f"{directory}/counts",
            ["day", "hashtag"],
            deleted=F.col("statuses") == 0,
        )
        self.ledger = VersionedTable(
            spark, f"{directory}/retracted", "capture_id bigint"
        )

    def create(self, statuses: DataFrame) -> None:
        """Initialize the counts table from ``statuses``."""
        if self.counts.version >= 0:
            raise FileExistsError(f"{self.counts.path} already holds counts")
        daily_counts = _count_daily_hashtags(statuses)
        self.counts.replace(
            daily_counts.selectExpr(
                "day", "hashtag", "count AS statuses", "0L AS retracted"
            )
        )

    def retract(self, statuses: DataFrame, notices: DataFrame) -> None:
        """Subtract previously counted ``statuses`` that match ``notices``, upserting only the affected rows."""
        applied_version = self.counts.version
        version = max(applied_version, self.ledger.version) + 1
        self.ledger.add(
            _find_deleted_captures(statuses, notices).join(
                self.ledger.read(), "capture_id", "anti"
            ),
            version,
        )

        decrements = _count_daily_hashtags(
            statuses.join(
                self.ledger.read_added_since(applied_version), "capture_id", "semi"
            )
        )
        affected = self.counts.read().join(decrements, ["day", "hashtag"])
        self.counts.add(
            affected.selectExpr(
                "day",
                "hashtag",
                "statuses - count AS statuses",
                "retracted + count AS retracted",
            ),
            version,
        )


def run_retraction(spark: SparkSession, data_dir: str, directory: str) -> DataFrame:
    """Subtract newly deleted statuses from the daily hashtag counts, creating the table on the first run."""
    statuses = read_statuses(spark, data_dir)
    table = DailyHashtagCounts(spark, directory)
    if table.counts.version < 0:
        table.create(statuses)
    table.retract(statuses, read_notices(spark, data_dir))
    return table.counts.read()


def hashtag_count_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the archive's daily hashtag counts, apply the deletion log, and return the updated counts."""
    return run_retraction(spark, data_dir, new_work_path(spark, "daily-hashtags"))
