"""Readers for the status archive, flattened to the same column names as parsed messages."""

from pyspark.sql import DataFrame, SparkSession

from statustide.operators.ranking import first_per_key
from statustide.sources.messages import parse_statuses, filter_valid_statuses
from statustide.sources.schema import CAPTURE
from statustide.sources.tables import read_log, repartition_small_table, table_path

ARCHIVE_TABLE = "status_archive"

_FLAT_COLUMNS = (
    "capture_id",
    "captured_at",
    "status_id",
    "created_at",
    "text",
    "source",
    "lang",
    "favorite_count",
    "retweet",
    "retweet_count",
    "nullif(in_reply_to_status_id, '-1') AS parent_id",
    "author.id AS author_id",
    "author.screen_name",
    "author.location",
    "author.followers_count",
    "author.friends_count",
    "author.statuses_count",
    "author.utc_offset",
    "author.verified",
    "hashtags.text AS hashtags",
    "mentions.screen_name AS mentions",
    "mentions.id AS mention_ids",
    "geo_location.latitude",
    "geo_location.longitude",
    "place.country_code",
)


def read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archive rows, including invalid ones. ``parent_id`` is null unless the status is a reply."""
    return (
        spark.read.schema(CAPTURE)
        .parquet(table_path(data_dir, ARCHIVE_TABLE))
        .selectExpr(*_FLAT_COLUMNS)
    )


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read captures with non-null ``text`` and ``created_at``, without deduplicating statuses."""
    return filter_valid_statuses(read_captures(spark, data_dir))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid statuses for tokenization, repartitioning a small archive to use all cores."""
    return repartition_small_table(
        read_statuses(spark, data_dir),
        table_path(data_dir, ARCHIVE_TABLE),
        "capture_id",
    )


def deduplicate_statuses(statuses: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``capture_id`` for each non-null ``status_id``."""
    return first_per_key(
        statuses.where("status_id IS NOT NULL"), ["status_id"], ["capture_id"]
    )


def read_unique_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first valid capture of each archived status."""
    return deduplicate_statuses(read_statuses(spark, data_dir))


def read_observations(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Union valid statuses from the archive and status log, selecting ``columns``, ``seen_at`` and ``is_live``."""
    archive_df = read_statuses(spark, data_dir).selectExpr(
        *columns, "captured_at AS seen_at", "false AS is_live"
    )
    live_df = parse_statuses(read_log(spark, data_dir), *columns)
    return archive_df.unionByName(
        live_df.selectExpr(*columns, "msg_time AS seen_at", "true AS is_live")
    )
