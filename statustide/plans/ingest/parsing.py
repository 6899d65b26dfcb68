"""Tables parsed from the status and deletion logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statustide.functions.time import (
    parse_offset_timestamp,
    part_of_day,
    seconds_from_epoch_text,
)
from statustide.sources.messages import (
    POSITION_COLUMNS,
    decode,
    decode_raw,
    json_type,
    parse_statuses,
    raw_json_text,
)
from statustide.sources.schema import STATUS, TEXT, prune_schema
from statustide.sources.tables import read_log, read_notices

_ENVELOPE_PATHS = {
    "id": "Id",
    "created_at": "CreatedAt",
    "text": "Text",
    "lang": "Lang",
    "truncated": "Truncated",
    "retweet": "Retweet",
    "favorite_count": "FavoriteCount",
    "retweet_count": "RetweetCount",
    "in_reply_to_status_id": "InReplyToStatusId",
    "in_reply_to_user_id": "InReplyToUserId",
    "in_reply_to_screen_name": "InReplyToScreenName",
    "latitude": "GeoLocation.Latitude",
    "longitude": "GeoLocation.longitude",
    "place_name": "Place.FullName",
    "country_code": "Place.CountryCode",
    "user_id": "User.Id",
    "screen_name": "User.ScreenName",
    "utc_offset": "User.UtcOffset",
    "possibly_sensitive": "PossiblySensitive",
    "withheld_in_countries": "WithheldInCountries",
}


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Parse each batch or streaming record into a row with reply, place and author fields (null if malformed)."""
    decoded = decode(records, prune_schema(STATUS, _ENVELOPE_PATHS.values()))
    return decoded.selectExpr(
        *POSITION_COLUMNS,
        *(f"payload.{path} AS {name}" for name, path in _ENVELOPE_PATHS.items()),
    )


def envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record of the status log, including the fields that the feature streams ignore."""
    return parse_envelopes(read_log(spark, data_dir))


def status_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the status log into the table of valid statuses that all features are computed from."""
    return parse_statuses(read_log(spark, data_dir)).selectExpr(
        *POSITION_COLUMNS,
        "status_id AS id",
        "created_at",
        "event_time",
        "text",
        "source",
        "favorite_count",
        "retweet",
        "retweet_count",
        "author_id AS user_id",
        "followers_count",
        "friends_count",
        "statuses_count",
        "verified",
        "hashtags",
        "mentions",
        "lang",
        "location",
    )


def summarise_deletions(notices: DataFrame) -> DataFrame:
    """Return each deleted status's earliest non-null ``user_id``, notice count, and first and last notice times."""
    notice_with_user = F.when(
        F.col("user_id").isNotNull(), F.struct("msg_time", *POSITION_COLUMNS, "user_id")
    )
    return notices.groupBy("status_id").agg(
        F.min(notice_with_user)["user_id"].alias("user_id"),
        F.count("*").alias("notices"),
        F.min("msg_time").alias("first_notice"),
        F.max("msg_time").alias("last_notice"),
    )


def deletion_notice_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statuses in the deletion log, preserving the full precision of their IDs."""
    return summarise_deletions(read_notices(spark, data_dir))


def parse_posting_seconds(records: DataFrame) -> DataFrame:
    """Extract posting times encoded as JSON strings or integers into ``epoch_text`` and ``epoch_seconds``."""
    raw_created_at = F.col("payload")
    return (
        decode_raw(records, "CreatedAt")
        .where(json_type(raw_created_at).isin("string", "integer"))
        .select(*POSITION_COLUMNS, raw_json_text(raw_created_at).alias("epoch_text"))
        .withColumn("epoch_seconds", seconds_from_epoch_text("epoch_text"))
    )


def epoch_text_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert posting times to epoch seconds, reading them as text so that quoted values also parse."""
    return parse_posting_seconds(read_log(spark, data_dir))


def parse_signups(records: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return distinct account and sign-up text pairs, with the parsed timestamp and its part of day in ``time_zone``."""
    payload_schema = StructType().add(
        "User", StructType().add("Id", TEXT).add("CreatedAt", TEXT)
    )
    return (
        decode(records, payload_schema)
        .selectExpr(
            "payload.User.Id AS user_id", "payload.User.CreatedAt AS signup_text"
        )
        .dropna()
        .distinct()
        .withColumn("signup_time", parse_offset_timestamp("signup_text"))
        .withColumn("parts_of_day", part_of_day("signup_time", time_zone))
    )


def timestamp_text_part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse account sign-up timestamps, which include zone offsets, and derive their part of day in UTC."""
    return parse_signups(read_log(spark, data_dir))
