"""Decode topic records into statuses and deletion notices, for both batch and streaming DataFrames."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from statustide.functions.time import event_time
from statustide.sources.schema import (
    DELETION_NOTICE,
    STATUS,
    TEXT,
    envelope_schema,
    prune_schema,
)

# Columns that uniquely identify a record within its topic.
POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Maps each flattened status column to its payload field path. The archive uses the same column names.
STATUS_PATHS = {
    "status_id": "Id",
    "created_at": "CreatedAt",
    "text": "Text",
    "source": "Source",
    "lang": "Lang",
    "favorite_count": "FavoriteCount",
    "retweet": "Retweet",
    "retweet_count": "RetweetCount",
    "author_id": "User.Id",
    "screen_name": "User.ScreenName",
    "location": "User.Location",
    "followers_count": "User.FollowersCount",
    "friends_count": "User.FriendsCount",
    "statuses_count": "User.StatusesCount",
    "utc_offset": "User.UtcOffset",
    "verified": "User.Verified",
    "hashtags": "HashtagEntities.Text",
    "mentions": "UserMentionEntities.ScreenName",
    "mention_ids": "UserMentionEntities.Id",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}
_SENTINEL_TOKEN = secrets.token_hex(8)


def _parse(
    records: DataFrame, json_text: Column, message_schema: StructType
) -> DataFrame:
    # Spark's parser ignores content after the first object and skips what it cannot parse. Wrap the text in an array
    # between two random sentinels, which keep their positions only if the text is exactly one JSON value.
    # The few records that the parser flags as corrupt get an additional syntax check.
    wrapper_schema = (
        StructType()
        .add("values", ArrayType(StructType([*message_schema]).add("seal", TEXT)))
        .add("suspect", TEXT)
    )
    wrapped_json = F.concat(
        F.lit(f'{{"values":[{{"seal":"{_SENTINEL_TOKEN}"}},'),
        json_text,
        F.lit(f',{{"seal":"{_SENTINEL_TOKEN}"}}]}}'),
    )
    start_sentinel, message, end_sentinel = (
        F.get("_frame.values", index) for index in range(3)
    )
    well_formed = (
        message.isNotNull()
        & start_sentinel["seal"].eqNullSafe(_SENTINEL_TOKEN)
        & end_sentinel["seal"].eqNullSafe(_SENTINEL_TOKEN)
        & (
            F.col("_frame.suspect").isNull()
            | F.json_object_keys("_frame.suspect").isNotNull()
        )
    )
    # Use explode to block predicate pushdown: filters pushed below a plain projection would parse the JSON again.
    parsed_df = records.withColumn(
        "_frame",
        F.explode(
            F.array(F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS))
        ),
    )
    return parsed_df.select(
        *records.columns,
        well_formed.alias("well_formed"),
        F.when(well_formed, message[message_schema.names[0]]).alias("payload"),
    )


def _message_text() -> Column:
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def decode(records: DataFrame, payload_schema: DataType = STATUS) -> DataFrame:
    """Add a typed ``payload`` and a ``well_formed`` flag, true if the value is exactly one UTF-8 JSON object.

    A type mismatch nulls only the affected field. A malformed message has a null payload.
    """
    return _parse(records, _message_text(), envelope_schema(payload_schema))


def decode_statuses(
    records: DataFrame, columns: Sequence[str] = tuple(STATUS_PATHS)
) -> DataFrame:
    """Add the flattened status ``columns`` to each record, decoding only the required payload fields."""
    field_paths = {name: STATUS_PATHS[name] for name in columns}
    decoded_df = decode(records, prune_schema(STATUS, field_paths.values()))
    return decoded_df.selectExpr(
        "*", *(f"payload.{path} AS {name}" for name, path in field_paths.items())
    )


def filter_valid_statuses(statuses: DataFrame) -> DataFrame:
    """Keep statuses with non-null ``text`` and ``created_at``, and add ``event_time``."""
    valid_df = statuses.where("text IS NOT NULL AND created_at IS NOT NULL")
    return valid_df.withColumn("event_time", event_time("created_at"))


def parse_statuses(records: DataFrame, *columns: str) -> DataFrame:
    """Parse valid statuses from ``records``, keeping partition, offset, ``msg_time``, text and timestamps.

    ``columns`` selects which other flattened columns to parse and defaults to all of them.
    """
    selected_columns = list(
        dict.fromkeys(("created_at", "text", *(columns or STATUS_PATHS)))
    )
    return filter_valid_statuses(
        decode_statuses(records, selected_columns).select(
            *POSITION_COLUMNS, "msg_time", *selected_columns
        )
    )


def parse_notices(records: DataFrame) -> DataFrame:
    """Parse deletion notices with a non-null ``status_id``, keeping partition, offset, ``msg_time`` and both IDs."""
    notices = decode(records, DELETION_NOTICE).selectExpr(
        *POSITION_COLUMNS,
        "msg_time",
        "payload.StatusId AS status_id",
        "payload.UserId AS user_id",
    )
    return notices.where("status_id IS NOT NULL")


def decode_raw(records: DataFrame, field: str | None = None) -> DataFrame:
    """Like ``decode``, but keep payload fields as raw text for ``json_type`` and ``raw_json_text``.

    ``payload`` holds the value of ``field`` if given, otherwise a map of all raw keys to their raw values.
    """
    # Parsed as strings, "12" and 12 are indistinguishable. Insert a space after every quote: it is insignificant
    # whitespace outside strings, but marks every key and string value with a leading space.
    # Unicode-escaped quotes need the marker too; replace escaped backslashes first to avoid false matches.
    marked_json = _message_text()
    for search, replacement in ((r"\\", r"\u005c"), (r"\u0022", r"\""), ('"', '" ')):
        marked_json = F.replace(marked_json, F.lit(search), F.lit(replacement))
    payload_schema = (
        StructType().add(f" {field}", TEXT) if field else MapType(TEXT, TEXT)
    )
    decoded_df = _parse(
        records, marked_json, StructType().add(" payload", payload_schema)
    )
    return (
        decoded_df.withColumn("payload", F.col("payload")[f" {field}"])
        if field
        else decoded_df
    )


def json_type(raw_value: Column) -> Column:
    """Return the JSON type of a ``decode_raw`` value. ``integer`` is a number with no fraction or exponent."""
    return (
        F.when(raw_value.isNull(), "null")
        .when(raw_value.startswith(" "), "string")
        .when(raw_value.startswith("{"), "object")
        .when(raw_value.startswith("["), "array")
        .when(raw_value.isin("true", "false"), "boolean")
        .when(raw_value.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("number")
    )


def raw_json_text(raw_value: Column) -> Column:
    """Strip the ``decode_raw`` markers from a key or string. Numbers and booleans keep their JSON text."""
    unmarked_text = F.replace(F.substr(raw_value, F.lit(2)), F.lit('" '), F.lit('"'))
    return F.when(raw_value.startswith(" "), unmarked_text).otherwise(raw_value)
