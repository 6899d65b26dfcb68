"""Explicit schemas for records, messages and archive rows. No schema is inferred; JSON keys are case-sensitive."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A topic record, as consumed from the broker and stored in recorded logs.
RECORD = _struct(
    msg_offset=LONG,
    msg_partition=LONG,
    topic=TEXT,
    msg_time=TimestampType(),
    msg_key=TEXT,
    msg_value=BinaryType(),
)

# Status payload schemas. The casing of `longitude` and `END` is intentional and matches what producers send.
GEO_LOCATION = _struct(Latitude=FloatType(), longitude=FloatType())
HASHTAG = _struct(Text=TEXT, Start=TEXT, END=TEXT)
MENTION = _struct(Name=TEXT, Id=TEXT, Text=TEXT, ScreenName=TEXT)
PLACE = _struct(
    Name=TEXT,
    StreetAddress=TEXT,
    CountryCode=TEXT,
    Id=TEXT,
    Country=TEXT,
    PlaceType=TEXT,
    URL=TEXT,
    FullName=TEXT,
)
USER = _struct(
    Id=TEXT,
    Name=TEXT,
    ScreenName=TEXT,
    Location=TEXT,
    Description=TEXT,
    ContributorsEnabled=FLAG,
    OriginalProfileImageURL=TEXT,
    DefaultProfileImage=FLAG,
    URL=TEXT,
    Protected=FLAG,
    DefaultProfile=FLAG,
    FollowersCount=INT,
    FriendsCount=INT,
    CreatedAt=TimestampType(),
    FavoriteCount=INT,
    UtcOffset=INT,
    TimeZone=TEXT,
    StatusesCount=INT,
    GeoEnabled=FLAG,
    Verified=FLAG,
    Lang=TEXT,
)
STATUS = _struct(
    CreatedAt=LONG,
    Id=TEXT,
    Text=TEXT,
    Source=TEXT,
    Truncated=FLAG,
    InReplyToStatusId=LONG,
    InReplyToUserId=LONG,
    InReplyToScreenName=TEXT,
    GeoLocation=GEO_LOCATION,
    Place=PLACE,
    Favorited=FLAG,
    Retweeted=FLAG,
    FavoriteCount=INT,
    User=USER,
    Retweet=FLAG,
    Contributors=ArrayType(INT),
    UserMentionEntities=ArrayType(MENTION),
    HashtagEntities=ArrayType(HASHTAG),
    RetweetCount=INT,
    RetweetedByMe=FLAG,
    CurrentUserRetweetId=LONG,
    PossiblySensitive=FLAG,
    Lang=TEXT,
    WithheldInCountries=ArrayType(TEXT),
)

# IDs have up to 19 digits and arrive as numbers or strings; only a string type reads both forms losslessly.
DELETION_NOTICE = _struct(StatusId=TEXT, UserId=TEXT)

# The subset of archive columns used by the analyses.
CAPTURE = _struct(
    capture_id=LONG,
    captured_at=TimestampType(),
    status_id=TEXT,
    created_at=LONG,
    text=TEXT,
    source=TEXT,
    lang=TEXT,
    retweet=FLAG,
    favorite_count=INT,
    retweet_count=INT,
    in_reply_to_status_id=TEXT,
    author=_struct(
        id=TEXT,
        screen_name=TEXT,
        location=TEXT,
        followers_count=INT,
        friends_count=INT,
        statuses_count=INT,
        utc_offset=INT,
        verified=FLAG,
    ),
    hashtags=ArrayType(_struct(text=TEXT)),
    mentions=ArrayType(_struct(id=TEXT, screen_name=TEXT)),
    geo_location=_struct(latitude=FloatType(), longitude=FloatType()),
    place=_struct(country_code=TEXT),
)


def envelope_schema(payload_schema: DataType) -> StructType:
    """Return the message envelope schema that wraps ``payload_schema``."""
    return _struct(payload=payload_schema)


def prune_schema(schema: DataType, paths: Iterable[str]) -> DataType:
    """Prune ``schema`` to the dotted field ``paths``, since Spark does not prune nested JSON fields itself."""
    split_paths = [path.partition(".") for path in paths]
    if any(not name for name, _, _ in split_paths):
        return schema
    if isinstance(schema, ArrayType):
        return ArrayType(
            prune_schema(schema.elementType, ("".join(parts) for parts in split_paths))
        )
    subpaths_by_field: dict[str, list[str]] = {}
    for name, _, subpath in split_paths:
        subpaths_by_field.setdefault(name, []).append(subpath)
    return _struct(
        **{
            name: prune_schema(schema[name].dataType, subpaths)
            for name, subpaths in subpaths_by_field.items()
        }
    )
