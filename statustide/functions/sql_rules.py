"""Register the scalar rules as temporary SQL functions, which Spark inlines into the calling query."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from statustide.functions.engagement import THRESHOLD_PROFILES, Thresholds
from statustide.functions.languages import LANGUAGE_NAMES
from statustide.functions.time import (
    DAY_SECONDS,
    EPOCH_TEXT_RANGE,
    EPOCH_TEXT_PATTERN,
    HOUR_SECONDS,
    OFFSET_TIMESTAMP_FORMAT,
    OFFSET_TIMESTAMP_PATTERN,
    PART_BY_HOUR,
)


def _sql_string_literal(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _create_sql_functions(spark: SparkSession, rules: Mapping[str, str]) -> None:
    for signature, body in rules.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_profile(spark: SparkSession, profile: str, thresholds: Thresholds) -> None:
    """Register the SQL functions ``positive_<profile>``, ``viral_<profile>`` and ``influenced_<profile>``.

    The profile suffix lets multiple profiles coexist in one session.
    """
    if not (profile.isascii() and profile.isidentifier()):
        raise ValueError(f"a profile name must be a plain identifier, not {profile!r}")
    min_counts = {
        "positive": thresholds.favorites,
        "viral": thresholds.retweets,
        "influenced": thresholds.followers,
    }
    for rule, count in min_counts.items():
        _create_sql_functions(
            spark,
            {f"{rule}_{profile}(n BIGINT) RETURNS INT": f"CAST(n >= {count:d} AS INT)"},
        )


def register_rules(
    spark: SparkSession,
    profiles: Mapping[str, Thresholds] = THRESHOLD_PROFILES,
    languages: Mapping[str, str] = LANGUAGE_NAMES,
) -> None:
    """Register all eleven rules as SQL functions: eight shared, plus three for each entry in ``profiles``."""
    language_entries = ", ".join(
        f"{_sql_string_literal(code)}, {_sql_string_literal(name)}"
        for code, name in languages.items()
    )
    min_millis, max_millis = EPOCH_TEXT_RANGE
    timestamp_sql = (
        f"try_to_timestamp(IF(text RLIKE {_sql_string_literal(OFFSET_TIMESTAMP_PATTERN)}, text, NULL),"
        f" {_sql_string_literal(OFFSET_TIMESTAMP_FORMAT)})"
    )
    shared_rules = {
        "word_length(text STRING) RETURNS INT": (
            "IF(rtrim(text) = '' AND text != '', 0, array_size(split(rtrim(text), ' ')))"
        ),
        "utf16_length(text STRING) RETURNS INT": "shiftright(octet_length(encode(text, 'UTF-16BE')), 1)",
        "verified_flag(verified BOOLEAN) RETURNS INT": "CAST(verified AS INT)",
        "retweet_flag(retweet BOOLEAN) RETURNS INT": "CAST(retweet AS INT)",
        "personal_flag(retweet BOOLEAN) RETURNS INT": "CAST(NOT retweet AS INT)",
        "language_name(code STRING) RETURNS STRING": (
            f"try_element_at(CAST(map({language_entries}) AS MAP<STRING, STRING>), code)"
        ),
        "epoch_seconds(millis STRING) RETURNS BIGINT": (
            f"IF(millis RLIKE {_sql_string_literal(EPOCH_TEXT_PATTERN)}"
            f" AND try_cast(millis AS DECIMAL(38, 0)) BETWEEN {min_millis} AND {max_millis},"
            " try_cast(millis AS DECIMAL(38, 0)), NULL) DIV 1000"
        ),
        "part_of_day(text STRING, zone STRING DEFAULT 'UTC') RETURNS STRING": (
            f"get(array({', '.join(map(_sql_string_literal, PART_BY_HOUR))}),"
            f" INT(pmod(unix_seconds(from_utc_timestamp({timestamp_sql}, zone)), {DAY_SECONDS}) DIV {HOUR_SECONDS}))"
        ),
    }
    _create_sql_functions(spark, shared_rules)
    for profile, thresholds in profiles.items():
        register_profile(spark, profile, thresholds)
