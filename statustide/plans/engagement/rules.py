"""Status features, language code validation and SQL reporting built on the scalar rules."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.functions.engagement import LIVE_THRESHOLDS, THRESHOLD_PROFILES, flag
from statustide.functions.languages import LANGUAGE_NAMES, language_name
from statustide.functions.sql_rules import register_rules
from statustide.functions.text import character_length, word_length
from statustide.sources.archive import read_statuses
from statustide.sources.tables import read_language_names

# Compute all profiles in a single scan: aggregate one struct of flag counts per profile, then explode to rows.
_RULE_REPORT_SQL = """
    SELECT flags.profile, lang, language_name(lang) AS language, statuses, words, characters,
           flags.positive, flags.viral, flags.influenced, verified, retweets, personal,
           epoch_seconds(CAST(last_millis AS STRING)) AS last_second
    FROM (
        SELECT lang,
               count(*) AS statuses,
               sum(word_length(text)) AS words,
               sum(utf16_length(text)) AS characters,
               sum(verified_flag(verified)) AS verified,
               sum(retweet_flag(retweet)) AS retweets,
               sum(personal_flag(retweet)) AS personal,
               max(created_at) AS last_millis,
               array({profile_flags}) AS by_profile
        FROM {{statuses}}
        GROUP BY lang
    ) LATERAL VIEW inline(by_profile) flags
"""
_PROFILE_FLAGS_SQL = """
    struct('{profile}' AS profile,
           sum(positive_{profile}(favorite_count)) AS positive,
           sum(viral_{profile}(retweet_count)) AS viral,
           sum(influenced_{profile}(followers_count)) AS influenced)
"""


def build_status_features(statuses: DataFrame) -> DataFrame:
    """Compute each capture's text lengths and 0/1 engagement flags under both threshold profiles."""
    return statuses.select(
        "capture_id",
        "status_id",
        word_length("text").alias("word_length"),
        character_length("text").alias("character_length"),
        *(
            thresholds.positive().alias(f"positive_{name}")
            for name, thresholds in THRESHOLD_PROFILES.items()
        ),
        *(
            thresholds.viral().alias(f"viral_{name}")
            for name, thresholds in THRESHOLD_PROFILES.items()
        ),
        LIVE_THRESHOLDS.influenced().alias("influenced"),
        flag("verified").alias("verified"),
        flag("retweet").alias("is_retweet"),
        flag(~F.col("retweet")).alias("is_personal"),
    )


def status_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one feature row per archived status, with text lengths and engagement flags."""
    return build_status_features(read_statuses(spark, data_dir))


def check_language_codes(
    statuses: DataFrame,
    language_names: Mapping[str, str] = LANGUAGE_NAMES,
    strict: bool = False,
) -> DataFrame:
    """Classify each code in ``statuses`` or ``language_names`` as known, unused, unknown or missing (null).

    If ``strict``, an unknown or missing code fails the job instead.
    """
    known_codes = statuses.sparkSession.range(1).select(
        F.explode(F.lit(list(language_names)).cast("array<string>")).alias("lang")
    )
    all_codes = statuses.select("lang", "capture_id").unionByName(
        known_codes, allowMissingColumns=True
    )
    code_stats = all_codes.groupBy("lang").agg(
        language_name("lang", language_names, strict).alias("language"),
        F.count("capture_id").alias("statuses"),
        F.min("capture_id").alias("first_capture_id"),
    )
    verdict = (
        F.when(F.col("lang").isNull(), "missing")
        .when(F.col("language").isNull(), "unknown")
        .when(F.col("statuses") == 0, "unused")
        .otherwise("known")
    )
    return code_stats.select(
        "lang", "language", "statuses", verdict.alias("verdict"), "first_capture_id"
    )


def language_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the archive's language codes to names and flag codes missing from the lookup table."""
    return check_language_codes(
        read_statuses(spark, data_dir), read_language_names(spark, data_dir)
    )


def report_with_sql_rules(
    statuses: DataFrame, profiles: Iterable[str] = THRESHOLD_PROFILES
) -> DataFrame:
    """Compute totals per profile and language using the SQL functions registered by ``register_rules``."""
    profile_flags = ", ".join(
        _PROFILE_FLAGS_SQL.format(profile=profile) for profile in profiles
    )
    return statuses.sparkSession.sql(
        _RULE_REPORT_SQL.format(profile_flags=profile_flags), statuses=statuses
    )


def sql_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the scalar rules as SQL functions for both profiles, and run the per-language report."""
    register_rules(spark, languages=read_language_names(spark, data_dir))
    return report_with_sql_rules(read_statuses(spark, data_dir))
