"""Tests for the analysis queries on small sets of statuses, with hand-computed expected results."""

import pytest
from pyspark.errors import PySparkException

from statustide.plans.authors.retention import author_retention
from statustide.plans.engagement.afterlife import app_deletion_rates, engagement_growth
from statustide.plans.engagement.rules import check_language_codes
from statustide.plans.hashtags.adoption import hashtag_adoption
from statustide.plans.ingest.audits import arrival_lag_profile
from statustide.plans.network.retweets import retweet_amplification
from statustide.plans.text.drift import vocabulary_drift
from statustide.sources.archive import read_statuses
from statustide.streaming.report.restatement import report_restatement
from tests.builders import at, make_archive_row, message, record
from tests.comparison import rows

HOUR_MILLIS = 3_600_000


def test_adoption_falls_back_to_capture_time_for_invalid_timestamp(spark, make_data):
    mentions = [{"id": name} for name in ("early", "adopter", "deaf")]
    archive = [
        make_archive_row(0, "early", ["tide"]),
        make_archive_row(1, "herald", ["tide"], mentions=mentions, created_at=0),
    ]
    data_dir = make_data(archive=[*archive, make_archive_row(3, "adopter", ["tide"])])
    assert rows(hashtag_adoption(spark, data_dir)) == [
        ("tide", 3, 2, 1, 0.5, 2 * HOUR_MILLIS, 1)
    ]


def test_invalid_timestamp_does_not_create_retention_cohort(spark, make_data):
    archive = [
        make_archive_row(1, "a"),
        make_archive_row(2, "b", created_at=1_699_000_000),
        make_archive_row(25, "c"),
        make_archive_row(3, None),
    ]
    result_df = author_retention(
        spark, make_data(archive=archive, topic=[message(49, author_id="b")])
    )
    assert rows(result_df) == [
        (at(0).date(), 0, 2, 1, 1.0),
        (at(0).date(), 2, 1, 0, 0.5),
        (at(24).date(), 0, 1, 0, 1.0),
    ]


def test_invalid_timestamp_is_excluded_from_arrival_lag(spark, make_data):
    topic = [message(posted_hour, arrival=5) for posted_hour in (3, 4.5, 5.5)] + [
        message(hour, CreatedAt=0) for hour in (5, 6)
    ]
    actual = rows(arrival_lag_profile(spark, make_data(topic=topic)))
    assert actual == [(at(5), 4, 1, 1, 1, 7200, 1800), (at(6), 1, 0, 0, 1, None, None)]


def test_1970_timestamps_do_not_inflate_durations_on_sample_data(spark, large_data):
    assert max(rows(author_retention(spark, large_data), "days_later")) < (14,)
    assert rows(hashtag_adoption(spark, large_data), "average_delay")[-1] < (
        14 * 24 * HOUR_MILLIS,
    )
    assert rows(arrival_lag_profile(spark, large_data), "greatest_lag")[-1] < (
        14 * 24 * 3600,
    )


def test_restatement_replaces_all_rows_affected_by_late_data(
    spark, few_partitions, make_data
):
    on_time = [message(0, Text="one"), message(1, Text="one"), message(9)]
    late = [message(0, 30, Text="one two", Id=None), message(2, 30, Text="a b c")]
    result_df = report_restatement(spark, make_data(topic=on_time + late))
    columns = (
        "window_start",
        "was_reported",
        "missed_count_tweet",
        "count_tweet",
        "average_word",
        "average_character",
    )
    assert rows(result_df, *columns) == [
        (at(0), True, 0, 1, 1.5, 5),
        (at(2), False, 1, 1, 3, 5),
    ]


def test_vocabulary_drift_when_half_the_words_are_replaced(spark, make_data):
    data_dir = make_data(
        archive=[make_archive_row(text="ebb flow")],
        topic=[message(Text="ebb surge"), message(Lang="es")],
    )
    assert rows(vocabulary_drift(spark, data_dir)) == [("en", 2, 2, 0.5, 0.5, "surge")]


def test_engagement_growth_between_first_and_last_observation(spark, make_data):
    archive = [
        make_archive_row(0, status_id="7", favorite_count=4, retweet_count=1),
        make_archive_row(0, status_id="8"),
    ]
    data_dir = make_data(
        archive=archive,
        topic=[message(0, arrival=5, Id="7", FavoriteCount=12, RetweetCount=3)],
    )
    assert rows(engagement_growth(spark, data_dir)) == [
        ("7", 2, at(0), at(5), 8, 2, True, False)
    ]


def test_deletion_rate_and_lifetime_per_app(spark, make_data):
    archive = [
        *(make_archive_row(0, source="spammer") for _ in range(4)),
        make_archive_row(0, source="calm"),
    ]
    deletion_notices = [
        record({"StatusId": status_id}, hour)
        for status_id, hour in ((0, 1), (0, 9), (1, 3), (99, 1))
    ]
    actual = rows(
        app_deletion_rates(
            spark, make_data(archive=archive, deletions=deletion_notices)
        )
    )
    assert actual == [("calm", 1, 0, 0, None), ("spammer", 4, 2, 0.5, 7200)]


def test_amplification_counts_each_retweeter_once(spark, make_data):
    def make_retweet(author_id, followers, text="RT @Crab: hello"):
        return make_archive_row(
            author={"id": author_id, "followers_count": followers},
            text=text,
            retweet=True,
        )

    archive = [make_retweet("a", 10), make_retweet("a", 12), make_retweet("a", 11)]
    archive += [make_retweet("b", 5, "RT @crab: hi"), make_retweet("c", 9, "hi")]
    assert rows(retweet_amplification(spark, make_data(archive=archive))) == [
        ("crab", 4, 2, 17, 0.75)
    ]


def test_strict_check_raises_on_unknown_language_code(spark, make_data):
    statuses_df = read_statuses(spark, make_data(archive=[make_archive_row(lang="xx")]))
    with pytest.raises(PySparkException, match=r"no name for language code \[xx\]"):
        check_language_codes(statuses_df, strict=True).collect()
