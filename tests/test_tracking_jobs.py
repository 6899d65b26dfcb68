"""Tests that stateful tracking results are independent of batch boundaries, restarts and batch replays."""

import random
from datetime import timedelta
from pathlib import Path

from statustide.sinks.versioned import VersionedTable
from statustide.sources.archive import read_captures
from statustide.streaming.tracking import authors, hashtags, statuses
from statustide.streaming.tracking.stories import (
    run_story_detection,
    stream_story_detection,
)
from tests.builders import (
    GrowingLog,
    at,
    make_archive_row,
    remove_last_commit,
    message,
    epoch_millis,
    record,
)
from tests.comparison import fetch_duckdb_rows, rows


def run_with_crashes(job, log: GrowingLog, directory: str, *batches: list[dict]):
    """Run ``job`` on each batch, removing the last commit so that the next run replays that batch."""
    for batch in batches:
        result = job(log.append(*batch))
        remove_last_commit(directory)
    return result


def test_deduplication_keeps_first_delivery(spark, log, directory):
    table = run_with_crashes(
        lambda topic: statuses.run_redelivery_filter(spark, topic, directory),
        log,
        directory,
        [
            message(1, Id="7"),
            message(0, Id=7),
            message(0, Id="8", Text=None),
            message(0, Id=None),
        ],
        [message(0, arrival=9000, Id=status_id) for status_id in ("7", "8", None)],
    )
    assert rows(table.read(), "msg_offset", "id") == [
        (1, "7"),
        (3, None),
        (5, "8"),
        (6, None),
    ]


def test_redelivery_is_dropped_regardless_of_timestamps(spark, log, directory):
    for arrival in (100, 0):
        topic = log.append(message(0, arrival, Id="7"), message(Id=None))
        table = statuses.run_redelivery_filter(spark, topic, directory)
    assert rows(table.read(), "msg_offset", "id") == [(0, "7"), (1, None), (3, None)]
    assert not list(Path(directory).glob("checkpoint/*/state"))


def test_deletions_match_across_batches_within_inclusive_bounds(
    spark, log, tmp_path, directory
):
    deletions = GrowingLog(tmp_path / "deletions")

    def run_batch(posts, notices):
        topic = log.append(*(message(hour, Id=status_id) for status_id, hour in posts))
        notice_records = (
            record({"StatusId": int(status_id), "UserId": 1}, hour)
            for status_id, hour in notices
        )
        return statuses.run_deletion_match(
            spark, topic, deletions.append(*notice_records), directory
        )

    run_batch([("1", 0)], [("2", 0.999), ("2", 1)])
    run_batch([("2", 2), ("3", 100)], [("1", 24), ("1", 24.001), ("4", 100)])
    matches = run_batch([("5", 101)], [("3", 101)])
    assert rows(matches, "id", "delay_ms") == [
        ("1", 86_400_000),
        ("2", -3_600_000),
        ("3", 3_600_000),
    ]
    state_df = VersionedTable(spark, f"{directory}/waiting").read()
    assert rows(state_df, "is_notice", "id") == [
        (False, "3"),
        (False, "5"),
        (True, "3"),
        (True, "4"),
    ]


def test_late_status_does_not_overwrite_newer_profile(spark, log, directory):
    def make_user_message(hour, user_id, name):
        return message(hour, User={"Id": user_id, "ScreenName": name})

    table = run_with_crashes(
        lambda topic: authors.run_profile_upsert(spark, topic, directory),
        log,
        directory,
        [
            make_user_message(5, "1", "new"),
            make_user_message(5, "2", "old"),
            make_user_message(5, "3", "quiet"),
        ],
        [make_user_message(4, 1, "late"), make_user_message(5, "2", None)],
    )
    assert rows(table.read(), "user_id", "screen_name") == [
        ("1", "new"),
        ("2", None),
        ("3", "quiet"),
    ]


def test_late_status_merges_two_sessions(spark, log, directory):
    table = run_with_crashes(
        lambda topic: authors.run_sessions(spark, topic, directory),
        log,
        directory,
        [message(0), message(1), message(1.5 + 1 / 3600)],
        [message(0.5, Retweet=True)],
    )
    assert rows(table.read(), "statuses", "retweets") == [(1, 0), (3, 1)]
    assert rows(table.read_added_since(0), "first_time", "statuses") == [
        (at(0), 3),
        (at(1), 0),
    ]


def test_watermark_appends_only_closed_sessions(spark, log, directory):
    table = authors.run_sessions(
        spark, log.append(message(0), message(0.25), message(3)), directory, "1 hour"
    )
    assert rows(table.read()) == [("1", at(0), at(0.25), 2, 0)]


def test_hashtag_outside_leaderboard_retains_count(spark, log, directory):
    leaderboard = run_with_crashes(
        lambda topic: hashtags.run_leaderboard(spark, topic, directory, k=2),
        log,
        directory,
        [message(tags=tags) for tags in ("abc", "abc", "ab", "a", "a")],
        [message(tags="cc"), message(tags="c")],
    )
    assert rows(leaderboard.read(as_of=0)) == [("en", 1, "a", 5), ("en", 2, "b", 3)]
    assert rows(leaderboard.read()) == [("en", 1, "a", 5), ("en", 2, "c", 4)]


def test_late_status_updates_first_occurrence_of_new_hashtag(
    spark, log, make_data, directory
):
    captures = read_captures(
        spark, make_data(archive=[make_archive_row(tags=["known"], text=None)])
    )
    table = run_with_crashes(
        lambda topic: hashtags.run_new_hashtags(spark, topic, captures, directory),
        log,
        directory,
        [message(5, author_id="1", tags=["known", "Known"])],
        [message(2, arrival=6, author_id="2", tags=["Known"])],
    )
    assert rows(table.read()) == [("Known", 2, epoch_millis(2), "2")]


def test_mention_alert_fires_in_batch_that_reaches_threshold(
    spark, log, make_data, directory
):
    archive = [
        make_archive_row(0, mentions=[{"id": "star"}, {"id": "known"}]),
        make_archive_row(0.5, mentions=[{"id": "star"}]),
    ]
    captures = read_captures(spark, make_data(archive=archive))
    mention = message(
        UserMentionEntities=[{"Id": name} for name in ("star", "known", "new", "new")]
    )
    table = run_with_crashes(
        lambda topic: authors.run_mention_alerts(spark, topic, captures, directory),
        log,
        directory,
        [mention] * 2,
        [mention],
    )
    assert rows(table.read(as_of=0)) == []
    assert rows(table.read()) == [(at(0), "known", 3, 1.0), (at(0), "new", 3, 0.0)]


# The background and news messages are synthetic test data.
BACKGROUND_WORDS = [
    prefix + suffix
    for prefix in ("ba", "do", "ki", "lu", "me")
    for suffix in ("n", "sh", "r", "x")
]


def generate_background_messages(hours):
    rng = random.Random(1)
    posts = ((hour, str(author)) for hour in hours for author in range(50))
    return [
        message(hour, author_id=author, Text=" ".join(rng.sample(BACKGROUND_WORDS, 4)))
        for hour, author in posts
    ]


def test_story_retains_statuses_and_terms_from_earlier_triggers(spark, log, directory):
    news = [
        message(
            11.1 + n / 50,
            author_id=f"w{n}",
            Text=f"whale stranded {BACKGROUND_WORDS[n]}",
        )
        for n in range(20)
    ]
    for batch in (generate_background_messages(range(12)) + news[:7], news[7:]):
        tracker = run_story_detection(spark, log.append(*batch), directory, [])
    assert rows(tracker.stories.read(), "broke_at", "statuses") == [(at(11.1), 20)]
    assert tracker.centroids.read().count() == 22
    assert rows(tracker.usage.read_added_since(0).select("hour").distinct()) == [
        (epoch_millis(11) // 3_600_000,)
    ]


def test_story_requires_enough_distinct_authors_and_grows_in_later_batches(
    spark, log, directory
):
    rng = random.Random(1)

    def make_news(hour, num_authors):
        return [
            message(
                hour,
                author_id=f"w{n}",
                Text=f"whale stranded {rng.choice(BACKGROUND_WORDS)}",
            )
            for n in range(num_authors)
        ]

    spam = [message(11.9, author_id="bot", Text="buy pearls")] * 100
    tracker = run_with_crashes(
        lambda topic: run_story_detection(spark, topic, directory, []),
        log,
        directory,
        generate_background_messages(range(12)) + spam + make_news(11.5, 20),
        spam
        + generate_background_messages([12, 13])
        + make_news(13.5, 3)
        + [message(13, Text="日本"), message(13, User=None)],
    )
    assert rows(tracker.stories.read(as_of=0), "broke_at", "statuses") == [
        (at(11.5), 20)
    ]
    [(*story, terms)] = rows(
        tracker.stories.read(), "broke_at", "last_seen", "statuses", "terms"
    )
    assert story == [at(11.5), at(13.5), 23]
    assert set(terms[:2]) == {"whale", "stranded"}
    assert rows(tracker.usage.read().where("term = 'pearls'"), "authors") == [(1,)]


def test_every_sample_hashtag_burst_is_detected_as_story_within_one_hour(
    spark, large_data
):
    bursts = fetch_duckdb_rows(
        large_data,
        """
        WITH hours AS (
            SELECT '#' || lower(tag) AS term, date_trunc('hour', msg_time AT TIME ZONE 'UTC') AS hour,
                   count(DISTINCT author_id) AS authors
            FROM topic_statuses, unnest(tags) written(tag) GROUP BY term, hour
            QUALIFY authors >= 20 AND authors >= sum(authors) OVER (PARTITION BY term) / 10
        )
        SELECT term, min(hour) AT TIME ZONE 'UTC' FROM hours GROUP BY term
        """,
    )
    stories = rows(stream_story_detection(spark, large_data), "terms", "broke_at")
    start_time_by_term = {terms[0]: time for terms, time in stories}
    assert 0 < len(bursts) <= len(stories) <= 3 * len(bursts)
    for term, hour in bursts:
        assert abs(start_time_by_term[term] - hour) < timedelta(hours=1)
