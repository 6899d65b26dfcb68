"""Validate sketch-based estimates and hash collision statistics against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from statustide.plans.engagement.quantiles import approx_engagement_quantiles
from statustide.plans.hashtags.reach import (
    approx_hashtag_reach,
    estimate_reach,
    sketch_daily_authors,
)
from statustide.plans.text.terms import hash_collision_report
from statustide.streaming.tracking.authors import approx_hourly_authors
from statustide.streaming.tracking.words import approx_frequent_words, run_word_summary
from tests import brute_force
from tests.builders import remove_last_commit, message
from tests.comparison import fetch_duckdb_rows, rows


@pytest.fixture(params=["large_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(
    actual: list[tuple], expected: list[tuple], estimates: int
) -> None:
    """Assert that rows match, allowing an error of 5% or 1 in the last ``estimates`` columns."""
    exact_counts = {row[:-estimates]: row[-estimates:] for row in expected}
    assert len(actual) == len(exact_counts) > 0
    for row in actual:
        assert row[-estimates:] == pytest.approx(
            exact_counts[row[:-estimates]], rel=0.05, abs=1
        )


def test_approx_hourly_authors_within_tolerance(spark, data):
    expected = fetch_duckdb_rows(
        data,
        """
        SELECT window_start AT TIME ZONE 'UTC', window_end AT TIME ZONE 'UTC', lang, count(*), count(DISTINCT author_id)
        FROM topic_statuses GROUP BY ALL
        """,
    )
    assert_close_counts(rows(approx_hourly_authors(spark, data)), expected, estimates=1)


def test_approx_hashtag_reach_within_tolerance(spark, data):
    expected = fetch_duckdb_rows(
        data,
        """
        WITH uses AS (
            SELECT unnest(tags) AS tag, event_time::DATE AS day, author_id
            FROM archive_statuses WHERE author_id IS NOT NULL
        )
        SELECT tag, days.day, count(*) FILTER (uses.day = days.day),
               count(DISTINCT author_id) FILTER (uses.day = days.day), count(DISTINCT author_id)
        FROM (SELECT DISTINCT tag, day FROM uses) days JOIN uses USING (tag)
        WHERE uses.day BETWEEN days.day - 6 AND days.day GROUP BY tag, days.day
        """,
    )
    assert_close_counts(rows(approx_hashtag_reach(spark, data)), expected, estimates=2)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    statuses_df = spark.range(400_000).selectExpr(
        "STRING(id % 300000) AS author_id",
        "array('tide') AS hashtags",
        "timestamp_seconds(id DIV 200000 * 86400) AS event_time",
    )
    sketches_df = sketch_daily_authors(statuses_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    reach = rows(estimate_reach(sketches_df), "week_authors")
    assert [author_count for (author_count,) in reach] == pytest.approx(
        [200_000, 300_000], rel=0.03
    )


def test_approx_quantiles_within_rank_error_bound(spark, data):
    groups = fetch_duckdb_rows(
        data,
        """
        SELECT lang, metric, list(value ORDER BY value)
        FROM archive_statuses
        UNPIVOT (value FOR metric IN (favorite_count AS favorites, retweet_count AS retweets,
                                      followers_count AS followers))
        GROUP BY ALL
        """,
    )
    values_by_group = {(lang, metric): values for lang, metric, values in groups}
    actual = rows(approx_engagement_quantiles(spark, data))
    assert Counter(row[:2] for row in actual) == dict.fromkeys(values_by_group, 4)
    for lang, metric, percentile, observations, estimate in actual:
        values = values_by_group[lang, metric]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = len(values) / 1000 + 1
        assert observations == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * percentile / 100
            <= max_rank + tolerance
        )


def test_approx_frequent_words_within_error_bound(spark, data):
    expected = fetch_duckdb_rows(
        data,
        """
        SELECT lang, word, count(*), sum(count(*)) OVER (PARTITION BY lang)::BIGINT
        FROM topic_statuses, unnest(words) uses(word) WHERE word NOT IN (FROM stop_words) GROUP BY lang, word
        """,
    )
    actual = {row[:2]: row[2:] for row in rows(approx_frequent_words(spark, data))}
    for lang, word, count, total in expected:
        if (lang, word) in actual:
            assert actual.pop((lang, word)) == (
                pytest.approx(count, abs=total / 1000),
                total,
            )
            assert 1000 * count >= 4 * total
        else:
            assert 1000 * count < 5 * total
    assert not actual


def test_word_summary_keeps_size_and_error_bounds_across_batches(spark, log, directory):
    rng, counts = random.Random(1), Counter()
    vocabulary = ["".join(letters) for letters in product("abcdefgh", repeat=3)]
    for heavy_hitter in ("ebb", "flow", "slack"):
        words = rng.choices(vocabulary, k=600) + [heavy_hitter] * 300 + ["steady"] * 100
        counts.update(words)
        summary = run_word_summary(
            spark, log.append(message(Text=" ".join(words))), directory, [], size=20
        )
        remove_last_commit(directory)
    estimates = Counter(dict(rows(summary.read(), "word", "estimate")))
    assert len(estimates) <= 20
    assert estimates.pop(None) == counts.total()
    assert all(
        0 <= count - estimates[word] <= counts.total() / 20
        for word, count in counts.items()
    )


def test_hash_collision_report_matches_brute_force(spark, data):
    counts = fetch_duckdb_rows(
        data,
        "SELECT word, count(*) FROM archive_statuses, unnest(words) uses(word) GROUP BY ALL",
    )
    expected = []
    for num_buckets in (2**12, 2**16, 2**18, 2**20):
        buckets = defaultdict(list)
        for word, count in counts:
            buckets[brute_force.murmur3(word) % num_buckets].append(count)
        colliding_counts = [
            count for bucket in buckets.values() if len(bucket) > 1 for count in bucket
        ]
        expected.append(
            (
                num_buckets,
                len(counts),
                len(buckets),
                len(colliding_counts),
                sum(colliding_counts),
                max(map(len, buckets.values())),
            )
        )
    assert rows(hash_collision_report(spark, data)) == expected
