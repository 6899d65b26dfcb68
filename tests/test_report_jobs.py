"""Tests for the report, CSV export and publisher jobs: closed windows, late data and restarts."""

import json
import os
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from statustide.plans.features import hashtag_counts
from statustide.sinks.writers import get_latest_changes, to_kafka
from statustide.sources.messages import parse_statuses
from statustide.sources.schema import RECORD
from statustide.sources.topics import Backlog
from statustide.streaming.report.engagement import (
    change_feed,
    run_report,
    run_update_feed,
)
from statustide.streaming.report.export import (
    feature_topic_publish,
    run_csv_export,
    run_publisher,
)
from tests.builders import at, remove_last_commit, message
from tests.comparison import fetch_duckdb_rows, rows


def read_csv_files(directory: str) -> dict[str, str]:
    return {
        str(path.relative_to(directory)): path.read_text()
        for path in Path(directory).rglob("*.csv")
    }


def test_report_writes_each_closed_window_exactly_once(spark, log, directory):
    def append_and_run(*hours):
        report_df = run_report(spark, log.append(*map(message, hours)), directory)
        return rows(
            report_df, "window_start", "count_tweet", "language"
        ), read_csv_files(f"{directory}/output")

    closed_windows, first_files = append_and_run(7, 7.5, 8.5, 9)
    assert closed_windows == [(at(7), 2, "English")]
    [(path, content)] = first_files.items()
    assert path.startswith("date=2023-11-04/parts_of_day=morning/")
    assert content.startswith("window_start,window_end,lang,average_word,")

    remove_last_commit(directory)
    closed_windows, second_files = append_and_run(7.9, 2, 8.1, 10.5)
    assert closed_windows == [(at(7), 2, "English"), (at(8), 2, "English")]
    assert second_files.items() > first_files.items()
    assert append_and_run() == (closed_windows, second_files)

    changes = rows(change_feed(spark, directory).read(), "window_start", "count_tweet")
    assert changes == [(at(7), 2), (at(8), 1), (at(8), 2), (at(9), 1), (at(10), 1)]


class FilePerTriggerLog(Backlog):
    endless = drain = True

    def stream(self, spark):
        return (
            spark.readStream.schema(RECORD)
            .option("maxFilesPerTrigger", 1)
            .parquet(self.path)
        )


def test_both_sinks_respect_trigger_limit_and_agree_on_late_data(spark, log, directory):
    for file_index, hour in enumerate((0, 5, 0.5)):
        path = log.append(message(hour)).path
        os.utime(f"{path}/{file_index}.parquet", (file_index, file_index))
    report_df = run_report(spark, FilePerTriggerLog(path), directory)
    assert all(
        Path(directory, "checkpoint", sink, "sources/0/2").exists()
        for sink in ("csv", "changes")
    )
    latest_df = get_latest_changes(
        change_feed(spark, directory).read(), ["window_start"]
    )
    assert (
        rows(report_df, "window_start", "count_tweet")
        == rows(latest_df, "window_start", "count_tweet")[:1]
        == [(at(0), 1)]
    )


def test_strict_report_fails_on_unknown_language(spark, log, directory):
    with pytest.raises(
        StreamingQueryException, match=r"no name for language code \[xx\]"
    ):
        run_report(spark, log.append(message(Lang="xx")), directory, strict=True)


def test_kafka_sink_writes_to_configured_topic_in_update_mode():
    mock_df = Mock()
    to_kafka(mock_df, "broker.example:9092", "features")
    assert [(call.args, call.kwargs) for call in mock_df.writeStream.mock_calls] == [
        (("update",), {}),
        (("kafka",), {}),
        ((), {"kafka.bootstrap.servers": "broker.example:9092", "topic": "features"}),
    ]


def test_update_feed_evicts_state_for_closed_windows(spark, log, directory):
    for hours in ([0, 1, 5], [5.5, 0.5]):
        feed = run_update_feed(spark, log.append(*map(message, hours)), directory)
    assert rows(feed.read().where("batch = 1"), "window_start", "count_tweet") == [
        (at(5), 2)
    ]
    state_df = spark.read.format("statestore").load(f"{directory}/checkpoint/changes")
    assert rows(state_df, "key.window.start") == [(at(5),)]


def test_csv_export_is_lossless_and_idempotent(spark, log, directory):
    tags = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "\\N",
        "null",
        "#x",
        "﻿b",
        "😀",
    ]
    topic = log.append(
        *(message(0, tags=tags, Lang=lang) for lang in (None, "")),
        message(2, tags=["open"]),
    )
    run_csv_export(spark, topic, directory)
    remove_last_commit(directory)
    exported = run_csv_export(
        spark, topic, directory, trigger_interval="100 milliseconds"
    )
    actual = rows(exported["hashtags"], "lang", "hashtag", "count_hashtag")
    assert len(actual) == 2 * len(tags)
    assert set(actual) == {
        (lang, tag, int(tag is not None)) for lang in (None, "") for tag in tags
    }
    assert rows(exported["mentions"]) == []


def test_publisher_emits_only_updated_rows_of_windowed_feature(
    spark, log, far_from_utc, directory
):
    for tags in (["tide", "moon"], ["tide"]):
        topic = log.append(message(5, tags=tags))
        published = run_publisher(
            topic, hashtag_counts(parse_statuses(topic.stream(spark))), directory
        )
    [(key, value)] = rows(published.read().where("batch = 1"), "key", "value")
    assert key == '{"start":"2023-11-04T05:00:00.000Z"}'
    assert json.loads(value) == {
        "window_start": "2023-11-04T05:00:00.000Z",
        "window_end": "2023-11-04T06:00:00.000Z",
        "lang": "en",
        "hashtag": "tide",
        "count_hashtag": 2,
    }


def test_published_engagement_decodes_to_expected_metrics(spark, odd_data):
    expected = fetch_duckdb_rows(
        odd_data,
        """
        SELECT window_start AT TIME ZONE 'UTC', lang, count(status_id), sum((favorite_count >= 10)::INTEGER)::BIGINT,
               round_even(100 * sum(friends_count) / count(friends_count), 0) / 100
        FROM topic_statuses WHERE created_at > -1000 GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
        """,
    )
    decoded_df = feature_topic_publish(spark, odd_data)
    assert (
        rows(
            decoded_df,
            "window_start",
            "lang",
            "count_tweet",
            "positive_tweet",
            "average_friends",
        )
        == expected
    )
