"""Test output modes, restarts and failure handling for the live feature streams and the landing job."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.linalg import SparseVector

from statustide.plans.features import WindowConfig, hashtag_counts
from statustide.sinks.writers import to_parquet
from statustide.sources.messages import decode_statuses
from statustide.sources.tables import read_log, table_path
from statustide.sources.topics import Backlog, BatchedReplay, batch_by_record_count
from statustide.streaming.live.features import (
    FEATURES,
    LiveOptions,
    live_term_frequency,
    run_live_features,
    summarise_outputs,
)
from statustide.streaming.live.landing import (
    read_landed_statuses,
    read_quarantined_records,
    run_landing,
)
from statustide.streaming.runner import run_streaming_upsert, run_streams
from tests import brute_force
from tests.builders import at, remove_last_commit, message, epoch_millis, record
from tests.comparison import assert_same_table, fetch_duckdb_rows, rows


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
def test_term_vectors_count_words_by_murmur3_hash(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = rows(live_term_frequency(spark, data_dir))
    statuses = fetch_duckdb_rows(data_dir, "SELECT status_id, text FROM topic_statuses")
    assert Counter(row[:2] for row in actual) == Counter(statuses)
    for _, text, words, indices, counts in actual:
        assert words == brute_force.words(text)
        assert list(zip(indices, counts)) == sorted(
            Counter(brute_force.murmur3(word) % 2**18 for word in words).items()
        )


def test_streaming_outputs_match_batch_features_after_crash_recovery(
    spark, log, odd_data, directory
):
    def make_replay(last_batch):
        return BatchedReplay(
            table_path(odd_data, "status_topic"),
            f"{directory}/in",
            batch_by_record_count(300),
            last_batch,
        )

    run_live_features(spark, make_replay(0), directory)
    remove_last_commit(directory)
    outputs = run_live_features(spark, make_replay(None), directory)

    statuses_df = decode_statuses(read_log(spark, odd_data))
    for name, feature in FEATURES.items():
        assert_same_table(
            outputs[name].drop("features"),
            feature.derive(statuses_df, LiveOptions()).drop("features"),
        )
    assert isinstance(outputs["term_frequency"].first().features, SparseVector)


@pytest.mark.parametrize(
    "mode, expected",
    [("complete", {0: 3, 6: 2}), ("update", {0: 2, 6: 2}), ("append", {0: 2})],
)
def test_output_mode_controls_late_data_and_open_windows(
    spark, log, directory, mode, expected
):
    options = LiveOptions(
        WindowConfig(size="2 hours", watermark="30 minutes"), mode=mode
    )
    for hours in ([0, 1.9, 6], [1, 7]):
        topic = log.append(*map(message, hours))
        engagement_df = run_live_features(
            spark, topic, directory, options, ["engagement"]
        )["engagement"]
    assert rows(engagement_df, "window_start", "count_tweet") == [
        (at(hour), count) for hour, count in expected.items()
    ]


def test_restart_rejects_switch_to_append_mode(spark, log, directory):
    topic = log.append(message())
    run_live_features(spark, topic, directory, names=["words"])
    with pytest.raises(ValueError, match="not written in append mode"):
        run_live_features(
            spark, topic, directory, LiveOptions(mode="append"), ["words"]
        )


@pytest.mark.parametrize("remove_stop_words, total", [(False, 4), (True, 2)])
def test_term_vectors_match_word_counts_with_nanosecond_timestamp(
    spark, log, directory, remove_stop_words, total
):
    topic = log.append(
        message(Text="the tide"),
        message(Text="the moon", CreatedAt=epoch_millis(0) * 10**6),
    )
    options = LiveOptions(remove_stop_words=remove_stop_words)
    outputs = run_live_features(
        spark, topic, directory, options, ["term_frequency", "words"]
    )
    assert rows(summarise_outputs(outputs), "total") == [(total,), (total,)]
    assert set(rows(outputs["words"], "window_start")) == {(at(0),)}


def test_truncated_console_output_updates_state_for_all_rows(
    spark, log, directory, capsys
):
    words = " ".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    for _ in range(2):
        run_live_features(
            spark,
            log.append(message(Text=words)),
            directory,
            names=["words"],
            console=True,
        )
    assert capsys.readouterr().out.count("|en  |") == 2 * 20
    state_df = spark.read.format("statestore").load(
        f"{directory}/checkpoint/words-console"
    )
    assert rows(state_df, "value.count") == [(2,)] * 64


class UnboundedLog(Backlog):
    endless = True


class DrainedLog(UnboundedLog):
    drain = True


def test_draining_unbounded_topic_processes_all_records_and_terminates(
    spark, log, directory
):
    topic = DrainedLog(log.append(message(User={"Location": "the Port of Salt"})).path)
    outputs = run_live_features(spark, topic, directory, names=["words", "location"])
    assert rows(outputs["words"], "word_token", "count_words") == [("hello", 1)]
    assert rows(outputs["location"]) == [(["port salt"],)]


@pytest.mark.parametrize("kind", [Backlog, UnboundedLog, DrainedLog])
def test_output_failure_fails_job_and_stops_other_streams(spark, log, directory, kind):
    topic = kind(log.append(message()).path)
    records_df = topic.stream(spark)
    outputs = {
        "healthy": to_parquet(records_df, f"{directory}/healthy"),
        "failing": to_parquet(
            records_df.where("assert_true(msg_offset < 0, 'no luck') IS NULL"),
            f"{directory}/failing",
        ),
    }
    with pytest.raises(StreamingQueryException, match="no luck"):
        run_streams(spark, [topic], outputs, f"{directory}/checkpoint")
    assert spark.streams.active == []


def test_landing_writes_exactly_once_and_feeds_downstream_queries(
    spark, log, directory
):
    # The truncated message is synthetic test data.
    run_landing(
        spark, log.append(message(0, tags=["tide"]), record(b'{"payl\xff')), directory
    )
    remove_last_commit(directory)
    topic = log.append(message(0, arrival=30, tags=["tide"]), message(Text=None))
    run_landing(spark, topic, directory)

    landed = rows(read_landed_statuses(spark, directory), "msg_offset", "arrival_date")
    assert landed == [(0, at(0).date()), (2, at(30).date())]
    quarantined = rows(
        read_quarantined_records(spark, directory), "outcome", "msg_value"
    )
    assert quarantined == [
        ("malformed", b'{"payl\xff'),
        ("no_text", message(Text=None)["msg_value"]),
    ]

    counts_df = hashtag_counts(read_landed_statuses(spark, directory, streaming=True))
    table = run_streaming_upsert(
        topic, counts_df, FEATURES["hashtags"].keys, f"{directory}/hashtags"
    )
    assert rows(table.read()) == [(at(0), at(1), "en", "tide", 2)]
