"""Tests for message decoding and topic sources. The malformed messages are synthetic."""

import pytest

from statustide.plans.ingest.audits import schema_drift_report
from statustide.plans.ingest.parsing import (
    envelope_parse,
    epoch_text_seconds,
    parse_envelopes,
)
from statustide.sinks.versioned import VersionedTable
from statustide.sinks.writers import to_change_log
from statustide.sources import tables
from statustide.sources.messages import decode
from statustide.sources.schema import RECORD, STATUS, prune_schema
from statustide.sources.tables import read_log, read_notices
from statustide.sources.topics import (
    BatchedReplay,
    KafkaTopic,
    by_arrival_date,
    batch_by_record_count,
    normalize_kafka_records,
)
from statustide.streaming.live.landing import classify_records
from statustide.streaming.runner import run_streams
from tests.builders import at, message, record
from tests.comparison import rows


def test_schema_pruning_keeps_only_requested_paths():
    assert len(STATUS) == 24
    pruned_schema = prune_schema(
        STATUS, ["Id", "User.Id", "HashtagEntities.Text", "GeoLocation"]
    )
    assert pruned_schema.simpleString() == (
        "struct<Id:string,User:struct<Id:string>,HashtagEntities:array<struct<Text:string>>,"
        "GeoLocation:struct<Latitude:float,longitude:float>>"
    )


def test_full_schema_decodes_fields_unused_by_features(spark, make_data):
    status = message(
        Contributors=[3],
        CurrentUserRetweetId=2**62,
        User={"CreatedAt": "2023-11-04T09:00:00.000+0800"},
    )
    payloads_df = decode(read_log(spark, make_data(topic=[status]))).select("payload.*")
    assert rows(
        payloads_df, "Contributors", "CurrentUserRetweetId", "User.CreatedAt"
    ) == [([3], 2**62, at(1))]


def test_type_mismatch_nulls_only_affected_field(spark, make_data):
    status = message(
        Id=1169788030156808193,
        FavoriteCount="1.2K",
        RetweetCount=2**31,
        User={"UtcOffset": "east", "Id": 7},
        Place="nowhere",
        InReplyToStatusId=1169788030156808191,
        InReplyToScreenName="crab",
    )
    parsed_df = envelope_parse(spark, make_data(topic=[status]))
    assert rows(
        parsed_df, "favorite_count", "retweet_count", "utc_offset", "place_name"
    ) == [(None,) * 4]
    assert rows(
        parsed_df, "id", "user_id", "in_reply_to_status_id", "in_reply_to_screen_name"
    ) == [("1169788030156808193", "7", 1169788030156808191, "crab")]


@pytest.mark.parametrize(
    "members",
    [
        {"FavoriteCount": {"Text": "inner"}},
        {"Retweet": [True, {"Text": "inner"}]},
        {"User": [{"Text": "inner"}]},
        {"User": {"FollowersCount": {"a": [1]}}},
        {"HashtagEntities": {"Text": "inner"}},
        {"HashtagEntities": ["tide", {"Text": "inner"}]},
        {"UserMentionEntities": [[1], {"Text": "inner"}]},
    ],
)
def test_unexpected_object_or_array_does_not_affect_subsequent_fields(
    spark, make_data, members
):
    records_df = read_log(
        spark, make_data(topic=[record({**members, "Text": "outer", "CreatedAt": 5})])
    )
    assert rows(classify_records(records_df), "outcome", "text", "created_at") == [
        ("landed", "outer", 5)
    ]


def test_invalid_messages_are_classified_by_rejection_reason(spark, make_data):
    valid = b'{"payload":{"Text":"","CreatedAt":-1}}'
    values_by_outcome = {
        "landed": [valid, b" \n" + valid + b" "],
        "empty": [None, b""],
        "malformed": [
            valid[:-1],
            valid + b"}",
            valid + valid,
            valid + b',"more":1',
            valid + b"," + valid,
            valid + b'],"x":[1',
            valid + b'],"complete":true}',
            valid + b',{"seal":"guess"}]}',
            b'{}],"values":[{},' + valid,
            valid.replace(b'"', b"'"),
            valid.replace(b'""', b'"\xff"'),
            b"[" + valid + b"]",
            b"null",
            b" ",
        ],
        "no_payload": [
            b"{}",
            b'{"payload":null}',
            b'{"payload":"x"}',
            valid.replace(b"payload", b"Payload"),
        ],
        "no_text": [b'{"payload":{}}', valid.replace(b"Text", b"text")],
        "no_time": [
            valid.replace(b"-1", created_at)
            for created_at in (b'"1"', b"1.0", b"9223372036854775808", b"null")
        ],
    }
    cases = [
        (value, outcome)
        for outcome, values in values_by_outcome.items()
        for value in values
    ]
    actual = rows(
        classify_records(
            read_log(spark, make_data(topic=[record(value) for value, _ in cases]))
        )
    )
    assert [
        (value, row[4]) for (value, _), row in zip(cases, actual, strict=True)
    ] == cases


def test_deletion_ids_preserve_full_precision(spark, make_data):
    notices = [
        record({"StatusId": 2**63 + 1, "UserId": "9007199254740993"}),
        record({"UserId": 1}),
        record(b"{"),
    ]
    notices.append(record(b'{"payload":{"StatusId":1}}],"x":[1'))
    parsed_df = read_notices(spark, make_data(deletions=notices))
    assert rows(parsed_df, "status_id", "user_id") == [
        ("9223372036854775809", "9007199254740993")
    ]


def test_distinguishes_quoted_and_unquoted_numbers(spark, make_data):
    values = [
        b'"12000"',
        b"12000",
        b"12000.0",
        b"1e3",
        b'"a\\" b"',
        b'1,"CreatedAt":true',
    ]
    data_dir = make_data(
        topic=[record(b'{"payload":{"CreatedAt":%b}}' % value) for value in values]
    )
    assert rows(schema_drift_report(spark, data_dir), "json_type", "messages") == [
        ("boolean", 1),
        ("integer", 1),
        ("number", 2),
        ("string", 2),
    ]
    assert rows(
        epoch_text_seconds(spark, data_dir), "msg_offset", "epoch_text", "epoch_seconds"
    ) == [
        (0, "12000", 12),
        (1, "12000", 12),
        (4, 'a" b', None),
    ]


def test_json_keys_preserve_escaped_quotes_and_backslashes(spark, make_data):
    data_dir = make_data(
        topic=[record(rb'{"payload":{"a\u0022 b":1,"c\\u0022":1,"d\\":1}}')]
    )
    assert rows(schema_drift_report(spark, data_dir), "field") == [
        ('a" b',),
        ("c\\u0022",),
        ("d\\",),
    ]


def test_array_with_mismatched_element_is_null_and_float_id_is_normalized(
    spark, make_data
):
    value = b'{"payload":{"Id":1e3,"HashtagEntities":[{"Text":"a"},"tide"],"Text":"","CreatedAt":1}}'
    assert rows(
        classify_records(read_log(spark, make_data(topic=[record(value)]))),
        "status_id",
        "hashtags",
    ) == [("1000.0", None)]


def test_rejects_oversized_lookup_table(spark, no_data, monkeypatch):
    monkeypatch.setattr(tables, "LOOKUP_ROW_LIMIT", 2)
    with pytest.raises(ValueError, match="at most 2 rows"):
        tables.read_stop_words(spark, no_data)


def test_kafka_source_options():
    assert (
        "maxOffsetsPerTrigger"
        not in KafkaTopic("broker.example:9092", "statuses").options()
    )
    assert KafkaTopic(
        "broker.example:9092", "statuses", "earliest", 1000
    ).options().items() >= {
        ("kafka.bootstrap.servers", "broker.example:9092"),
        ("subscribe", "statuses"),
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", "1000"),
    }


def test_kafka_records_are_normalized_to_log_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = normalize_kafka_records(
        spark.createDataFrame([(b"7", b"{}", "statuses", 2, 5, at(0))], kafka_schema)
    )
    assert records_df.schema == RECORD
    assert rows(records_df) == [(5, 2, "statuses", at(0), "7", b"{}")]


@pytest.mark.parametrize(
    "batching, batches",
    [(by_arrival_date, [2, 0, 0, 0, 1]), (batch_by_record_count(2), [2, 0, 0, 1, 1])],
)
def test_replay_delivers_one_batch_per_trigger(
    spark, log, directory, batching, batches
):
    backlog = log.append(
        *(message(arrival_hour) for arrival_hour in (100, 0, 1, 23.9, 24))
    )
    replay = BatchedReplay(backlog.path, f"{directory}/replay", batching)
    output_table = VersionedTable(spark, f"{directory}/seen")
    run_streams(
        spark,
        [replay],
        {"job": to_change_log(parse_envelopes(replay.stream(spark)), output_table)},
        directory,
    )
    assert rows(output_table.read(), "msg_offset", "batch") == list(enumerate(batches))
