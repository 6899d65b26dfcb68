"""Test table maintenance jobs with reruns, duplicate input and interrupted runs."""

import pytest

from statustide.plans.engagement.backfill import run_backfill
from statustide.plans.maintenance.current_statuses import (
    current_status_table,
    run_upsert,
)
from statustide.plans.maintenance.deletions import run_purge, run_retraction
from statustide.plans.text.terms import (
    DocumentFrequencies,
    count_occurrences,
    count_terms,
    fit_vocabulary,
    vectorize,
)
from statustide.sinks.versioned import KeyedTable
from statustide.sources.tables import read_table
from tests.builders import at, make_archive_row, message, record
from tests.comparison import rows


def test_upsert_is_idempotent(spark, make_data, directory):
    data_dir = make_data(
        archive=[make_archive_row(5), make_archive_row(5)],
        topic=[
            message(4, Id="0", Text="older"),
            message(5, Id=1, Text="as old"),
            message(0, Id="2", Text="new"),
        ],
    )
    expected = [
        ("0", "hello", "kept"),
        ("1", "as old", "updated"),
        ("2", "new", "inserted"),
    ]
    for _ in range(2):
        assert (
            rows(run_upsert(spark, data_dir, directory), "status_id", "text", "action")
            == expected
        )
    assert rows(current_status_table(spark, directory).read_added_since(1)) == []


def test_purge_preserves_all_columns_and_logs_only_ids(spark, make_data, directory):
    archive = [
        make_archive_row(status_id=status_id) for status_id in ("7", "7", "8", None)
    ]
    data_dir = make_data(
        archive=archive,
        deletions=[record({"StatusId": status_id}) for status_id in (7, "7", 9, None)],
    )
    remaining_df = run_purge(spark, data_dir, directory)
    assert rows(remaining_df) == rows(read_table(spark, data_dir, "status_archive"))[2:]
    assert rows(spark.read.parquet(f"{directory}/removed")) == [(0,), (1,)]


def test_retraction_applies_exactly_once_after_interrupted_run(
    spark, make_data, directory, monkeypatch
):
    def retract(*status_ids):
        archive = [
            make_archive_row(tags="ab"),
            make_archive_row(tags="a"),
            make_archive_row(tags="a"),
        ]
        data_dir = make_data(
            archive=archive,
            deletions=[record({"StatusId": status_id}) for status_id in status_ids],
        )
        return rows(
            run_retraction(spark, data_dir, directory),
            "hashtag",
            "statuses",
            "retracted",
        )

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "add", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            retract(0)
    assert retract(0, 0) == [("a", 2, 1)]
    assert retract(0, 1) == [("a", 1, 2)]


def test_backfill_rerun_overwrites_only_affected_partitions(
    spark, make_data, directory
):
    run_backfill(
        spark,
        make_data(
            archive=[make_archive_row(0), make_archive_row(1), make_archive_row(24)]
        ),
        directory,
    )
    result_df = run_backfill(
        spark, make_data(archive=[make_archive_row(2)] * 3), directory
    )
    assert rows(result_df.where("window_hours = 1"), "window_start", "count_tweet") == [
        (at(2), 3),
        (at(24), 1),
    ]


def make_text_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "number int, text string")


def test_tfidf_uses_persisted_document_frequencies_for_new_statuses(spark, directory):
    DocumentFrequencies.fit(
        make_text_df(spark, "tide tide", "tide moon", ""), directory
    )
    tfidf_df = DocumentFrequencies.load(spark, directory).weigh(
        count_terms(make_text_df(spark, "moon moon reef"))
    )
    assert rows(tfidf_df.selectExpr("word", "df", "round(exp(weight), 9)")) == [
        ("moon", 1, 4.0),
        ("reef", 0, 4.0),
    ]


def test_vectorize_ignores_out_of_vocabulary_words(spark, directory):
    vocabulary = fit_vocabulary(
        count_occurrences(make_text_df(spark, "c c b a")), size=2, path=directory
    )
    assert rows(spark.read.parquet(directory), "slot", "word") == [(0, "c"), (1, "a")]
    documents_df = make_text_df(spark, "a b a c", "b").selectExpr(
        "number", "split(text, ' ') AS words"
    )
    assert rows(vectorize(documents_df, "number", vocabulary)) == [
        (0, [0, 1], [1.0, 2.0]),
        (1, [], []),
    ]
