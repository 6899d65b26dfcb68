"""Tests for the command-line interface."""

import inspect
import shlex

import pytest

from statustide import cli
from statustide.catalog import all_queries
from statustide.functions.engagement import REPORT_THRESHOLDS
from statustide.plans.features import WindowConfig
from statustide.sinks.versioned import VersionedTable
from statustide.sources.topics import KafkaTopic
from tests.builders import at, make_archive_row, message
from tests.comparison import rows

BROKER = "broker.example:9092"


def run(command: str) -> None:
    cli.main(["--log-level", "OFF", *shlex.split(command)])


@pytest.fixture
def arguments_of(spark, monkeypatch):
    """Return a helper that runs a streaming command with a stubbed job and captures the job's arguments."""

    def capture_arguments(name: str, options: str) -> dict:
        signature = inspect.signature(cli.STREAMING_JOBS[name])
        captured = {}

        def stub_job(**kwargs):
            """Record the arguments instead of running the job."""
            captured.update(signature.bind(**kwargs).arguments)

        stub_job.__signature__ = signature
        monkeypatch.setitem(cli.STREAMING_JOBS, name, stub_job)
        run(f"{name} --servers {BROKER} --directory out {options}")
        return captured

    return capture_arguments


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize("name", cli.STREAMING_JOBS)
def test_streaming_job_receives_all_required_arguments(arguments_of, no_data, name):
    job_options = {
        "deletion-match": "--deletions deleted",
        "moods": "--model-dir model",
    }
    assert (
        arguments_of(name, f"--data {no_data} {job_options.get(name, '')}")["directory"]
        == "out"
    )


def test_starting_offsets_are_earliest_for_live_job_and_latest_for_report(arguments_of):
    live_args = arguments_of("live", "--thresholds report --watermark '10 minutes'")
    assert live_args["topic"] == KafkaTopic(BROKER, "statuses", "earliest", 1000)
    assert (live_args["thresholds"], live_args["windows"]) == (
        REPORT_THRESHOLDS,
        WindowConfig("1 hour", "10 minutes"),
    )
    assert arguments_of("report", "--topic other")["topic"] == KafkaTopic(
        BROKER, "other", "latest", None
    )


@pytest.mark.parametrize(
    "name, option",
    [("live", "remove_stop_words"), ("report", "strict"), ("update-feed", "strict")],
)
def test_boolean_flags_are_opt_in(arguments_of, name, option):
    assert not arguments_of(name, "")[option]
    assert arguments_of(name, f"--{option.replace('_', '-')}")[option]


def test_replay_respects_records_per_trigger(spark, log, directory):
    topic = log.append(message(0), message(1), message(2))
    run(
        f"update-feed --replay {topic.path} --directory {directory} --window '1 day' --records-per-trigger 2"
    )
    changes_df = VersionedTable(spark, f"{directory}/changes").read()
    assert rows(changes_df, "window_end", "count_tweet") == [(at(24), 2), (at(24), 3)]


def test_console_mode_does_not_write_feature_tables(spark, log, tmp_path):
    run(f"live --replay {log.append(message()).path} --directory {tmp_path} --console")
    assert len(list(tmp_path.glob("checkpoint/*-console/commits/0"))) == 6
    assert not (tmp_path / "output").exists()


def test_query_and_batch_job_write_to_specified_paths(spark, make_data, directory):
    data_dir = make_data(archive=[make_archive_row(text="ebb ebb")])
    run(f"query term_counts --data {data_dir} --output {directory}/terms")
    assert rows(spark.read.parquet(f"{directory}/terms"), "word", "tf") == [("ebb", 2)]
    run(f"purge --data {data_dir} --directory {directory}/purged")
    assert rows(spark.read.parquet(f"{directory}/purged/archive"), "text") == [
        ("ebb ebb",)
    ]
