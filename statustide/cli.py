"""Run streaming jobs, batch jobs and queries from the command line."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from statustide.catalog import all_queries
from statustide.functions.engagement import THRESHOLD_PROFILES, Thresholds
from statustide.functions.languages import LANGUAGE_NAMES
from statustide.functions.text import english_stop_words
from statustide.models.popularity import run_favorites_training, run_virality_training
from statustide.models.sentiment import run_sentiment_training
from statustide.plans.engagement.backfill import run_backfill
from statustide.plans.features import HOURLY, WindowConfig
from statustide.plans.maintenance.current_statuses import run_upsert
from statustide.plans.maintenance.deletions import run_purge, run_retraction
from statustide.session import build_session
from statustide.sources.archive import read_captures
from statustide.sources.tables import read_language_names, read_stop_words
from statustide.sources.topics import (
    Backlog,
    BatchedReplay,
    KafkaTopic,
    Topic,
    batch_by_record_count,
)
from statustide.streaming.live.features import (
    FEATURES,
    RECORDS_PER_TRIGGER,
    LiveOptions,
    run_live_features,
)
from statustide.streaming.live.landing import run_landing
from statustide.streaming.report.engagement import run_report, run_update_feed
from statustide.streaming.report.export import run_csv_export, run_publisher
from statustide.streaming.tracking import (
    authors,
    hashtags,
    moods,
    statuses,
    stories,
    words,
)


def _run_live(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    stop_words: list[str],
    thresholds: Thresholds,
    mode: str,
    remove_stop_words: bool,
    console: bool,
    checkpoint_dir: str | None,
    trigger_interval: str | None,
    windows: WindowConfig = HOURLY,
) -> None:
    """Run the six live feature streams concurrently."""
    options = LiveOptions(windows, thresholds, stop_words, mode, remove_stop_words)
    run_live_features(
        spark,
        topic,
        directory,
        options,
        tuple(FEATURES),
        console,
        checkpoint_dir,
        trigger_interval,
    )


def _run_publisher(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    feature: str,
    destination: KafkaTopic | None,
    trigger_interval: str | None,
    windows: WindowConfig = HOURLY,
) -> None:
    """Publish the updated rows of a windowed feature as keyed JSON messages."""
    feature_df = FEATURES[feature].stream(spark, topic, LiveOptions(windows))
    run_publisher(topic, feature_df, directory, destination, trigger_interval)


# Each streaming job's CLI options are derived from its function signature.
STREAMING_JOBS: dict[str, Callable] = {
    "live": _run_live,
    "report": run_report,
    "update-feed": run_update_feed,
    "csv-export": run_csv_export,
    "publish": _run_publisher,
    "landing": run_landing,
    "drop-redeliveries": statuses.run_redelivery_filter,
    "deletion-match": statuses.run_deletion_match,
    "profiles": authors.run_profile_upsert,
    "sessions": authors.run_sessions,
    "author-estimates": authors.run_author_estimates,
    "mention-alerts": authors.run_mention_alerts,
    "sliding-hashtags": hashtags.run_sliding_hashtags,
    "leaderboard": hashtags.run_leaderboard,
    "new-hashtags": hashtags.run_new_hashtags,
    "frequent-words": words.run_word_summary,
    "moods": moods.run_mood_counts,
    "stories": stories.run_story_detection,
}

# Each batch job takes the SparkSession, a data directory and an output directory.
BATCH_JOBS: dict[str, Callable] = {
    "backfill": run_backfill,
    "upsert": run_upsert,
    "purge": run_purge,
    "retract": run_retraction,
    "train-sentiment": run_sentiment_training,
    "train-virality": run_virality_training,
    "train-favorites": run_favorites_training,
}


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_job_options(
    parser: ArgumentParser, parameters: Mapping[str, inspect.Parameter]
) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--servers", help="the Kafka bootstrap servers")
    source_group.add_argument(
        "--replay", metavar="PATH", help="a recorded log to replay instead"
    )
    parser.add_argument(
        "--topic", default="statuses", help="the Kafka topic (default: %(default)s)"
    )
    parser.add_argument(
        "--starting-offsets", default="latest", help="where a first start reads from"
    )
    parser.add_argument(
        "--drain",
        action="store_true",
        help="end after the records that the broker has now",
    )
    parser.add_argument(
        "--records-per-trigger",
        type=int,
        metavar="N",
        help="limit of records per batch",
    )
    parser.add_argument(
        "--trigger-interval", metavar="DURATION", help="such as '30 seconds'"
    )
    parser.add_argument(
        "--directory", required=True, help="shared folder for outputs and checkpoints"
    )
    parser.add_argument(
        "--data",
        required="captures" in parameters,
        help="folder of the archive and lookup tables",
    )
    if "windows" in parameters:
        parser.add_argument(
            "--window", default=parameters["windows"].default.size, metavar="DURATION"
        )
        parser.add_argument(
            "--watermark",
            default=parameters["windows"].default.watermark,
            metavar="DURATION",
        )
        parser.add_argument(
            "--slide", default=parameters["windows"].default.slide, metavar="DURATION"
        )
    if "watermark" in parameters:
        parser.add_argument(
            "--watermark",
            metavar="DURATION",
            help="drop later statuses and free their state",
        )
    if "thresholds" in parameters:
        parser.add_argument("--thresholds", choices=THRESHOLD_PROFILES, default="live")
    if "mode" in parameters:
        parser.add_argument(
            "--mode",
            choices=["complete", "update", "append"],
            default="complete",
            help="of windows",
        )
    if "remove_stop_words" in parameters:
        parser.add_argument(
            "--remove-stop-words",
            action="store_true",
            help="from word counts and term vectors",
        )
    if "strict" in parameters:
        parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a language code without a name",
        )
    if "console" in parameters:
        parser.add_argument(
            "--console", action="store_true", help="print rows instead of storing them"
        )
    if "checkpoint_dir" in parameters:
        parser.add_argument("--checkpoint-dir", help="default: DIRECTORY/checkpoint")
    if "feature" in parameters:
        windowed_features = [name for name, feature in FEATURES.items() if feature.keys]
        parser.add_argument(
            "--feature", choices=windowed_features, default="engagement"
        )
    if "destination" in parameters:
        parser.add_argument(
            "--to",
            nargs=2,
            metavar=("SERVERS", "TOPIC"),
            help="default: DIRECTORY/output",
        )
    if "deletions" in parameters:
        parser.add_argument(
            "--deletions",
            required=True,
            help="the topic of deletion notices, or its recorded log",
        )
    if "model_dir" in parameters:
        parser.add_argument(
            "--model-dir", required=True, help="where the sentiment model was saved"
        )


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(prog="statustide", description=__doc__)
    parser.add_argument(
        "--log-level", default="ERROR", help="Spark's log level (default: %(default)s)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run one query over the tables of a data folder."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("--data", required=True, help="folder of the tables")
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: print its first rows",
    )
    for name, job in STREAMING_JOBS.items():
        _add_job_options(
            subparsers.add_parser(name, help=_docstring_summary(job)),
            inspect.signature(job).parameters,
        )
    for name, job in BATCH_JOBS.items():
        batch_parser = subparsers.add_parser(name, help=_docstring_summary(job))
        batch_parser.add_argument("--data", required=True, help="folder of the tables")
        batch_parser.add_argument(
            "--directory", required=True, help="shared folder for the job's outputs"
        )
    parser.set_defaults(broker_limit=None)
    subparsers.choices["live"].set_defaults(
        starting_offsets="earliest", broker_limit=RECORDS_PER_TRIGGER
    )
    return parser


def resolve_topic(options: Namespace) -> Topic:
    """Return the Kafka topic or replay source specified by the CLI options."""
    if options.servers:
        limit = options.records_per_trigger or options.broker_limit
        return KafkaTopic(
            options.servers,
            options.topic,
            options.starting_offsets,
            limit,
            options.drain,
        )
    if options.records_per_trigger:
        batching = batch_by_record_count(options.records_per_trigger)
        return BatchedReplay(options.replay, f"{options.directory}/replay", batching)
    return Backlog(options.replay)


def _run_streaming_job(spark: SparkSession, options: Namespace) -> None:
    def resolve_deletions_topic() -> Topic:
        if options.servers:
            return KafkaTopic(
                options.servers,
                options.deletions,
                options.starting_offsets,
                drain=options.drain,
            )
        return Backlog(options.deletions)

    arg_factories = {
        "spark": lambda: spark,
        "topic": lambda: resolve_topic(options),
        "deletions": resolve_deletions_topic,
        "destination": lambda: KafkaTopic(*options.to) if options.to else None,
        "windows": lambda: WindowConfig(
            options.window, options.watermark, options.slide
        ),
        "thresholds": lambda: THRESHOLD_PROFILES[options.thresholds],
        "captures": lambda: read_captures(spark, options.data),
        "stop_words": lambda: (
            read_stop_words(spark, options.data)
            if options.data
            else english_stop_words()
        ),
        "languages": lambda: (
            read_language_names(spark, options.data) if options.data else LANGUAGE_NAMES
        ),
    }
    job = STREAMING_JOBS[options.command]
    job_parameters = inspect.signature(job).parameters
    cli_kwargs = {
        name: value for name, value in vars(options).items() if name in job_parameters
    }
    job(
        **cli_kwargs
        | {
            name: factory()
            for name, factory in arg_factories.items()
            if name in job_parameters
        }
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse ``arguments`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("statustide").setLevel(logging.INFO)
    spark = build_session(f"statustide {options.command}")
    spark.sparkContext.setLogLevel(options.log_level)
    if options.command in STREAMING_JOBS:
        _run_streaming_job(spark, options)
    elif options.command in BATCH_JOBS:
        BATCH_JOBS[options.command](spark, options.data, options.directory)
    elif options.output:
        all_queries()[options.name](spark, options.data).write.parquet(options.output)
    else:
        all_queries()[options.name](spark, options.data).show(truncate=False)
