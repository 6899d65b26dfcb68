"""The six live feature streams, which can run together in one job or individually."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from statustide import files
from statustide.functions.engagement import (
    ENGAGEMENT_INPUTS,
    LIVE_THRESHOLDS,
    Thresholds,
)
from statustide.functions.text import english_stop_words
from statustide.functions.vectors import sparse_vector_values, slots
from statustide.plans import features
from statustide.plans.features import HOURLY, WindowConfig
from statustide.sinks.versioned import KeyedTable
from statustide.sinks.writers import to_console, to_parquet, to_table
from statustide.sources.messages import decode_statuses, filter_valid_statuses
from statustide.sources.tables import read_stop_words
from statustide.sources.topics import Topic, recorded_topic
from statustide.streaming.runner import run_streams

# Default maximum number of records to read from the broker per trigger.
RECORDS_PER_TRIGGER = 1000


@dataclass(frozen=True)
class LiveOptions:
    """Configuration for the live feature streams.

    ``stop_words`` defaults to Spark's English list. They are always removed from locations, and are removed from
    word counts and term vectors only if ``remove_stop_words`` is set.

    ``mode`` is the output mode for windowed features. ``complete`` rewrites the full result on every trigger
    and includes all late statuses, so its cost grows for as long as the job runs. ``update`` upserts changed
    rows and ``append`` writes each window once; both evict the state of closed windows.
    """

    windows: WindowConfig = HOURLY
    thresholds: Thresholds = LIVE_THRESHOLDS
    stop_words: Collection[str] | None = None
    mode: str = "complete"
    remove_stop_words: bool = False

    def words_to_drop(self, always: bool = False) -> Collection[str]:
        """Return the stop words if ``remove_stop_words`` or ``always`` is set, otherwise an empty collection."""
        if not (always or self.remove_stop_words):
            return ()
        return english_stop_words() if self.stop_words is None else self.stop_words


class Feature(NamedTuple):
    """A feature stream definition: its input columns, its transformation and, if windowed, its key columns."""

    columns: tuple[str, ...]
    derive: Callable[[DataFrame, LiveOptions], DataFrame]
    keys: tuple[str, ...] = ()

    def mode(self, options: LiveOptions) -> str:
        """Return the output mode. Features with one row per message always use ``append``."""
        return options.mode if self.keys else "append"

    def stream(
        self, spark: SparkSession, topic: Topic, options: LiveOptions
    ) -> DataFrame:
        """Build the feature stream from ``topic``, parsing only the required columns."""
        return self.derive(
            decode_statuses(topic.stream(spark), self.columns).select(*self.columns),
            options,
        )


_REQUIRED_COLUMNS = ("text", "created_at")
FEATURES = {
    "term_frequency": Feature(
        (*_REQUIRED_COLUMNS, "status_id"),
        lambda df, options: features.term_vectors(
            filter_valid_statuses(df), options.words_to_drop()
        ),
    ),
    "engagement": Feature(
        (*_REQUIRED_COLUMNS, "lang", *ENGAGEMENT_INPUTS),
        lambda df, options: features.engagement(
            filter_valid_statuses(df), options.windows, options.thresholds
        ),
        keys=("window_start", "lang"),
    ),
    "hashtags": Feature(
        (*_REQUIRED_COLUMNS, "lang", "hashtags"),
        lambda df, options: features.hashtag_counts(
            filter_valid_statuses(df), options.windows
        ),
        keys=("window_start", "lang", "hashtag"),
    ),
    "words": Feature(
        (*_REQUIRED_COLUMNS, "lang"),
        lambda df, options: features.word_counts(
            filter_valid_statuses(df), options.windows, options.words_to_drop()
        ),
        keys=("window_start", "lang", "word_token"),
    ),
    "mentions": Feature(
        (*_REQUIRED_COLUMNS, "lang", "mentions"),
        lambda df, options: features.mention_counts(
            filter_valid_statuses(df), options.windows
        ),
        keys=("window_start", "lang", "mention"),
    ),
    # Include the profile location even if the status itself is invalid.
    "location": Feature(
        ("location",),
        lambda df, options: features.location_bigrams(
            df, options.words_to_drop(always=True)
        ),
    ),
}


def _build_sink(
    feature_df: DataFrame, mode: str, keys: Sequence[str], path: str
) -> tuple[DataStreamWriter, Callable[[], DataFrame]]:
    """Return a stream writer that stores the feature at ``path`` and a function that reads it back."""
    spark = feature_df.sparkSession
    if files.exists(spark, path) and files.exists(spark, f"{path}/_spark_metadata") != (
        mode == "append"
    ):
        raise ValueError(
            f"{path} was not written in {mode} mode; start the job in a new directory"
        )
    if mode == "append":
        return to_parquet(feature_df, path), lambda: spark.read.schema(
            feature_df.schema
        ).parquet(path)
    table = KeyedTable(spark, path, keys)
    return to_table(feature_df, mode, table), table.read


def run_live_features(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    options: LiveOptions = LiveOptions(),
    names: Sequence[str] = tuple(FEATURES),
    console: bool = False,
    checkpoint_dir: str | None = None,
    trigger_interval: str | None = None,
) -> dict[str, DataFrame]:
    """Run the live feature streams concurrently.

    Write the features in ``names`` under ``directory/output`` and return their output by name. If ``console``
    is set, only print them.
    """
    writers, readers = {}, {}
    for name in names:
        feature_df = FEATURES[name].stream(spark, topic, options)
        mode = FEATURES[name].mode(options)
        if console:
            writers[f"{name}-console"] = to_console(feature_df, mode)
        else:
            writers[name], readers[name] = _build_sink(
                feature_df, mode, FEATURES[name].keys, f"{directory}/output/{name}"
            )
    run_streams(
        spark,
        [topic],
        writers,
        checkpoint_dir or f"{directory}/checkpoint",
        trigger_interval,
    )
    return {name: read() for name, read in readers.items()}


def summarise_outputs(
    outputs: Mapping[str, DataFrame], options: LiveOptions = LiveOptions()
) -> DataFrame:
    """Return one row per feature with its output mode, row count and the ``total`` of its counts."""
    count_exprs = {
        "term_frequency": F.aggregate(
            sparse_vector_values("features"), F.lit(0.0), lambda acc, count: acc + count
        ),
        "engagement": F.col("count_tweet"),
        "hashtags": F.col("count_hashtag"),
        "words": F.col("count_words"),
        "mentions": F.col("count_mentions"),
        "location": F.size("ngrams"),
    }
    summaries = (
        feature_df.agg(
            F.lit(name).alias("feature"),
            F.lit(FEATURES[name].mode(options)).alias("output_mode"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(count_exprs[name].cast("bigint"))).alias("total"),
        )
        for name, feature_df in outputs.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _replay_features(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    options = LiveOptions(
        stop_words=read_stop_words(spark, data_dir) if "location" in names else None
    )
    return run_live_features(
        spark,
        recorded_topic(data_dir),
        files.new_work_path(spark, "live"),
        options,
        names,
    )


def _replay_feature(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _replay_features(spark, data_dir, name)[name]


def live_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six feature streams over the recorded topic and summarise their output."""
    return summarise_outputs(_replay_features(spark, data_dir, *FEATURES))


def live_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a hashed term-frequency vector per status, returned as its indices (``slots``) and ``counts``."""
    vectors = _replay_feature(spark, data_dir, "term_frequency")
    return vectors.withColumns(
        {"slots": slots("features"), "counts": sparse_vector_values("features")}
    ).drop("features")


def live_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly engagement metrics per language, using the live thresholds."""
    return _replay_feature(spark, data_dir, "engagement")


def live_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly hashtag counts per language."""
    return _replay_feature(spark, data_dir, "hashtags")


def live_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly word counts per language, including stop words."""
    return _replay_feature(spark, data_dir, "words")


def live_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly counts of mentioned screen names per language."""
    return _replay_feature(spark, data_dir, "mentions")


def live_location_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the word bigrams of each author's free-text profile location."""
    return _replay_feature(spark, data_dir, "location")
