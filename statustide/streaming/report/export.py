"""Export feature streams to downstream systems as CSV files or keyed JSON messages."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.engagement import ENGAGEMENT_INPUTS
from statustide.plans.features import HOURLY, WindowConfig, engagement
from statustide.sinks.versioned import VersionedTable
from statustide.sinks.writers import (
    encode_messages,
    get_latest_changes,
    read_csv,
    to_kafka,
    to_change_log,
    to_csv,
)
from statustide.sources.messages import parse_statuses
from statustide.sources.topics import KafkaTopic, Topic, recorded_topic
from statustide.streaming.live.features import FEATURES, LiveOptions
from statustide.streaming.runner import NO_EMPTY_BATCHES, run_streams


def run_csv_export(
    spark: SparkSession,
    topic: Topic,
    directory: str,
    windows: WindowConfig = HOURLY,
    trigger_interval: str | None = None,
) -> dict[str, DataFrame]:
    """Append the hashtag, word and mention counts of each closed window to ``directory/output/<feature>``.

    Return the three CSV outputs by feature name. Restarts do not write duplicate rows.
    """
    options = LiveOptions(windows)
    count_streams = {
        name: FEATURES[name].stream(spark, topic, options)
        for name in ("hashtags", "words", "mentions")
    }
    writers = {
        name: to_csv(df, f"{directory}/output/{name}")
        for name, df in count_streams.items()
    }
    run_streams(spark, [topic], writers, f"{directory}/checkpoint", trigger_interval)
    return {
        name: read_csv(spark, f"{directory}/output/{name}", df.schema)
        for name, df in count_streams.items()
    }


def feature_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the recorded topic's counts as CSV and return the union of the three outputs."""
    outputs = run_csv_export(
        spark, recorded_topic(data_dir), new_work_path(spark, "csv-export")
    )
    labelled_dfs = (df.select(F.lit(name), "*") for name, df in outputs.items())
    return reduce(DataFrame.union, labelled_dfs).toDF(
        "feature", "window_start", "window_end", "lang", "item", "item_count"
    )


def run_publisher(
    topic: Topic,
    feature_df: DataFrame,
    directory: str,
    destination: KafkaTopic | None = None,
    trigger_interval: str | None = None,
) -> VersionedTable:
    """Publish each changed row of ``feature_df``, any windowed stream over ``topic``, to ``destination``.

    If ``destination`` is not set, messages are written to the returned table in ``directory/output`` instead.
    """
    spark = feature_df.sparkSession
    messages = encode_messages(feature_df)
    fallback_table = VersionedTable(spark, f"{directory}/output")
    if destination:
        writers = {"broker": to_kafka(messages, destination.servers, destination.topic)}
    else:
        writers = {"folder": to_change_log(messages, fallback_table)}
    run_streams(
        spark,
        [topic],
        writers,
        f"{directory}/checkpoint",
        trigger_interval,
        NO_EMPTY_BATCHES,
    )
    return fallback_table


def feature_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly engagement and return the latest message per hour and language, with its decoded fields."""
    topic = recorded_topic(data_dir)
    metrics_df = engagement(
        parse_statuses(topic.stream(spark), "lang", *ENGAGEMENT_INPUTS)
    )
    published_df = run_publisher(
        topic, metrics_df, new_work_path(spark, "publisher")
    ).read()
    decoded_df = published_df.withColumn(
        "row", F.from_json("value", metrics_df.schema)
    ).selectExpr("batch", "key AS message_key", "value AS message_value", "row.*")
    return get_latest_changes(decoded_df, ["window_start", "lang"]).select(
        "message_key", "message_value", *metrics_df.columns
    )
