"""Streaming sentiment counts using a trained sentiment model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.models.sentiment import (
    load_sentiment_model,
    predict_sentiment,
    read_labelled_statuses,
    train_sentiment,
)
from statustide.plans.features import HOURLY_NO_WATERMARK, WindowConfig
from statustide.sinks.versioned import KeyedTable
from statustide.sources.messages import parse_statuses
from statustide.sources.topics import Topic, recorded_topic
from statustide.streaming.runner import run_streaming_upsert

SENTIMENT_LABELS = ("negative", "neutral", "positive")


def count_sentiments(
    statuses: DataFrame,
    model: PipelineModel | None,
    windows: WindowConfig = HOURLY_NO_WATERMARK,
) -> DataFrame:
    """Count statuses per window and language, in total and by predicted sentiment."""
    label_counts = (
        F.count_if(F.col("predicted") == label).alias(label)
        for label in SENTIMENT_LABELS
    )
    return windows.aggregate(
        predict_sentiment(statuses, model),
        ["lang"],
        F.count("*").alias("statuses"),
        *label_counts
    )


def run_mood_counts(
    spark: SparkSession,
    topic: Topic,
    model_dir: str | None,
    directory: str,
    windows: WindowConfig = HOURLY_NO_WATERMARK,
    trigger_interval: str | None = None,
) -> KeyedTable:
    """Upsert sentiment counts into ``directory/output``, using the model saved in ``model_dir`` if given."""
    model = load_sentiment_model(model_dir) if model_dir else None
    counts = count_sentiments(
        parse_statuses(topic.stream(spark), "lang"), model, windows
    )
    return run_streaming_upsert(
        topic,
        counts,
        ["window_start", "lang"],
        directory,
        trigger_interval,
        small_state=True,
    )


def stream_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sentiment model on the archive, then count its predictions on the stream per hour and language."""
    directory = new_work_path(spark, "moods")
    trained = train_sentiment(read_labelled_statuses(spark, data_dir), directory)
    return run_mood_counts(
        spark, recorded_topic(data_dir), directory if trained else None, directory
    ).read()
