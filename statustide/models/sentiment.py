"""Naive Bayes sentiment classifier trained on manual annotations and hashed term-frequency vectors."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.columns import most_frequent_or_null
from statustide.functions.engagement import flag
from statustide.functions.text import tokenize
from statustide.functions.vectors import build_hashing_tf
from statustide.models.holdout import read_split_statuses, write_report
from statustide.operators.stored import materialize
from statustide.sources.tables import read_table


def label_statuses(statuses: DataFrame, annotations: DataFrame) -> DataFrame:
    """Add each status's ``label`` by plurality vote over its distinct annotations; null if unannotated or tied."""
    votes = (
        annotations.select("status_id", "annotator", "sentiment")
        .distinct()
        .groupBy("status_id", "sentiment")
        .count()
    )
    labels = votes.groupBy("status_id").agg(
        most_frequent_or_null("sentiment", "count").alias("label")
    )
    return statuses.join(labels, "status_id", "left")


def read_labelled_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's statuses with their ``label`` and ``held_out`` flag."""
    labelled = label_statuses(
        read_split_statuses(spark, data_dir),
        read_table(spark, data_dir, "sentiment_labels"),
    )
    return labelled.select("status_id", "label", "held_out", "text")


def train_sentiment(labelled: DataFrame, directory: str) -> PipelineModel | None:
    """Fit a model on the labelled training statuses and save it in ``directory``. Return None if there are none."""
    examples = labelled.where("label IS NOT NULL AND NOT held_out").select(
        "label", tokenize("text").alias("words")
    )
    training = materialize(examples, count=F.count("*"))
    if not training.metrics["count"]:
        return None
    hashing_tf = build_hashing_tf()
    label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(
        training.rows
    )
    classifier = NaiveBayes(labelCol="class").fit(
        hashing_tf.transform(label_indexer.transform(training.rows))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    model = PipelineModel([hashing_tf, classifier, label_decoder])
    model.save(f"{directory}/model")
    training.release()
    return model


def load_sentiment_model(directory: str) -> PipelineModel:
    """Load the model saved by ``train_sentiment``."""
    return PipelineModel.load(f"{directory}/model")


def predict_sentiment(statuses: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``predicted`` label and its ``confidence`` to a batch or stream. Both are null if ``model`` is None."""
    if model is None:
        return statuses.selectExpr(
            "*", "STRING(NULL) AS predicted", "DOUBLE(NULL) AS confidence"
        )
    scored = model.transform(statuses.withColumn("words", tokenize("text")))
    confidence = F.array_max(vector_to_array("probability"))
    return scored.select(*statuses.columns, "predicted", confidence.alias("confidence"))


def classify_sentiment(labelled: DataFrame, directory: str) -> DataFrame:
    """Train a model, classify every status, and report holdout accuracy against the majority-class baseline."""
    statuses = materialize(labelled)
    model = train_sentiment(statuses.rows, directory)
    majority_label = model.stages[-1].getLabels()[0] if model else None
    held_out_label = F.when(F.col("held_out"), F.col("label"))
    predictions = materialize(
        predict_sentiment(statuses.rows, model).drop("text"),
        f"{directory}/predictions",
        replacing=statuses,
        accuracy=F.avg(flag(held_out_label == F.col("predicted"))),
        baseline_accuracy=F.avg(flag(held_out_label == F.lit(majority_label))),
    )
    write_report(labelled.sparkSession, directory, **predictions.metrics)
    return predictions.rows


def run_sentiment_training(
    spark: SparkSession, data_dir: str, directory: str
) -> DataFrame:
    """Train the sentiment model on the manual annotations and save it with its report in a new directory."""
    return classify_sentiment(read_labelled_statuses(spark, data_dir), directory)


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on the manual annotations and classify the whole archive."""
    return run_sentiment_training(spark, data_dir, new_work_path(spark, "sentiment"))
