"""Predict engagement for original statuses from features available at posting time."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide.files import new_work_path
from statustide.functions.columns import distinct_ids, distinct_texts, log_count
from statustide.functions.engagement import LIVE_THRESHOLDS, Thresholds
from statustide.functions.vectors import build_hashing_tf
from statustide.models.holdout import read_split_statuses, write_report
from statustide.operators.stored import materialize

HASHTAG_BUCKETS = 512


def _feature_expressions() -> dict[str, Column]:
    return {
        "audience": log_count("followers_count"),
        "audience_squared": log_count("followers_count") ** 2,
        "audience_unknown": F.isnull("followers_count"),
        "friends": log_count("friends_count"),
        "experience": log_count("statuses_count"),
        "is_verified": F.col("verified"),
        "length": log_count(F.length("text")),
        "has_link": F.col("text").contains("://"),
        "tagging": log_count(F.size(distinct_texts("hashtags"))),
        "mentioning": log_count(F.size(distinct_ids("mention_ids"))),
    }


def build_posting_features(statuses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the features for both models. Features are non-null and exclude outcomes."""
    features = (
        F.zeroifnull(feature.cast("double")).alias(name)
        for name, feature in _feature_expressions().items()
    )
    tags = distinct_texts(F.transform("hashtags", lambda hashtag: F.lower(hashtag)))
    return statuses.select(*passthrough_cols, *features, tags.alias("tags"))


def _score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    scored = model.transform(examples)
    is_classifier = "probability" in scored.columns
    return scored.withColumn(
        "score",
        vector_to_array("probability")[1] if is_classifier else F.col("prediction"),
    )


def _train_and_score(
    statuses: DataFrame, estimator: Estimator, directory: str
) -> DataFrame:
    """Fit a pipeline on the labelled training rows, save it, and add a ``score`` to every row."""
    is_training = F.col("label").isNotNull() & ~F.col("held_out")
    examples = materialize(
        build_posting_features(statuses, "status_id", "label", "held_out"),
        training=F.count_if(is_training),
    )
    if not examples.metrics["training"]:
        return examples.rows.withColumn("score", F.lit(None).cast("double"))
    assembler = VectorAssembler(
        inputCols=[*_feature_expressions(), "tag_vector"], outputCol="features"
    )
    pipeline = Pipeline(
        stages=[
            build_hashing_tf("tags", "tag_vector", HASHTAG_BUCKETS),
            assembler,
            estimator,
        ]
    )
    model = pipeline.fit(examples.rows.where(is_training))
    model.save(f"{directory}/model")
    return _score(model, examples.rows)


def score_new_statuses(
    statuses: DataFrame, directory: str, *passthrough_cols: str
) -> DataFrame:
    """Score a batch or stream with the model saved in ``directory``, returning ``passthrough_cols`` and ``score``."""
    model = PipelineModel.load(f"{directory}/model")
    return _score(model, build_posting_features(statuses, *passthrough_cols)).select(
        *passthrough_cols, "score"
    )


def predict_virality(
    statuses: DataFrame, directory: str, thresholds: Thresholds = LIVE_THRESHOLDS
) -> DataFrame:
    """Predict each original status's ``probability`` of going viral using logistic regression.

    The model and its holdout ROC AUC are saved in ``directory``.
    """
    originals = statuses.where(~F.col("retweet")).withColumn(
        "label", thresholds.viral().cast("double")
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    scored = _train_and_score(originals, estimator, directory)

    holdout = scored.where("held_out").select("score", "label").dropna()
    auc = (
        None
        if holdout.isEmpty()
        else BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(holdout)
    )
    write_report(statuses.sparkSession, directory, area_under_curve=auc)
    return scored.selectExpr(
        "status_id", "label = 1 AS viral", "held_out", "score AS probability"
    )


def run_virality_training(
    spark: SparkSession, data_dir: str, directory: str
) -> DataFrame:
    """Train the virality model on the archive and save it with its report in a new directory."""
    return predict_virality(read_split_statuses(spark, data_dir), directory)


def viral_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each original status in the archive goes viral."""
    return run_virality_training(spark, data_dir, new_work_path(spark, "virality"))


def predict_favorites(statuses: DataFrame, directory: str) -> DataFrame:
    """Return each original status's ``actual`` and ``expected`` ln(1 + favorites), using ridge regression.

    The model is saved in ``directory``.
    """
    originals = statuses.where("NOT retweet AND favorite_count >= 0").withColumn(
        "label", F.log1p("favorite_count")
    )
    scored = _train_and_score(
        originals, LinearRegression(solver="normal", regParam=0.01), directory
    )
    return scored.selectExpr(
        "status_id",
        "label AS actual",
        "held_out",
        "score AS expected",
        "label - score AS surprise",
    )


def run_favorites_training(
    spark: SparkSession, data_dir: str, directory: str
) -> DataFrame:
    """Train the expected-favorites model on the archive and save it in a new directory."""
    return predict_favorites(read_split_statuses(spark, data_dir), directory)


def expected_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected favorites to identify statuses that strongly over- or underperformed."""
    return run_favorites_training(spark, data_dir, new_work_path(spark, "favorites"))
