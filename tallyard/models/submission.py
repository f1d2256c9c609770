"""Predict an application's failure probability and duration at submission time.

Both models use only the cluster and the first resource request as features. To mirror real use,
they are trained on applications that started before a cutoff and tested on later ones.
"""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.resources import CONFIG_COLUMNS
from tallyard.filesystem import join
from tallyard.functions.times import seconds_between
from tallyard.scratch import checkpoint
from tallyard.sinks.files import write_csv

FAILURE_MODEL = "failure_model"
FAILURE_QUALITY = "failure_model_quality.csv"
DURATION_MODEL = "duration_model"
DURATION_QUALITY = "duration_model_quality.csv"

# Clusters are hashed into this many features, so new clusters need no change to a saved model.
CLUSTER_FEATURES = 128
REGULARIZATION = 0.01
# Predicted durations are clamped to between 1 and 10 ** MAX_LOG_SECONDS seconds.
MAX_LOG_SECONDS = 10.0

logger = logging.getLogger(__name__)


def train_failure_model(
    submissions: DataFrame, test_from: datetime, folder: str
) -> DataFrame:
    """Train, save and evaluate the failure model, and score every application with a start time.

    ``failed`` is null for applications that were killed or never reported an outcome; those are
    scored but excluded from training. If the training set has only one class, the predicted
    probability is constant.
    """
    outcome = F.col("outcome")
    examples = checkpoint(
        submissions.filter(F.col("start_time").isNotNull())
        .withColumn("is_test", F.col("start_time") >= F.lit(test_from))
        .withColumn(
            "failed", F.when(outcome.isin("FAILED", "SUCCEEDED"), outcome == "FAILED")
        )
        .withColumn("label", F.col("failed").cast("double"))
    )
    labelled = examples.filter(F.col("failed").isNotNull())
    class_counts = {
        (row.is_test, row.failed): row["count"]
        for row in labelled.groupBy("is_test", "failed").count().collect()
    }
    failures = class_counts.get((False, True), 0)
    successes = class_counts.get((False, False), 0)
    if failures and successes:
        train_df = labelled.filter(~F.col("is_test"))
        train_df = train_df.groupBy("cluster_id", *CONFIG_COLUMNS, "label").count()
    else:
        train_df = _build_constant_feature_rows(
            examples, {1: failures + 1, 0: successes + 1}
        )
    estimator = LogisticRegression(weightCol="count", regParam=REGULARIZATION)
    model = estimator.fit(checkpoint(_with_features(train_df)))
    model.write().overwrite().save(join(folder, FAILURE_MODEL))

    scored = _score_failures(model, examples)
    test_df = scored.filter(F.col("is_test") & F.col("failed").isNotNull())
    auc = None
    if (True, True) in class_counts and (True, False) in class_counts:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="failure_probability", numBins=0
        )
        auc = evaluator.evaluate(test_df)
    metrics = test_df.agg(
        F.count("*").alias("test_applications"),
        F.count_if("failed").alias("test_failures"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
    _report_metrics(metrics, folder, FAILURE_QUALITY)
    return scored.select("application_id", "is_test", "failed", "failure_probability")


def train_duration_model(
    submissions: DataFrame, test_from: datetime, folder: str
) -> DataFrame:
    """Train, save and evaluate the duration model, and score applications with a positive duration.

    The model fits log duration, so its errors are multiplicative rather than additive. Its RMSE is
    reported alongside a baseline that always predicts the training mean. With no training data, it
    predicts one second.
    """
    examples = checkpoint(
        submissions.withColumn(
            "duration_sec", seconds_between("start_time", "end_time")
        )
        .filter(F.col("duration_sec") > 0)
        .withColumn("is_test", F.col("start_time") >= F.lit(test_from))
        .withColumn("label", F.log10("duration_sec"))
    )
    train_df = examples.filter(~F.col("is_test"))
    (mean_label,) = train_df.agg(F.avg("label")).first()
    if mean_label is None:
        mean_label = 0.0
        train_df = _build_constant_feature_rows(examples, {0: 1})
    model = LinearRegression(regParam=REGULARIZATION, solver="normal").fit(
        _with_features(train_df)
    )
    model.write().overwrite().save(join(folder, DURATION_MODEL))

    scored = _predict_durations(model, examples)
    label = F.col("label")
    metrics = scored.filter("is_test").agg(
        F.count("*").alias("test_applications"),
        F.sqrt(F.avg((label - F.log10("predicted_sec")) ** 2)).alias("rmse_log10"),
        F.sqrt(F.avg((label - mean_label) ** 2)).alias("baseline_rmse_log10"),
    )
    _report_metrics(metrics, folder, DURATION_QUALITY)
    return scored.select("application_id", "is_test", "duration_sec", "predicted_sec")


def score_failures(requests: DataFrame, folder: str) -> DataFrame:
    """Add ``failure_probability`` to cluster and configuration rows using the saved model."""
    return _score_failures(
        LogisticRegressionModel.load(join(folder, FAILURE_MODEL)), requests
    )


def predict_durations(requests: DataFrame, folder: str) -> DataFrame:
    """Add ``predicted_sec`` to cluster and configuration rows using the saved model."""
    return _predict_durations(
        LinearRegressionModel.load(join(folder, DURATION_MODEL)), requests
    )


def _score_failures(model: LogisticRegressionModel, requests: DataFrame) -> DataFrame:
    probability = vector_to_array("probability")[1].alias("failure_probability")
    return model.transform(_with_features(requests)).select(
        *requests.columns, probability
    )


def _predict_durations(model: LinearRegressionModel, requests: DataFrame) -> DataFrame:
    clamped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(MAX_LOG_SECONDS))
    seconds = F.pow(10, clamped).alias("predicted_sec")
    return model.transform(_with_features(requests)).select(*requests.columns, seconds)


def _with_features(requests: DataFrame) -> DataFrame:
    """Add ``features``. Log scaling lets a linear model express memory per core and total size."""
    log_features = {
        f"log_{name}": F.log(F.greatest(name, F.lit(1))) for name in CONFIG_COLUMNS
    }
    hasher = FeatureHasher(
        inputCols=["cluster_id"], outputCol="site", numFeatures=CLUSTER_FEATURES
    )
    assembler = VectorAssembler(inputCols=[*log_features, "site"], outputCol="features")
    return assembler.transform(hasher.transform(requests.withColumns(log_features)))


def _build_constant_feature_rows(
    df: DataFrame, label_counts: dict[int, int]
) -> DataFrame:
    """Build training rows with identical features, so the fitted model predicts a constant."""
    counts = F.create_map(
        *(F.lit(number) for pair in label_counts.items() for number in pair)
    )
    defaults = {
        "cluster_id": F.lit(None).cast("string"),
        **dict.fromkeys(CONFIG_COLUMNS, F.lit(1)),
    }
    return (
        df.sparkSession.tvf.explode(counts).toDF("label", "count").withColumns(defaults)
    )


def _report_metrics(metrics: DataFrame, folder: str, name: str) -> None:
    metrics = checkpoint(metrics)
    logger.info("%s: %s", write_csv(metrics, folder, name), metrics.first().asDict())
