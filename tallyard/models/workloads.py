"""Cluster applications into workload profiles by duration, size and error count."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analyses.parsing import (
    filter_application_rows,
    time_span_aggs,
    filter_timestamped_lines,
)
from tallyard.filesystem import join
from tallyard.functions.line_sets import count_distinct_lines, line_word_index
from tallyard.functions.lines import is_level
from tallyard.functions.times import seconds_between
from tallyard.scratch import checkpoint

MODEL_NAME = "workload_profiles"
FEATURES = ("duration_sec", "num_files", "num_lines", "error_lines")
_APPLICATIONS_PER_TASK = 100_000


def compute_workload_features(lines: DataFrame) -> DataFrame:
    """Compute :data:`FEATURES` from distinct timestamped lines for each application with any."""
    partial_aggs = (
        filter_timestamped_lines(lines)
        .groupBy("file_path", line_word_index())
        .agg(
            *time_span_aggs("timestamp", "timestamp"),
            count_distinct_lines().alias("lines"),
            count_distinct_lines(is_level("ERROR")).alias("errors"),
        )
    )
    return (
        filter_application_rows(partial_aggs)
        .groupBy("application_id")
        .agg(
            seconds_between(F.min("start_time"), F.max("end_time")).alias(
                "duration_sec"
            ),
            F.count_distinct("file_path").alias("num_files"),
            F.sum("lines").alias("num_lines"),
            F.sum("errors").alias("error_lines"),
        )
    )


def train_profile_model(
    lines: DataFrame, folder: str, num_profiles: int = 5, seed: int = 0
) -> DataFrame:
    """Train and save a k-means model, and return each application's features and profile.

    The features span many orders of magnitude, so they are log-transformed and standardised before
    clustering. The saved model includes both the scaler and the centroids. Nothing is saved if
    there are no applications.
    """
    features = checkpoint(compute_workload_features(lines))
    has_distinct_points = F.min(F.struct(*FEATURES)) < F.max(F.struct(*FEATURES))
    num_applications, can_split = features.agg(
        F.count("*"), has_distinct_points
    ).first()
    if not num_applications:
        return features.withColumn("profile", F.lit(0))
    # K-means picks initial centroids by position, so partitioning and order must be deterministic.
    num_partitions = math.ceil(num_applications / _APPLICATIONS_PER_TASK)
    train_df = features.repartition(
        num_partitions, "application_id"
    ).sortWithinPartitions("application_id")
    # Spark's KMeans fails when all points are identical; BisectingKMeans returns a single centroid.
    estimator_cls = KMeans if can_split else BisectingKMeans
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="point", withMean=True),
        estimator_cls(
            featuresCol="point",
            predictionCol="profile",
            k=num_profiles,
            maxIter=100,
            seed=seed,
        ),
    ]
    model = Pipeline(stages=stages).fit(checkpoint(_with_log_features(train_df)))
    model.write().overwrite().save(join(folder, MODEL_NAME))
    return _assign_profiles(model, features)


def assign_profiles(lines: DataFrame, folder: str) -> DataFrame:
    """Assign each application in ``lines`` to the nearest profile saved in ``folder``."""
    return _assign_profiles(
        PipelineModel.load(join(folder, MODEL_NAME)), compute_workload_features(lines)
    )


def _assign_profiles(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(_with_log_features(features)).select(
        *features.columns, "profile"
    )


def _with_log_features(features: DataFrame) -> DataFrame:
    log_features = {f"log_{name}": F.log10(F.col(name) + 1) for name in FEATURES}
    assembler = VectorAssembler(inputCols=list(log_features), outputCol="logarithms")
    return assembler.transform(features.withColumns(log_features))
