"""Training, persistence and evaluation of supervised models."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import create_small_df
from tallyhouse.storage.journal import CommitLog
from tallyhouse.storage.scratch import cached

# Floating-point sums across partitions vary slightly between runs; rounding keeps scores reproducible.
SCORE_DECIMALS = 6


def fit_linear_model(
    training_df: DataFrame, features: Mapping[str, str], family: str
) -> PipelineModel:
    """Fit a generalised linear model to training data with a ``label`` column and an optional ``weight`` column.

    ``features`` maps names to SQL expressions, with nulls replaced by 0. The expressions are saved in the pipeline,
    so training and scoring use identical features. Fitting takes only a few passes, regardless of row count.
    """
    feature_sql = ", ".join(
        f"coalesce(double({expression}), 0) AS x_{name}"
        for name, expression in features.items()
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"x_{name}" for name in features], outputCol="features"
        ),
    ]
    weighted_df = (
        training_df
        if "weight" in training_df.columns
        else training_df.withColumn("weight", F.lit(1.0))
    )
    features_df = (
        PipelineModel(feature_stages)
        .transform(weighted_df)
        .selectExpr("features", "double(label) AS label", "weight")
    )
    # Two pseudo-observations with label 0.5 and negligible weight keep the fit defined when there is no training data.
    prior_df = training_df.sparkSession.range(0, 2, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.col("id").cast("double"), len(features))),
        F.lit(0.5),
        F.lit(1e-6),
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-3, tol=1e-4
    )
    with cached(features_df.union(prior_df)) as cached_df:
        return PipelineModel([*feature_stages, estimator.fit(cached_df)])


def score(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the model's prediction as ``output_col``, clipped to a minimum of 0 and rounded."""
    prediction = F.round(F.greatest("prediction", F.lit(0.0)), SCORE_DECIMALS)
    return model.transform(df).select(*df.columns, prediction.alias(output_col))


def save_model(
    model: PipelineModel, spark: SparkSession, folder: str, name: str
) -> None:
    """Save a new model version, which becomes current only after the write completes. Older versions are retained."""
    version = uuid.uuid4().hex
    model.save(f"{folder}/{name}/{version}")
    CommitLog(spark, folder, name).add({"version": version})


def load_model(spark: SparkSession, folder: str, name: str) -> PipelineModel:
    """Load the latest committed version of a model."""
    return PipelineModel.load(
        f"{folder}/{name}/{CommitLog(spark, folder, name).last()['version']}"
    )


def evaluate_classifier(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Evaluate ranking quality (``roc_auc``) and calibration (mean predicted probability vs. observed rate)."""
    eval_df = predictions.select(
        F.col(probability_col).alias("rawPrediction"),
        F.col(label_col).cast("double").alias("label"),
    )
    count, mean_probability, outcome_rate = eval_df.agg(
        F.count("*"), F.avg("rawPrediction"), F.avg("label")
    ).first()
    roc_auc = (
        BinaryClassificationEvaluator().evaluate(eval_df)
        if count and 0 < outcome_rate < 1
        else None
    )
    schema = (
        "scored bigint, mean_probability double, outcome_rate double, roc_auc double"
    )
    return create_small_df(
        predictions.sparkSession,
        [(count, mean_probability, outcome_rate, roc_auc)],
        schema,
    )
