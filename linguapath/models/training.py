"""Fit, save and load linear models of categorical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linguapath.folders import entries
from linguapath.functions.dates import shift_months
from linguapath.operators.periods import get_history_span
from linguapath.sinks.tables import staging

# Feature hashing bounds the model size even when code columns contain high-cardinality free text,
# and allows unseen and missing values to be scored.
NUM_HASHED_FEATURES = 2**14

# Regularisation strength: a category with about this many rows has its effect shrunk by half.
SHRINKAGE_ROWS = 5.0


def training_cutoff(submissions: DataFrame) -> Column:
    """Return the exclusive end date for training: one month before the latest period starts."""
    return shift_months(get_history_span(submissions).last_start, -1)


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    """Fit a ridge logistic regression of ``label``. Read scores with ``predicted_probability``."""
    counts_df = df.groupBy(*features, label.cast("double").alias("label")).count()
    # A pseudo-count of 0.5 per class (Jeffreys prior) keeps the fit finite for any input.
    prior_df = df.sparkSession.range(2).select(
        col("id").cast("double").alias("label"), lit(0.5).alias("count")
    )
    return _fit_pipeline(
        LogisticRegression(family="binomial"), counts_df, prior_df, features
    )


def fit_linear_regression(
    df: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    """Fit a ridge linear regression of ``label``. The model outputs a ``prediction`` column."""
    counts_df = df.groupBy(*features, label.alias("label")).count()
    # A dummy row with negligible weight makes the model predict 0 if the training set is empty.
    prior_df = df.sparkSession.range(1).select(
        lit(0.0).alias("label"), lit(1e-9).alias("count")
    )
    return _fit_pipeline(
        LinearRegression(solver="l-bfgs"), counts_df, prior_df, features
    )


def _fit_pipeline(
    estimator: LogisticRegression | LinearRegression,
    counts_df: DataFrame,
    prior_df: DataFrame,
    features: Sequence[str],
) -> PipelineModel:
    with staging(counts_df.sparkSession) as stage:
        # Sort so that the summation order is deterministic and refits are reproducible.
        with_prior = counts_df.unionByName(prior_df, allowMissingColumns=True)
        counts_df = stage(with_prior.orderBy(*with_prior.columns))
        total_weight = counts_df.agg(F.sum("count")).first()[0]
        hasher = FeatureHasher(
            inputCols=list(features),
            categoricalCols=list(features),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        estimator.setParams(
            weightCol="count",
            regParam=SHRINKAGE_ROWS / total_weight,
            standardization=False,
            tol=1e-5,
        )
        return Pipeline(stages=[hasher, estimator]).fit(counts_df)


def predicted_probability() -> Column:
    """Return the positive-class probability from a ``fit_logistic_regression`` model's output."""
    return vector_to_array("probability")[1]


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save ``model`` as the next numbered version in ``folder``. Earlier versions are kept."""
    model.save(f"{folder}/{_get_latest_version(spark, folder) + 1}")


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version from ``folder``."""
    return PipelineModel.load(f"{folder}/{_get_latest_version(spark, folder)}")


def _get_latest_version(spark: SparkSession, folder: str) -> int:
    return max(
        (int(name) for name in entries(spark, folder) if name.isdigit()), default=0
    )
