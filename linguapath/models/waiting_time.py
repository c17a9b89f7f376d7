"""Predict the waiting time for a new referral."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, struct

from linguapath import codes
from linguapath.columns import (
    AGE,
    FIRST_THERAPY_ON,
    PERIOD_START,
    PREFERRED_CODE,
    RECEIVED_ON,
)
from linguapath.folders import resolve_output_folder
from linguapath.functions.classifiers import age_band
from linguapath.functions.dates import wait_days
from linguapath.models.training import (
    fit_linear_regression,
    load_model,
    save_model,
    training_cutoff,
)
from linguapath.operators.populations import get_pathway_rows, with_patient
from linguapath.sinks.tables import materialize_table, staging
from linguapath.sources.reader import Sources

FEATURES = ("provider_id", "language_code", "prefers_english", "age_band")


def wait_prediction(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train and save a model of the wait to first treatment, then score the most recent pathways.

    The model is trained on pathways first treated before the last two months and scores the rest.
    Waiting times are long-tailed, so the label is log-transformed and predictions approximate the
    median wait.
    """
    src = Sources(spark, source)
    target = resolve_output_folder(spark, target)
    model_folder = f"{target}/wait_model"
    is_train = col("first_treated_on") < training_cutoff(src.submissions)
    with staging(spark) as stage:
        pathways = stage(get_treated_pathways(src))
        model = fit_linear_regression(
            pathways.filter(is_train), FEATURES, log1p("wait_days")
        )
        save_model(spark, model, model_folder)
        scored = load_model(spark, model_folder).transform(pathways.filter(~is_train))
        predicted_days = greatest(expm1("prediction"), lit(0.0))
        predictions = scored.select(
            "pathway_id", "wait_days", predicted_days.alias("predicted_days")
        )
        return materialize_table(predictions, f"{target}/wait_predictions")


def get_treated_pathways(src: Sources) -> DataFrame:
    """Return each treated pathway's wait, with ``FEATURES`` from its earliest submitted record."""
    submitted_record = struct(
        PERIOD_START,
        "record_number",
        "provider_id",
        col(PREFERRED_CODE).alias("language_code"),
        age_band(AGE).alias("age_band"),
    )
    return (
        with_patient(get_pathway_rows(src), src, "left")
        .groupBy("pathway_id")
        .agg(
            F.min(FIRST_THERAPY_ON).alias("first_treated_on"),
            wait_days(F.min(RECEIVED_ON), F.min(FIRST_THERAPY_ON)).alias("wait_days"),
            F.min(submitted_record).alias("on_arrival"),
        )
        .filter(col("wait_days") >= 0)
        .select("pathway_id", "first_treated_on", "wait_days", "on_arrival.*")
        .withColumn("prefers_english", col("language_code") == codes.ENGLISH)
    )
