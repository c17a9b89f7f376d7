"""Estimate the adjusted odds ratio of recovery by preferred language."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, zeroifnull

from linguapath import codes
from linguapath.columns import (
    AGE,
    FIRST_THERAPY_ON,
    RECEIVED_ON,
    RECOVERED,
    STATED_SESSIONS,
)
from linguapath.functions.classifiers import valid_age
from linguapath.functions.conditions import at_caseness, indicator
from linguapath.functions.dates import wait_days
from linguapath.operators.populations import get_completed_courses, with_language
from linguapath.operators.rows import drop_null_rows
from linguapath.sinks.tables import staging
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import BIGINT, DOUBLE, STRING, schema_of

PREDICTORS = ("not_english", "age_decades", "sessions", "wait_weeks")
TERMS = (*PREDICTORS, "intercept")
ESTIMATES_SCHEMA = schema_of(
    term=STRING, cases=BIGINT, odds_ratio=DOUBLE, std_error=DOUBLE
)

# The solver converges in a few iterations when a finite solution exists, so reaching this limit
# means the coefficients are diverging.
MAX_ITERATIONS = 25


def recovery_odds_model(spark: SparkSession, source: str) -> DataFrame:
    """Fit a logistic regression of recovery on language, age, sessions and wait, using all cases.

    The fit is unpenalised. ``std_error`` is the standard error of the log of ``odds_ratio``. Both
    are null if there is no unique, finite solution.
    """
    cases = get_recovery_cases(Sources(spark, source))
    with staging(spark) as stage:
        counts_df = stage(cases.groupBy(*PREDICTORS, "recovered").count())
        num_cases = counts_df.agg(F.sum("count")).first()[0] or 0
        estimates = _fit_logistic_regression(counts_df) or [(None, None)] * len(TERMS)
    columns = [TERMS, [num_cases] * len(TERMS), *zip(*estimates)]
    return spark.createDataFrame(
        pa.table(columns, names=ESTIMATES_SCHEMA.names), ESTIMATES_SCHEMA
    )


def get_recovery_cases(src: Sources) -> DataFrame:
    """Return distinct completed courses that started at caseness and have no null predictors."""
    cases = with_language(get_completed_courses(src).filter(at_caseness()), src).select(
        "pathway_id",
        indicator(col("language_code") != codes.ENGLISH).alias("not_english"),
        (valid_age(AGE) / 10).alias("age_decades"),
        col(STATED_SESSIONS).alias("sessions"),
        (wait_days(RECEIVED_ON, FIRST_THERAPY_ON) / 7).alias("wait_weeks"),
        indicator(RECOVERED).alias("recovered"),
    )
    return drop_null_rows(cases, *PREDICTORS).distinct()


def _fit_logistic_regression(counts_df: DataFrame) -> list[tuple[float, float]] | None:
    """Return the odds ratio and standard error for each of ``TERMS``, or None if no fit exists."""
    if not _has_full_rank(counts_df):
        return None
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="recovered",
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        tol=1e-8,
    )
    assembler = VectorAssembler(inputCols=list(PREDICTORS), outputCol="features")
    model = regression.fit(assembler.transform(counts_df))
    if model.summary.numIterations >= MAX_ITERATIONS:
        return None
    coefficients = [*model.coefficients, model.intercept]
    return list(
        zip(map(math.exp, coefficients), model.summary.coefficientStandardErrors)
    )


def _has_full_rank(counts_df: DataFrame) -> bool:
    """Check that the design matrix has full rank, with no constant or collinear predictors."""
    terms = [*(col(name).cast("double") for name in PREDICTORS), lit(1.0)]
    dot_products = [array(*(zeroifnull(F.sum(a * b)) for b in terms)) for a in terms]
    gram = np.array(counts_df.agg(*dot_products).first())
    # Scale to unit norm so a large-valued term cannot push the others below the rank tolerance.
    norms = np.sqrt(np.diag(gram))
    return norms.all() and np.linalg.matrix_rank(gram / np.outer(norms, norms)) == len(
        TERMS
    )
