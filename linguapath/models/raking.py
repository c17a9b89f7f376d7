"""Rake the ``NotEng`` cohort to the provider and age distribution of the whole service."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from linguapath import codes
from linguapath.columns import AGE
from linguapath.functions.classifiers import age_band
from linguapath.operators.populations import get_completed_courses, with_cohort
from linguapath.operators.rows import distinct_rows, drop_null_rows
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import BIGINT, DOUBLE, STRING, schema_of

WEIGHTS_SCHEMA = schema_of(
    provider_id=STRING, age_band=STRING, cases=BIGINT, weight=DOUBLE
)


def raked_cohort_weights(
    spark: SparkSession, source: str, sweeps: int = 20
) -> DataFrame:
    """Weight the ``NotEng`` cohort's completed pathways for comparison with the full population.

    Uses iterative proportional fitting: each sweep scales the weights to the provider totals of
    both cohorts combined, then to the age band totals. Cases in a cell share a weight, so Spark
    aggregates the counts and pandas iterates on the small contingency table (four cells per
    provider).
    """
    margins = ["provider_id", "age_band"]

    def rake(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(margins)
        targets = {
            margin: pdf.groupby(margin)["everyone"].transform("sum")
            for margin in margins
        }
        pdf = pdf[pdf["cases"] > 0].assign(weight=1.0)
        for margin in margins * sweeps:
            weighted_totals = (
                (pdf["cases"] * pdf["weight"]).groupby(pdf[margin]).transform("sum")
            )
            pdf["weight"] *= targets[margin][pdf.index] / weighted_totals
        return pdf.drop(columns="everyone")

    src = Sources(spark, source)
    with_age_band = get_completed_courses(src).withColumn("age_band", age_band(AGE))
    courses = drop_null_rows(with_age_band, "age_band")
    cells = (
        distinct_rows(with_cohort(courses, src), "pathway_id", "cohort", *margins)
        .groupBy(*margins)
        .agg(
            count_if(col("cohort") == codes.NOT_ENG).alias("cases"),
            count("*").alias("everyone"),
        )
    )
    return cells.groupBy().applyInPandas(rake, WEIGHTS_SCHEMA)
