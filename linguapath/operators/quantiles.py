"""Exact quantiles of integer day counts, computed from a histogram to avoid sorting rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from linguapath.operators.ranking import group_total, running_total


def build_cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each value's ``frequency``, cumulative count ``so_far`` and group ``total``.

    Values are day counts, so the date range bounds a group's histogram regardless of its row count.
    """
    frequencies = df.groupBy(*group_cols, value_col).agg(count("*").alias("frequency"))
    return frequencies.withColumns(
        {
            "so_far": running_total("frequency", group_cols, [value_col]),
            "total": group_total("frequency", *group_cols),
        }
    )


def histogram_quantile(value_col: str, quantile: Fraction) -> Column:
    """Aggregate a cumulative histogram to the value at rank ``ceiling(quantile * total)``."""
    reaches_quantile = (
        col("so_far") * quantile.denominator >= col("total") * quantile.numerator
    )
    return F.min(when(reaches_quantile, col(value_col)))


def histogram_mean(value: Column) -> Column:
    """Aggregate a cumulative histogram to the frequency-weighted mean of ``value``."""
    return F.sum(value * col("frequency")) / F.sum("frequency")
