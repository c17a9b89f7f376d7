"""Ratios, rounding and confidence limits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from linguapath.functions import ColumnOrName, as_column

Z_95 = 1.96


def round_days(days: ColumnOrName) -> Column:
    """Round to whole days, with ties rounded away from zero. The result remains a double."""
    return F.round(days, 0)


def wait_gap(second: ColumnOrName, first: ColumnOrName) -> Column:
    """Return the difference between two rounded mean waits, or null if either is null.

    The two means can cover different pathways, so this is not a mean gap and can be negative.
    """
    return as_column(second) - as_column(first)


def guarded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a ratio for publication, returning null rather than 0 when either operand is 0."""
    return when(as_column(numerator) != 0, try_divide(numerator, denominator))


def recovery_rate() -> Column:
    """Return recoveries over finished courses, excluding patients who started below caseness."""
    return guarded_ratio(
        "count_recovery", col("count_finished") - col("count_not_caseness")
    )


def improvement_rate() -> Column:
    """Return the proportion of all finished courses with reliable improvement."""
    return guarded_ratio("count_improvement", "count_finished")


def reliable_recovery_rate() -> Column:
    """Return the proportion of all finished courses with both recovery and reliable improvement."""
    return guarded_ratio("count_reliable_recovery", "count_finished")


def wilson_limits(
    successes: ColumnOrName, trials: ColumnOrName
) -> tuple[Column, Column]:
    """Return the 95% Wilson score interval, which suits small samples; null for zero trials."""
    successes = as_column(successes)
    trials = as_column(trials)
    centre = successes + Z_95**2 / 2
    margin = Z_95 * sqrt(successes * (1 - try_divide(successes, trials)) + Z_95**2 / 4)
    lower = when(successes == 0, 0.0).otherwise((centre - margin) / (trials + Z_95**2))
    upper = when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + Z_95**2)
    )
    return when(trials > 0, lower), when(trials > 0, upper)
