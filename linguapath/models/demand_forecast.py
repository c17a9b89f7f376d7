"""Forecast interpreter demand by language."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from linguapath.columns import CONTACT_DATE, CONTACT_ID
from linguapath.functions.conditions import needed_interpreter
from linguapath.functions.dates import (
    in_period,
    month_number,
    month_start,
    shift_months,
)
from linguapath.operators.periods import get_history_span
from linguapath.operators.populations import get_current_contacts, with_listed_language
from linguapath.operators.ranking import group_total, share_of_group
from linguapath.operators.rows import drop_null_rows
from linguapath.sources.reader import Sources

# Monthly exponential decay factor used to smooth each language's share of demand.
SHARE_DECAY = 0.7
# Lookback window for the national trend, and the damping factor applied per forecast month.
TREND_MONTHS = 12
TREND_DAMPING = 0.8


def interpreter_demand_forecast(
    spark: SparkSession, source: str, test_months: int = 3, months_ahead: int = 3
) -> DataFrame:
    """Forecast the monthly number of appointments that need an interpreter, by language.

    The latest ``test_months`` are held out and returned with their ``actual`` demand. Most
    languages are too sparse for a trend of their own, so national demand is forecast with a
    damped trend and allocated top-down using each language's smoothed share.
    """
    src = Sources(spark, source)
    span = get_history_span(src.submissions)
    origin = shift_months(month_start(span.last_start), -test_months)
    month_offset = month_number("month") - month_number(origin)
    history_months = month_number(origin) - month_number(span.first_start)
    trend_months = least(history_months, lit(TREND_MONTHS))

    def demand_at(offset: Column | int) -> Column:
        return F.sum(when(month_offset == offset, col("demand")).otherwise(0))

    language_stats = (
        count_monthly_demand(src)
        .groupBy("language_code")
        .agg(
            F.sum(
                when(
                    month_offset <= 0, col("demand") * F.pow(SHARE_DECAY, -month_offset)
                )
            ).alias("smoothed"),
            demand_at(0).alias("level"),
            try_divide(demand_at(0) - demand_at(-trend_months), trend_months).alias(
                "trend"
            ),
            array(*(demand_at(i + 1) for i in range(test_months))).alias("actuals"),
        )
    )
    horizon = col("ahead")
    damped_steps = (
        TREND_DAMPING * (1 - F.pow(TREND_DAMPING, horizon)) / (1 - TREND_DAMPING)
    )
    national_forecast = group_total(
        col("level") + zeroifnull("trend") * damped_steps, "ahead"
    )
    share = share_of_group("smoothed", "ahead")
    return (
        drop_null_rows(language_stats, "smoothed")
        .withColumn("ahead", explode(sequence(lit(1), lit(test_months + months_ahead))))
        .select(
            "language_code",
            shift_months(origin, horizon).alias("month"),
            get("actuals", horizon - 1).cast("bigint").alias("actual"),
            greatest(national_forecast * share, lit(0.0)).alias("forecast"),
        )
    )


def count_monthly_demand(src: Sources) -> DataFrame:
    """Count appointments needing an interpreter, attended or not, by listed language and month."""
    contacts = get_current_contacts(src).filter(
        in_period(CONTACT_DATE) & needed_interpreter()
    )
    return (
        with_listed_language(drop_null_rows(contacts, CONTACT_ID), src)
        .groupBy("language_code", "month")
        .agg(count_distinct(CONTACT_ID).alias("demand"))
    )
