"""Wait-time distributions and waiting lists that supplement the published mean waits."""

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    percentile_approx,
    product,
    when,
)

from linguapath import codes
from linguapath.columns import PERIOD_END, RECEIVED_ON
from linguapath.functions.conditions import indicator, waiting_at_period_end
from linguapath.functions.dates import quarter_start, wait_days
from linguapath.operators.periods import get_history_span
from linguapath.operators.populations import (
    get_first_treatments,
    get_pathway_rows,
    summarize_pathways,
    with_cohort,
    with_language,
)
from linguapath.operators.quantiles import (
    build_cumulative_histogram,
    histogram_mean,
    histogram_quantile,
)
from linguapath.operators.ranking import running_total
from linguapath.operators.rows import distinct_rows
from linguapath.sources.reader import Sources

# The rank error of an approximate quantile is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 1_000

GAP_INTERVAL_SCHEMA = (
    "quarter date, gap_days int, low_days int, high_days int, cohorts int"
)


def wait_distribution_by_language(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact median and p90 waits by language, and the shares seen within 6 and 18 weeks."""
    sources = Sources(spark, source)
    treated_df = with_language(get_first_treatments(sources), sources)
    waits_df = distinct_rows(treated_df, "language_code", "pathway_id", "wait")
    wait = col("wait")
    return (
        build_cumulative_histogram(waits_df, ["language_code"], "wait")
        .groupBy("language_code")
        .agg(
            F.sum("frequency").alias("waits"),
            histogram_mean(wait).alias("mean_days"),
            histogram_quantile("wait", Fraction(1, 2)).alias("median_days"),
            histogram_quantile("wait", Fraction(9, 10)).alias("p90_days"),
            histogram_mean(indicator(wait <= codes.SIX_WEEKS)).alias("within_6_weeks"),
            histogram_mean(indicator(wait <= codes.EIGHTEEN_WEEKS)).alias(
                "within_18_weeks"
            ),
        )
    )


def approx_wait_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 waits by provider and cohort using mergeable quantile sketches."""
    sources = Sources(spark, source)
    treated_df = with_cohort(get_first_treatments(sources), sources)
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "wait", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        distinct_rows(treated_df, "provider_id", "cohort", "pathway_id", "wait")
        .groupBy("provider_id", "cohort")
        .agg(
            count("*").alias("waits"),
            *(
                quantiles[index].alias(f"p{p}_days")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def bootstrap_median_wait_gap(
    spark: SparkSession, source: str, resamples: int = 20_000
) -> DataFrame:
    """Compute a 95% bootstrap interval for each quarter's median wait gap, ``NotEng`` minus ``Eng``.

    Rows are not resampled. The k-th order statistic of n uniform draws follows a Beta(k, n + 1 - k)
    distribution, so one draw from it, looked up in the cohort's cumulative histogram, gives the
    median of a full resample. Each quarter's task therefore needs only two histograms of wait days.
    The random seed is derived from the quarter.
    """

    def compute_interval(histograms_pdf: pd.DataFrame) -> pd.DataFrame:
        quarter = histograms_pdf["quarter"].iloc[0]
        rng = np.random.default_rng(quarter.toordinal())
        observed_gap = 0
        resampled_gaps = np.zeros(resamples, dtype=np.int64)
        for sign, cohort_pdf in histograms_pdf.sort_values("wait").groupby("sign"):
            waits = cohort_pdf["wait"].to_numpy()
            cumulative_counts = cohort_pdf["count"].cumsum().to_numpy()
            sample_size = cumulative_counts[-1]
            median_rank = (sample_size + 1) // 2
            sampled_ranks = (
                rng.beta(median_rank, sample_size + 1 - median_rank, resamples)
                * sample_size
            )
            observed_gap += (
                sign * waits[np.searchsorted(cumulative_counts, median_rank)]
            )
            resampled_gaps += (
                sign * waits[np.searchsorted(cumulative_counts, sampled_ranks)]
            )
        ci_lower, ci_upper = np.quantile(
            resampled_gaps, [0.025, 0.975], method="inverted_cdf"
        )
        return pd.DataFrame(
            [
                (
                    quarter,
                    observed_gap,
                    ci_lower,
                    ci_upper,
                    histograms_pdf["sign"].nunique(),
                )
            ]
        )

    sources = Sources(spark, source)
    waits_df = distinct_rows(
        with_cohort(get_first_treatments(sources), sources),
        quarter_start("month").alias("quarter"),
        when(col("cohort") == codes.ENG, -1).otherwise(1).alias("sign"),
        "pathway_id",
        "wait",
    )
    return (
        waits_df.groupBy("quarter", "sign", "wait")
        .count()
        .groupBy("quarter")
        .applyInPandas(compute_interval, GAP_INTERVAL_SCHEMA)
        .where(col("cohorts") == 2)
        .drop("cohorts")
    )


def month_end_waiting_list(spark: SparkSession, source: str) -> DataFrame:
    """Count the pathways still waiting at each period end, which the mean waits exclude."""
    sources = Sources(spark, source)
    waiting_df = with_cohort(
        get_pathway_rows(sources).where(waiting_at_period_end()), sources
    )
    return (
        waiting_df.groupBy("month", "provider_id", "cohort", "pathway_id")
        .agg(F.max(wait_days(RECEIVED_ON, PERIOD_END)).alias("wait"))
        .groupBy("month", "provider_id", "cohort")
        .agg(
            count("*").alias("waiting"),
            count_if(col("wait") > codes.SIX_WEEKS).alias("over_6_weeks"),
            count_if(col("wait") > codes.EIGHTEEN_WEEKS).alias("over_18_weeks"),
            F.max("wait").alias("longest_days"),
        )
    )


def time_to_treatment_curve(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the share of each cohort still untreated after each day of waiting (Kaplan-Meier).

    People who left untreated or are still waiting are right-censored at their last observed day.
    """
    sources = Sources(spark, source)
    is_observed_from_start = (
        col("received_on") >= get_history_span(sources.submissions).first_start
    )
    duration = wait_days("received_on", coalesce("first_treated_on", "last_day"))
    hazard = col("treated") / col("at_risk")
    cumulative_window = Window.partitionBy("cohort").orderBy("wait_days")
    return (
        summarize_pathways(sources)
        .where(is_observed_from_start & (duration >= 0))
        .groupBy("cohort", duration.alias("wait_days"))
        .agg(count("*").alias("leaving"), count("first_treated_on").alias("treated"))
        .withColumn(
            "at_risk", running_total("leaving", ["cohort"], [desc("wait_days")])
        )
        .where(col("treated") > 0)
        .withColumn("still_waiting", product(1 - hazard).over(cumulative_window))
        .select("cohort", "wait_days", "at_risk", "treated", "still_waiting")
    )
