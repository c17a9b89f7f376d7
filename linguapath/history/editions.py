"""Point-in-time editions of the five reports, as published by each past monthly run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit
from pyspark.sql.types import StructType

from linguapath.columns import PERIOD_START
from linguapath.folders import resolve_output_folder
from linguapath.functions.dates import month_start, shift_months, utc_date
from linguapath.operators.filters import filter_latest_submissions
from linguapath.operators.rows import union_all
from linguapath.operators.versions import last_flag_changes
from linguapath.plans.refresh import REPORTS
from linguapath.plans.report import Report
from linguapath.session import run_concurrently
from linguapath.sinks.snapshots import SnapshotTable
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import DATE, schema_of
from linguapath.summaries.inputs import edition_inputs
from linguapath.summaries.store import get_summaries_folder


def get_versions_by_run(src: Sources, run_dates: Sequence[date]) -> DataFrame:
    """Return the submissions current as of 00:00 UTC on each ``run_date``, with ``in_window``.

    A run's window ends at the latest period received, whether or not its submission was current.
    """

    def expand_as_of_runs(df: DataFrame, timestamp_col: str) -> DataFrame:
        run_date = explode(lit(list(run_dates)).cast("array<date>"))
        return df.withColumn("run_date", run_date).filter(
            utc_date(timestamp_col) < col("run_date")
        )

    latest_period = F.max(PERIOD_START).over(Window.partitionBy("run_date"))
    submissions = expand_as_of_runs(src.submissions, "submitted_at").withColumn(
        "in_window", col(PERIOD_START) >= shift_months(latest_period, -1)
    )
    flags = last_flag_changes(
        expand_as_of_runs(src.flag_changes, "changed_at"), "run_date"
    )
    return submissions.join(
        filter_latest_submissions(flags), ["run_date", "audit_id"], "left_semi"
    )


def replay_monthly_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_dates: Sequence[date | str] | None = None,
) -> DataFrame:
    """Replay past monthly runs from the versions current at the time, and archive each edition.

    A run starts at 00:00 UTC on its date; by default there is one after each month in which a
    submission arrived. It uses only earlier submissions and flag changes, so later data never
    alters it. Returns all measures in the archive, which stores the five reports by ``run_date``.

    Fact tables are read only for versions with no summary in the target, and each report is
    computed for all runs at once.
    """
    src, target = Sources(spark, source), resolve_output_folder(spark, target)
    if run_dates is None:
        next_month = shift_months(month_start(utc_date("submitted_at")), 1)
        run_dates = src.submissions.agg(collect_set(next_month)).first()[0]
    run_dates = sorted({date.fromisoformat(str(day)) for day in run_dates})

    def archive_report(report: Report) -> DataFrame:
        schema = StructType([*schema_of(run_date=DATE), *report.schema])
        table = SnapshotTable(
            spark, f"{target}/editions/{report.name}", schema, "run_date"
        )
        table.replace(report.compute(inputs), run_dates)
        return report.as_measures(table.read(), "run_date")

    versions = get_versions_by_run(src, run_dates)
    summaries_folder = get_summaries_folder(spark, target)
    with edition_inputs(
        src, versions, "run_date", summaries_folder, is_short=True
    ) as inputs:
        return union_all(run_concurrently(spark, archive_report, REPORTS))
