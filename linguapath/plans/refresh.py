"""Monthly refresh that recomputes the latest months of all five report tables.

A run overwrites exactly the months in its window, so it is idempotent. The reports are computed
concurrently but published in order. An interrupted run leaves every table readable and the
remaining tables untouched, and the next run with the same files and window resumes from there.

Reports are computed from per-submission-version summaries stored in the target, so a run reads
fact rows only for versions that are new or have changed since the previous run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from linguapath.columns import PERIOD_START
from linguapath.folders import create_marker, entries, resolve_output_folder
from linguapath.functions.dates import month_start, months_from_to
from linguapath.operators.filters import filter_latest_submissions
from linguapath.operators.periods import (
    ReportingWindow,
    compute_window_bounds,
    get_reporting_window,
)
from linguapath.operators.rows import union_all
from linguapath.operators.versions import with_row_counts
from linguapath.plans.avg_waits import AVG_WAITS
from linguapath.plans.discharge_codes import DISCHARGE_CODES
from linguapath.plans.interpreter_present import INTERPRETER_PRESENT
from linguapath.plans.outcomes import OUTCOMES
from linguapath.plans.releases import ReleaseLog
from linguapath.plans.report import Report
from linguapath.plans.top_languages import TOP_LANGUAGES
from linguapath.session import started
from linguapath.sinks.commits import CommitLog
from linguapath.sinks.monthly import resolve_target_folder
from linguapath.sinks.tables import materialize_table, scratch_database
from linguapath.sources.loading import store_sources
from linguapath.sources.reader import CATALOG_PREFIX, Sources
from linguapath.sources.schemas import REPORT_SOURCES
from linguapath.summaries.inputs import run_inputs
from linguapath.summaries.store import get_summaries_folder

REPORTS = (TOP_LANGUAGES, AVG_WAITS, INTERPRETER_PRESENT, DISCHARGE_CODES, OUTCOMES)


class RunCheckpoint:
    """Track which reports a run has published, using empty marker files under ``target/_runs``.

    The latest run is resumed if it is unfinished, neither its window nor any source file has
    changed, and nothing was rolled back. Otherwise a new run starts, so reports from different data
    are never mixed.
    """

    FINISHED = "finished"

    def __init__(self, src: Sources, window: ReportingWindow, target: str):
        self._spark = src.spark
        runs_folder = f"{resolve_target_folder(src.spark, target)}/_runs"
        latest_commit = CommitLog(self._spark, runs_folder).latest()
        run_key = f"{window}_{src.fingerprint(REPORT_SOURCES)}_{latest_commit}"
        runs = entries(self._spark, runs_folder)
        latest_run_id = max((int(run.partition("_")[0]) for run in runs), default=0)

        self._folder = f"{runs_folder}/{latest_run_id:06d}_{run_key}"
        self.done = set(entries(self._spark, self._folder))
        if not self.done or self.FINISHED in self.done:
            self._folder = f"{runs_folder}/{latest_run_id + 1:06d}_{run_key}"
            self.done = set()
            self.mark("started")

    def mark(self, step: str) -> None:
        """Record that ``step`` is complete."""
        create_marker(self._spark, f"{self._folder}/{step}")
        self.done.add(step)


def refresh_reports(
    spark: SparkSession,
    source: str,
    target: str,
    offset: int = 0,
    lookback: int | None = 1,
    reports: Sequence[Report] = REPORTS,
    stop_after: int | None = None,
    afresh: bool = False,
) -> list[str]:
    """Overwrite the window's months in the report tables of a folder or ``catalog:DATABASE``.

    The window ends ``offset`` months from the latest period and starts ``lookback`` months before
    that, or at the earliest period for ``None``. ``stop_after`` stops the run after publishing that
    many reports, so it can be split across invocations. ``afresh`` rebuilds the summary of every
    version. Returns the names of the published reports.
    """
    src, target = Sources(spark, source), resolve_output_folder(spark, target)
    window = get_reporting_window(src.submissions, offset, lookback)
    tables = {report.name: report.table(spark, target) for report in reports}
    windows = {name: table.widen(window) for name, table in tables.items()}
    checkpoint = RunCheckpoint(src, window, target)
    pending = [report for report in reports if report.name not in checkpoint.done]
    scheduled = pending[:stop_after]

    with ExitStack() as stack:
        summaries_folder = get_summaries_folder(spark, target)
        inputs = stack.enter_context(
            run_inputs(src, windows.values(), summaries_folder, afresh)
        )
        names = [report.name for report in scheduled]
        prepare_fns = {
            n: stack.enter_context(tables[n].replacing(windows[n])) for n in names
        }

        def prepare_report(report: Report) -> Callable[[], object]:
            return prepare_fns[report.name](
                report.compute(inputs[windows[report.name]])
            )

        with started(spark, prepare_report, scheduled) as futures:
            for name, future in zip(names, futures):
                publish = future.result()
                publish()
                checkpoint.mark(name)
    if scheduled == pending:
        ReleaseLog(spark, target, reports).add()
        checkpoint.mark(RunCheckpoint.FINISHED)
    return names


def read_stored_measures(spark: SparkSession, target: str) -> DataFrame:
    """Read the five tables in long format, as ``(report, month, label, measure, value)``."""
    return union_all(
        report.as_measures(report.read(spark, target)) for report in REPORTS
    )


def count_stored_rows(spark: SparkSession, target: str) -> DataFrame:
    """Count the rows in each of the five tables by month."""
    report_rows = union_all(
        report.read(spark, target).select(lit(report.name).alias("report"), "month")
        for report in REPORTS
    )
    return report_rows.groupBy("report", "month").agg(count("*").alias("stored_rows"))


def refresh_all_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    offsets: Sequence[int] = (-1, 0, 0),
) -> DataFrame:
    """Run the monthly refresh for each offset in order and return all stored measures.

    The default is last month's run, this month's run, and a rerun of this month. That leaves three
    months, each stored once.
    """
    target = resolve_output_folder(spark, target)
    for offset in offsets:
        refresh_reports(spark, source, target, offset)
    return read_stored_measures(spark, target)


def backfill_all_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    lookback: int | None = None,
) -> DataFrame:
    """Build the five tables over the full history, for an initial load or after a rule change."""
    target = resolve_output_folder(spark, target)
    refresh_reports(spark, source, target, lookback=lookback, afresh=True)
    return read_stored_measures(spark, target)


def report_releases(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    offsets: Sequence[int] = (-1, 0),
) -> DataFrame:
    """Run the monthly refresh for each offset, then return the measures of every release.

    Each finished run creates a release, which stays readable as it was published. With no offsets,
    this only reads the target's existing releases.
    """
    target = resolve_output_folder(spark, target)
    for offset in offsets:
        refresh_reports(spark, source, target, offset)
    return ReleaseLog(spark, target, REPORTS).measures()


def refresh_from_bucketed_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the sources by patient record, run the monthly refresh and return the stored measures.

    Bucketing lets any job on ``database`` join patients without shuffling them. If no database is
    given, a temporary one is used and dropped after the run. ``buckets`` defaults to the number of
    shuffle partitions.
    """
    target = resolve_output_folder(spark, target)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with nullcontext(database) if database else scratch_database(spark) as db_name:
        store_sources(spark, source, CATALOG_PREFIX + db_name, buckets)
        refresh_reports(spark, CATALOG_PREFIX + db_name, target)
    return read_stored_measures(spark, target)


def refresh_resume_after_stop(
    spark: SparkSession, source: str, target: str | None = None, stop_after: int = 2
) -> DataFrame:
    """Simulate recovery by interrupting a monthly run, resuming it and counting the stored rows.

    Last month's run is completed first. Rows are counted at the ``stopped`` and ``resumed`` stages;
    the first count is materialized in the ``row_counts_at_stop`` table.
    """
    target = resolve_output_folder(spark, target)
    refresh_reports(spark, source, target, offset=-1)
    refresh_reports(spark, source, target, stop_after=stop_after)
    counts_at_stop = materialize_table(
        count_stored_rows(spark, target), f"{target}/row_counts_at_stop"
    )
    refresh_reports(spark, source, target)
    counts_by_stage = {
        "stopped": counts_at_stop,
        "resumed": count_stored_rows(spark, target),
    }
    return union_all(
        df.select(lit(stage).alias("stage"), "*")
        for stage, df in counts_by_stage.items()
    )


def reporting_windows(
    spark: SparkSession,
    source: str,
    offsets: Sequence[int] = range(-12, 1),
    lookback: int = 1,
) -> DataFrame:
    """Return the window for each month offset and the number of source rows that it covers."""
    src = Sources(spark, source)
    windows = compute_window_bounds(src.submissions, offsets, lookback)
    versions = with_row_counts(filter_latest_submissions(src.submissions), src)
    month = explode(months_from_to("window_start", "period_start"))
    in_window = (col("month") == month_start(PERIOD_START)) & col(PERIOD_START).between(
        col("window_start"), col("period_start")
    )
    return (
        windows.withColumn("month", month)
        .join(versions, in_window, "left")
        .groupBy(*windows.columns)
        .agg(
            count("audit_id").alias("current_submissions"),
            F.sum("referral_rows").alias("referral_rows"),
            F.sum("contact_rows").alias("contact_rows"),
        )
        .fillna(0)
    )
