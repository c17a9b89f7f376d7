"""Compute the reports from stored summaries, for one run or for many in a single plan."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from linguapath.columns import PERIOD_START
from linguapath.operators.filters import filter_latest_submissions
from linguapath.operators.periods import ReportingWindow
from linguapath.operators.pruning import apply_bloom_filter
from linguapath.operators.rows import distinct_rows
from linguapath.operators.skew import (
    bounded_task_size,
    is_small,
    join_dimension,
    apply_copartitioned,
)
from linguapath.plans.inputs import PathwayStep, ReportInputs, unchanged
from linguapath.session import run_concurrently
from linguapath.sinks.commits import CommitLog
from linguapath.sinks.tables import Stage, staging
from linguapath.sources.reader import Sources
from linguapath.summaries.store import SummaryStore, updated_store


class SummaryInputs(ReportInputs):
    """Inputs for one run, read from a store that is up to date for the current versions.

    The only source tables read are the submissions and the language lookup. If ``stage`` is given
    and the window covers a small part of its batches, its rows are staged once for all reports.
    """

    def __init__(
        self,
        src: Sources,
        window: ReportingWindow | None,
        store: SummaryStore,
        stage: Stage | None = None,
    ):
        super().__init__(src, window)
        self._store, self._copies = store, 1
        self._in_window = dict(self._used_versions().collect())
        self._recent = [
            version for version, in_window in self._in_window.items() if in_window
        ]
        tables = [
            store.read(table, self._recent) for table in ("referrals", "contacts")
        ]
        if stage and store.is_mixed(self._recent) and not all(map(is_small, tables)):
            tables = run_concurrently(
                src.spark, stage, [df.drop("record_number") for df in tables]
            )
        self._referrals, self._contacts = tables

    @property
    def usable(self) -> DataFrame:
        return self._for_windows(self._referrals)

    @property
    def stored_contacts(self) -> DataFrame:
        return self._contacts

    def referrals(self) -> DataFrame:
        return self.usable.filter("has_patient")

    def contacts(self) -> DataFrame:
        return self._for_windows(self._contacts)

    def openings(self, step: PathwayStep = unchanged) -> DataFrame:
        window_df = self._for_windows(self._store.read("openings", self._recent))
        history_df = self._store.read("openings", self._in_window)
        return self._history(history_df, window_df if self.is_short else None, step)

    def contact_context(
        self, pathways: DataFrame | None = None, step: PathwayStep = unchanged
    ) -> DataFrame:
        ballots_df = self._store.read("ballots", self._in_window)
        return self._history(ballots_df.filter("votes").drop("votes"), pathways, step)

    def _used_versions(self) -> DataFrame:
        """Return the ID of each version in use and whether it falls in a reporting window."""
        in_window = (
            lit(True) if self.window is None else self.window.covers(PERIOD_START)
        )
        return filter_latest_submissions(self.src.submissions).select(
            "audit_id", in_window
        )

    def _for_windows(self, df: DataFrame) -> DataFrame:
        return df

    def _for_all_months(self, df: DataFrame) -> DataFrame:
        return df

    def _history(
        self, history_df: DataFrame, pathways: DataFrame | None, step: PathwayStep
    ) -> DataFrame:
        """Apply ``step`` to a full-history summary, partitioned before it is replicated per run."""

        def apply_step(df: DataFrame, keys_df: DataFrame | None = None) -> DataFrame:
            return step(
                self._for_all_months(
                    df if keys_df is None else df.join(keys_df, join_key)
                )
            )

        join_key = ["pathway_id"]
        if pathways is None:
            return apply_copartitioned(
                apply_step, join_key, [history_df], [history_df], copies=self._copies
            )
        # Bloom filter false positives cost less than a join, unless they are replicated per run.
        key_dfs = (
            [distinct_rows(pathways, *self.by, *join_key)]
            if self.by and self.is_short
            else []
        )
        candidates_df = apply_bloom_filter(history_df, pathways, col("pathway_id"))
        return apply_copartitioned(
            apply_step, join_key, [candidates_df], [history_df], key_dfs, self._copies
        )


class EditionInputs(SummaryInputs):
    """Inputs for several runs, with the ``edition`` column identifying the run of each row.

    ``versions`` has one row per edition and version current in that edition, with the submission
    columns and ``in_window``. Each summary is read once, regardless of how many editions use it.
    If the windows are short, each edition receives only the history of its own pathways.
    """

    def __init__(
        self,
        src: Sources,
        versions: DataFrame,
        edition: str,
        store: SummaryStore,
        is_short: bool,
    ):
        self._editions = versions
        super().__init__(src, None, store)
        self.by, self.is_short = (edition,), is_short
        # A version's rows are replicated to each edition in which it is current.
        self._copies = math.ceil(versions.count() / max(len(self._in_window), 1))

    def within_window(self, df: DataFrame) -> DataFrame:
        periods_df = self._editions.filter("in_window")
        return join_dimension(df, periods_df, [*self.by, PERIOD_START], "left_semi")

    def _used_versions(self) -> DataFrame:
        return self._editions.groupBy("audit_id").agg(bool_or("in_window"))

    def _for_windows(self, df: DataFrame) -> DataFrame:
        return self._for_editions(df, self._editions.filter("in_window"))

    def _for_all_months(self, df: DataFrame) -> DataFrame:
        return self._for_editions(df, self._editions)

    def _for_editions(self, df: DataFrame, versions: DataFrame) -> DataFrame:
        key_columns = (*self.by, "audit_id")
        join_keys = [column for column in key_columns if column in df.columns]
        return join_dimension(df, versions.select(*key_columns), join_keys)


@contextmanager
def run_inputs(
    src: Sources, windows: Iterable[ReportingWindow], folder: str, afresh: bool = False
) -> Iterator[dict[ReportingWindow, SummaryInputs]]:
    """Yield the inputs for each window, backed by the ``updated_store`` in ``folder``.

    Shuffles in the ``with`` block are sized from the rows in the windows, so a short run over a
    long history does not use as many partitions as a backfill needs.
    """
    current_df = filter_latest_submissions(src.submissions)
    with (
        updated_store(src, current_df, folder, afresh, bound_block=False) as store,
        staging(src.spark) as stage,
    ):
        inputs_by_window = {
            window: SummaryInputs(src, window, store, stage) for window in set(windows)
        }
        window_dfs = (
            df
            for inputs in inputs_by_window.values()
            for df in (inputs.usable, inputs.stored_contacts)
        )
        with bounded_task_size(current_df, *window_dfs):
            yield inputs_by_window


@contextmanager
def cheapest_inputs(
    src: Sources, window: ReportingWindow, folder: str
) -> Iterator[ReportInputs]:
    """Yield inputs for one report, from the store in ``folder`` if it exists, else from the sources.

    Initialising a store scans the full history, which is too costly for one report of a few months.
    """
    if CommitLog(src.spark, folder).latest():
        with updated_store(
            src, filter_latest_submissions(src.submissions), folder
        ) as store:
            yield SummaryInputs(src, window, store)
    else:
        with staging(src.spark) as stage:
            yield ReportInputs(src, window, stage)


@contextmanager
def edition_inputs(
    src: Sources,
    versions: DataFrame,
    edition: str,
    folder: str | None = None,
    is_short: bool = False,
) -> Iterator[EditionInputs]:
    """Yield ``EditionInputs`` on the ``updated_store`` in ``folder``, valid in the ``with`` block."""
    with staging(src.spark) as stage:
        versions = stage(versions)
        submissions_df = join_dimension(
            src.submissions, versions, ["audit_id"], "left_semi"
        )
        with updated_store(src, submissions_df, folder) as store:
            yield EditionInputs(src, versions, edition, store, is_short)
