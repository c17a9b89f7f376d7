"""Input DataFrames shared by the five reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame

from linguapath.operators.filters import (
    filter_attended_treatments,
    filter_latest_submissions,
)
from linguapath.operators.periods import ReportingWindow, filter_to_window
from linguapath.operators.populations import (
    filter_by_pathways,
    get_pathway_rows,
    get_referral_contacts,
    get_treatment_contacts,
    get_usable_referrals,
    with_patient,
)
from linguapath.operators.pruning import key_in_table
from linguapath.operators.reductions import (
    OPENING_REFERRAL_COLUMNS,
    VOTING_CONTACT_COLUMNS,
    flag_treatment_contacts,
    opening_candidates,
)
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.skew import is_small
from linguapath.sinks.tables import Stage
from linguapath.sources.reader import Sources

# Longer windows cover so many pathways that pre-filtering by pathway costs more than it saves.
SHORT_WINDOW_MONTHS = 6

# A transform that processes each pathway independently, so it can run on batches of pathways.
PathwayStep = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as is (the identity ``PathwayStep``)."""
    return rows


class ReportInputs:
    """Input DataFrames for a run's reports, read directly from the source tables.

    Without a window, a report covers all months. With a ``stage``, the history of a short window's
    pathways is filtered and materialized once, before the join to patients. ``by`` lists the
    grouping columns that identify each run when the inputs represent more than one.
    """

    def __init__(
        self,
        src: Sources,
        window: ReportingWindow | None = None,
        stage: Stage | None = None,
    ):
        self.src = src
        self.window = window
        self.by: tuple[str, ...] = ()
        self.is_short = window is not None and len(window.months) <= SHORT_WINDOW_MONTHS
        self._stage = stage
        self._cut: dict[str, Sources] = {}

    @cached_property
    def usable(self) -> DataFrame:
        """Usable current referral rows in the window, with or without a matching patient."""
        return get_usable_referrals(self._window_of("referrals"))

    @property
    def stored_contacts(self) -> DataFrame:
        """A table that can be scanned directly to detect the hot keys in ``contacts``."""
        return self._window_of("care_contacts").contacts

    def referrals(self) -> DataFrame:
        """Return the window's usable current referrals with each patient's preferred code."""
        return with_patient(
            self.usable, self._window_of("referrals"), few=self.is_short
        )

    def contacts(self) -> DataFrame:
        """Return the flagged contacts of the window's submission versions.

        The output of ``flag_treatment_contacts`` may be narrowed to just the countable contacts.
        """
        return flag_treatment_contacts(
            get_referral_contacts(self._window_of("care_contacts"))
        )

    def openings(self, step: PathwayStep = unchanged) -> DataFrame:
        """``step`` on all months' ``opening_candidates``, for at least the window's pathways."""
        src = self.src
        pathways = self.usable if self.is_short else None
        referrals = self._with_patients(
            get_pathway_rows(src), OPENING_REFERRAL_COLUMNS, pathways
        )
        treatments = filter_attended_treatments(get_referral_contacts(src))
        return step(
            opening_candidates(referrals, filter_by_pathways(treatments, src, pathways))
        )

    def contact_context(
        self, pathways: DataFrame | None = None, step: PathwayStep = unchanged
    ) -> DataFrame:
        """Apply ``step`` to attended treatments joined to their own submission and patient.

        The result covers at least ``pathways``. Referrals are not joined, so contacts of any date
        are included, even those after discharge.
        """
        contacts = drop_null_rows(get_treatment_contacts(self.src), "pathway_id")
        return step(self._with_patients(contacts, VOTING_CONTACT_COLUMNS, pathways))

    def within_window(self, rows: DataFrame) -> DataFrame:
        """Filter full-history ``rows`` to those whose period starts in the window."""
        return filter_to_window(rows, self.window)

    @cached_property
    def _versions(self) -> DataFrame:
        return filter_to_window(
            filter_latest_submissions(self.src.submissions), self.window
        )

    @cached_property
    def _is_sent_in_window(self) -> Column:
        return key_in_table(self._versions, "audit_id")

    def _window_of(self, table_name: str) -> Sources:
        """Return the sources limited to the window's versions, pruning the fact table if large."""
        if self.window is None:
            return self.src
        if table_name not in self._cut:
            table = self.src.as_sent(table_name)
            pruned = table if is_small(table) else table.filter(self._is_sent_in_window)
            self._cut[table_name] = self.src.replace(
                submissions=self._versions, **{table_name: pruned}
            )
        return self._cut[table_name]

    def _with_patients(
        self, rows: DataFrame, columns: Sequence[str], pathways: DataFrame | None
    ) -> DataFrame:
        rows = filter_by_pathways(
            rows.select(*columns, "record_number"), self.src, pathways
        )
        is_selective = (
            self.is_short and pathways is not None and not is_small(self.src.patients)
        )
        return with_patient(
            self._stage(rows) if is_selective and self._stage else rows,
            self.src,
            few=is_selective,
        )
