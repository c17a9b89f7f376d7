"""Selection of the reporting periods that a run covers."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from linguapath.columns import PERIOD_END, PERIOD_START
from linguapath.functions.dates import month_end, shift_months


@dataclass(frozen=True)
class ReportingWindow:
    """Inclusive range of period starts a run restates. Bounds are ``None`` without submissions."""

    first_start: date | None
    last_start: date | None

    def __str__(self) -> str:
        return f"{self.first_start}_{self.last_start}"

    @classmethod
    def parse(cls, text: str) -> ReportingWindow:
        """Parse a window from its string representation."""
        return cls(*map(date.fromisoformat, text.split("_")))

    @classmethod
    def whole_month(cls, month: date) -> ReportingWindow:
        """Return the window for a full calendar month, given its first day."""
        return cls(
            month, month.replace(day=calendar.monthrange(month.year, month.month)[1])
        )

    def widened(self, others: Iterable[ReportingWindow]) -> ReportingWindow:
        """Return this window extended to the days ``others`` cover in its first and last month."""
        if not self.months:
            return self
        start, end = self.first_start, self.last_start
        lower_bound = self.months[0]
        upper_bound = self.whole_month(self.months[-1]).last_start
        for other in others:
            if (
                other.months
                and other.first_start <= upper_bound
                and other.last_start >= lower_bound
            ):
                start = min(start, max(other.first_start, lower_bound))
                end = max(end, min(other.last_start, upper_bound))
        return ReportingWindow(start, end)

    @property
    def months(self) -> list[date]:
        """The first day of each calendar month that overlaps the window."""
        if self.first_start is None or self.last_start is None:
            return []
        first, last = (
            day.year * 12 + day.month - 1 for day in (self.first_start, self.last_start)
        )
        return [
            date(index // 12, index % 12 + 1, 1) for index in range(first, last + 1)
        ]

    def covers(self, day: str) -> Column:
        """Return a predicate that is true when the date column ``day`` is within the window."""
        return col(day).between(
            date_literal(self.first_start), date_literal(self.last_start)
        )


class HistorySpan(NamedTuple):
    """Bounds of all submitted periods, as date literals that allow predicate pushdown."""

    first_start: Column
    last_start: Column
    last_end: Column


def date_literal(day: date | None) -> Column:
    """Return a literal that has the date type even when it is null."""
    return lit(day).cast("date")


def get_history_span(submissions: DataFrame) -> HistorySpan:
    """Return the earliest and latest period across all submissions, including superseded ones."""
    bounds = submissions.agg(
        F.min(PERIOD_START), F.max(PERIOD_START), F.max(PERIOD_END)
    ).first()
    return HistorySpan(*map(date_literal, bounds))


def compute_window_bounds(
    submissions: DataFrame, offsets: Iterable[int] = (0,), lookback: int | None = 1
) -> DataFrame:
    """Compute the reporting window bounds, one row per month offset.

    The anchor is the latest period of any submission, even a superseded one, shifted by the offset.
    ``window_start`` is ``lookback`` months before the anchor, or the earliest period for ``None``.
    """
    if lookback is not None and lookback < 0:
        raise ValueError(
            f"lookback counts months back and cannot be negative, got {lookback}"
        )
    bounds = submissions.agg(
        F.min(PERIOD_START).alias("first_start"),
        F.max(PERIOD_START).alias("last_start"),
        F.max(PERIOD_END).alias("last_end"),
    )
    anchor = shift_months("last_start", "month_offset")
    window_start = (
        col("first_start") if lookback is None else shift_months(anchor, -lookback)
    )
    return bounds.withColumn("month_offset", explode(lit(list(offsets)))).select(
        "month_offset",
        window_start.alias("window_start"),
        anchor.alias("period_start"),
        month_end(shift_months("last_end", "month_offset")).alias("period_end"),
    )


def get_reporting_window(
    submissions: DataFrame, offset: int = 0, lookback: int | None = 1
) -> ReportingWindow:
    """Return the reporting window for a run. Defaults to the two most recent months."""
    bounds = compute_window_bounds(submissions, [offset], lookback).first()
    return ReportingWindow(bounds.window_start, bounds.period_start)


def filter_to_window(df: DataFrame, window: ReportingWindow | None) -> DataFrame:
    """Keep rows whose period starts within ``window``, or all rows if it is ``None``."""
    return df if window is None else df.filter(window.covers(PERIOD_START))
