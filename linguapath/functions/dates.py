"""Date arithmetic. Months and quarters are always represented by their first day."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    last_day,
    month,
    sequence,
    trunc,
    unix_seconds,
    when,
    year,
)

from linguapath.columns import PERIOD_END, PERIOD_START
from linguapath.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def month_end(day: ColumnOrName) -> Column:
    """Return the last day of the month."""
    return last_day(day)


def quarter_start(day: ColumnOrName) -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(day, "quarter")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def shift_months(day: ColumnOrName, months: ColumnOrName | int) -> Column:
    """Add ``months`` to a date, clamping to the last day of the resulting month."""
    return add_months(day, months)


def month_number(day: ColumnOrName) -> Column:
    """Return a sequential month index, so that differences ignore the day of the month."""
    return year(day) * 12 + month(day)


def months_from_to(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return an array of months from ``first`` to ``last`` inclusive; null for an empty range."""
    first = month_start(first)
    last = month_start(last)
    return when(first <= last, sequence(first, last, expr("INTERVAL 1 MONTH")))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def wait_days(referred: ColumnOrName, seen: ColumnOrName) -> Column:
    """Return the signed number of calendar days from ``referred`` to ``seen``."""
    return datediff(seen, referred)


def in_period(day: ColumnOrName) -> Column:
    """True if ``day`` is within the row's reporting period, bounds inclusive."""
    return as_column(day).between(col(PERIOD_START), col(PERIOD_END))
