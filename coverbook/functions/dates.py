"""Calendar arithmetic on dates. Nothing here depends on the session's time zone."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def reporting_date(as_of: date | None) -> Column:
    """Return ``as_of`` as a column, defaulting to the current date."""
    return F.current_date() if as_of is None else F.lit(as_of)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("long")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def quarter_number(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar quarter."""
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def one_year_after(date_col: Column | str) -> Column:
    """Add one year to a date, mapping 29 February to 28 February."""
    return F.add_months(date_col, 12)


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return all month-end dates from ``start_date`` to ``end_date``, inclusive."""
    candidates = (
        date(year, month, calendar.monthrange(year, month)[1])
        for year in range(start_date.year, end_date.year + 1)
        for month in range(1, 13)
    )
    return [
        month_end for month_end in candidates if start_date <= month_end <= end_date
    ]


def last_quarter_end(as_of: date) -> date:
    """Return the last day of the calendar quarter before the one containing ``as_of``."""
    return date(as_of.year, as_of.month - (as_of.month - 1) % 3, 1) - timedelta(days=1)
