"""Month and fiscal-year arithmetic on date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weighbridge.functions.columns import ColumnOrName, column
from weighbridge.period import FISCAL_START_MONTH, DateRange, months_to_new_year


def within(day: ColumnOrName, date_range: DateRange) -> Column:
    """Check whether the date falls within the inclusive date range."""
    return column(day).between(date_range.first, date_range.last)


def month_key(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the given month, or null unless the year is 1-9999 and the month is 1-12."""
    year, month = column(year), column(month)
    return F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(day, "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day)


def year_part_start(day: ColumnOrName) -> Column:
    """Truncate the date to the latest calendar or fiscal year start, the coarsest grain that rolls up to both."""
    month = F.when(F.month(day) < FISCAL_START_MONTH, 1).otherwise(FISCAL_START_MONTH)
    return F.make_date(F.year(day), month, F.lit(1))


def fiscal_year(
    day: ColumnOrName, start_month: int | Column = FISCAL_START_MONTH
) -> Column:
    """Return the fiscal year, numbered by the calendar year in which it ends."""
    return F.year(F.add_months(day, months_to_new_year(start_month)))


def fiscal_period(
    day: ColumnOrName, start_month: int | Column = FISCAL_START_MONTH
) -> Column:
    """Return the month number (1-12) within the fiscal year."""
    return F.month(F.add_months(day, months_to_new_year(start_month)))


def fiscal_year_start(
    day: ColumnOrName, start_month: int | Column = FISCAL_START_MONTH
) -> Column:
    """Return the first day of the date's fiscal year."""
    return F.add_months(month_start(day), 1 - fiscal_period(day, start_month))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the date's week."""
    return F.trunc(day, "week")


def weeks_between(end_date: ColumnOrName, start_date: ColumnOrName) -> Column:
    """Count Monday-to-Sunday weeks from the week of `start_date` to the week of `end_date`."""
    return (F.datediff(week_start(end_date), week_start(start_date)) / 7).cast("int")


def fiscal_week(
    day: ColumnOrName, start_month: int | Column = FISCAL_START_MONTH
) -> Column:
    """Return the fiscal week number.

    Week 1 starts with the fiscal year and later weeks start on Monday, so the first and last weeks may be partial.
    """
    return weeks_between(day, fiscal_year_start(day, start_month)) + 1
