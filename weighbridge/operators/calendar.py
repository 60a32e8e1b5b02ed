"""Generate date dimensions, whose size depends only on the date range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import calendar
from weighbridge.functions.columns import alias_columns
from weighbridge.operators.workdays import WorkCalendar, count_weekdays_through

# Fiscal flags included even without a fiscal start, in which case they refer to the calendar year.
_YEAR_FLAGS = ("fy_completed", "is_current_fy")


@dataclass(frozen=True)
class CalendarOptions:
    """Options that control the columns generated by `full_calendar`.

    Without `fiscal_start` the fiscal labels are omitted; a month outside 1-12 falls back to January. `weekday_base`
    is the number for Monday, and any value other than 1 is treated as 0. `running_workdays` adds a running count of
    business days. `compat` selects the legacy definitions of `fy_completed`, `is_current_fw` and `is_pfytd`.
    """

    fiscal_start: int | None = None
    weekday_base: int = 0
    running_workdays: bool = False
    compat: bool = False


def date_bounds(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row with the `first_day` and `last_day` of the ledger's calendar years, plus any extra aggregates."""
    return whole_years(
        ledger.agg(
            F.min("entry_date").alias("earliest"),
            F.max("entry_date").alias("latest"),
            *extra_aggs,
        )
    )


def whole_years(date_range: DataFrame) -> DataFrame:
    """Replace the `earliest` and `latest` dates with the `first_day` and `last_day` of their calendar years."""
    last_day = F.make_date(F.year("latest"), F.lit(12), F.lit(31))
    bounds = date_range.withColumns(
        {"first_day": F.trunc("earliest", "year"), "last_day": last_day}
    )
    return bounds.drop("earliest", "latest")


def date_spine(bounds: DataFrame) -> DataFrame:
    """Explode the bounds into one row per `calendar_date` from `first_day` through `last_day`."""
    # Use epoch days so that the sequence doesn't depend on the session time zone.
    first = F.unix_date("first_day")
    last = F.unix_date("last_day")
    epoch_days = bounds.withColumn(
        "calendar_date", F.explode(F.when(first <= last, F.sequence(first, last)))
    )
    return epoch_days.withColumn(
        "calendar_date", F.date_from_unix_date("calendar_date")
    )


def full_calendar(
    bounds: DataFrame,
    today: date,
    options: CalendarOptions,
    work_calendar: WorkCalendar | None = None,
) -> DataFrame:
    """Build the date dimension, one row per day within the bounds: 61 columns with a fiscal start, otherwise 50."""
    day = F.col("calendar_date")
    spine = with_workdays(date_spine(bounds), work_calendar)
    start_month = options.fiscal_start if options.fiscal_start in range(1, 13) else 1
    columns = {
        **calendar.year_parts(day, today),
        **calendar.quarter_parts(day, today),
        **calendar.month_parts(day, today),
        **calendar.week_parts(day, today),
        **calendar.day_parts(
            day, today, F.col("is_holiday"), weekday_base=int(options.weekday_base == 1)
        ),
        **calendar.iso_parts(day, today),
    }
    relative_columns = calendar.fiscal_relative_columns(
        day, today, start_month, options.compat
    )
    if options.fiscal_start is None:
        columns |= {name: relative_columns[name] for name in _YEAR_FLAGS}
    else:
        columns |= calendar.fiscal_parts(day, start_month) | relative_columns
    columns |= calendar.prior_ytd_flags(day, today, start_month, options.compat)
    if options.running_workdays:
        columns["running_workdays"] = F.col("running_workdays")
    return spine.select(day, *alias_columns(columns))


def with_workdays(spine: DataFrame, work_calendar: WorkCalendar | None) -> DataFrame:
    """Add `is_holiday` (null without a work calendar) and `running_workdays`, counted from the spine's first day."""
    first_day = F.col("first_day")
    day = F.col("calendar_date")
    if work_calendar:
        return work_calendar.with_business_days(
            work_calendar.with_holiday_flag(spine, day),
            "running_workdays",
            first_day,
            day,
        )
    weekday_count = count_weekdays_through(day) - count_weekdays_through(first_day - 1)
    return spine.withColumns(
        {"is_holiday": F.lit(None).cast("boolean"), "running_workdays": weekday_count}
    )
