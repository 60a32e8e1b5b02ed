"""Date dimension attributes, returned as groups of named column expressions.

Each attribute is computed directly from the date and today, so a group can be added to a generated calendar or to
a fact table. Offsets are relative to the current period: 0 is the current period, and negative ones are completed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.labels import month_label, year_label
from weighbridge.period import CALENDAR, FISCAL, FISCAL_START_MONTH

ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def year_parts(day: Column, today: date) -> dict[str, Column]:
    """Return the calendar year, its offset and its completion flag."""
    year = F.year(day).cast("long")
    return {
        "year_no": year,
        "year_offset": year - today.year,
        "year_completed": year < today.year,
    }


def quarter_parts(day: Column, today: date) -> dict[str, Column]:
    """Return the calendar quarter's labels, start and end dates, and offset."""
    year = F.year(day).cast("long")
    quarter = F.quarter(day).cast("long")
    start = F.trunc(day, "quarter")
    offset = (year - today.year) * 4 + quarter - (today.month + 2) // 3
    return {
        "quarter_no": quarter,
        "quarter_name": F.concat(F.lit("Q"), quarter),
        "quarter_start": start,
        "quarter_end": F.last_day(F.add_months(start, 2)),
        "quarter_label": _format_period_label("Q", quarter, year),
        "quarter_key": year * 10 + quarter,
        "quarter_offset": offset,
        "quarter_completed": offset < 0,
    }


def month_parts(day: Column, today: date) -> dict[str, Column]:
    """Return the month's labels, start and end dates, and offset."""
    year = F.year(day).cast("long")
    month = F.month(day).cast("long")
    short_name = F.monthname(day)
    offset = (year - today.year) * 12 + month - today.month
    return {
        "month_no": month,
        "month_start": dates.month_start(day),
        "month_end": F.last_day(day),
        "month_label": month_label(day),
        "month_key": year * 100 + month,
        "month_offset": offset,
        "month_completed": offset < 0,
        "month_name": F.date_format(day, "MMMM"),
        "month_short": short_name,
        "month_initial": _padded_initial(short_name, month),
        "day_of_month": F.dayofmonth(day).cast("long"),
    }


def week_parts(day: Column, today: date) -> dict[str, Column]:
    """Return the ISO week's labels, start and end dates, and offset."""
    week = F.weekofyear(day).cast("long")
    year = _iso_year(day)
    monday = dates.week_start(day)
    offset = dates.weeks_between(day, F.lit(today)).cast("long")
    return {
        "week_no": week,
        "week_start": monday,
        "week_end": F.date_add(monday, 6),
        "week_label": _format_period_label("W", week, year, digits=2),
        "week_key": year * 100 + week,
        "week_offset": offset,
        "week_completed": offset < 0,
    }


def iso_parts(day: Column, today: date) -> dict[str, Column]:
    """Return ISO year and 13-week quarter attributes. Week 53 belongs to Q4."""
    today_col = F.lit(today)
    year, quarter = _iso_year(day), _iso_quarter(day)
    year_offset = year - _iso_year(today_col)
    return {
        "iso_year": year,
        "iso_year_offset": year_offset,
        "iso_quarter": F.concat(F.lit("Q"), quarter),
        "iso_quarter_label": _format_period_label("Q", quarter, year),
        "iso_quarter_key": year * 10 + quarter,
        "iso_quarter_offset": year_offset * 4 + quarter - _iso_quarter(today_col),
    }


def day_parts(
    day: Column, today: date, is_holiday: Column, weekday_base: int = 0
) -> dict[str, Column]:
    """Return the weekday, date key and business-day flags. Monday is `weekday_base`; null `is_holiday` means unknown."""
    weekday = F.weekday(day).cast("long")
    weekday_no = weekday + weekday_base
    weekday_name = F.lit(list(WEEKDAY_NAMES))[weekday]
    is_weekday = weekday < 5
    return {
        "weekday_no": weekday_no,
        "weekday_name": weekday_name,
        "weekday_initial": _padded_initial(weekday_name, weekday_no),
        "date_key": F.year(day).cast("long") * 10000
        + F.month(day) * 100
        + F.dayofmonth(day),
        "day_offset": F.datediff(day, F.lit(today)).cast("long"),
        "is_after_today": day > today,
        "is_weekday": is_weekday,
        "is_holiday": is_holiday,
        "is_business_day": is_weekday & ~is_holiday.eqNullSafe(True),
        "day_type": F.when(is_holiday, "Holiday")
        .when(is_weekday, "Weekday")
        .when(~is_weekday, "Weekend"),
    }


def fiscal_parts(day: Column, start_month: int | Column) -> dict[str, Column]:
    """Return labels and sort keys for the fiscal year, quarter, period and week."""
    year, quarter, period, week = _fiscal_numbers(day, start_month)
    return {
        "fiscal_year": year_label(F.lit(FISCAL), year),
        "fiscal_quarter": _format_period_label("FQ", quarter, year),
        "fiscal_quarter_key": year * 10 + quarter,
        "fiscal_period": _format_period_label("FP", period, year, digits=2),
        "fiscal_period_key": year * 100 + period,
        "fiscal_week": _format_period_label("FW", week, year, digits=2),
        "fiscal_week_key": year * 100 + week,
    }


def fiscal_relative_columns(
    day: Column, today: date, start_month: int | Column, compat: bool = False
) -> dict[str, Column]:
    """Return columns comparing the date with the current fiscal year, quarter, period and week.

    `compat` enables legacy behaviour: `fy_completed` uses `legacy_fy_completed`, and `is_current_fw` is always false.
    """
    year, quarter, period, week = _fiscal_numbers(day, start_month)
    current_year, current_quarter, current_period, current_week = _fiscal_numbers(
        F.lit(today), start_month
    )
    is_current_year = year == current_year
    return {
        "fy_offset": year - current_year,
        "fy_completed": (
            legacy_fy_completed(day, today) if compat else year < current_year
        ),
        "is_current_fy": is_current_year,
        "is_current_fq": is_current_year & (quarter == current_quarter),
        "is_current_fp": is_current_year & (period == current_period),
        "is_current_fw": (
            F.lit(False) if compat else is_current_year & (week == current_week)
        ),
    }


def prior_ytd_flags(
    day: Column, today: date, start_month: int | Column, compat: bool = False
) -> dict[str, Column]:
    """Return prior year-to-date flags for the calendar and fiscal years, cut off at today's day of the year.

    `compat` enables legacy behaviour: the fiscal flag is always false if the fiscal year starts in January.
    """
    today_col = F.lit(today)
    is_prior_fiscal_ytd = _is_prior_ytd(day, today_col, start_month)
    return {
        "is_pytd": _is_prior_ytd(day, today_col, 1),
        "is_pfytd": (
            is_prior_fiscal_ytd & (F.lit(start_month) > 1)
            if compat
            else is_prior_fiscal_ytd
        ),
    }


def report_axes(day: Column, today: date) -> dict[str, Column]:
    """Return labels and sort keys for the calendar and fiscal year and month axes used in reports."""
    cy = F.year(day).cast("long")
    fy = dates.fiscal_year(day).cast("long")
    cy_offset = cy - today.year
    fy_offset = fy - dates.fiscal_year(F.lit(today))
    month_name = F.monthname(day)
    return {
        "cy_sort": cy,
        "cy": year_label(F.lit(CALENDAR), cy),
        "cy_offset": cy_offset,
        "cy_completed": cy_offset < 0,
        "fy_sort": fy,
        "fy": year_label(F.lit(FISCAL), fy),
        "fy_offset": fy_offset,
        "fy_completed": fy_offset < 0,
        "fy_completed_compat": legacy_fy_completed(day, today),
        "month_cy_sort": F.month(day).cast("long"),
        "month_cy": month_name,
        "month_fy_sort": dates.fiscal_period(day).cast("long"),
        "month_fy": month_name,
    }


def legacy_fy_completed(day: Column, today: date) -> Column:
    """Return the legacy completion flag: true before July of next calendar year, even for the open fiscal year."""
    return day < date(today.year + 1, FISCAL_START_MONTH, 1)


def _format_period_label(
    prefix: str, number: Column, year: Column, digits: int = 1
) -> Column:
    return F.concat(
        F.lit(prefix), F.lpad(number.cast("string"), digits, "0"), F.lit(" "), year
    )


def _padded_initial(name: Column, pad_length: Column) -> Column:
    """Return the first letter padded with zero-width spaces, so June and July stay distinct on a chart axis."""
    return F.concat(
        F.substring(name, 1, 1),
        F.repeat(F.lit(ZERO_WIDTH_SPACE), pad_length.cast("int")),
    )


def _iso_year(day: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), day).cast("long")


def _iso_quarter(day: Column) -> Column:
    week = F.weekofyear(day)
    return F.when(week > 52, 4).otherwise(F.ceil(week / 13))


def _fiscal_numbers(
    day: Column, start_month: int | Column
) -> tuple[Column, Column, Column, Column]:
    year = dates.fiscal_year(day, start_month).cast("long")
    period = dates.fiscal_period(day, start_month)
    return year, F.ceil(period / 3), period, dates.fiscal_week(day, start_month)


def _is_prior_ytd(day: Column, today: Column, start_month: int | Column) -> Column:
    current_year_start = dates.fiscal_year_start(today, start_month)
    days_into_prior_year = F.datediff(day, F.add_months(current_year_start, -12))
    return (day < current_year_start) & days_into_prior_year.between(
        0, F.datediff(today, current_year_start)
    )
