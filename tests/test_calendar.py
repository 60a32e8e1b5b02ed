"""Check periods, calendars and refresh timestamps against Python date arithmetic."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import make_source_dfs, rows_of
from weighbridge.functions import clock
from weighbridge.inputs import read_work_calendar
from weighbridge.jobs.publishing import calendar_table
from weighbridge.operators.calendar import CalendarOptions, full_calendar
from weighbridge.period import CALENDAR, FISCAL, Period, DateRange
from weighbridge.plans import calendars

TODAY = date(2021, 11, 3)


def make_work_calendar(spark, holidays):
    return read_work_calendar(
        spark, make_source_dfs(spark, holidays=[(day, None) for day in holidays])
    )


def build_calendar_rows(
    spark, start_date, end_date, today=TODAY, holidays=None, **options
):
    bounds_df = spark.range(1).select(
        F.lit(start_date).alias("first_day"), F.lit(end_date).alias("last_day")
    )
    df = full_calendar(
        bounds_df,
        today,
        CalendarOptions(**options),
        holidays and make_work_calendar(spark, holidays),
    )
    return {row["calendar_date"]: row for row in df.toArrow().to_pylist()}


def test_period_ranges():
    period = Period(TODAY)
    assert period.closed == DateRange(date(2015, 7, 1), date(2021, 10, 31))
    assert (period.year(CALENDAR), period.year(FISCAL)) == (2021, 2022)
    assert period.prior_year() == DateRange(date(2020, 7, 1), date(2021, 6, 30))
    assert period.prior_year_to_date(CALENDAR).last == date(2020, 11, 2)
    assert period.prior_year_to_date(FISCAL).last == date(2020, 11, 3)
    assert Period(date(2020, 12, 31)).prior_year_to_date(CALENDAR).last == date(
        2019, 12, 31
    )
    assert Period(date(2021, 6, 30)).year() == 2021


@pytest.mark.parametrize(
    ("today", "start"),
    [(date(2021, 1, 1), 1), (date(2020, 2, 29), 3), (date(1999, 12, 31), 12)],
)
def test_calendar_matches_python_date_arithmetic(spark, today, start):
    def get_fiscal_year(day):
        return day.year + (1 < start <= day.month)

    rows_by_date = build_calendar_rows(
        spark, date(2018, start, 1), date(2022, 1, 31), today, fiscal_start=start
    )
    assert len(rows_by_date) == (date(2022, 1, 31) - date(2018, start, 1)).days + 1
    week = 0
    for day, row in sorted(rows_by_date.items()):
        week = 1 if (day.month, day.day) == (start, 1) else week + (day.weekday() == 0)
        iso = day.isocalendar()
        monday = day - timedelta(day.weekday())
        assert row["fiscal_week"] == f"FW{week:02} {get_fiscal_year(day)}"
        assert row["fy_offset"] == get_fiscal_year(day) - get_fiscal_year(today)
        assert row["week_label"] == f"W{iso.week:02} {iso.year}"
        assert row["week_offset"] == -((today - monday).days // 7)
        assert row["iso_year_offset"] == iso.year - today.isocalendar().year
        assert row["is_current_fp"] == (
            (day.year, day.month) == (today.year, today.month)
        )
        assert row["is_pytd"] == (
            day.year == today.year - 1 and f"{day:%j}" <= f"{today:%j}"
        )


def test_calendar_options_control_output_columns(spark):
    [default] = build_calendar_rows(spark, TODAY, TODAY).values()
    [fiscal] = build_calendar_rows(
        spark, TODAY, TODAY, fiscal_start=7, weekday_base=1
    ).values()
    [fallback] = build_calendar_rows(
        spark, TODAY, TODAY, fiscal_start=13, weekday_base=5, running_workdays=True
    ).values()
    assert (
        len(default),
        default["is_holiday"],
        default["is_business_day"],
        default["weekday_no"],
    ) == (50, None, True, 2)
    assert (len(fiscal), fiscal["fiscal_period"], fiscal["weekday_no"]) == (
        61,
        "FP05 2022",
        3,
    )
    assert (len(fallback), fallback["fiscal_period"], fallback["weekday_no"]) == (
        62,
        "FP11 2021",
        2,
    )
    assert build_calendar_rows(spark, TODAY, TODAY - timedelta(1)) == {}


@pytest.mark.parametrize("compat", [False, True])
def test_legacy_flags_apply_only_in_compat_mode(spark, compat):
    rows_by_date = build_calendar_rows(
        spark, date(2020, 1, 1), TODAY, fiscal_start=1, compat=compat
    )
    assert rows_by_date[TODAY]["fy_completed"] == compat
    assert rows_by_date[TODAY]["is_current_fw"] != compat
    assert rows_by_date[date(2020, 1, 1)]["is_pfytd"] != compat


def test_calendar_table_matches_calendar_reports(spark, awkward):
    table = calendar_table(spark, awkward).toArrow()
    assert table.num_columns == 62
    for report in (
        calendars.calendar_periods,
        calendars.calendar_iso_weeks,
        calendars.calendar_business_days,
    ):
        report_df = report(spark, awkward)
        assert rows_of(table, *report_df.columns) == rows_of(report_df)


def test_business_days_match_brute_force_count(spark):
    rng = Random(3)
    days = [date(1969, 11, 20) + timedelta(offset) for offset in range(90)]
    holidays = rng.choices(days[20:70], k=25)
    ranges = list(product(days[::3], days))
    df = spark.createDataFrame(ranges, "first date, last date")
    result_df = make_work_calendar(spark, holidays).with_business_days(
        df, "days", F.col("first"), F.col("last")
    )
    workdays = [day for day in days if day.weekday() < 5 and day not in holidays]
    assert rows_of(result_df) == [
        (start, end, sum(start <= day <= end for day in workdays))
        for start, end in ranges
    ]


def test_business_days_handle_many_holidays_and_extreme_dates(spark):
    start_date = date(1950, 1, 2)
    mondays = [start_date + timedelta(weeks=week) for week in range(10_001)]
    ranges = [
        (start_date, start_date + timedelta(weeks=weeks, days=-1))
        for weeks in (1, 10_001, 20_000)
    ]
    df = spark.createDataFrame(
        [*ranges, (date(9999, 12, 27), date.max)], "first date, last date"
    )
    work_calendar = make_work_calendar(spark, [date.min, *mondays, date.max])
    result_df = work_calendar.with_business_days(
        df, "days", F.col("first"), F.col("last")
    )
    assert [days for *_, days in rows_of(result_df)] == [4, 40_004, 100_000 - 10_001, 4]


@pytest.mark.parametrize(
    ("utc", "local", "legacy"),
    [
        ("2023-10-20 07:30:00", "10/20/2023 12:30:00 AM", "10/19/2023 11:30:00 PM"),
        ("2021-03-07 21:05:09.9", "3/7/2021 1:05:09 PM", "3/7/2021 1:05:09 PM"),
        ("2021-03-14 01:00:00", "3/13/2021 5:00:00 PM", "3/13/2021 6:00:00 PM"),
    ],
)
def test_refresh_timestamps_are_formatted_in_local_time(spark, utc, local, legacy):
    utc_ts = F.lit(utc).cast("timestamp_ntz")
    columns = [
        clock.format_us_timestamp(convert(utc_ts))
        for convert in (clock.local_time, clock.legacy_local_time)
    ]
    assert tuple(spark.range(1).select(*columns).first()) == (local, legacy)
