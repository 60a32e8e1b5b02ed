"""Date dimensions covering the ledger's full years, and reports that apply calendar logic directly to fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions import calendar, dates
from weighbridge.functions.columns import alias_columns
from weighbridge.functions.measures import growth, sum_where
from weighbridge.functions.text import fold
from weighbridge.inputs import read_calendar_bounds, read_ledger, read_work_calendar
from weighbridge.operators.actuals import dated_deliveries
from weighbridge.operators.calendar import date_spine, with_workdays
from weighbridge.operators.rollups import months_with_prior_year, sum_columns
from weighbridge.period import CALENDAR, DEFAULT_PERIOD, FISCAL, Period
from weighbridge.sources.tables import Sources, read_table

# A delivery line is late if it is received more than this many business days after month end.
DUE_WORKDAYS = 10


def calendar_periods(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build year, quarter and month attributes, including offsets from the reporting date.

    Returns one row per date in the ledger's years, with each period's label, sort key, start date and end date.
    """
    day, today = F.col("calendar_date"), period.today
    columns = (
        calendar.year_parts(day, today)
        | calendar.quarter_parts(day, today)
        | calendar.month_parts(day, today)
    )
    return _build_ledger_date_spine(spark, sources).select(day, *alias_columns(columns))


def calendar_iso_weeks(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build ISO week, quarter and year attributes, including offsets from the reporting date.

    Returns one row per date in the ledger's years. An ISO quarter has 13 weeks; week 53 belongs to the fourth quarter.
    """
    day = F.col("calendar_date")
    columns = calendar.week_parts(day, period.today) | calendar.iso_parts(
        day, period.today
    )
    return _build_ledger_date_spine(spark, sources).select(day, *alias_columns(columns))


def calendar_business_days(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build business day flags and a running business day count.

    Returns one row per date in the ledger's years. `running_workdays` is cumulative from the first date.
    """
    day = F.col("calendar_date")
    spine = with_workdays(
        _build_ledger_date_spine(spark, sources), read_work_calendar(spark, sources)
    )
    return spine.select(
        day,
        *alias_columns(calendar.day_parts(day, period.today, F.col("is_holiday"))),
        "running_workdays",
    )


def calendar_fiscal(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build fiscal calendar attributes for every possible fiscal year start month.

    Returns twelve rows per date in the ledger's years, one for each `start_month`.
    """
    day = F.col("calendar_date")
    start_month = F.col("start_month")
    columns = {
        **calendar.fiscal_parts(day, start_month),
        **calendar.fiscal_relative_columns(day, period.today, start_month),
        **calendar.prior_ytd_flags(day, period.today, start_month),
    }
    return (
        _build_ledger_date_spine(spark, sources)
        .withColumn("start_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(day, start_month, *alias_columns(columns))
        .withColumnsRenamed(
            {
                f"fiscal_{unit}_key": f"{unit}_key"
                for unit in ("quarter", "period", "week")
            }
        )
    )


def intake_to_date(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each entity's year-to-date tonnage with the same period of the prior year.

    Returns one row per entity with calendar and fiscal year totals. Deliveries are counted by received date, and the
    prior-year range covers the same number of elapsed days as the current year.
    """
    date_ranges = {
        "ytd": period.year_to_date(CALENDAR),
        "pytd": period.prior_year_to_date(CALENDAR),
        "fytd": period.year_to_date(FISCAL),
        "pfytd": period.prior_year_to_date(FISCAL),
    }
    return (
        read_table(spark, sources, "deliveries")
        .withColumn("received_day", F.col("received_at").cast("date"))
        .groupBy(fold("entity").alias("entity_key"))
        .agg(
            *[
                sum_where(dates.within("received_day", date_range), "tons").alias(name)
                for name, date_range in date_ranges.items()
            ]
        )
        .withColumns(
            {
                "ytd_growth": growth("ytd", "pytd"),
                "fytd_growth": growth("fytd", "pfytd"),
            }
        )
    )


def fees_by_fiscal_week(spark: SparkSession, sources: Sources) -> DataFrame:
    """Aggregate fee line counts and units by fiscal week, with units for the same week of the prior year.

    Returns one row per rate type, fiscal year and week of receipt. `week_days` is less than 7 for partial weeks at a
    fiscal year boundary.
    """
    received_date = F.col("received_at").cast("date")
    week_start = F.greatest(
        dates.week_start(received_date), dates.fiscal_year_start(received_date)
    )
    weekly_fees = (
        read_table(spark, sources, "fees")
        .groupBy(fold("rate_type").alias("rate_key"), week_start.alias("week_start"))
        .agg(F.count("*").alias("fee_rows"), *sum_columns("units"))
        .withColumns(
            {
                "fiscal_year": dates.fiscal_year("week_start"),
                "fiscal_week": dates.fiscal_week("week_start"),
            }
        )
    )
    next_monday = F.next_day("week_start", "Monday")
    next_year_start = F.add_months(dates.fiscal_year_start("week_start"), 12)
    prior_year_window = (
        Window.partitionBy("rate_key", "fiscal_week")
        .orderBy("fiscal_year")
        .rangeBetween(-1, -1)
    )
    return weekly_fees.select(
        "rate_key",
        "fiscal_year",
        "fiscal_week",
        "week_start",
        F.datediff(F.least(next_monday, next_year_start), "week_start").alias(
            "week_days"
        ),
        "fee_rows",
        "units",
        F.sum("units").over(prior_year_window).alias("py_units"),
    )


def reporting_lag_workdays(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Measure each entity's reporting lag after month end.

    Returns one row per entity and fiscal year, for closed months only. Lag is the number of business days after month
    end through the received date. A line is late if its lag exceeds `DUE_WORKDAYS`.
    """
    deliveries = dated_deliveries(
        read_table(spark, sources, "deliveries"), period.closed
    )
    is_late = F.col("lag") > DUE_WORKDAYS
    return (
        read_work_calendar(spark, sources)
        .with_business_days(
            deliveries,
            "lag",
            F.add_months("month_start", 1),
            F.col("received_at").cast("date"),
        )
        .groupBy(
            fold("entity").alias("entity_key"),
            dates.fiscal_year("month_start").alias("fiscal_year"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.avg("lag").alias("mean_lag"),
            F.max("lag").alias("max_lag"),
            F.count_if(is_late).alias("late_lines"),
            sum_where(is_late, "tons").alias("late_tons"),
        )
    )


def business_day_rates(spark: SparkSession, sources: Sources) -> DataFrame:
    """Normalize monthly amounts by business day count to remove calendar effects from variances.

    Returns one row per group and month. Actual, forecast and prior-year amounts are each divided by the number of
    business days in their own month.
    """
    work_calendar = read_work_calendar(spark, sources)
    monthly_totals = months_with_prior_year(
        read_ledger(spark, sources), "account", "group_name"
    )
    month_starts = {
        "business_days": F.col("month_start"),
        "py_business_days": F.add_months("month_start", -12),
    }
    for name, month_start in month_starts.items():
        monthly_totals = work_calendar.with_business_days(
            monthly_totals, name, month_start, F.last_day(month_start)
        )
    return monthly_totals.select(
        "account",
        "group_name",
        "month_start",
        *[F.col(name).cast("int") for name in month_starts],
        F.try_divide("ac", "business_days").alias("ac_per_day"),
        F.try_divide("fc", "business_days").alias("fc_per_day"),
        F.try_divide("py", "py_business_days").alias("py_per_day"),
    )


def _build_ledger_date_spine(spark: SparkSession, sources: Sources) -> DataFrame:
    return date_spine(read_calendar_bounds(spark, sources))
