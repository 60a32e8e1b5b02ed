"""Read warehouse tables and prepare them as inputs for reports, batch jobs and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.operators.actuals import ACTUAL_SOURCES, source_rows
from weighbridge.operators.calendar import whole_years
from weighbridge.operators.ledger import build_actual_entries, build_forecast_entries
from weighbridge.operators.rules import RuleSet
from weighbridge.operators.workdays import WorkCalendar
from weighbridge.period import Period, DateRange
from weighbridge.sources.ledger_csv import parse_lines, read_lines
from weighbridge.sources.tables import Sources, read_table_with_date_range, read_table

ACTUAL_SOURCE_TABLES = tuple(ACTUAL_SOURCES)


def read_ledger(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the stored ledger used by the reports."""
    return read_table(spark, sources, "ledger_entries")


def read_ledger_with_bounds(
    spark: SparkSession, sources: Sources
) -> tuple[DataFrame, DataFrame]:
    """Return the stored ledger and one row with its `first_day` and `last_day`, extended to full calendar years."""
    ledger_df, date_range_df = read_table_with_date_range(
        spark, sources, "ledger_entries"
    )
    return ledger_df, whole_years(date_range_df)


def read_calendar_bounds(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return only the date bounds from `read_ledger_with_bounds`."""
    return read_ledger_with_bounds(spark, sources)[1]


def read_csv_rows(
    spark: SparkSession, sources: Sources, csv_folder: str | None = None
) -> DataFrame:
    """Parse CSV exports into typed rows, reading from `csv_folder` if given or the `ledger_lines` table otherwise."""
    return parse_lines(
        read_lines(spark, csv_folder)
        if csv_folder
        else read_table(spark, sources, "ledger_lines")
    )


def read_rules(
    spark: SparkSession, sources: Sources, table: str = "series_rules"
) -> RuleSet:
    """Read the rules that map actuals to accounts."""
    return RuleSet.from_table(read_table(spark, sources, table))


def read_work_calendar(spark: SparkSession, sources: Sources) -> WorkCalendar:
    """Build a business-day calendar from the `holidays` table."""
    return WorkCalendar(read_table(spark, sources, "holidays"))


def read_source_rows(
    spark: SparkSession,
    sources: Sources,
    date_range: DateRange | None = None,
    tables: Sequence[str] = ACTUAL_SOURCE_TABLES,
) -> DataFrame:
    """Read deliveries and fees into a common schema, optionally filtered to a date range."""
    return source_rows(
        {table: read_table(spark, sources, table) for table in tables}, date_range
    )


def read_forecast_entries(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the effective forecast for each leaf of the hierarchy as ledger rows."""
    return build_forecast_entries(
        *[
            read_table(spark, sources, table)
            for table in ("forecasts", "vintages", "code_map")
        ]
    )


def build_ledger(
    spark: SparkSession,
    sources: Sources,
    period: Period,
    accounts: Sequence[str] = (),
    tables: Sequence[str] = ACTUAL_SOURCE_TABLES,
) -> DataFrame:
    """Build the ledger from the sources' closed-month actuals and effective forecasts, optionally filtered by account."""
    rules = read_rules(spark, sources)
    forecasts_df = read_forecast_entries(spark, sources)
    if accounts:
        rules = rules.only(*accounts)
        forecasts_df = forecasts_df.filter(F.col("account").isin(*accounts))
    return build_actual_entries(
        read_source_rows(spark, sources, period.closed, tables), rules
    ).unionByName(forecasts_df)
