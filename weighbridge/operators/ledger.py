"""Build the ledger: the actuals and governing forecasts of every leaf series in one long-format table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.measures import ACTUAL, FORECAST, is_actual
from weighbridge.operators.actuals import aggregate_actuals
from weighbridge.operators.forecasts import (
    filter_effective_forecasts,
    map_codes,
    filter_mapped_forecasts,
)
from weighbridge.operators.rules import RuleSet
from weighbridge.period import Period
from weighbridge.sources.schemas import LEDGER_COLUMNS, MEMBER_COLUMNS


def build_actual_entries(source_rows: DataFrame, rules: RuleSet) -> DataFrame:
    """Build the ledger's actuals. Each source is scanned once for all accounts, even though accounts overlap."""
    return (
        aggregate_actuals(source_rows, rules)
        .withColumn("scenario", F.lit(ACTUAL))
        .select(*LEDGER_COLUMNS)
    )


def build_forecast_entries(
    forecasts: DataFrame, vintages: DataFrame, code_map: DataFrame
) -> DataFrame:
    """Build the ledger's forecasts by summing the governing vintages per leaf and date.

    A source code can map to several leaves, so its rows are pre-aggregated and only the totals fan out.
    """
    by_code = filter_mapped_forecasts(
        filter_effective_forecasts(forecasts, vintages), code_map
    ).groupBy("source_code", "forecast_date")
    return (
        map_codes(by_code.agg(F.sum("series_value").alias("series_value")), code_map)
        .groupBy(F.col("forecast_date").alias("entry_date"), *MEMBER_COLUMNS)
        .agg(F.sum("series_value").alias("amount"), F.lit(FORECAST).alias("scenario"))
        .select(*LEDGER_COLUMNS)
    )


def filter_closed_months(ledger: DataFrame, period: Period) -> DataFrame:
    """Drop actuals from the open month onwards, as partial totals would look like a shortfall. Keep all forecasts."""
    return ledger.filter(~is_actual() | (F.col("entry_date") < period.open_month))
