"""Reports on forecast vintages: effective windows, coverage, revisions and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.measures import growth, sum_where
from weighbridge.inputs import read_rules, read_source_rows
from weighbridge.operators.actuals import aggregate_actuals
from weighbridge.operators.forecasts import (
    get_governing_vintages,
    filter_effective_forecasts,
    is_in_window,
    map_codes,
    filter_mapped_forecasts,
    with_effective_windows,
)
from weighbridge.operators.joins import null_safe_join
from weighbridge.operators.keys import with_overlap_count
from weighbridge.operators.rollups import sum_columns
from weighbridge.period import DEFAULT_PERIOD, Period, shift_month
from weighbridge.sources.schemas import MEMBER_COLUMNS
from weighbridge.sources.tables import Sources, read_table


def vintage_windows(spark: SparkSession, sources: Sources) -> DataFrame:
    """List the governing vintages with their effective windows and fiscal years.

    Returns one row per governing vintage. `rival_count` counts the other governing vintages for the same year.
    `rows_inside` counts the forecast rows dated within the effective window, which are eligible for the ledger.
    """
    vintages = read_table(spark, sources, "vintages")
    in_window_count = F.count_if(is_in_window())
    row_counts = (
        read_table(spark, sources, "forecasts")
        .join(get_governing_vintages(vintages), "vintage_id")
        .groupBy("vintage_id")
        .agg(
            in_window_count.alias("rows_inside"),
            (F.count("*") - in_window_count).alias("rows_outside"),
        )
    )
    return (
        with_overlap_count(vintages)
        .select(
            "vintage_id",
            "vintage_name",
            "window_start",
            "window_end",
            "fiscal_year",
            "rival_count",
        )
        .join(row_counts, "vintage_id", "left")
        .fillna(0, ["rows_inside", "rows_outside"])
    )


def forecasts_in_force(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute the effective forecast for each planning code.

    Returns one row per code and date. `vintage_count` is greater than 1 where overlapping vintages were summed, and
    `leaf_count` is 0 for a code that is not mapped to any account.
    """
    leaf_counts = (
        read_table(spark, sources, "code_map")
        .groupBy("source_code")
        .agg(F.count("*").alias("leaf_count"))
    )
    return (
        filter_effective_forecasts(
            read_table(spark, sources, "forecasts"),
            read_table(spark, sources, "vintages"),
        )
        .groupBy("source_code", "forecast_date")
        .agg(
            F.sum("series_value").alias("amount"),
            F.count_distinct("vintage_id").alias("vintage_count"),
        )
        .join(leaf_counts, "source_code", "left")
        .fillna(0, ["leaf_count"])
    )


def forecast_lineage(spark: SparkSession, sources: Sources) -> DataFrame:
    """Trace ledger forecasts to their source vintages and planning codes.

    Returns one row per date, leaf, vintage and code. For each date and leaf, the amounts sum to the ledger's forecast.
    """
    code_map = read_table(spark, sources, "code_map")
    mapped_forecasts = filter_mapped_forecasts(
        read_table(spark, sources, "forecasts"), code_map
    )
    code_totals = (
        filter_effective_forecasts(
            mapped_forecasts, read_table(spark, sources, "vintages")
        )
        .groupBy(
            F.col("forecast_date").alias("entry_date"), "vintage_id", "source_code"
        )
        .agg(F.count("*").alias("source_rows"), F.sum("series_value").alias("amount"))
    )
    leaf_forecasts = map_codes(code_totals, code_map)
    return leaf_forecasts.select(
        "entry_date",
        *MEMBER_COLUMNS,
        "vintage_id",
        "source_code",
        "source_rows",
        "amount",
    )


def vintage_overlap_impact(spark: SparkSession, sources: Sources) -> DataFrame:
    """Measure how much forecasts are overstated by summing overlapping vintages for the same year.

    Returns one row per account and fiscal year. `latest_fc` uses the latest governing vintage with a value for each
    code and month; `surplus_fc` is the remainder.
    """
    code_map = read_table(spark, sources, "code_map")
    latest_first_window = Window.partitionBy("source_code", "month_start").orderBy(
        F.desc("start_date"), F.desc("vintage_id")
    )
    vintage_totals = (
        filter_mapped_forecasts(_read_forecasts_with_values(spark, sources), code_map)
        .join(
            get_governing_vintages(read_table(spark, sources, "vintages")), "vintage_id"
        )
        .filter(is_in_window())
        .groupBy(
            "source_code", "month_start", "fiscal_year", "start_date", "vintage_id"
        )
        .agg(F.sum("series_value").alias("amount"))
        .withColumn("is_latest", F.row_number().over(latest_first_window) == 1)
    )
    return (
        map_codes(vintage_totals, code_map)
        .groupBy("account", "fiscal_year")
        .agg(
            F.sum("amount").alias("ledger_fc"),
            sum_where("is_latest").alias("latest_fc"),
            sum_where(~F.col("is_latest")).alias("surplus_fc"),
        )
    )


def forecast_coverage(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Check each leaf for missing or double-counted monthly forecasts.

    Returns one row per leaf and month from `period.first_actual` through the open fiscal year. `status` is 'missing'
    if none of the leaf's codes has an effective forecast, 'doubled' if any has several, otherwise 'partial' or 'ok'.
    """
    code_map = read_table(spark, sources, "code_map")
    mapped_forecasts = filter_mapped_forecasts(
        _read_forecasts_with_values(spark, sources), code_map
    )
    vintage_counts = (
        filter_effective_forecasts(
            mapped_forecasts, read_table(spark, sources, "vintages")
        )
        .groupBy("source_code", "month_start")
        .agg(F.count_distinct("vintage_id").alias("suppliers"))
    )
    start_date = F.lit(shift_month(period.first_actual, 0))
    end_date = F.lit(period.open_year().last)
    expected_code_months = code_map.withColumn(
        "month_start",
        F.explode(F.sequence(start_date, end_date, F.expr("INTERVAL 1 MONTH"))),
    )

    missing_count = F.col("codes_missing")
    status = (
        F.when(missing_count == F.col("codes_needed"), "missing")
        .when(F.col("codes_doubled") > 0, "doubled")
        .when(missing_count > 0, "partial")
        .otherwise("ok")
    )
    return (
        expected_code_months.join(
            vintage_counts, ["source_code", "month_start"], "left"
        )
        .groupBy("series_id", "month_start")
        .agg(
            F.count("*").alias("codes_needed"),
            F.count_if(F.isnull("suppliers")).alias("codes_missing"),
            F.count_if(F.col("suppliers") > 1).alias("codes_doubled"),
        )
        .withColumn("status", status)
    )


def vintage_revisions(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute forecast revisions between consecutive vintages.

    Returns one row per code, month and vintage with a start date, including non-governing vintages. Each row is
    compared with the previous vintage that has a value.
    """
    vintage_totals = (
        _read_forecasts_with_values(spark, sources)
        .filter(F.isnotnull("source_code"))
        .join(_read_dated_vintages(spark, sources), "vintage_id")
        .groupBy("source_code", "month_start", "vintage_id", "start_date")
        .agg(F.sum("series_value").alias("amount"))
    )
    vintage_order = Window.partitionBy("source_code", "month_start").orderBy(
        "start_date", "vintage_id"
    )
    return vintage_totals.withColumn(
        "previous_amount", F.lag("amount").over(vintage_order)
    ).select(
        "source_code",
        "month_start",
        "vintage_id",
        F.row_number().over(vintage_order).alias("edition_no"),
        "amount",
        F.lag("vintage_id").over(vintage_order).alias("previous_vintage_id"),
        (F.col("amount") - F.col("previous_amount")).alias("revision"),
        growth("amount", "previous_amount").alias("revision_ratio"),
    )


def latest_edition_forecast(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compare the effective forecast with the latest forecast available at the start of each month.

    Returns one row per leaf and month. `latest_fc` uses each code's latest vintage as of the month start, regardless
    of vintage name, and `drift` is `latest_fc` minus `governing_fc`.
    """
    code_map = read_table(spark, sources, "code_map")
    as_of_sort_key = F.when(
        F.col("start_date") <= F.col("month_start"),
        F.struct("start_date", "vintage_id"),
    )
    code_totals = (
        filter_mapped_forecasts(_read_forecasts_with_values(spark, sources), code_map)
        .join(
            with_effective_windows(_read_dated_vintages(spark, sources)), "vintage_id"
        )
        .groupBy("source_code", "month_start", "vintage_id", "start_date")
        .agg(
            F.sum("series_value").alias("amount"),
            sum_where(is_in_window(), "series_value").alias("governing_fc"),
        )
        .groupBy("source_code", "month_start")
        .agg(
            F.max_by("amount", as_of_sort_key).alias("latest_fc"),
            *sum_columns("governing_fc"),
        )
    )
    return (
        map_codes(code_totals, code_map)
        .groupBy("series_id", "month_start")
        .agg(*sum_columns("latest_fc", "governing_fc"))
        .dropna(how="all", subset=["latest_fc", "governing_fc"])
        .withColumn("drift", F.col("latest_fc") - F.col("governing_fc"))
    )


def accuracy_by_horizon(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Measure forecast accuracy by horizon across all vintages with a start date.

    Returns one row per account and lead time in months from the vintage start. `wape` is the total absolute error and
    `bias` is the total signed error, each divided by the sum of absolute actuals.
    """
    join_keys = ["account", "series_id", "month_start"]
    source_rows = read_source_rows(spark, sources, period.closed).withColumn(
        "month_start", dates.month_start("entry_date")
    )
    actuals = aggregate_actuals(
        source_rows,
        read_rules(spark, sources),
        by=["month_start"],
        levels=["account", "series_id"],
    )

    lead_months = dates.month_index("month_start") - dates.month_index("start_date")
    closed_month_forecasts = _read_forecasts_with_values(spark, sources).filter(
        F.col("forecast_date") < period.open_month
    )
    forecasts = (
        map_codes(closed_month_forecasts, read_table(spark, sources, "code_map"))
        .groupBy(*join_keys, "vintage_id")
        .agg(F.sum("series_value").alias("fc"))
        .join(_read_dated_vintages(spark, sources), "vintage_id")
        .withColumn("lead_months", lead_months)
        .filter(F.col("lead_months") >= 0)
    )
    error = F.col("amount") - F.col("fc")
    total_abs_actuals = F.sum(F.abs("amount"))
    return (
        null_safe_join(
            forecasts, actuals.filter(F.isnotnull("amount")), join_keys, "inner"
        )
        .groupBy("account", "lead_months")
        .agg(
            F.count("*").alias("point_count"),
            F.try_divide(F.sum(F.abs(error)), total_abs_actuals).alias("wape"),
            F.try_divide(F.sum(error), total_abs_actuals).alias("bias"),
        )
    )


def _read_forecasts_with_values(spark: SparkSession, sources: Sources) -> DataFrame:
    forecasts = read_table(spark, sources, "forecasts")
    valid_forecasts = forecasts.filter(
        F.isnotnull("forecast_date") & F.isnotnull("series_value")
    )
    return valid_forecasts.withColumn("month_start", dates.month_start("forecast_date"))


def _read_dated_vintages(spark: SparkSession, sources: Sources) -> DataFrame:
    return read_table(spark, sources, "vintages").filter(F.isnotnull("start_date"))
