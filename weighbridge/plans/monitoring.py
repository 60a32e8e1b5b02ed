"""Monitor monthly forecast errors: accuracy metrics, streaks, outliers, gaps in actuals and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.measures import (
    direction,
    forecast_variance,
    growth,
    sum_where,
)
from weighbridge.inputs import read_ledger
from weighbridge.operators.clipping import compute_clipping_limits
from weighbridge.operators.rollups import (
    id_months,
    is_scorable,
    monthly_totals,
    months_with_prior_year,
)
from weighbridge.period import DEFAULT_PERIOD, Period
from weighbridge.sources.schemas import PATH_COLUMNS
from weighbridge.sources.tables import Sources

MIN_STREAK_MONTHS = 3

# Outlier threshold in median absolute deviations from the median, and the minimum months of data needed to apply it.
OUTLIER_DEVIATIONS = 6
MIN_OUTLIER_MONTHS = 12

# CUSUM parameters: relative error beyond the slack accumulates until it exceeds the threshold.
DRIFT_SLACK = 0.05
DRIFT_THRESHOLD = 0.5
DRIFT_DECIMALS = 9


def forecast_accuracy(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute accuracy metrics for each account's monthly forecasts.

    Returns one row per account and fiscal year, covering series-months with both an actual and a forecast. `wape` and
    `bias` are relative to the sum of absolute actuals. A `relative_mae` below 1 means the forecasts outperformed a
    seasonal naive forecast (the prior year's actuals).
    """
    error = F.col("ac") - F.col("fc")
    total_abs_actuals = F.sum(F.abs("ac"))
    abs_error = F.abs(error)
    naive_abs_error = F.abs(F.col("ac") - F.col("py"))
    return (
        months_with_prior_year(read_ledger(spark, sources), *PATH_COLUMNS)
        .dropna(subset=["ac", "fc"])
        .groupBy("account", dates.fiscal_year("month_start").alias("fiscal_year"))
        .agg(
            F.count("*").alias("point_count"),
            F.avg(abs_error).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.try_divide(F.sum(abs_error), total_abs_actuals).alias("wape"),
            F.try_divide(F.sum(error), total_abs_actuals).alias("bias"),
            F.try_divide(
                sum_where(F.isnotnull("py"), abs_error), F.sum(naive_abs_error)
            ).alias("relative_mae"),
        )
    )


def variance_streaks(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find streaks of at least three consecutive months in which a series stayed above, or below, its forecast.

    Returns one row per series ID and streak. A month with a missing value or zero variance ends a streak. A streak is
    `ongoing` if it ends in the last closed month.
    """
    monthly = id_months(read_ledger(spark, sources)).withColumn(
        "direction", direction(forecast_variance())
    )
    # Gaps and islands: the month index minus the row number per series and direction is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("series_id", "direction").orderBy("month_start")
    )
    return (
        monthly.filter(F.isnotnull("direction"))
        .withColumn("run", dates.month_index("month_start") - row_number)
        .groupBy("series_id", "direction", "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum(F.col("ac") - F.col("fc")).alias("var_fc"),
        )
        .filter(F.col("month_count") >= MIN_STREAK_MONTHS)
        .withColumn("ongoing", F.col("last_month") == period.last_closed_month)
        .select(
            "series_id",
            "first_month",
            "last_month",
            "direction",
            "month_count",
            "var_fc",
            "ongoing",
        )
    )


def variance_outliers(spark: SparkSession, sources: Sources) -> DataFrame:
    """Find months whose forecast variance is an outlier for their series.

    Returns one row per series ID and outlier month. `score` is the deviation from the series' median variance in units
    of median absolute deviation (`mad`). Both statistics are robust to the outliers themselves.
    """
    monthly = (
        id_months(read_ledger(spark, sources))
        .dropna(subset=["ac", "fc"])
        .drop("any_actuals")
    )
    series_window = Window.partitionBy("series_id")
    deviation = F.col("var_fc") - F.col("median_var")
    mad = F.col("mad")
    return (
        monthly.withColumn("var_fc", F.col("ac") - F.col("fc"))
        .withColumns(
            {
                "median_var": F.median("var_fc").over(series_window),
                "months": F.count("*").over(series_window),
            }
        )
        .filter(F.col("months") >= MIN_OUTLIER_MONTHS)
        .withColumn("mad", F.median(F.abs(deviation)).over(series_window))
        .filter((mad > 0) & (F.abs(deviation) > mad * OUTLIER_DEVIATIONS))
        .withColumn("score", deviation / mad)
        .drop("months")
    )


def actuals_gaps(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find gaps in each series' actuals after its first reported month.

    Returns one row per series ID and run of consecutive closed months with no actual amount. `fc` is the total forecast
    for the gap, and a gap is `still_open` if it extends through the last closed month.
    """
    monthly = id_months(
        read_ledger(spark, sources).filter(F.col("entry_date") < period.open_month)
    )
    series_window = Window.partitionBy("series_id")
    last_report = F.max(F.when(F.isnotnull("ac"), F.col("month_start"))).over(
        series_window.orderBy("month_start")
    )
    next_report = F.coalesce(
        F.lead("report").over(series_window.orderBy("report")), F.lit(period.open_month)
    )
    gap_months = dates.month_index("next_report") - dates.month_index("report") - 1
    return (
        monthly.withColumn("report", last_report)
        .filter(F.isnotnull("report"))
        .groupBy("series_id", "report")
        .agg(sum_where(F.isnull("ac"), "fc").alias("fc"))
        .withColumn("next_report", next_report)
        .filter(gap_months > 0)
        .select(
            "series_id",
            F.add_months("report", 1).alias("first_month"),
            F.add_months("next_report", -1).alias("last_month"),
            gap_months.alias("month_count"),
            (F.col("next_report") == period.open_month).alias("still_open"),
            "fc",
        )
    )


def variance_control_limits(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute control limits for alerting on each account's monthly relative forecast error.

    Returns one row per account. Iterative sigma clipping drops series-months more than three standard deviations from
    the mean until no such outliers remain, so past spikes don't widen the limits.
    """
    monthly = monthly_totals(read_ledger(spark, sources), *PATH_COLUMNS).filter(
        is_scorable()
    )
    return compute_clipping_limits(
        monthly.withColumn("value", growth("ac", "fc")), "account"
    )


def forecast_drift_alarms(spark: SparkSession, sources: Sources) -> DataFrame:
    """Detect series that gradually drift from their forecast.

    Returns one row per series ID and alarm from a two-sided CUSUM chart of relative errors, which resets after each
    alarm. Each step depends on the previous state, so each series is collected into an array (one element per month)
    and reduced in date order.
    """
    monthly = id_months(read_ledger(spark, sources)).filter(is_scorable())
    history = F.sort_array(
        F.collect_list(F.struct("month_start", growth("ac", "fc").alias("error")))
    )
    empty_alarms = F.array().cast(
        "array<struct<month_start: date, direction: string, drift: double>>"
    )
    return (
        monthly.groupBy("series_id")
        .agg(
            F.aggregate(
                history,
                _build_drift_state(F.lit(0.0), F.lit(0.0), empty_alarms),
                _update_drift_state,
            ).alias("chart")
        )
        .select("series_id", F.posexplode("chart.alarms").alias("place", "alarm"))
        .withColumn("alarm_no", F.col("place") + 1)
        .select(
            "series_id",
            "alarm.month_start",
            "alarm_no",
            "alarm.direction",
            "alarm.drift",
        )
    )


def _build_drift_state(upper_sum: Column, lower_sum: Column, alarms: Column) -> Column:
    return F.struct(
        upper_sum.alias("up"), lower_sum.alias("down"), alarms.alias("alarms")
    )


def _update_drift_state(state: Column, month: Column) -> Column:
    zero = F.lit(0.0)
    upper_sum = F.greatest(zero, state["up"] + month["error"] - DRIFT_SLACK)
    lower_sum = F.greatest(zero, state["down"] - month["error"] - DRIFT_SLACK)
    drift = F.greatest(upper_sum, lower_sum)
    alarm = F.struct(
        month["month_start"].alias("month_start"),
        direction(upper_sum - lower_sum).alias("direction"),
        drift.alias("drift"),
    )
    reset_state = _build_drift_state(
        zero, zero, F.concat(state["alarms"], F.array(alarm))
    )
    is_alarm = (drift > DRIFT_THRESHOLD) & (
        F.round(drift, DRIFT_DECIMALS) > DRIFT_THRESHOLD
    )
    return F.when(is_alarm, reset_state).otherwise(
        _build_drift_state(upper_sum, lower_sum, state["alarms"])
    )
