"""Forecasting reports for planners: prediction intervals, rephasing, a baseline model, bias correction and miss risk.

Models are trained on the months before the latest completed fiscal year, which is used as the holdout set.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.measures import (
    is_actual,
    is_forecast,
    zero_if_null,
    sum_where,
)
from weighbridge.inputs import read_ledger
from weighbridge.operators.balancing import balance_amounts
from weighbridge.operators.joins import null_safe_join
from weighbridge.operators.rollups import id_months, is_scorable, monthly_totals
from weighbridge.period import DEFAULT_PERIOD, Period
from weighbridge.sources.schemas import PATH_COLUMNS
from weighbridge.sources.scratch import stage
from weighbridge.sources.tables import Sources

FORECAST_QUANTILES = {"low": 0.1, "middle": 0.5, "high": 0.9}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# A month counts as a miss if its absolute error exceeds the forecast divided by this value.
MISS_THRESHOLD_DIVISOR = 10
RECENT_MONTHS = 6


def forecast_ranges(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate prediction intervals for the open month and later months.

    Returns one row per path and month. `low`, `middle` and `high` scale the forecast by the 10th, 50th and 90th
    percentiles of the actual-to-forecast ratio in the account's closed months.
    """
    ledger = read_ledger(spark, sources)
    is_closed = F.col("entry_date") < period.open_month
    quantiles = F.percentile_approx(
        F.col("ac") / F.col("fc"), list(FORECAST_QUANTILES.values()), QUANTILE_ACCURACY
    )
    account_quantiles = (
        monthly_totals(ledger.filter(is_closed), *PATH_COLUMNS)
        .filter(is_scorable())
        .groupBy("account")
        .agg(F.count("*").alias("history_points"), quantiles.alias("ratios"))
    )
    open_forecasts = monthly_totals(ledger.filter(~is_closed), *PATH_COLUMNS).filter(
        F.col("fc") > 0
    )
    bounds = [
        (F.col("fc") * F.col("ratios")[i]).alias(name)
        for i, name in enumerate(FORECAST_QUANTILES)
    ]
    joined = null_safe_join(open_forecasts, account_quantiles, ["account"], "inner")
    return joined.select(*PATH_COLUMNS, "month_start", "fc", "history_points", *bounds)


def forecast_rephasing(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Redistribute the open fiscal year's forecasts across months to match the prior year's seasonality.

    Returns twelve rows per path. Each series keeps its annual total, and each account's monthly shares match its
    prior-year actuals. Series need a positive forecast, and accounts positive prior-year actuals, in all twelve months.
    """
    ledger = read_ledger(spark, sources)
    year = period.open_year()
    forecasts = ledger.filter(is_forecast() & dates.within("entry_date", year))
    actuals = ledger.filter(
        is_actual() & dates.within("entry_date", period.prior_year())
    )
    weights = _get_complete_year_arrays(actuals, ["account"], "weights")
    rephased = balance_amounts(
        _get_complete_year_arrays(forecasts, PATH_COLUMNS, "amounts"),
        weights,
        "account",
    )
    return rephased.select("*", F.posexplode("amounts").alias("place", "fc")).select(
        *PATH_COLUMNS,
        F.add_months(F.lit(year.first), "place").alias("month_start"),
        "fc",
        F.get("balanced", "place").alias("rephased_fc"),
    )


def baseline_forecast(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Fit a linear trend with monthly seasonality as a baseline for the planners' forecasts.

    Returns twelve rows per series ID with at least two training observations of every calendar month. The model has
    one intercept per calendar month and a shared slope. Its least-squares fit has a closed form: the slope pools the
    covariances within each calendar month.
    """
    holdout_year = period.prior_year()
    is_holdout = F.col("month_start") >= holdout_year.first
    month_offset = dates.month_index("month_start") - dates.month_index(
        F.lit(holdout_year.first)
    )
    training_cols = {
        "x": F.when(~is_holdout & F.isnotnull("ac"), month_offset),
        "y": F.when(~is_holdout, F.col("ac")),
    }
    # Repartition by series so the calendar-month aggregation and the window over it share a single shuffle.
    month_stats = (
        _read_months_through_holdout(spark, sources, period)
        .repartition("series_id")
        .withColumns(training_cols)
        .groupBy("series_id", F.pmod(month_offset, 12).alias("place"))
        .agg(
            F.count("x").alias("seen"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_sxy("y", "x").alias("sxy"),
            sum_where(is_holdout, "ac").alias("ac"),
            sum_where(is_holdout, "fc").alias("fc"),
        )
    )
    series_window = Window.partitionBy("series_id")
    slope = F.try_divide(
        F.sum("sxy").over(series_window), F.sum("sxx").over(series_window)
    )
    fit_cols = {
        "month_start": F.add_months(F.lit(holdout_year.first), "place"),
        "baseline": F.col("mean_y") + slope * (F.col("place") - F.col("mean_x")),
        "qualifies": F.count_if(F.col("seen") >= 2).over(series_window) == 12,
    }
    return (
        month_stats.withColumns(fit_cols)
        .filter("qualifies")
        .select("series_id", "month_start", "baseline", "ac", "fc")
    )


def forecast_bias_correction(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Correct each series' forecasts for systematic over- or underestimation.

    Returns one row per series ID and holdout month with a positive forecast. The correction factor is the median
    actual-to-forecast ratio, which is robust to outliers and fully removes a constant bias. Forecasts for series with
    no history are left unchanged.
    """
    is_holdout = F.col("month_start") >= period.prior_year().first
    correction_factor = F.median(F.when(~is_holdout, F.col("ac") / F.col("fc"))).over(
        Window.partitionBy("series_id")
    )
    return (
        _read_months_through_holdout(spark, sources, period)
        .filter(F.col("fc") > 0)
        .withColumn(
            "corrected_fc", F.col("fc") * F.coalesce(correction_factor, F.lit(1.0))
        )
        .filter(is_holdout)
        .select("series_id", "month_start", "ac", "fc", "corrected_fc")
    )


def forecast_miss_risk(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the probability that a series misses its next monthly forecast by more than 10%.

    Returns one row per series ID and holdout month. `risk` combines the series' long-run miss rate, recent miss rate
    and previous outcome, all computed from earlier months only. The weights are fitted across all series.
    """
    window = Window.partitionBy("series_id").orderBy("month_start")
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = window.rowsBetween(-RECENT_MONTHS, -1)
    outcome = F.col("missed").cast("double")
    long_run_rate = (F.count_if("missed").over(history_window) + 1) / (
        F.count("*").over(history_window) + 2
    )
    features = {
        "long_run": long_run_rate,
        "recent": (F.count_if("missed").over(recent_window) + long_run_rate)
        / (F.count("*").over(recent_window) + 1),
        "last": F.coalesce(F.lag(outcome).over(window), long_run_rate),
        "even": F.lit(0.5),
    }
    monthly = _read_months_through_holdout(spark, sources, period).filter(is_scorable())
    is_miss = (
        F.abs(F.col("ac") - F.col("fc")) * MISS_THRESHOLD_DIVISOR > F.col("fc")
    ).alias("missed")
    samples = stage(
        monthly.select("series_id", "month_start", "fc", is_miss).withColumns(features),
        "features",
    )

    is_holdout = F.col("month_start") >= period.prior_year().first
    base_rate = F.col("long_run")
    centered_features = [F.col(name) - base_rate for name in ("recent", "last", "even")]
    raw_risk = base_rate + _predict_ridge(
        samples.filter(~is_holdout), centered_features, outcome - base_rate
    )
    probability = F.greatest(F.least(raw_risk, F.lit(1.0)), F.lit(0.0)).alias("risk")
    return samples.filter(is_holdout).select(
        "series_id", "month_start", "fc", "missed", probability
    )


def _read_months_through_holdout(
    spark: SparkSession, sources: Sources, period: Period
) -> DataFrame:
    return id_months(
        read_ledger(spark, sources).filter(
            F.col("entry_date") <= period.prior_year().last
        )
    )


def _get_complete_year_arrays(
    entries: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Aggregate one fiscal year into an array of twelve monthly sums, keeping only keys where all are positive."""
    sums = [sum_where(F.col("month_no") == month_no) for month_no in range(1, 13)]
    df = entries.withColumn("month_no", dates.fiscal_period("entry_date"))
    return (
        df.groupBy(*keys)
        .agg(F.array(*sums).alias(output_col))
        .filter(F.forall(output_col, lambda total: total > 0))
    )


def _predict_ridge(
    training_data: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit a ridge regression for `target` and return the prediction as a column expression.

    Only one row of cross products is collected to the driver. The prediction is 0 if `training_data` is empty.
    """
    cross_products = [
        zero_if_null(F.sum(feature * other))
        for feature in features
        for other in (*features, target)
    ]
    moments = np.array(training_data.agg(F.array(*cross_products)).first()[0]).reshape(
        len(features), -1
    )
    weights = np.linalg.solve(
        moments[:, :-1] + np.identity(len(features)), moments[:, -1]
    )
    # Round the weights so they don't depend on the floating-point summation order across tasks.
    return sum(
        feature * weight
        for feature, weight in zip(features, weights.round(9).tolist(), strict=True)
    )
