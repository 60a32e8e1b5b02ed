"""Per-series variance analysis of actuals against forecast and prior year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.measures import (
    direction,
    forecast_variance,
    growth,
    is_actual,
    is_compared,
    is_forecast,
    zero_if_null,
    sum_where,
)
from weighbridge.inputs import read_ledger
from weighbridge.operators.joins import null_safe_join, with_group_totals
from weighbridge.operators.rollups import (
    id_months,
    monthly_totals,
    month_range_window,
    select_scenario_columns,
    scenario_totals,
    sum_columns,
    with_prior_year,
)
from weighbridge.period import DEFAULT_PERIOD, Period
from weighbridge.sources.schemas import PATH_COLUMNS
from weighbridge.sources.tables import Sources


def cumulative_variance(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute fiscal year-to-date actuals, forecast and variance for each series.

    Returns one row per path and closed month with data. The running totals reset in July, and `attainment` is
    year-to-date actuals as a fraction of the full-year forecast.
    """
    ledger = read_ledger(spark, sources).filter(
        F.col("entry_date") <= period.open_year().last
    )
    monthly_df = monthly_totals(ledger, *PATH_COLUMNS).withColumn(
        "fiscal_year", dates.fiscal_year("month_start")
    )
    ytd_window = Window.partitionBy(*PATH_COLUMNS, "fiscal_year").orderBy("month_start")
    full_year_window = ytd_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_columns = {
        "ac_ytd": F.sum("ac").over(ytd_window),
        "fc_ytd": F.sum("fc").over(ytd_window),
        "fc_year": F.sum("fc").over(full_year_window),
    }
    return (
        monthly_df.withColumns(cumulative_columns)
        .filter(F.col("month_start") < period.open_month)
        .withColumns(
            {
                "var_ytd": F.col("ac_ytd") - F.col("fc_ytd"),
                "attainment": F.try_divide("ac_ytd", "fc_year"),
            }
        )
        .select(
            *PATH_COLUMNS,
            "month_start",
            "fiscal_year",
            "ac_ytd",
            "fc_ytd",
            "var_ytd",
            "fc_year",
            "attainment",
        )
    )


def rolling_year(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute trailing 12-month totals and growth, which show each series' trend without seasonality.

    Returns one row per series ID and month with actuals, summing that month and the previous 11. `growth` compares
    this with the preceding 12 months, and is null unless all 24 months have actuals.
    """
    trailing_window = month_range_window("series_id").rangeBetween(-11, 0)
    prior_window = month_range_window("series_id").rangeBetween(-23, -12)
    rolling_columns = {
        "ac_12m": F.sum("ac").over(trailing_window),
        "fc_12m": F.sum("fc").over(trailing_window),
        "py_12m": F.sum("ac").over(prior_window),
        "ac_months": F.count("ac").over(trailing_window).cast("int"),
        "py_months": F.count("ac").over(prior_window).cast("int"),
    }
    has_full_windows = (F.col("ac_months") == 12) & (F.col("py_months") == 12)
    return (
        id_months(read_ledger(spark, sources))
        .withColumns(rolling_columns)
        .filter("any_actuals")
        .select(
            "series_id",
            "month_start",
            *rolling_columns,
            F.when(has_full_windows, growth("ac_12m", "py_12m")).alias("growth"),
        )
    )


def year_end_outlook(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Project each series' total for the open fiscal year.

    Returns one row per path. `outlook` adds the remaining forecast to the closed months' actuals. `paced_outlook`
    instead scales the full-year forecast by the ratio of actuals to forecast in the closed months.
    """
    is_closed = F.col("entry_date") < period.open_month
    ac_closed = F.col("ac_closed")
    fc_remaining = F.col("fc_remaining")
    fc_year = F.col("fc_year")
    outlook = F.coalesce(ac_closed + fc_remaining, ac_closed, fc_remaining)
    paced_outlook = F.try_divide(fc_year * ac_closed, "fc_closed")
    return (
        read_ledger(spark, sources)
        .filter(is_compared() & dates.within("entry_date", period.open_year()))
        .groupBy(*PATH_COLUMNS)
        .agg(
            sum_where(is_actual() & is_closed).alias("ac_closed"),
            sum_where(is_forecast() & is_closed).alias("fc_closed"),
            sum_where(is_forecast() & ~is_closed).alias("fc_remaining"),
            sum_where(is_forecast()).alias("fc_year"),
        )
        .withColumns(
            {
                "outlook": outlook,
                "var_fc": outlook - fc_year,
                "paced_outlook": paced_outlook,
            }
        )
    )


def top_variance_drivers(
    spark: SparkSession,
    sources: Sources,
    period: Period = DEFAULT_PERIOD,
    top: int = 10,
) -> DataFrame:
    """Rank the series that contribute most to each account's forecast variance.

    Returns the `top` series over forecast and the `top` under, per account and completed fiscal year, with ties broken
    by name. `share` is the series' fraction of the total variance in that direction, including unlisted series.
    """
    partition_keys = ["account", "fiscal_year", "direction"]
    variances_df = (
        _aggregate_completed_years(read_ledger(spark, sources), period)
        .withColumn("var_fc", forecast_variance())
        .filter(F.col("var_fc") != 0)
        .withColumn("direction", direction(F.col("var_fc")))
    )
    # Spark applies the rank limit in each task before the shuffle, so no task has to hold all of an account's series.
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.abs("var_fc").desc(), "group_name", "series"
    )
    top_drivers_df = variances_df.withColumn(
        "driver_rank", F.row_number().over(rank_window)
    ).filter(F.col("driver_rank") <= top)
    totals_df = variances_df.groupBy(*partition_keys).agg(
        F.sum("var_fc").alias("whole_gap")
    )
    share = F.try_divide("var_fc", "whole_gap").alias("share")
    ranked_df = null_safe_join(top_drivers_df, totals_df, partition_keys)
    return ranked_df.select(
        *partition_keys,
        "driver_rank",
        "group_name",
        "series",
        "ac",
        "fc",
        "var_fc",
        share,
    )


def volume_mix_variance(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Decompose each series' forecast variance into a group-wide volume effect and a within-group mix effect.

    Returns one row per path and completed fiscal year. The two effects sum to the variance, and a group's mix effects
    sum to zero. Null amounts are treated as 0, and groups without a positive forecast are excluded.
    """
    yearly_df = _aggregate_completed_years(read_ledger(spark, sources), period).fillna(
        0, ["ac", "fc"]
    )
    group_keys = ["account", "group_name", "fiscal_year"]
    ac = F.col("ac")
    fc = F.col("fc")
    group_ac = F.col("group_ac")
    group_fc = F.col("group_fc")
    return (
        with_group_totals(yearly_df, group_keys, group_ac=F.sum(ac), group_fc=F.sum(fc))
        .filter(group_fc > 0)
        .select(
            *PATH_COLUMNS,
            "fiscal_year",
            ac,
            fc,
            (fc * (group_ac - group_fc) / group_fc).alias("volume_effect"),
            ((ac * group_fc - fc * group_ac) / group_fc).alias("mix_effect"),
        )
    )


def prior_year_bridge(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build a bridge from each group's prior-year actuals to its current-year actuals.

    Returns one row per group and completed fiscal year. `py` plus the amounts for new, growing, declining and lost
    series equals `ac`; an amount with no contributing series is 0.
    """
    cutoff_date = period.prior_year().last
    ledger = read_ledger(spark, sources).filter(
        is_actual() & F.isnotnull("amount") & (F.col("entry_date") <= cutoff_date)
    )
    entries_df = select_scenario_columns(
        ledger, *PATH_COLUMNS, dates.fiscal_year_start("entry_date").alias("year_start")
    )
    year_over_year_df = (
        with_prior_year(entries_df, "year_start", F.lit(cutoff_date))
        .groupBy(*PATH_COLUMNS, dates.fiscal_year("year_start").alias("fiscal_year"))
        .agg(*sum_columns("ac", "py"))
    )
    is_new = F.isnull("py")
    is_lost = F.isnull("ac")
    change = F.col("ac") - F.col("py")
    bridge_aggs = {
        "py": F.sum("py"),
        "new_amount": sum_where(is_new, "ac"),
        "growth_amount": sum_where(change > 0, change),
        "decline_amount": sum_where(change < 0, change),
        "lost_amount": sum_where(is_lost, -F.col("py")),
        "ac": F.sum("ac"),
    }
    return year_over_year_df.groupBy("account", "group_name", "fiscal_year").agg(
        *[zero_if_null(total).alias(name) for name, total in bridge_aggs.items()],
        F.count_if(is_new).alias("new_series"),
        F.count_if(is_lost).alias("lost_series"),
    )


def _aggregate_completed_years(ledger: DataFrame, period: Period) -> DataFrame:
    completed_df = ledger.filter(F.col("entry_date") <= period.prior_year().last)
    return scenario_totals(
        completed_df,
        *PATH_COLUMNS,
        dates.fiscal_year("entry_date").alias("fiscal_year"),
    )
