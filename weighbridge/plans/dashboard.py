"""Queries for the variance report pages. The `path` argument filters a page to one account, group or series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions import dates, labels
from weighbridge.functions.measures import sum_where, variances
from weighbridge.inputs import build_ledger, read_ledger_with_bounds, read_ledger
from weighbridge.operators import star, views
from weighbridge.operators.rollups import monthly_totals, sum_columns, with_prior_year
from weighbridge.period import DEFAULT_PERIOD, FISCAL, Period
from weighbridge.sources.schemas import PATH_COLUMNS
from weighbridge.sources.tables import Sources

# Month columns of `fiscal_month_matrix`, in fiscal year order.
MONTH_COLUMNS = tuple(
    f"m_{name}" for name in "jul aug sep oct nov dec jan feb mar apr may jun".split()
)


def overview(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compare each account's annual actuals with its forecast and the prior year.

    Returns one row per year type, year and account. The open year compares partial actuals with a full-year forecast;
    use `overview_to_date` for a like-for-like comparison.
    """
    subtitle = labels.subtitle(
        labels.year_label("year_type", "year_no"), labels.OVERVIEW_SUBTITLE
    )
    return views.aggregate_account_years(
        *read_ledger_with_bounds(spark, sources)
    ).withColumn("subtitle", subtitle)


def overview_to_date(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each account's year-to-date totals for the open year.

    Returns one row per year type and account. Actual, forecast and prior-year amounts are all cut off at
    `through_date`, the date of the latest actual in the ledger.
    """
    return views.aggregate_accounts_to_date(read_ledger(spark, sources), period)


def components(
    spark: SparkSession,
    sources: Sources,
    period: Period = DEFAULT_PERIOD,
    year: int | None = None,
    year_type: str = FISCAL,
    path: Sequence[str] = (),
) -> DataFrame:
    """Break down each account's annual totals by group and series.

    Returns one row per account, group and series in `year`, which defaults to the latest completed year.
    `parent_share` is the member's share of its parent's actuals.
    """
    ledger = views.under(read_ledger(spark, sources), path)
    return views.drill_down(ledger, year or period.year(year_type) - 1, year_type)


def monthly_trend(
    spark: SparkSession,
    sources: Sources,
    period: Period = DEFAULT_PERIOD,
    depth: int = 2,
    path: Sequence[str] = (),
) -> DataFrame:
    """Compare actuals with the forecast for each month of the open year.

    Returns twelve rows per year type and member down to `depth` (group level by default). Months without data are null.
    """
    return views.aggregate_open_year_months(
        views.under(read_ledger(spark, sources), path), period, range(1, depth + 1)
    )


def yearly_history(
    spark: SparkSession,
    sources: Sources,
    period: Period = DEFAULT_PERIOD,
    path: Sequence[str] = (),
) -> DataFrame:
    """Compare actuals with forecasts for completed years.

    Returns one row per year type, completed year and account, group or series that has an amount.
    """
    return views.aggregate_completed_years(
        views.under(read_ledger(spark, sources), path), period
    )


def star_measures(
    spark: SparkSession,
    sources: Sources,
    period: Period = DEFAULT_PERIOD,
    year_type: str = FISCAL,
) -> DataFrame:
    """Evaluate all seven measures on the star schema by account, year and month.

    Rows are sorted in display order. Unlike on the other pages, the account comes from the series dimension, so
    facts whose series id is not a valid key appear under a null account.
    """
    group_columns = ["account", *star.YEAR_AXES[year_type]]
    measures = star.StarModel.from_ledger(read_ledger(spark, sources), period).evaluate(
        group_columns, year_type=year_type
    )
    return star.sort_for_display(measures, group_columns)


def leaf_scorecard(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each leaf's actuals with its forecast and the prior year, using a ledger built from the raw sources.

    Returns one row per account, series id and fiscal year. In the open year, forecast and prior-year amounts are
    included only through the last closed month.
    """
    monthly_amounts = monthly_totals(
        build_ledger(spark, sources, period), "account", "series_id"
    )
    return (
        with_prior_year(monthly_amounts, "month_start")
        .filter(F.col("month_start") < period.open_month)
        .groupBy(
            "account",
            "series_id",
            dates.fiscal_year("month_start").alias("fiscal_year"),
        )
        .agg(*sum_columns("ac", "fc", "py"))
        .withColumns(variances())
    )


def fiscal_month_matrix(spark: SparkSession, sources: Sources) -> DataFrame:
    """Pivot the ledger into a planning sheet with one column per month, July to June.

    Returns one row per path, scenario and fiscal year, including budgets and other scenarios. `months_filled` counts
    the months with a non-null amount.
    """
    month_no = F.col("month_no")
    return (
        read_ledger(spark, sources)
        .withColumn("month_no", dates.fiscal_period("entry_date"))
        .groupBy(
            *PATH_COLUMNS,
            "scenario",
            dates.fiscal_year("entry_date").alias("fiscal_year"),
        )
        .agg(
            *[
                sum_where(month_no == number).alias(name)
                for number, name in enumerate(MONTH_COLUMNS, start=1)
            ],
            F.sum("amount").alias("year_total"),
        )
        .withColumn(
            "months_filled",
            sum(F.isnotnull(name).cast("int") for name in MONTH_COLUMNS),
        )
    )
