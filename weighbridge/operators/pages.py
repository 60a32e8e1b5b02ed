"""Compute report pages for many viewers at once from a star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.operators.joins import null_safe_join
from weighbridge.operators.rollups import (
    YEAR_TYPES,
    monthly_totals,
    lookup_by_year_type,
    sum_columns,
    with_prior_year,
)
from weighbridge.operators.selections import (
    cells_for_all_shapes,
    get_selected_account_cells,
    selects_year,
    with_selection_key,
)
from weighbridge.operators.star import StarModel, with_series
from weighbridge.period import CALENDAR, FISCAL, START_MONTHS, Period
from weighbridge.sources.schemas import PATH_COLUMNS

MEASURES = ("ac", "fc", "py")


def aggregate_series_months(model: StarModel) -> DataFrame:
    """Aggregate `ac`, `fc` and `any_actuals` per series id and `month_start`, replacing the id with its path."""
    months = with_series(monthly_totals(model.fact, "series_id"), model.series)
    return months.select(*PATH_COLUMNS, "month_start", "ac", "fc", "any_actuals")


def with_prior_year_months(months: DataFrame, model: StarModel) -> DataFrame:
    """Add prior-year rows within the model's calendar. Sum `ac`, `fc` and `py` by `month_start` to get the totals."""
    return with_prior_year(
        months, "month_start", model.dates.agg(F.max("calendar_date")).scalar()
    )


def build_viewer_pages(
    model: StarModel, filters: DataFrame, period: Period
) -> DataFrame:
    """Return the `aggregate_by_page` rows for each `filter_id`. Identical selections are computed only once.

    Tasks hold the cells in memory to aggregate and join them, so the cell count is kept low: there are no
    cross-account cells, as the pages never sum across accounts, and prior-year rows are added only after the join.
    """
    setting_columns = ("year_type", "year_list")
    keyed_filters = with_selection_key(filters, *setting_columns)
    aggregates = [*sum_columns("ac", "fc"), F.max("any_actuals").alias("any_actuals")]
    cells = cells_for_all_shapes(
        aggregate_series_months(model), ["account", "month_start"], aggregates
    )
    selected = with_prior_year_months(
        get_selected_account_cells(
            keyed_filters, model.series, cells, *setting_columns
        ),
        model,
    )
    pages = aggregate_by_page(
        selected.filter(selects_year(viewed_year())), period, "selection"
    )
    return null_safe_join(
        keyed_filters.select("filter_id", "selection"), pages, ["selection"], "inner"
    ).drop("selection")


def aggregate_by_page(months: DataFrame, period: Period, *keys: str) -> DataFrame:
    """Sum the selected months by `keys`, `page`, account and `period_no`, dropping rows whose measures are all null.

    'overview' has the single period 0 and is the only page with prior-year values. 'trend' is grouped by month of
    the year. 'history' is grouped by completed year, and is empty unless a single `year_type` is selected.
    """
    is_completed = viewed_year() < lookup_by_year_type(
        {year_type: period.year(year_type) for year_type in YEAR_TYPES}
    )
    page_periods = {
        "overview": F.lit(0),
        "trend": dates.fiscal_period("month_start", _start_month()),
        "history": F.when(is_completed, viewed_year()),
    }
    pages = [
        F.struct(F.lit(page).alias("page"), period_no.alias("period_no"))
        for page, period_no in page_periods.items()
    ]
    return (
        months.select("*", F.inline(F.array(*pages)))
        .filter(F.isnotnull("period_no"))
        .withColumn("py", F.when(F.col("page") == "overview", F.col("py")))
        .groupBy(*keys, "page", "account", "period_no")
        .agg(*sum_columns(*MEASURES))
        .dropna(how="all", subset=MEASURES)
    )


def viewed_year() -> Column:
    """Return the fiscal year of `month_start`, or its calendar year if the viewer's `year_type` is calendar."""
    return dates.fiscal_year("month_start", _start_month())


def _start_month() -> Column:
    return F.when(F.col("year_type") == CALENDAR, START_MONTHS[CALENDAR]).otherwise(
        START_MONTHS[FISCAL]
    )
