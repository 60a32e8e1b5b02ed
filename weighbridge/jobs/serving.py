"""Serve report pages from the published star schema without rereading the ledger."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.inputs import read_ledger
from weighbridge.jobs.publishing import publish_model, read_published_model
from weighbridge.operators.pages import (
    MEASURES,
    aggregate_by_page,
    aggregate_series_months,
    viewed_year,
    build_viewer_pages,
    with_prior_year_months,
)
from weighbridge.operators.rollups import sum_columns
from weighbridge.period import CALENDAR, DEFAULT_PERIOD, FISCAL, Period
from weighbridge.sources.schemas import PATH_COLUMNS
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Sources, read_table


def serve_viewer_report_pages(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    refreshed_at: datetime | None = None,
    compat: bool = False,
) -> DataFrame:
    """Publish the stored ledger's star schema and serve each viewer's overview, trend and history pages from it.

    Returns one row per filter, page, account and period that has any measure. Viewer filters apply to years, accounts,
    groups and series; the scenario filter is ignored. The model is published as in `model_refresh`.
    """
    store = Store(spark, target)
    publish_model(read_ledger(spark, sources), store, period, refreshed_at, compat)
    return build_viewer_pages(
        read_published_model(store),
        read_table(spark, sources, "report_filters"),
        period,
    )


def serve_selection_pages(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    year_type: str = FISCAL,
    years: Sequence[int] = (),
    accounts: Sequence[str] = (),
    groups: Sequence[str] = (),
    series: Sequence[str] = (),
) -> DataFrame:
    """Serve all four pages for one selection from a published model, reading only the required years.

    Returns the pages of `serve_viewer_report_pages` plus 'components', the only page with `group_name` and `series`.
    `years` defaults to the latest completed year, and an empty label list selects all labels. The sources are read
    only if the target has no model yet.
    """
    store = Store(spark, target)
    if "fact" not in store:
        publish_model(read_ledger(spark, sources), store, period)

    years = years or [period.year(year_type) - 1]
    fiscal_years = {*years, *[year + 1 for year in years if year_type == CALENDAR]}
    model = read_published_model(store, fiscal_years)
    monthly_df = with_prior_year_months(
        aggregate_series_months(model), model
    ).withColumn("year_type", F.lit(year_type))
    monthly_df = monthly_df.filter(viewed_year().isin(*years))
    for level, labels in zip(PATH_COLUMNS, (accounts, groups, series), strict=True):
        if labels:
            monthly_df = monthly_df.filter(
                F.col(level).isin(*labels) | (F.isnull(level) & F.lit(None in labels))
            )

    totals = (
        monthly_df.groupBy(*PATH_COLUMNS)
        .agg(*sum_columns(*MEASURES))
        .dropna(how="all", subset=MEASURES)
    )
    components = totals.select(
        F.lit("components").alias("page"),
        *PATH_COLUMNS,
        F.lit(0).alias("period_no"),
        *MEASURES,
    )
    return components.unionByName(
        aggregate_by_page(monthly_df, period), allowMissingColumns=True
    )
