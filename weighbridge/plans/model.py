"""Reports on the star schema itself: dimensions, hidden series, date coverage and data freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions import clock, dates, labels
from weighbridge.functions.measures import scenario_aggregates, actual_date, sum_where
from weighbridge.inputs import read_ledger
from weighbridge.operators import star
from weighbridge.operators.ranking import with_running_totals
from weighbridge.operators.rollups import rollup_by_level, sum_columns
from weighbridge.period import CALENDAR, DEFAULT_PERIOD, FISCAL, Period
from weighbridge.sources.schemas import PATH_COLUMNS
from weighbridge.sources.tables import Sources, read_table


def series_dimension(spark: SparkSession, sources: Sources) -> DataFrame:
    """List the ledger's series IDs and paths with their display order.

    Returns one row per series ID and path, so an ambiguous ID has multiple rows. `display_order` starts at 1 within
    each account and sorts by business order, then by name.
    """
    ranked = star.with_sort_ranks(star.members(read_ledger(spark, sources)))
    sort_cols = ["group_sort", "group_name", "series_sort", "series", "series_id"]
    return with_running_totals(ranked, ["account"], sort_cols, display_order=F.lit(1))


def date_dimension(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build the date dimension with calendar and fiscal attributes.

    Returns one row per day of the full calendar years the ledger spans. `has_actuals` is true through the date of the
    last actual.
    """
    return star.build_date_dimension(read_ledger(spark, sources), period)


def star_totals(spark: SparkSession, sources: Sources) -> DataFrame:
    """Aggregate the fact table by its dimensions for reconciliation with the ledger.

    Returns one row per account, group, calendar year, fiscal year and scenario. Facts whose series ID is null or has
    multiple paths match no dimension row and fall under the blank member, so `fact_rows` sums to the ledger row count.
    """
    ledger = read_ledger(spark, sources)
    facts = (
        star.build_fact_table(ledger)
        .groupBy(
            "series_id",
            "scenario",
            dates.year_part_start("entry_date").alias("part_start"),
        )
        .agg(F.count("*").alias("fact_rows"), F.sum("amount").alias("total"))
    )
    # Each ID now has one row per scenario, calendar year and fiscal year, so a plain count equals a distinct count.
    return (
        star.with_series(facts, star.build_series_dimension(ledger))
        .groupBy(
            "account",
            "group_name",
            labels.year_label(F.lit(CALENDAR), F.year("part_start")).alias("cy"),
            labels.year_label(F.lit(FISCAL), dates.fiscal_year("part_start")).alias(
                "fy"
            ),
            "scenario",
            F.isnull("account_sort").alias("is_blank"),
        )
        .agg(
            *sum_columns("fact_rows"),
            F.count("series_id").alias("series_count"),
            *sum_columns("total"),
        )
    )


def series_with_actuals(spark: SparkSession, sources: Sources) -> DataFrame:
    """Measure how much of the forecast the report omits by hiding series with no actuals.

    Returns one row per group and fiscal year. A series is shown if it has an actual row in that year, even if the
    amount is null.
    """
    fiscal_year = dates.fiscal_year("entry_date").alias("fiscal_year")
    is_shown = F.col("any_actuals")
    return (
        read_ledger(spark, sources)
        .groupBy(*PATH_COLUMNS, fiscal_year)
        .agg(*scenario_aggregates())
        .groupBy("account", "group_name", "fiscal_year")
        .agg(
            F.count_if(is_shown).alias("shown_series"),
            F.count_if(~is_shown).alias("hidden_series"),
            sum_where(is_shown, "fc").alias("shown_fc"),
            sum_where(~is_shown, "fc").alias("hidden_fc"),
        )
    )


def data_span(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute the date range covered by actuals at each hierarchy level.

    Returns one row for the whole ledger (depth 0) and one for each account, group and series, each with its report
    caption.
    """
    day = actual_date()
    leaves = (
        read_ledger(spark, sources)
        .groupBy(*PATH_COLUMNS)
        .agg(F.min(day).alias("first"), F.max(day).alias("last"))
    )
    bounds = [F.min("first").alias("first_actual"), F.max("last").alias("last_actual")]
    caption = labels.date_range_caption("first_actual", "last_actual").alias("caption")
    return rollup_by_level(leaves, [], bounds, (0, 1, 2, 3)).select(
        "depth", *PATH_COLUMNS, "first_actual", "last_actual", caption
    )


def refresh_local_times(spark: SparkSession, sources: Sources) -> DataFrame:
    """Convert refresh timestamps to US Pacific time and flag differences from the legacy conversion.

    Returns one row per run. All derived columns are null for unfinished runs.
    """
    utc_time = F.col("refreshed_utc")
    local_time = clock.local_time(utc_time)
    legacy_time = clock.legacy_local_time(utc_time)
    return read_table(spark, sources, "refresh_runs").select(
        "run_id",
        *clock.refresh_timestamp_columns(local_time),
        legacy_time.alias("refreshed_at_compat"),
        (local_time != legacy_time).alias("differs"),
    )


def last_refresh(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report each model's latest refresh time and its age in days.

    Returns one row per model, with counts of finished and unfinished runs and the report caption.
    """
    refresh_ts = F.col("last_refreshed_at")
    return (
        read_table(spark, sources, "refresh_runs")
        .groupBy("model_name")
        .agg(
            F.count("refreshed_utc").alias("finished_runs"),
            F.count_if(F.isnull("refreshed_utc")).alias("unfinished_runs"),
            clock.local_time(F.max("refreshed_utc")).alias("last_refreshed_at"),
        )
        .withColumns(
            {
                "caption": labels.refresh_caption(refresh_ts),
                "age_days": F.datediff(F.lit(period.today), refresh_ts.cast("date")),
            }
        )
    )
