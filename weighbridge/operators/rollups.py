"""Roll up the ledger over time and over the account > group > series hierarchy.

After `monthly_totals` a series has at most one row per month, so window partitions by series stay small regardless
of the number of ledger rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.columns import ColumnOrName, alias_columns
from weighbridge.functions.measures import (
    scenario_aggregates,
    is_compared,
    scenario_values,
)
from weighbridge.period import START_MONTHS
from weighbridge.sources.schemas import PATH_COLUMNS

YEAR_TYPES = tuple(START_MONTHS)


def select_scenario_columns(ledger: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Project actual and forecast rows to the columns of `scenario_totals`, leaving aggregation to the caller."""
    return ledger.filter(is_compared()).select(*keys, *alias_columns(scenario_values()))


def scenario_totals(ledger: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate actual and forecast rows by `keys` into `ac`, `fc` and `any_actuals`."""
    return ledger.filter(is_compared()).groupBy(*keys).agg(*scenario_aggregates())


def monthly_totals(ledger: DataFrame, *keys: str) -> DataFrame:
    """Compute `scenario_totals` by `keys` and `month_start`."""
    return scenario_totals(
        ledger, *keys, dates.month_start("entry_date").alias("month_start")
    )


def id_months(ledger: DataFrame) -> DataFrame:
    """Compute `monthly_totals` by `series_id`, excluding rows with a null id."""
    return monthly_totals(ledger.filter(F.isnotnull("series_id")), "series_id")


def is_scorable() -> Column:
    """Check whether a total has an actual and a positive forecast, so that its relative error is defined."""
    return F.isnotnull("ac") & (F.col("fc") > 0)


def month_range_window(*keys: str) -> WindowSpec:
    """Return a window whose range frames count calendar months, so that a missing month doesn't shift the frame."""
    return Window.partitionBy(*keys).orderBy(dates.month_index("month_start"))


def calendar_end(bounds: DataFrame) -> Column:
    """Return a scalar subquery for the last day of the model's calendar: 31 December of the ledger's latest year."""
    return bounds.select("last_day").scalar()


def with_prior_year(
    totals: DataFrame, date_column: str, last_day: Column | None = None
) -> DataFrame:
    """Copy each row with actuals one year forward, flagged `is_moved` and with the actuals in `py` only.

    The next aggregation then gets prior-year values without a join or a sort. Apply date filters only afterwards,
    or the selected year loses its prior-year values. Copies past `last_day` are dropped.
    """
    is_shifted = F.col("is_moved")
    has_actuals = F.col("any_actuals")
    next_year = F.add_months(date_column, 12)
    should_copy = (
        has_actuals if last_day is None else has_actuals & (next_year <= last_day)
    )
    shift_flags = F.explode(
        F.when(F.col("repeats"), F.lit([False, True])).otherwise(F.lit([False]))
    )
    exploded = (
        totals.withColumn("repeats", should_copy)
        .withColumn("is_moved", shift_flags)
        .drop("repeats")
    )
    return exploded.withColumns(
        {
            date_column: F.when(is_shifted, next_year).otherwise(F.col(date_column)),
            "ac": F.when(~is_shifted, F.col("ac")),
            "fc": F.when(~is_shifted, F.col("fc")),
            "py": F.when(is_shifted, F.col("ac")),
            "any_actuals": has_actuals & ~is_shifted,
        }
    )


def months_with_prior_year(ledger: DataFrame, *keys: str) -> DataFrame:
    """Sum `ac`, `fc` and `py` (prior-year `ac`) by `keys` and `month_start`, for months with actuals or forecasts."""
    entries = select_scenario_columns(
        ledger, *keys, dates.month_start("entry_date").alias("month_start")
    )
    return (
        with_prior_year(entries, "month_start")
        .groupBy(*keys, "month_start")
        .agg(
            *sum_columns("ac", "fc", "py"),
            F.bool_or(~F.col("is_moved")).alias("occurs"),
        )
        .filter("occurs")
        .drop("occurs")
    )


def explode_year_types(
    df: DataFrame, date_column: str, year_types: Sequence[str] = YEAR_TYPES
) -> DataFrame:
    """Explode each row into one per `year_type`, adding `year_no` and `month_no` (1-12 within that year)."""
    year_structs = [
        F.struct(
            F.lit(year_type).alias("year_type"),
            dates.fiscal_year(date_column, START_MONTHS[year_type]).alias("year_no"),
            dates.fiscal_period(date_column, START_MONTHS[year_type]).alias("month_no"),
        )
        for year_type in year_types
    ]
    return df.select("*", F.inline(F.array(*year_structs)))


def lookup_by_year_type(values: Mapping[str, object]) -> Column:
    """Look up each row's `year_type` in `values`, returning null if there is no match."""
    return F.coalesce(
        *[
            F.when(F.col("year_type") == year_type, value)
            for year_type, value in values.items()
        ]
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def rollup_by_level(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    depths: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Aggregate by `keys` and hierarchy member at each `depth`: 1 account, 2 group, 3 series, 0 grand total.

    Labels below the depth are null, so only `depth` distinguishes a subtotal from an unnamed series. Depth 0 is
    opt-in because accounts overlap and use different units (tons and loads).
    """
    depth = F.col("depth")
    levels = PATH_COLUMNS[: max(depths)]
    labels = [
        F.when(depth > index, F.col(level)).alias(level)
        for index, level in enumerate(levels)
    ]
    # Grouping sets would give the same rows, but Spark can't reuse their shuffle when the result is used twice.
    return (
        df.withColumn("depth", F.explode(F.lit(list(depths))))
        .groupBy(*keys, depth, *labels)
        .agg(*aggregates)
    )
