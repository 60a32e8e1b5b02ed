"""The star schema: a fact table without labels, a series dimension and a daily date dimension."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import labels
from weighbridge.functions.calendar import report_axes
from weighbridge.functions.columns import alias_columns
from weighbridge.functions.measures import actual_date, scenario_values, sum_where
from weighbridge.operators.calendar import date_bounds, date_spine
from weighbridge.operators.rollups import with_prior_year
from weighbridge.period import CALENDAR, FISCAL, Period
from weighbridge.sources.schemas import MEMBER_COLUMNS, PATH_COLUMNS
from weighbridge.sources.scratch import stage

FACT_COLUMNS = ("scenario", "entry_date", "series_id", "amount")

# The date dimension's year and month label columns for each year type.
YEAR_AXES = {CALENDAR: ("cy", "month_cy"), FISCAL: ("fy", "month_fy")}

# The hidden sort key column for each label column.
SORT_KEYS = {
    "account": "account_sort",
    "group_name": "group_sort",
    "series": "series_sort",
    "cy": "cy_sort",
    "fy": "fy_sort",
    "month_cy": "month_cy_sort",
    "month_fy": "month_fy_sort",
}


def build_fact_table(ledger_df: DataFrame) -> DataFrame:
    """Select the ledger's fact columns, dropping the three labels and preserving the grain."""
    return ledger_df.select(*FACT_COLUMNS)


def members(ledger_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of series id and hierarchy path, including nulls."""
    return ledger_df.select(*MEMBER_COLUMNS).distinct()


def with_sort_ranks(df: DataFrame) -> DataFrame:
    """Add `account_sort`, `group_sort` and `series_sort`: the rank of each label in the business order."""
    level_orders = zip(
        PATH_COLUMNS,
        (labels.ACCOUNT_ORDER, labels.GROUP_ORDER, labels.SERIES_ORDER),
        strict=True,
    )
    return df.withColumns(
        {
            SORT_KEYS[level]: labels.rank_by_list(level, order)
            for level, order in level_orders
        }
    )


def build_series_dimension(ledger_df: DataFrame) -> DataFrame:
    """Build the series dimension from ids with exactly one path. Ids with several would fan out facts in a join."""
    paths_by_id = members(ledger_df.filter(F.isnotnull("series_id"))).groupBy(
        "series_id"
    )
    path_counts_df = paths_by_id.agg(
        F.count("*").alias("path_count"), F.min(F.struct(*PATH_COLUMNS)).alias("path")
    )
    return with_sort_ranks(
        path_counts_df.filter(F.col("path_count") == 1).select("series_id", "path.*")
    )


def build_date_dimension(fact_df: DataFrame, period: Period) -> DataFrame:
    """Build the date dimension over the full years the facts span. `has_actuals` is true through the last actual."""
    return build_date_dimension_from_bounds(
        date_bounds(fact_df, F.max(actual_date()).alias("last_actual")), period
    )


def build_date_dimension_from_bounds(bounds_df: DataFrame, period: Period) -> DataFrame:
    """Build the date dimension from a single row with `first_day`, `last_day` and `last_actual`."""
    calendar_date = F.col("calendar_date")
    has_actuals = F.coalesce(calendar_date <= F.col("last_actual"), F.lit(False))
    return date_spine(bounds_df).select(
        calendar_date,
        *alias_columns(report_axes(calendar_date, period.today)),
        has_actuals.alias("has_actuals"),
    )


def with_series(fact_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Left join the series dimension. Unmatched facts are kept under the blank (all-null) member."""
    return fact_df.join(series_df, "series_id", "left")


def with_dates(fact_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Left join the date dimension. Unmatched facts are kept under the blank (all-null) member."""
    return fact_df.join(dates_df, F.col("entry_date") == F.col("calendar_date"), "left")


def sort_for_display(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort a result by its labels, each in its business or calendar order."""
    return df.orderBy(*_with_sort_keys(by))


@dataclass(frozen=True)
class StarModel:
    """A fact table and its two dimensions, for ad hoc queries that the predefined reports don't cover."""

    fact: DataFrame
    series: DataFrame
    dates: DataFrame

    @classmethod
    def from_ledger(cls, ledger_df: DataFrame, period: Period) -> StarModel:
        """Build the model from a ledger. The series dimension is staged so Spark can tell whether to broadcast it."""
        return cls(
            build_fact_table(ledger_df),
            stage(build_series_dimension(ledger_df), "series"),
            build_date_dimension(ledger_df, period),
        )

    def evaluate(
        self,
        by: Sequence[str],
        where: Column | None = None,
        year_type: str | None = None,
        scenario: str | None = None,
        **extra_aggregates: Column,
    ) -> DataFrame:
        """Compute the seven measures and `extra_aggregates`, grouped by the dimension columns `by` and their sort keys.

        `where` filters on dimension columns; `py` is computed even if the prior-year dates are filtered out. `scenario`
        restricts only `total` and `any_actuals`. `ac_completed` and `fc_completed` cover the completed years of
        `year_type`, if given. `extra_aggregates` are evaluated over the rows returned by `with_prior_year`.
        """
        is_original = ~F.col("is_moved")
        fact_df = with_series(self.fact, self.series).withColumns(scenario_values())
        joined_df = with_dates(
            with_prior_year(fact_df, "entry_date"), self.dates
        ).filter(is_original | F.isnotnull("calendar_date"))
        if where is not None:
            joined_df = joined_df.filter(where)

        matches_scenario = (
            F.lit(True) if scenario is None else F.col("scenario") == scenario
        )
        is_completed = (
            F.col(f"{YEAR_AXES[year_type][0]}_completed") if year_type else F.lit(False)
        )
        measures = {
            "total": sum_where(is_original & matches_scenario),
            "ac": F.sum("ac"),
            "fc": F.sum("fc"),
            "py": F.sum("py"),
            "ac_completed": sum_where(is_completed, "ac"),
            "fc_completed": sum_where(is_completed, "fc"),
            "any_actuals": (
                F.count_if(F.col("any_actuals") & matches_scenario) > 0
            ).cast("int"),
        }
        return joined_df.groupBy(*_with_sort_keys(by)).agg(
            *alias_columns(measures | extra_aggregates)
        )


def _with_sort_keys(names: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            column for name in names for column in (SORT_KEYS.get(name, name), name)
        )
    )
