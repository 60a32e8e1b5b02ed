"""Variance report views for any ledger: overview, components, monthly trend, history and the report cube.

Rows are grouped by their own labels, regardless of series id. Amounts are never summed across accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import dates, labels
from weighbridge.functions.measures import actual_date, variances
from weighbridge.operators.joins import null_safe_join
from weighbridge.operators.rollups import (
    YEAR_TYPES,
    rollup_by_level,
    calendar_end,
    monthly_totals,
    lookup_by_year_type,
    select_scenario_columns,
    scenario_totals,
    sum_columns,
    explode_year_types,
    with_prior_year,
)
from weighbridge.period import FISCAL, Period, DateRange, year_span
from weighbridge.sources.schemas import PATH_COLUMNS
from weighbridge.sources.scratch import stage

CUBE_PARTITIONS = ("year_type", "year_no")

_CUBE_MEASURES = {"ac": "sum", "fc": "sum", "py": "sum", "any_actuals": "max"}
# SQL predicate for each `month_no`: 0 for the full year, 1-12 for its months, and None for rows without a date.
_CUBE_MONTHS = {
    0: "true",
    **{month: f"month_no = {month}" for month in range(1, 13)},
    None: "month_no IS NULL",
}


def under(ledger_df: DataFrame, path_prefix: Sequence[str | None]) -> DataFrame:
    """Filter to the account, group or series identified by `path_prefix`. An empty prefix keeps all rows."""
    for level, label in zip(PATH_COLUMNS[: len(path_prefix)], path_prefix, strict=True):
        ledger_df = ledger_df.filter(F.col(level).eqNullSafe(label))
    return ledger_df


def aggregate_account_years(
    ledger_df: DataFrame, bounds_df: DataFrame, year_types: Sequence[str] = YEAR_TYPES
) -> DataFrame:
    """Aggregate `ac`, `fc`, `py` and their variances by year type, year and account.

    The open year is not truncated, but prior-year values stop at the end of the calendar given by `bounds_df`.
    """
    daily_df = with_prior_year(
        scenario_totals(ledger_df, "account", "entry_date"),
        "entry_date",
        calendar_end(bounds_df),
    )
    exploded_df = explode_year_types(daily_df, "entry_date", year_types)
    return (
        exploded_df.groupBy("year_type", "year_no", "account")
        .agg(*sum_columns("ac", "fc", "py"))
        .withColumns(variances())
    )


def aggregate_accounts_to_date(ledger_df: DataFrame, period: Period) -> DataFrame:
    """Like `aggregate_account_years` for the open years, but only through the ledger's last actual, `through_date`."""
    recent_df = ledger_df.filter(
        dates.within("entry_date", _get_scan_span(period, years_back=1))
    )
    daily_df = with_prior_year(
        scenario_totals(recent_df, "account", "entry_date"), "entry_date"
    )
    return (
        _filter_open_years(daily_df, "entry_date", period)
        .withColumn("through_date", ledger_df.agg(F.max(actual_date())).scalar())
        .filter(F.col("entry_date") <= F.col("through_date"))
        .groupBy("year_type", "account", "through_date")
        .agg(*sum_columns("ac", "fc", "py"))
        .withColumns(variances())
    )


def drill_down(ledger_df: DataFrame, year: int, year_type: str = FISCAL) -> DataFrame:
    """Return one year's `py`, `ac`, `fc`, both variances, drill path and share of parent actuals at every depth."""
    year_range = year_span(year, year_type)
    recent_df = ledger_df.filter(
        dates.within(
            "entry_date",
            DateRange(year_span(year - 1, year_type).first, year_range.last),
        )
    )
    year_parts_df = scenario_totals(
        recent_df,
        *PATH_COLUMNS,
        dates.year_part_start("entry_date").alias("part_start"),
    )
    leaves_df = with_prior_year(year_parts_df, "part_start").filter(
        dates.within("part_start", year_range)
    )
    members_df = stage(
        rollup_by_level(leaves_df, [], sum_columns("py", "ac", "fc")), "members"
    )

    depth = F.col("depth")
    parents_df = members_df.filter(depth < len(PATH_COLUMNS)).select(
        (depth + 1).alias("depth"),
        "account",
        F.col("group_name").alias("parent_group"),
        F.col("ac").alias("parent_ac"),
    )
    children_df = members_df.withColumn(
        "parent_group", F.when(depth == len(PATH_COLUMNS), F.col("group_name"))
    )
    return (
        null_safe_join(children_df, parents_df, ["depth", "account", "parent_group"])
        .withColumns(
            {
                "drill_path": labels.drill_path(depth, *PATH_COLUMNS),
                "parent_share": F.try_divide("ac", "parent_ac"),
            }
        )
        .withColumns(variances())
        .select(
            "depth",
            *PATH_COLUMNS,
            "drill_path",
            "py",
            "ac",
            "fc",
            "var_fc",
            "var_py",
            "parent_share",
        )
    )


def aggregate_open_year_months(
    ledger_df: DataFrame, period: Period, depths: Sequence[int] = (1, 2)
) -> DataFrame:
    """Return all twelve months of the open years for each member with rows in them. Empty months are null, not 0."""
    levels = PATH_COLUMNS[: max(depths)]
    monthly_df = monthly_totals(
        ledger_df.filter(dates.within("entry_date", _get_scan_span(period))), *levels
    )
    rollup_df = rollup_by_level(
        _filter_open_years(monthly_df, "month_start", period),
        ["year_type", "month_no"],
        sum_columns("ac", "fc"),
        depths,
    )

    member_keys = ["year_type", "depth", *levels]
    month_entries = F.collect_list(
        F.struct("month_no", F.struct("ac", "fc"))
    )  # At most twelve entries per group.
    yearly_df = rollup_df.groupBy(*member_keys).agg(
        F.map_from_entries(month_entries).alias("months")
    )
    year_start = lookup_by_year_type(
        {year_type: period.open_year(year_type).first for year_type in YEAR_TYPES}
    )
    month_start = F.add_months(year_start, F.col("month_no") - 1)
    month_totals = F.try_element_at("months", "month_no")
    return yearly_df.withColumn(
        "month_no", F.explode(F.sequence(F.lit(1), F.lit(12)))
    ).select(
        *member_keys,
        "month_no",
        month_start.alias("month_start"),
        F.monthname(month_start).alias("month_label"),
        month_totals["ac"].alias("ac"),
        month_totals["fc"].alias("fc"),
        (month_totals["ac"] - month_totals["fc"]).alias("var_fc"),
    )


def aggregate_completed_years(ledger_df: DataFrame, period: Period) -> DataFrame:
    """Aggregate `ac_completed` and `fc_completed` at every depth for each year before the open one.

    Rows where both measures are null are dropped.
    """
    cutoff_date = max(period.prior_year(year_type).last for year_type in YEAR_TYPES)
    history_df = ledger_df.filter(F.col("entry_date") <= cutoff_date)
    year_parts_df = scenario_totals(
        history_df,
        *PATH_COLUMNS,
        dates.year_part_start("entry_date").alias("part_start"),
    )
    open_year = lookup_by_year_type(
        {year_type: period.year(year_type) for year_type in YEAR_TYPES}
    )
    completed_df = explode_year_types(year_parts_df, "part_start").filter(
        F.col("year_no") < open_year
    )
    aggregates = [F.sum("ac").alias("ac_completed"), F.sum("fc").alias("fc_completed")]
    return (
        rollup_by_level(completed_df, ["year_type", "year_no"], aggregates)
        .dropna(how="all", subset=["ac_completed", "fc_completed"])
        .withColumn("year_label", labels.year_label("year_type", "year_no"))
        .select(
            "year_type",
            "year_no",
            "year_label",
            "depth",
            *PATH_COLUMNS,
            "ac_completed",
            "fc_completed",
        )
    )


def build_report_cube(ledger_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Aggregate `ac`, `fc`, `py` and `any_actuals` by year type, year, month (0 is the full year) and member.

    Monthly totals are the same for both year types, so they are computed once and relabelled. Prior-year values stop at
    the end of the calendar given by `bounds_df`. The result is rebalanced by `CUBE_PARTITIONS`, ready to be written.
    """
    entries_df = select_scenario_columns(
        ledger_df, *PATH_COLUMNS, dates.month_start("entry_date").alias("month_start")
    )
    totals_df = rollup_by_level(
        entries_df,
        ["month_start"],
        [*sum_columns("ac", "fc"), F.max("any_actuals").alias("any_actuals")],
    )
    # Repartition by member once, so the prior-year and yearly aggregations need no further shuffle.
    monthly_df = with_prior_year(
        totals_df.repartition(*PATH_COLUMNS), "month_start", calendar_end(bounds_df)
    )
    # Pivot months into columns before rebalancing, so labels are shuffled once per year instead of once per cell.
    yearly_df = _pivot_months(
        explode_year_types(monthly_df, "month_start"),
        *CUBE_PARTITIONS,
        "depth",
        *PATH_COLUMNS,
    )
    cells_df = _unpivot_months(yearly_df.hint("rebalance", *CUBE_PARTITIONS))
    return cells_df.select(
        *CUBE_PARTITIONS, "month_no", "depth", *PATH_COLUMNS, *_CUBE_MEASURES
    )


def _pivot_months(monthly_df: DataFrame, *keys: str) -> DataFrame:
    """Pivot to one row per `keys`, with a column such as `ac_7` for each cube measure and month."""
    aggregates = [
        F.expr(f"{agg_fn}({name}) FILTER (WHERE {condition})").alias(f"{name}_{month}")
        for name, agg_fn in _CUBE_MEASURES.items()
        for month, condition in _CUBE_MONTHS.items()
    ]
    return monthly_df.groupBy(*keys).agg(*aggregates)


def _unpivot_months(yearly_df: DataFrame) -> DataFrame:
    """Unpivot each row of `_pivot_months` into one row of measures per `month_no`, omitting months with no data."""
    month_structs = [
        F.struct(
            F.lit(month).alias("month_no"),
            *[F.col(f"{name}_{month}").alias(name) for name in _CUBE_MEASURES],
        )
        for month in _CUBE_MONTHS
    ]
    return yearly_df.select("*", F.inline(F.array(*month_structs))).filter(
        F.isnotnull("any_actuals")
    )


def _get_scan_span(period: Period, years_back: int = 0) -> DateRange:
    """Return the date range to scan: the open calendar and fiscal years, plus `years_back` preceding years."""
    start_dates = [
        year_span(period.year(year_type) - years_back, year_type).first
        for year_type in YEAR_TYPES
    ]
    return DateRange(
        min(start_dates),
        max(period.open_year(year_type).last for year_type in YEAR_TYPES),
    )


def _filter_open_years(df: DataFrame, date_column: str, period: Period) -> DataFrame:
    open_year = lookup_by_year_type(
        {year_type: period.year(year_type) for year_type in YEAR_TYPES}
    )
    return explode_year_types(df, date_column).filter(F.col("year_no") == open_year)
