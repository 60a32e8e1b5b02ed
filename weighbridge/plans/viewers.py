"""Measures and titles for each viewer's filters on year, account, group, series and scenario.

A null or empty list selects everything, labels match exactly, and a null element selects the null label. Years are
fiscal unless the viewer has chosen calendar years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions import dates, labels
from weighbridge.functions.measures import (
    is_actual,
    is_forecast,
    single_value_or_default,
    sum_where,
)
from weighbridge.inputs import read_ledger_with_bounds, read_ledger
from weighbridge.operators.joins import null_safe_join
from weighbridge.operators.rollups import (
    YEAR_TYPES,
    calendar_end,
    lookup_by_year_type,
    sum_columns,
)
from weighbridge.operators.selections import (
    cells_for_all_shapes,
    get_selected_cells,
    selects_year,
    with_selection_key,
)
from weighbridge.period import CALENDAR, DEFAULT_PERIOD, FISCAL, Period
from weighbridge.sources.schemas import PATH_COLUMNS
from weighbridge.sources.tables import Sources, read_table

MULTIPLE_VALUES_LABEL = "All"


def filter_measures(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the report measures for each viewer's filter.

    Returns one row per filter. `py` sums the actuals from one year before the selected years, limited to the range of
    the calendar. The completed measures are null unless a single year type is selected. A scenario filter applies only
    to `total` and `any_actuals`.
    """
    (ledger, bounds), setting_columns = read_ledger_with_bounds(spark, sources), (
        "year_type",
        "year_list",
        "chosen_scenario",
    )
    report_filters_df = read_table(spark, sources, "report_filters").withColumnRenamed(
        "scenario", "chosen_scenario"
    )
    filters_df = with_selection_key(report_filters_df, *setting_columns)

    part_start = dates.year_part_start("entry_date").alias("part_start")
    leaf_totals_df = ledger.groupBy(*PATH_COLUMNS, "scenario", part_start).agg(
        *sum_columns("amount")
    )
    cells_df = cells_for_all_shapes(
        leaf_totals_df, ["scenario", "part_start"], sum_columns("amount")
    ).withColumns(
        {
            "cy": F.year("part_start"),
            "fy": dates.fiscal_year("part_start"),
            "has_next_year": F.add_months("part_start", 12) <= calendar_end(bounds),
        }
    )

    year = F.when(F.col("year_type") == CALENDAR, F.col("cy")).otherwise(F.col("fy"))
    is_selected_year = selects_year(year)
    is_visible = is_selected_year & (
        F.isnull("chosen_scenario") | (F.col("chosen_scenario") == F.col("scenario"))
    )
    is_completed = is_selected_year & (
        year
        < lookup_by_year_type(
            {year_type: period.year(year_type) for year_type in YEAR_TYPES}
        )
    )
    measures_df = (
        get_selected_cells(filters_df, ledger, cells_df, *setting_columns)
        .groupBy("selection")
        .agg(
            sum_where(is_visible).alias("total"),
            sum_where(is_actual() & is_selected_year).alias("ac"),
            sum_where(is_forecast() & is_selected_year).alias("fc"),
            sum_where(
                is_actual() & F.col("has_next_year") & selects_year(year + 1)
            ).alias("py"),
            sum_where(is_actual() & is_completed).alias("ac_completed"),
            sum_where(is_forecast() & is_completed).alias("fc_completed"),
            F.max(F.when(is_actual() & is_visible, 1)).alias("any_actuals"),
        )
    )
    result_df = null_safe_join(
        filters_df.select("filter_id", "selection"), measures_df, ["selection"]
    )
    return result_df.drop("selection").fillna(0, ["any_actuals"])


def filter_titles(spark: SparkSession, sources: Sources) -> DataFrame:
    """Build the report heading and subtitles for each viewer's filter.

    Returns one row per filter. Each level of `drill_path` shows the label shared by all visible rows, or 'All' if there
    is none. The path includes the group only if exactly one group is selected, and the series only if exactly one group
    and one series are selected.
    """
    filters_df = with_selection_key(read_table(spark, sources, "report_filters"))
    label_columns = {f"seen_{level}": F.col(level) for level in PATH_COLUMNS}
    paths_df = (
        read_ledger(spark, sources)
        .select(*PATH_COLUMNS)
        .distinct()
        .withColumns(label_columns)
    )

    # The min and max label of each level are enough to tell whether a cell has a single distinct label.
    label_bounds = [
        F.struct(
            *[agg_func(F.struct(name))[name].alias(name) for name in label_columns]
        )
        for agg_func in (F.min, F.max)
    ]
    cells_df = cells_for_all_shapes(
        paths_df, [], [F.array(*label_bounds).alias("extremes")]
    )
    labels_df = (
        get_selected_cells(filters_df, paths_df, cells_df)
        .select("selection", F.inline("extremes"))
        .groupBy("selection")
        .agg(
            *[
                F.coalesce(
                    single_value_or_default(name, MULTIPLE_VALUES_LABEL), F.lit("")
                ).alias(name)
                for name in label_columns
            ]
        )
    )

    is_single_group = F.size("group_list") == 1
    is_single_series = F.size("series_list") == 1
    depth = (
        F.when(is_single_group & is_single_series, 3)
        .when(is_single_group, 2)
        .otherwise(1)
    )
    selected_years = F.array_distinct(F.array_compact("year_list"))
    year_type = F.when(F.col("year_type") == CALENDAR, CALENDAR).otherwise(FISCAL)
    year_label = F.when(
        F.size(selected_years) == 1,
        labels.year_label(year_type, F.get(selected_years, 0)),
    )
    return (
        null_safe_join(filters_df, labels_df, ["selection"])
        .fillna(MULTIPLE_VALUES_LABEL, list(label_columns))
        .select(
            "filter_id",
            labels.drill_path(depth, *label_columns).alias("drill_path"),
            labels.subtitle(year_label, labels.OVERVIEW_SUBTITLE).alias(
                "overview_title"
            ),
            labels.subtitle(year_label, labels.COMPONENTS_SUBTITLE).alias(
                "components_title"
            ),
            labels.subtitle(year_label, labels.TREND_SUBTITLE).alias("trend_title"),
            labels.history_subtitle("year_type").alias("history_title"),
        )
    )
