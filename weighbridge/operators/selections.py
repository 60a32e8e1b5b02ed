"""Evaluate many viewers' selections in one batch, without cross joining selections and series.

A selection filters any of account, group and series to a list of values; its *shape* records which levels it filters.
The ledger is pre-aggregated once for all eight shapes, so each selection fetches only the few cube cells that its
lists refer to, using an equi-join. Selecting a whole account reads one cell, regardless of how many series it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.operators.joins import null_safe_join
from weighbridge.sources.schemas import PATH_COLUMNS

FILTER_LIST_COLUMNS = {
    "account": "account_list",
    "group_name": "group_list",
    "series": "series_list",
}

# The highest bit of the shape bitmask, set when the account is unfiltered.
_WILDCARD_ACCOUNT = 4


def with_selection_key(filters_df: DataFrame, *setting_columns: str) -> DataFrame:
    """Add `selection`, a hash key over the three filter lists and `setting_columns`.

    The lists are deduplicated and sorted. Empty lists, which select everything, become null.
    """
    normalized_lists = {
        name: F.when(F.size(name) > 0, F.sort_array(F.array_distinct(name)))
        for name in FILTER_LIST_COLUMNS.values()
    }
    key = F.unhex(
        F.sha2(
            F.to_json(F.struct(*FILTER_LIST_COLUMNS.values(), *setting_columns)), 256
        )
    )
    return filters_df.withColumns(normalized_lists).withColumn("selection", key)


def cells_for_all_shapes(
    leaves: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by `keys` and every combination of hierarchy levels. `shape` has a bit set for each rolled-up level.

    A level included in `keys` is never rolled up, which halves the number of grouping sets.
    """
    rollup_levels = [level for level in PATH_COLUMNS if level not in keys]
    other_keys = [key for key in keys if key not in PATH_COLUMNS]
    grouping_sets = [
        [*keys, *levels]
        for size in range(len(rollup_levels) + 1)
        for levels in combinations(rollup_levels, size)
    ]
    return leaves.groupingSets(grouping_sets, *other_keys, *PATH_COLUMNS).agg(
        F.grouping_id().cast("int").alias("shape"), *aggregates
    )


def get_selected_cells(
    keyed_filters_df: DataFrame,
    paths_df: DataFrame,
    cells_df: DataFrame,
    *setting_columns: str,
) -> DataFrame:
    """Return the cells that exactly cover the rows of each distinct selection, along with its `setting_columns`."""
    return null_safe_join(
        resolve_cell_keys(keyed_filters_df, paths_df, *setting_columns),
        cells_df,
        [*reversed(PATH_COLUMNS), "shape"],
        "inner",
    )


def get_selected_account_cells(
    keyed_filters_df: DataFrame,
    paths_df: DataFrame,
    cells_df: DataFrame,
    *setting_columns: str,
) -> DataFrame:
    """Like `get_selected_cells`, for cells aggregated with `account` as a grouping key.

    A selection with no account filter gets its cell once from each account that has it. Those accounts are looked up in
    `paths_df` plus the blank (all-null) member, which is far smaller than `cells_df`.
    """
    blank_member_df = paths_df.sparkSession.range(1, numPartitions=1).drop("id")
    members_df = (
        paths_df.select(*PATH_COLUMNS)
        .unionByName(blank_member_df, allowMissingColumns=True)
        .withColumn("owner", F.col("account"))
    )
    account_cells_df = get_selected_cells(
        keyed_filters_df,
        paths_df,
        cells_for_all_shapes(members_df, ["owner"], []),
        *setting_columns,
    )
    cell_keys_df = account_cells_df.withColumns(
        {"account": F.col("owner"), "shape": F.col("shape") % _WILDCARD_ACCOUNT}
    ).drop("owner")
    return null_safe_join(
        cell_keys_df, cells_df, [*reversed(PATH_COLUMNS), "shape"], "inner"
    )


def resolve_cell_keys(
    keyed_filters_df: DataFrame, paths_df: DataFrame, *setting_columns: str
) -> DataFrame:
    """Expand each selection into the join keys of its cells, one hierarchy level at a time.

    Series are only expanded under the selected account and group combinations that exist in `paths_df`. An
    unfiltered level explodes to a single null label, matching the rolled-up level in cells of that shape.
    """
    shape = reduce(
        lambda acc, name: acc * 2 + F.isnull(name).cast("int"),
        FILTER_LIST_COLUMNS.values(),
        F.lit(0),
    )
    selections = keyed_filters_df.select(
        "selection",
        *setting_columns,
        shape.alias("shape"),
        *FILTER_LIST_COLUMNS.values(),
    ).distinct()
    upper_levels = PATH_COLUMNS[:2]
    exploded_df = reduce(_explode_labels, upper_levels, selections).withColumn(
        "upper_shape", F.shiftright("shape", 1)
    )
    groups_df = paths_df.select(*upper_levels).distinct()
    valid_keys_df = groups_df.cube(*upper_levels).agg(
        F.grouping_id().cast("int").alias("upper_shape")
    )
    return _explode_labels(
        null_safe_join(
            exploded_df, valid_keys_df, valid_keys_df.columns, "left_semi"
        ).drop("upper_shape"),
        "series",
    )


def _explode_labels(selections: DataFrame, level: str) -> DataFrame:
    return selections.withColumn(
        level, F.explode_outer(FILTER_LIST_COLUMNS[level])
    ).drop(FILTER_LIST_COLUMNS[level])


def selects_year(year: Column) -> Column:
    """Return whether a selection's `year_list` includes `year`. A null or empty list selects all years."""
    return F.when(
        F.size("year_list") > 0, F.array_contains("year_list", year)
    ).otherwise(True)
