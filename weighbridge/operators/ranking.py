"""Ranks and running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions.columns import ColumnOrName
from weighbridge.functions.measures import zero_if_null
from weighbridge.operators.joins import null_safe_join
from weighbridge.sources.scratch import stage


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: Column,
) -> DataFrame:
    """Add a running total of each non-null measure within its group. A constant measure of 1 gives the rank.

    Range partitioning splits the rows into evenly sized blocks regardless of group skew. Running totals are computed
    per block, then offset by the group's total in preceding blocks. The blocks are materialised first because range
    boundaries are sampled and would otherwise differ between evaluations.
    """
    blocks = stage(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "block", F.spark_partition_id()
        ),
        "blocks",
    )
    keys = [*group_by, "block"]

    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_columns = {name: f"carried_{name}" for name in measures}
    offsets = (
        blocks.groupBy(*keys)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            *keys,
            *[
                F.sum(name).over(offset_window).alias(offset)
                for name, offset in offset_columns.items()
            ],
        )
        .dropna(subset=list(offset_columns.values()))
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = blocks.withColumns(
        {
            name: F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )
    # Only a block's first group can continue from an earlier block, so there is at most one offset row per partition.
    return (
        null_safe_join(local_totals, F.broadcast(offsets), keys)
        .withColumns(
            {
                name: F.col(name) + zero_if_null(offset)
                for name, offset in offset_columns.items()
            }
        )
        .drop("block", *offset_columns.values())
    )
