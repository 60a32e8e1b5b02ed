"""Group related series by lineage (one series under several IDs) or by seasonal profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.measures import is_actual, sum_where
from weighbridge.inputs import read_ledger
from weighbridge.operators.clustering import cluster_profiles
from weighbridge.operators.graph import connected_components
from weighbridge.operators.joins import with_group_totals
from weighbridge.operators.rollups import id_months, sum_columns
from weighbridge.sources.schemas import MEMBER_COLUMNS, PATH_COLUMNS
from weighbridge.sources.scratch import stage
from weighbridge.sources.tables import Sources


def series_lineage(spark: SparkSession, sources: Sources) -> DataFrame:
    """Group the IDs that belong to the same renamed or renumbered series.

    Returns one row per series ID. IDs are linked if they share a path with a non-null series name, and each connected
    component forms a family. `family_id` is its smallest ID, and `family_ac` totals the actuals of all its IDs.
    """
    entries_with_id = read_ledger(spark, sources).filter(F.isnotnull("series_id"))
    members = stage(
        entries_with_id.groupBy(*MEMBER_COLUMNS).agg(
            sum_where(is_actual()).alias("ac")
        ),
        "members",
    )

    # Linking each ID to the smallest ID on its path connects them all with one edge per ID instead of one per pair.
    linked = with_group_totals(
        members.filter(F.isnotnull("series")), PATH_COLUMNS, right=F.min("series_id")
    )
    components = connected_components(
        linked.select(F.col("series_id").alias("left"), "right")
    )
    series_totals = (
        members.groupBy("series_id")
        .agg(*sum_columns("ac"))
        .join(components.withColumnRenamed("node", "series_id"), "series_id", "left")
        .withColumn("component", F.coalesce("component", "series_id"))
    )
    family_aggs = {
        "family_id": F.min("series_id"),
        "family_size": F.count("*"),
        "family_ac": F.sum("ac"),
    }
    return with_group_totals(series_totals, ["component"], **family_aggs).select(
        "series_id", *family_aggs
    )


def seasonal_clusters(
    spark: SparkSession, sources: Sources, num_clusters: int = 4
) -> DataFrame:
    """Cluster series by their monthly seasonality.

    Returns one row per series ID with positive actuals in every calendar month. `profile` holds the mean actuals for
    January to December, normalized to sum to 1. This makes it scale-invariant, so planners can apply one pattern to a
    whole cluster.
    """
    monthly_actuals = id_months(read_ledger(spark, sources).filter(is_actual())).filter(
        F.col("ac") > 0
    )
    monthly_means = F.array(
        *[
            F.avg(F.when(F.col("month_no") == month_no, F.col("ac")))
            for month_no in range(1, 13)
        ]
    )
    profiles = (
        monthly_actuals.withColumn("month_no", F.month("month_start"))
        .groupBy("series_id")
        .agg(monthly_means.alias("means"))
        .withColumn(
            "total", F.aggregate("means", F.lit(0.0), lambda acc, mean: acc + mean)
        )
        .filter(F.isnotnull("total"))
        .select(
            "series_id",
            F.transform("means", lambda mean: mean / F.col("total")).alias("profile"),
        )
    )
    return cluster_profiles(stage(profiles, "profiles"), num_clusters)
