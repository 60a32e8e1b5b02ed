"""Consolidate business unit ledgers and track series label changes under a stable key."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.measures import sum_where
from weighbridge.inputs import build_ledger, read_csv_rows, read_ledger
from weighbridge.operators.ledger import filter_closed_months
from weighbridge.operators.rollups import sum_columns
from weighbridge.operators.star import FACT_COLUMNS
from weighbridge.period import DEFAULT_PERIOD, Period
from weighbridge.session import run_concurrently
from weighbridge.sources.schemas import LEDGER_COLUMNS, PATH_COLUMNS
from weighbridge.sources.scratch import stage, workspace
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Sources

# Required ledger columns, each mapped to the quarantine reason used when it is null.
REQUIRED_COLUMN_REASONS = {
    "scenario": "no_scenario",
    "entry_date": "no_date",
    "account": "no_account",
}


def consolidate_ledgers(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    csv_folder: str | None = None,
) -> DataFrame:
    """Publish one `ledger` from three feeds: source tables ('own'), stored ledgers ('stored') and CSV exports ('csv').

    Each row is tagged with its `feed`. Rows missing a scenario, date or account go to `quarantine` with the first
    matching `reason`. Actuals from the open month onward are excluded. Returns ledger totals by scenario, account,
    group and month, with a breakdown by feed.
    """
    store = Store(spark, target)
    with workspace(spark) as materialise:
        # The ledger and quarantine writes both read every feed, so materialise the two expensive feeds first.
        own_df, csv_df = run_concurrently(
            spark,
            lambda: materialise(build_ledger(spark, sources, period), "own"),
            lambda: materialise(
                read_csv_rows(spark, sources, csv_folder).select(*LEDGER_COLUMNS), "csv"
            ),
        )
        feeds = {"own": own_df, "stored": read_ledger(spark, sources), "csv": csv_df}
        combined_df = reduce(
            DataFrame.unionByName,
            [
                feed_df.withColumn("feed", F.lit(name))
                for name, feed_df in feeds.items()
            ],
        )
        reason = F.coalesce(
            *[
                F.when(F.isnull(column), reason_code)
                for column, reason_code in REQUIRED_COLUMN_REASONS.items()
            ]
        )
        quarantine_df = (
            combined_df.withColumn("reason", reason)
            .filter(F.isnotnull("reason"))
            .hint("rebalance")
        )
        run_concurrently(
            spark,
            partial(
                store.write,
                "ledger",
                filter_closed_months(combined_df.filter(reason.isNull()), period),
                partition_by=["feed"],
            ),
            partial(store.write, "quarantine", quarantine_df),
        )
    store.commit(period=period.as_note())

    feed_conditions = {name: F.col("feed") == name for name in feeds}
    return (
        store.read("ledger")
        .groupBy(
            "scenario",
            "account",
            "group_name",
            dates.month_start("entry_date").alias("month_start"),
        )
        .agg(
            *[
                sum_where(condition).alias(f"{name}_amount")
                for name, condition in feed_conditions.items()
            ],
            *sum_columns("amount"),
            sum(
                F.max(condition).cast("int") for condition in feed_conditions.values()
            ).alias("feed_count"),
        )
    )


def publish_series_label_history(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 series dimension, so that a renamed series keeps its key.

    Each series ID is assigned its most frequent path per month, with ties going to the path that sorts first. A new
    version starts whenever that path changes. `series_versions`, which is also returned, has one row per ID and
    version; `overruled_rows` counts the ledger rows that had a different path. `fact` links each row to its version,
    and rows with a null ID go to `quarantine`.
    """
    ledger_df = read_ledger(spark, sources)
    store = Store(spark, target)
    valid_df = ledger_df.filter(F.isnotnull("series_id")).withColumn(
        "month_start", dates.month_start("entry_date")
    )
    monthly_versions_df = stage(_build_monthly_versions(valid_df), "months")
    versions_df = (
        monthly_versions_df.groupBy("series_id", "version_no", *PATH_COLUMNS)
        .agg(
            F.min("month_start").alias("valid_from"),
            *sum_columns("fact_rows", "overruled_rows"),
        )
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy("series_id").orderBy("version_no")
            ),
        )
        .select(
            "series_id",
            "version_no",
            *PATH_COLUMNS,
            "valid_from",
            "valid_to",
            "fact_rows",
            "overruled_rows",
        )
    )
    # Force a sort-merge join: the lookup grows with the ledger, but compresses so well that Spark would broadcast millions of rows.
    version_lookup_df = monthly_versions_df.select(
        "series_id", "month_start", "version_no"
    ).hint("merge")
    fact_df = valid_df.join(version_lookup_df, ["series_id", "month_start"]).select(
        *FACT_COLUMNS, "version_no"
    )
    run_concurrently(
        spark,
        partial(store.write, "series_versions", versions_df),
        partial(store.write, "fact", fact_df),
        partial(
            store.write,
            "quarantine",
            ledger_df.filter(F.isnull("series_id")).hint("rebalance"),
        ),
    )
    store.commit()
    return store.read("series_versions")


def _build_monthly_versions(ledger_df: DataFrame) -> DataFrame:
    series_window = Window.partitionBy("series_id").orderBy("month_start")
    is_new_version = ~F.col("path").eqNullSafe(F.lag("path").over(series_window))
    return (
        ledger_df.groupBy("series_id", "month_start", *PATH_COLUMNS)
        .count()
        .groupBy("series_id", "month_start")
        .agg(
            F.min_by(
                F.struct(*PATH_COLUMNS), F.struct(-F.col("count"), *PATH_COLUMNS)
            ).alias("path"),
            F.sum("count").alias("fact_rows"),
            (F.sum("count") - F.max("count")).alias("overruled_rows"),
        )
        .select(
            "*",
            "path.*",
            F.count_if(is_new_version)
            .over(series_window)
            .cast("int")
            .alias("version_no"),
        )
        .drop("path")
    )
