"""Ingest raw sources into the lake: audit files, copy tables, quarantine invalid rows, and upsert resent records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.measures import zero_if_null
from weighbridge.functions.text import is_blank
from weighbridge.operators.actuals import ACTUAL_SOURCES, row_date
from weighbridge.operators.upsert import (
    CURRENT_TABLE,
    current_deliveries,
    merge_deliveries,
)
from weighbridge.period import CALENDAR, DEFAULT_PERIOD, Period
from weighbridge.session import run_concurrently
from weighbridge.sources.schemas import date_column
from weighbridge.sources.scratch import make_scratch_path
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Sources, resolve_parquet_files, read_table

# Required category columns. The rules cannot classify a row without them.
CATEGORY_COLUMNS = {"deliveries": ("material",), "fees": ("rate_type", "revenue_type")}


class RowCountMismatchError(RuntimeError):
    """Raised when the row count of a copied table differs from its source."""


def audit_source_files(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    tables: Sequence[str] = ("deliveries", "fees", "forecasts", "ledger_entries"),
) -> DataFrame:
    """Audit Parquet files for schema violations and footer statistics that don't match the data.

    Other jobs fail on the first invalid file and rely on footers for the ledger's date range. This job publishes
    `files`, with each footer's `fault`, row count and date range alongside those of the readable rows, and sets
    `is_misleading` where they differ. Returns one row per table with the row count and date range of its valid files
    and the counts of invalid and mismatched files.
    """
    store = Store(spark, target)
    audits = run_concurrently(
        spark, *[partial(_audit_table_files, spark, sources, table) for table in tables]
    )
    store.write("files", reduce(DataFrame.union, audits))
    store.commit()

    def when_valid(name: str) -> Column:
        return F.when(F.isnull("fault") & ~F.col("is_misleading"), F.col(name))

    return (
        store.read("files")
        .groupBy("source_table")
        .agg(
            zero_if_null(F.sum(when_valid("n_rows"))).alias("row_count"),
            F.min(when_valid("found_earliest")).alias("earliest"),
            F.max(when_valid("found_latest")).alias("latest"),
            F.count("fault").alias("faulty_files"),
            F.count_if("is_misleading").alias("misleading_files"),
        )
    )


def source_landing(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Write a verified copy of deliveries, fees, forecasts and vintages, partitioned by fiscal year.

    Each table is published to its own store under the target once its row count matches the source. A rerun on the
    same day skips tables that have already landed. Returns the copied row count and quantity per table and fiscal
    year, with undated rows under a null year.
    """
    dates_and_quantities = {
        "deliveries": (row_date("deliveries"), F.col("tons")),
        "fees": (row_date("fees"), F.col("units")),
        "forecasts": (F.col("forecast_date"), F.col("series_value")),
        "vintages": (F.col("start_date"), F.lit(None).cast("double")),
    }
    root = target or make_scratch_path(spark, "landing")

    def land_table(table: str) -> DataFrame:
        store, (date_col, quantity) = (
            Store(spark, f"{root}/{table}"),
            dates_and_quantities[table],
        )
        if store.notes.get("landed_on") != period.today.isoformat():
            row_count = _copy_table(
                read_table(spark, sources, table), date_col, store, table
            )
            store.commit(landed_on=period.today.isoformat(), row_count=row_count)
        by_year = store.read(table).groupBy(
            F.lit(table).alias("source_table"), "fiscal_year"
        )
        return by_year.agg(
            F.count("*").alias("row_count"), F.sum(quantity).alias("quantity")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(land_table, table) for table in dates_and_quantities]
        ),
    )


def validate_sources(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Validate deliveries and fees, quarantining rows with missing, future or negative values.

    For each source, publishes valid rows to `NAME_clean` and the full invalid rows to `NAME_quarantine`. Returns the
    id of every quarantined row with its comma-separated `reasons`.
    """
    store, writes = Store(spark, target), []
    for table in ACTUAL_SOURCES:
        df, conditions = read_table(spark, sources, table), _quarantine_conditions(
            table
        )
        is_invalid = reduce(or_, conditions.values()).eqNullSafe(True)
        reasons = F.concat_ws(
            ",",
            *[F.when(condition, reason) for reason, condition in conditions.items()],
        )
        # Invalid rows are rare, so rebalance to avoid writing one small file per task.
        invalid_df = (
            df.filter(is_invalid).withColumn("reasons", reasons).hint("rebalance")
        )
        writes.append(partial(store.write, f"{table}_clean", df.filter(~is_invalid)))
        writes.append(partial(store.write, f"{table}_quarantine", invalid_df))
    run_concurrently(spark, *writes)
    store.commit()

    quarantine_dfs = [
        store.read(f"{table}_quarantine").select(
            F.lit(table).alias("source_table"),
            F.col(row_id).alias("row_id"),
            "received_at",
            "reasons",
        )
        for table, (row_id, _) in ACTUAL_SOURCES.items()
    ]
    return reduce(DataFrame.union, quarantine_dfs)


def deliveries_upsert(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Upsert a batch of deliveries into a table that holds the latest version of each id.

    The latest row replaces the entire previous row, including with nulls, and `first_received_at` records when the id
    was first seen. An empty target is initialised with the rows received before the current calendar year.
    """
    store = Store(spark, target)
    batch = read_table(spark, sources, "deliveries")
    if CURRENT_TABLE not in store:
        is_history = F.col("received_at") < period.open_year(CALENDAR).first
        merge_deliveries(store, batch.filter(is_history))
        batch = batch.filter(~is_history)
    merge_deliveries(store, batch)
    return current_deliveries(store)


def _audit_table_files(spark: SparkSession, sources: Sources, table: str) -> DataFrame:
    if not (
        files := resolve_parquet_files(spark, sources, table, ignoreCorruptFiles=True)
    ):
        raise TypeError(f"{table} is not given as Parquet files")
    date_col = (
        F.col(date_column(table)) if date_column(table) else F.lit(None).cast("date")
    )
    scan_stats = files.rows.groupBy(
        F.col("_metadata.file_path").alias("found_path")
    ).agg(
        F.count("*").alias("found_rows"),
        F.min(date_col).alias("found_earliest"),
        F.max(date_col).alias("found_latest"),
    )
    # Normalise the join keys: Spark formats local paths with either one or three slashes after the scheme.
    footer_path, scan_path = (
        F.regexp_replace(name, ":/+", ":/") for name in ("path", "found_path")
    )
    has_date_mismatch = F.expr(
        "knows_dates AND NOT (earliest <=> found_earliest AND latest <=> found_latest)"
    )
    has_stats_mismatch = F.isnull("fault") & (
        (F.col("n_rows") != zero_if_null("found_rows")) | has_date_mismatch
    )
    joined_df = (
        files.footers()
        .table()
        .join(scan_stats, footer_path == scan_path, "left")
        .drop("found_path")
    )
    return joined_df.select(
        F.lit(table).alias("source_table"),
        "*",
        has_stats_mismatch.alias("is_misleading"),
    )


def _copy_table(
    source_df: DataFrame, date_col: Column, store: Store, table: str
) -> int:
    """Copy a table, partitioned by fiscal year, and return its verified row count.

    Sources are stored in roughly chronological order, so each task writes few partitions and no shuffle is needed.
    """
    store.write(
        table,
        source_df.withColumn("fiscal_year", dates.fiscal_year(date_col)),
        partition_by=["fiscal_year"],
    )
    written_count, expected_count = run_concurrently(
        store.spark, store.read(table).count, source_df.count
    )
    if written_count != expected_count:
        raise RowCountMismatchError(
            f"{table}: the copy has {written_count} rows, the source {expected_count}"
        )
    return written_count


def _quarantine_conditions(table: str) -> dict[str, Column]:
    """Map each quarantine reason to its condition, in reporting order."""
    date_col = row_date(table)
    quantity = F.col(ACTUAL_SOURCES[table].quantity)
    return {
        "no_date": date_col.isNull(),
        "future_date": date_col > F.col("received_at").cast("date"),
        "mid_month": F.dayofmonth(date_col) != 1,
        "no_entity": is_blank("entity"),
        "no_category": reduce(or_, map(is_blank, CATEGORY_COLUMNS[table])),
        "no_quantity": quantity.isNull(),
        "negative": quantity < 0,
    }
