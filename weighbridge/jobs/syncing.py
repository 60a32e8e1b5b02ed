"""Incrementally sync the lake's source mirrors and the published model, rewriting only changed year partitions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.measures import zero_if_null
from weighbridge.inputs import read_ledger, read_rules
from weighbridge.jobs.publishing import publish_model
from weighbridge.operators import star
from weighbridge.operators.actuals import ACTUAL_SOURCES, row_date, source_rows
from weighbridge.operators.joins import null_safe_join
from weighbridge.period import DEFAULT_PERIOD, Period
from weighbridge.session import run_concurrently
from weighbridge.sources.mirror import YEAR_COLUMN, TableMirror
from weighbridge.sources.schemas import MEMBER_COLUMNS
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Sources, read_table

# The source tables that grow over time, mapped to their quantity columns.
QUANTITY_COLUMNS = {"deliveries": "tons", "fees": "units", "forecasts": "series_value"}


def sync_sources(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    verify: bool = False,
) -> DataFrame:
    """Mirror deliveries, fees and forecasts, rewriting only the fiscal years whose rows have changed.

    The mirror holds all forecasts and the actuals received before today. The three tables are committed atomically,
    and previous versions remain readable. With `verify`, stored partitions are also read and repaired if corrupt.

    Returns one row per table and fiscal year with its `change` (see `TableMirror.year_changes`), row counts before and
    after, and `quantity`. Undated rows are reported under a null year.
    """
    store = Store(spark, target)
    changes = _sync_source_tables(store, sources, period, verify)

    def build_report(table: str) -> DataFrame:
        aggs = [
            F.count("*").alias("row_count"),
            F.sum(QUANTITY_COLUMNS[table]).alias("quantity"),
        ]
        yearly_df = null_safe_join(
            changes[table],
            store.read(table).groupBy(YEAR_COLUMN).agg(*aggs),
            [YEAR_COLUMN],
        )
        return yearly_df.select(F.lit(table).alias("source_table"), "*").fillna(
            0, "row_count"
        )

    return reduce(DataFrame.union, map(build_report, QUANTITY_COLUMNS))


def report_source_sync_impact(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    since_version: int | None = None,
) -> DataFrame:
    """Sync the source mirrors and report how inserts, deletes and updates affect each leaf's actuals.

    Receipt timestamps reveal only late-arriving rows; diffing snapshots also detects deletes and in-place updates. The
    baseline is the target's `since_version`, by default the latest version before this run, and only the years that
    differ are read. For a new target, all rows count as added. An update counts as one row removed and one added.

    Returns one row per leaf and closed date affected under the current rules, with `rows_added`, `rows_removed` and
    the net `amount_change`.
    """
    baseline = Store(spark, target, since_version)
    store = Store(spark, baseline.root)
    _sync_source_tables(store, sources, period)

    changes = {
        table: TableMirror(store, table).row_changes(TableMirror(baseline, table))
        for table in ACTUAL_SOURCES
    }
    rules = read_rules(spark, sources)
    count_delta = F.col("copies")
    metrics = {
        "rows_added": F.greatest(count_delta, F.lit(0)),
        "rows_removed": F.greatest(-count_delta, F.lit(0)),
        "amount_change": count_delta * F.col("quantity"),
    }
    df = source_rows(changes, period.closed, more=["copies"]).withColumns(metrics)
    aggs = [F.sum(name).alias(name) for name in metrics]
    return (
        rules.place(rules.totals(df, ["entry_date"], *aggs))
        .groupBy("entry_date", *MEMBER_COLUMNS)
        .agg(*aggs)
    )


def sync_model(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Refresh the stored ledger's star schema, rewriting only the changed fiscal years of the fact table.

    Produces the same tables as a full `publish_model`. Renaming a series leaves the fact table unchanged, whereas an
    id that gains or loses a second path changes every year it occurs in. Returns fact totals per fiscal year, account
    and scenario with the year's `change`; a removed year has one row with a null account.
    """
    baseline = Store(spark, target)
    store = Store(spark, baseline.root, baseline.version)
    publish_model(read_ledger(spark, sources), store, period, incremental=True)

    grouped = star.with_series(store.read("fact"), store.read("series")).groupBy(
        YEAR_COLUMN, "account", "scenario"
    )
    totals = grouped.agg(
        F.count("*").alias("fact_rows"), F.sum("amount").alias("amount")
    )
    year_changes = (
        TableMirror(store, "fact")
        .year_changes(TableMirror(baseline, "fact"))
        .select(YEAR_COLUMN, "change")
    )
    return null_safe_join(year_changes, totals, [YEAR_COLUMN]).withColumn(
        "fact_rows", zero_if_null("fact_rows")
    )


def _sync_source_tables(
    store: Store, sources: Sources, period: Period, verify: bool = False
) -> dict[str, DataFrame]:
    """Sync and commit all three tables, and return each table's changes by year."""
    baseline = Store(store.spark, store.root, store.version)

    def sync_table(table: str) -> DataFrame:
        mirror = TableMirror(store, table)
        df = read_table(store.spark, sources, table)
        corrupt_years = mirror.damaged_years() if verify else set()
        if table in ACTUAL_SOURCES:
            mirror.sync(
                df.filter(F.col("received_at") < period.today),
                row_date(table),
                corrupt_years,
            )
        else:
            mirror.sync(df, F.col("forecast_date"), corrupt_years)
        return mirror.year_changes(TableMirror(baseline, table), corrupt_years)

    changes = run_concurrently(
        store.spark, *[partial(sync_table, table) for table in QUANTITY_COLUMNS]
    )
    store.commit(period=period.as_note())
    return dict(zip(QUANTITY_COLUMNS, changes, strict=True))
