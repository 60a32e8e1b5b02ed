"""Nightly full rebuild of the ledger from the four sources, optionally followed by the yearly overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.inputs import build_ledger
from weighbridge.operators.calendar import date_bounds
from weighbridge.operators.keys import find_invalid_ids, with_overlap_count
from weighbridge.operators.views import aggregate_account_years
from weighbridge.period import DEFAULT_PERIOD, FISCAL, Period
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Sources, read_table


def ledger_nightly(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Publish a new snapshot of the ledger, built from deliveries, fees and the effective forecasts.

    The `ledger` table has one row per scenario, date, id and path. Actuals run from the period's first trusted date
    through the last closed month; forecasts are unbounded. The full recompute picks up late-arriving rows. Rows not
    covered by the rules are retained, with a null id or unexpected labels.
    """
    store = Store(spark, target)
    store.write("ledger", build_ledger(spark, sources, period))
    store.commit(period=period.as_note())
    return store.read("ledger")


def sources_to_overview(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute yearly variances per account from the raw tables in one resumable run.

    Builds `ledger`, then `key_report` (invalid ids and overlapping vintages), then `overview` (one row per account and
    fiscal year), and commits all three atomically. A rerun for the same period resumes after the last completed table.
    """
    store = Store(spark, target)
    stages = {
        "ledger": lambda: build_ledger(spark, sources, period),
        "key_report": lambda: _build_key_violation_report(
            store.read("ledger"), read_table(spark, sources, "vintages")
        ),
        "overview": lambda: _build_fiscal_overview(store.read("ledger")),
    }
    progress = store.notes.get("progress", {})
    finished = (
        progress["finished"] if progress.get("period") == period.as_note() else []
    )
    if finished:
        store.resume()
    for table, build in stages.items():
        if table not in finished:
            store.write(table, build())
            finished = [*finished, table]
            save_progress = store.commit if len(finished) == len(stages) else store.save
            save_progress(progress={"period": period.as_note(), "finished": finished})
    return store.read("overview")


def _build_key_violation_report(ledger: DataFrame, vintages: DataFrame) -> DataFrame:
    """Report ids that are invalid as keys, and overlapping vintages whose values are summed together."""
    overlaps = with_overlap_count(vintages).filter(F.col("rival_count") > 0)
    report = overlaps.select(
        F.lit("overlapping_vintage").alias("reason"),
        "vintage_id",
        "vintage_name",
        "fiscal_year",
    )
    return find_invalid_ids(ledger).unionByName(report, allowMissingColumns=True)


def _build_fiscal_overview(ledger: DataFrame) -> DataFrame:
    yearly_df = aggregate_account_years(
        ledger, date_bounds(ledger), [FISCAL]
    ).withColumnRenamed("year_no", "fiscal_year")
    return yearly_df.select(
        "account",
        "fiscal_year",
        "ac",
        "fc",
        "py",
        "var_fc",
        "ratio_fc",
        "var_py",
        "ratio_py",
    )
