"""Archive nightly ledgers as dated snapshots for point-in-time reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.measures import ACTUAL
from weighbridge.functions.text import sql_array_literal
from weighbridge.inputs import read_forecast_entries, read_rules, read_source_rows
from weighbridge.operators.actuals import aggregate_actuals, merge_totals, posting_date
from weighbridge.period import DEFAULT_PERIOD, ONE_DAY, Period
from weighbridge.session import run_concurrently
from weighbridge.sources.archive import SNAPSHOT_DATE_COLUMN, SnapshotArchive
from weighbridge.sources.schemas import LEDGER_COLUMNS, MEMBER_COLUMNS
from weighbridge.sources.scratch import stage
from weighbridge.sources.tables import Sources

log = logging.getLogger(__name__)

KEY_COLUMNS = ("scenario", "entry_date", *MEMBER_COLUMNS)

# Number of nightly snapshots the standard policy retains, in addition to month-end snapshots.
RETENTION_NIGHTS = 2


def ledger_archive_night(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    keep: int | None = None,
    pin: Sequence[date] = (),
    unpin: Sequence[date] = (),
    since: date | None = None,
) -> DataFrame:
    """Add today's ledger snapshot to the archive and return all retained snapshots.

    A snapshot contains the rows received before its date and all effective forecasts. If `since` is set, snapshots
    from that date on that are newer than the latest archived one are backfilled first, in a single scan of the sources.
    Existing snapshots are never rebuilt, so the job is idempotent and can resume after an interruption.

    If `keep` is set, all but the latest `keep` snapshots expire after each one is added, except those pinned by this or
    an earlier run; see `SnapshotArchive` for how expired files are handled. `previous_amount` is the row's amount in
    the previous retained snapshot.
    """
    archive, start_date = SnapshotArchive(spark, target), min(
        since or period.today, period.today
    )
    if archive.days:
        if period.today < archive.days[-1]:
            raise ValueError(
                f"the archive has reached {archive.days[-1]}; an earlier night needs a new target"
            )
        start_date = max(start_date, archive.days[-1] + ONE_DAY)

    if snapshot_dates := [
        start_date + timedelta(offset)
        for offset in range((period.today - start_date).days + 1)
    ]:
        build_snapshot = _make_snapshot_builder(spark, sources, period, start_date)
        for snapshot_date in snapshot_dates:
            archive.add(snapshot_date, build_snapshot(snapshot_date))
            archive.commit(keep, pin, unpin)
    else:
        archive.commit(keep, pin, unpin)
    if keep and (expired_folders := archive.expired_folders()):
        log.info(
            "earlier runs have left folders that no snapshot needs, and that may be removed: %s",
            expired_folders,
        )
    return _with_previous_amounts(archive)


def ledger_snapshot_archive(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Archive nightly snapshots since the last month end, pinning that snapshot and retaining two others.

    This is the standard retention policy. For a custom one, use `ledger_archive_night`, which expires nothing by default.
    """
    month_end = period.open_month - ONE_DAY
    return ledger_archive_night(
        spark,
        sources,
        target,
        period,
        RETENTION_NIGHTS,
        pin=[month_end],
        since=month_end,
    )


def _make_snapshot_builder(
    spark: SparkSession, sources: Sources, period: Period, start_date: date
) -> Callable[[date], DataFrame]:
    """Aggregate the sources once by posting date and return a function that builds a snapshot from those totals."""
    source_df = read_source_rows(spark, sources, period.closed).filter(
        F.col("received_at") < period.today
    )
    totals_df = aggregate_actuals(
        source_df.withColumn("due", posting_date(start_date)),
        read_rules(spark, sources),
        ["due", "entry_date"],
    )
    actuals_df, forecasts_df = run_concurrently(
        spark,
        partial(stage, totals_df, "actuals"),
        partial(stage, read_forecast_entries(spark, sources), "forecasts"),
    )

    def build_snapshot(snapshot_date: date) -> DataFrame:
        posted_df = actuals_df.filter(F.col("due") <= snapshot_date).withColumn(
            "scenario", F.lit(ACTUAL)
        )
        return (
            merge_totals(posted_df, KEY_COLUMNS)
            .select(*LEDGER_COLUMNS)
            .union(forecasts_df)
        )

    return build_snapshot


def _with_previous_amounts(archive: SnapshotArchive) -> DataFrame:
    """Read all snapshots and add each key's amount in the previous snapshot as `previous_amount`.

    Keys are unique per snapshot. The window ranges over the snapshot index, so a key absent from the previous
    snapshot gets null.
    """
    snapshot_dates = F.expr(
        sql_array_literal(list(map(str, archive.days)), "ARRAY<DATE>")
    )
    previous_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy(F.array_position(snapshot_dates, F.col(SNAPSHOT_DATE_COLUMN)))
        .rangeBetween(-1, -1)
    )
    return archive.read_all().withColumn(
        "previous_amount", F.max("amount").over(previous_window)
    )
