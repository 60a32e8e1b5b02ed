"""Tests for nightly snapshot contents, retention and recovery after an interrupted run."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_same,
    make_source_dfs,
    override_sources,
    rows_of,
    run_sql,
    stopped_at_commit,
)
from weighbridge import Period
from weighbridge.catalog import load_reference_sql
from weighbridge.jobs.archiving import ledger_archive_night, ledger_snapshot_archive
from weighbridge.sources.archive import SnapshotArchive


def night(number):
    return date(2021, 11, number)


def list_snapshot_dates(target):
    return sorted(
        date.fromisoformat(path.name.partition("=")[2])
        for path in Path(target).glob("*/write=*/snap*")
    )


def test_retention_keeps_recent_and_pinned_snapshots_and_lists_expired_folders(
    spark, target
):
    for day in range(1, 11):
        archive = SnapshotArchive(spark, target)
        archive.add(night(day), spark.range(day))
        archive.commit(keep=2, pin=[night(3)] if day == 1 else [])

    archive = SnapshotArchive(spark, target)
    assert rows_of(archive.read_all().groupBy("snapshot_date").count()) == [
        (night(n), n) for n in (3, 9, 10)
    ]
    assert (archive.read().count(), archive.read(night(3)).count()) == (10, 3)
    with pytest.raises(LookupError):
        archive.read(night(8))
    expired_dates = [
        spark.read.parquet(folder).first().snapshot_date
        for folder in archive.expired_folders()
    ]
    assert sorted(expired_dates) == [night(day) for day in (1, 2, 4, 5, 6, 7, 8)]

    archive.commit(keep=2, unpin=[night(3)])
    assert SnapshotArchive(spark, target).days == [night(9), night(10)]


def test_run_deletes_only_its_own_expired_files(spark, target):
    previous_archive = SnapshotArchive(spark, target)
    previous_archive.add(night(1), spark.range(1))
    previous_archive.commit()
    archive = SnapshotArchive(spark, target)
    for day in range(2, 7):
        archive.add(night(day), spark.range(1))
        archive.commit(keep=2, pin=[night(3)])
    assert (archive.days, list_snapshot_dates(target)) == (
        [*map(night, (3, 5, 6))],
        [*map(night, (1, 3, 5, 6))],
    )


def test_snapshots_are_immutable_and_retained_by_default(spark, sample, target):
    def run_archive_job(number, *fees):
        rows = [
            (1, date(2021, month, 1), "Metro South", "MSW", "Full ET", units, ts)
            for month, units, ts in fees
        ]
        sources = override_sources(
            sample, **make_source_dfs(spark, fees=rows, deliveries=[], forecasts=[])
        )
        result_df = ledger_archive_night(spark, sources, target, Period(night(number)))
        return rows_of(result_df, "snapshot_date", "amount", "previous_amount")

    early_ts = datetime(2021, 10, 5)
    run_archive_job(
        1, (9, 1.0, early_ts), (9, 50.0, datetime(2021, 11, 1)), (11, 70.0, early_ts)
    )
    run_archive_job(2)
    run_archive_job(3, (9, 2.0, early_ts))
    expected = [(night(1), 1.0, None), (night(3), 2.0, None), (night(5), 4.0, 2.0)]
    assert (
        run_archive_job(5, (9, 4.0, early_ts))
        == run_archive_job(5, (9, 8.0, early_ts))
        == expected
    )
    with pytest.raises(ValueError, match="new target"):
        run_archive_job(4)


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_run_leaves_snapshots_readable_and_resumes(
    spark, awkward, target, after
):
    with stopped_at_commit(4, after):
        ledger_snapshot_archive(spark, awkward, target)
    archive = SnapshotArchive(spark, target)
    assert archive.days == [date(2021, 10, 31), night(1 + after), night(2 + after)]
    assert not any(archive.read(day).isEmpty() for day in archive.days)
    assert_same(
        ledger_snapshot_archive(spark, awkward, target),
        run_sql(awkward, load_reference_sql(ledger_snapshot_archive)),
    )
