"""Dated snapshots of a table, with a retention policy that keeps the most recent and the pinned ones."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.sources.store import Store

log = logging.getLogger(__name__)

SNAPSHOTS_TABLE = "snapshots"
SNAPSHOT_DATE_COLUMN = "snapshot_date"


class SnapshotArchive:
    """Immutable snapshots stored under `root`. Additions, pins and expirations become visible in a single commit.

    An expired snapshot can no longer be read, regardless of which run wrote it. Its files are deleted immediately if
    this instance wrote them. Other runs' files are never deleted here; `expired_folders` lists them for a retention job.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.store = Store(spark, root)
        self.days = sorted(map(date.fromisoformat, self.store.notes.get("days", [])))
        self.pinned = set(map(date.fromisoformat, self.store.notes.get("pinned", [])))

    def read(self, snapshot_date: date | None = None) -> DataFrame:
        """Read the snapshot for a date, defaulting to the latest. Only that snapshot's partition is scanned."""
        if (
            snapshot_date := snapshot_date or max(self.days, default=None)
        ) not in self.days:
            raise LookupError(
                f"{self.store.root} holds no snapshot of {snapshot_date or 'any day'}"
            )
        return (
            self.read_all()
            .filter(F.col(SNAPSHOT_DATE_COLUMN) == snapshot_date)
            .drop(SNAPSHOT_DATE_COLUMN)
        )

    def read_all(self) -> DataFrame:
        """Read all snapshots, including the `snapshot_date` column."""
        return self.store.read(SNAPSHOTS_TABLE)

    def add(self, snapshot_date: date, df: DataFrame) -> None:
        """Write a new snapshot. Its date must be later than that of every existing snapshot."""
        if self.days and snapshot_date <= self.days[-1]:
            raise ValueError(
                f"the archive has reached {self.days[-1]}, so {snapshot_date} can't be added"
            )
        self.store.replace_partitions(
            SNAPSHOTS_TABLE,
            df.select(F.lit(snapshot_date).alias(SNAPSHOT_DATE_COLUMN), "*"),
            [SNAPSHOT_DATE_COLUMN],
            [[snapshot_date]],
        )
        self.days = [*self.days, snapshot_date]

    def commit(
        self,
        keep: int | None = None,
        pin: Iterable[date] = (),
        unpin: Iterable[date] = (),
    ) -> None:
        """Commit the added snapshots. If `keep` is set, expire unpinned snapshots older than the latest `keep`.

        A pin persists until it is removed, and may be set for a date that has no snapshot yet.
        """
        if keep is not None and keep < 1:
            raise ValueError("the latest snapshot must be kept")
        self.pinned = self.pinned.union(pin).difference(unpin)
        if expired_dates := (
            [day for day in self.days[:-keep] if day not in self.pinned] if keep else []
        ):
            self.store.drop_partitions(
                SNAPSHOTS_TABLE, [[day] for day in expired_dates]
            )
            self.days = [day for day in self.days if day not in expired_dates]
            log.info("the snapshots of %s expire", ", ".join(map(str, expired_dates)))
        self.store.commit(
            days=list(map(str, self.days)), pinned=sorted(map(str, self.pinned))
        )
        if expired_dates:
            self.store.expire(keep_versions=1)

    def expired_folders(self) -> list[str]:
        """List unreferenced directories: those of expired snapshots and those orphaned by interrupted runs."""
        return self.store.superseded_folders()
