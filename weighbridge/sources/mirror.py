"""Incrementally sync a stored table with its source, rewriting only the fiscal-year partitions that changed.

Each year has a digest of its rows, which is committed with the table. A digest is a sum of row hashes, so it is
independent of row order and file layout, accounts for duplicates, and is partially aggregated during the scan: even a
heavily skewed year shuffles only one row per task. This works for any source, and detects in-place updates as well as
late-arriving rows.

Successive versions share their unchanged partitions, so retaining many nightly versions stores only the changed years.
"""

from __future__ import annotations

from collections.abc import Collection
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.dates import fiscal_year
from weighbridge.period import FISCAL_START_MONTH
from weighbridge.sources.store import Store

YEAR_COLUMN = "fiscal_year"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The 64-bit hash is summed in chunks, so the sums can't overflow below 2^47 rows per year.
_HASH_CHUNK_BITS = 16
_HASH_CHUNK_SHIFTS = range(0, 64, _HASH_CHUNK_BITS)

# None represents rows with a null date.
Year = int | None


class Digest(NamedTuple):
    """Row count and checksum that fingerprint one year's rows."""

    row_count: int
    checksum: str


class DigestMismatch(RuntimeError):
    """Raised when the written rows don't match the digests computed from the source."""


class TableMirror:
    """A mirrored table in a store, partitioned by `fiscal_year`. Changes take effect with the store's next commit."""

    def __init__(self, store: Store, table: str) -> None:
        self.store, self.table = store, table

    @property
    def digests(self) -> dict[Year, Digest]:
        """The digest of each stored year. A table last written outside the mirror has none and is treated as new."""
        return {
            year: Digest(*digest)
            for year, *digest in self.store.remarks(self.table).get("digests", [])
        }

    def read(self, years: Collection[Year]) -> DataFrame:
        """Read the given years, scanning only their partitions."""
        return self.store.read(self.table).filter(_build_year_filter(years))

    def sync(
        self,
        source_df: DataFrame,
        date_col: Column,
        corrupt_years: Collection[Year] = (),
    ) -> None:
        """Sync the table with `source_df`, deriving years from `date_col`. `corrupt_years` are always rewritten.

        The source is scanned once to compute its digests, and again to write any changed years. Those years are read
        back, and `DigestMismatch` is raised if their digests differ from the source's.
        """
        with_year_df = source_df.withColumn(YEAR_COLUMN, fiscal_year(date_col))
        stored_digests = self.digests
        source_digests = compute_year_digests(with_year_df)
        stale_years = _find_changed_years(stored_digests, source_digests).union(
            corrupt_years
        )
        if not stored_digests:
            self.store.write(self.table, with_year_df, [YEAR_COLUMN])
        elif stale_years:
            replacement_df = with_year_df.filter(
                _build_date_pushdown_filter(stale_years, date_col)
                & _build_year_filter(stale_years)
            )
            partitions = [
                [_NULL_PARTITION if year is None else year] for year in stale_years
            ]
            self.store.replace_partitions(
                self.table, replacement_df, [YEAR_COLUMN], partitions
            )
        if stale_years and (
            mismatched_years := stale_years
            & _find_changed_years(
                compute_year_digests(self.read(stale_years)), source_digests
            )
        ):
            raise DigestMismatch(
                f"{self.table}: the copies of the years {sorted(mismatched_years, key=str)} differ from the source"
            )
        self.store.remark(
            self.table,
            digests=[
                [year, *source_digests[year]]
                for year in sorted(source_digests, key=str)
            ],
        )

    def damaged_years(self) -> set[Year]:
        """Return the years whose files were lost, corrupted or modified after writing. Requires a full table scan."""
        return (
            _find_changed_years(
                self.digests, compute_year_digests(self.store.salvage(self.table))
            )
            if self.digests
            else set()
        )

    def year_changes(
        self, previous: TableMirror, repaired_years: Collection[Year] = ()
    ) -> DataFrame:
        """Return each `fiscal_year` in either version with its `change` and `previous_row_count`. No files are read.

        `change` is 'added', 'removed', 'rewritten', 'kept' or, if only the year's files were replaced, 'repaired'.
        """
        old_digests = previous.digests
        new_digests = self.digests

        def classify_change(year: Year) -> str:
            if year not in old_digests:
                return "added"
            if year not in new_digests:
                return "removed"
            if old_digests[year] != new_digests[year]:
                return "rewritten"
            return "repaired" if year in repaired_years else "kept"

        rows = [
            (
                year,
                classify_change(year),
                old_digests[year].row_count if year in old_digests else 0,
            )
            for year in old_digests | new_digests
        ]
        return self.store.spark.createDataFrame(
            rows, f"{YEAR_COLUMN} int, change string, previous_row_count bigint"
        )

    def row_changes(self, previous: TableMirror) -> DataFrame:
        """Return the distinct rows whose count changed since `previous`, with the signed difference in `copies`.

        An updated row appears twice: its old values with a negative count and its new values with a positive one.
        Unchanged years are not read.
        """
        changed_years = _find_changed_years(previous.digests, self.digests)
        current_df = self.read(changed_years)
        signed_df = current_df.withColumn("copies", F.lit(1))
        if previous.digests:
            signed_df = signed_df.unionByName(
                previous.read(changed_years).withColumn("copies", F.lit(-1))
            )
        return (
            signed_df.groupBy(*current_df.columns)
            .agg(F.sum("copies").alias("copies"))
            .filter(F.col("copies") != 0)
        )


def compute_year_digests(df: DataFrame) -> dict[Year, Digest]:
    """Compute a digest of each `fiscal_year`, covering its rows and the schema. Collects one row per year."""
    values_df = df.drop(YEAR_COLUMN)
    # xxhash64 skips nulls, so without the null flags a value could move to an adjacent null column undetected.
    row_hash = F.xxhash64(
        *[expr for name in values_df.columns for expr in (F.col(name), F.isnull(name))]
    )
    chunk_sums = [
        F.sum(F.shiftrightunsigned("hash", shift).bitwiseAND(2**_HASH_CHUNK_BITS - 1))
        for shift in _HASH_CHUNK_SHIFTS
    ]
    totals_df = (
        df.select(YEAR_COLUMN, row_hash.alias("hash"))
        .groupBy(YEAR_COLUMN)
        .agg(F.count("*"), *chunk_sums)
    )
    return {
        year: Digest(
            row_count,
            sha256(f"{values_df.schema.simpleString()} {sums}".encode()).hexdigest(),
        )
        for year, row_count, *sums in totals_df.collect()
    }


def _find_changed_years(
    left: dict[Year, Digest], right: dict[Year, Digest]
) -> set[Year]:
    return {year for year in left | right if left.get(year) != right.get(year)}


def _build_year_filter(years: Collection[Year]) -> Column:
    return F.col(YEAR_COLUMN).isin([year for year in years if year is not None]) | (
        F.isnull(YEAR_COLUMN) & F.lit(None in years)
    )


def _build_date_pushdown_filter(years: Collection[Year], date_col: Column) -> Column:
    """Build a predicate on the date column itself, because Parquet can't skip row groups by a derived year."""
    predicate = F.isnull(date_col) & F.lit(None in years)
    if non_null_years := [year for year in years if year is not None]:
        start_date, end_date = (
            F.make_date(*map(F.lit, (year, FISCAL_START_MONTH, 1)))
            for year in (min(non_null_years) - 1, max(non_null_years))
        )
        predicate |= (date_col >= start_date) & (date_col < end_date)
    return predicate
