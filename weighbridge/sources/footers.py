"""Read a table's Parquet footers to validate each file's schema and find the table's date range.

With an explicit schema, Spark reads a column missing from a file as nulls, so one bad file among thousands would
silently lower the totals. Every footer is therefore validated, without reading any rows.

A small number of footers is read on the driver, which is faster than launching a job. Larger sets are distributed
across tasks, which open them with Arrow. Files that Arrow can't access, for lack of a connector or credentials, fall
back to the session's Hadoop file system, so the result is the same for every path that Spark can read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.session import register_module_by_value
from weighbridge.sources.filesystem import FileSystem
from weighbridge.sources.schemas import SCHEMAS, date_column, schema_faults
from weighbridge.sources.scratch import make_scratch_path

register_module_by_value(__name__)
register_module_by_value(schema_faults.__module__)

FILES_WITHOUT_A_JOB = 32
FILES_PER_TASK = 200

_FOOTER_SCHEMA = "path string, n_rows bigint, fault string, earliest date, latest date, knows_dates boolean"
_FILES_PER_FALLBACK_BATCH = 10_000
_THREADS = 16

# A Parquet file ends with its footer, the 4-byte footer length, and these magic bytes.
_PARQUET_MAGIC = b"PAR1"
_TRAILER_BYTES = 8

# Legacy writers use the Julian calendar for earlier dates, which Spark rebases in the rows but not in the statistics.
_FIRST_GREGORIAN_DAY = date(1582, 10, 15)
_EPOCH = date(1970, 1, 1)

# The Arrow types that map to each Spark type, and the Arrow equivalents of Hadoop URI schemes.
_SPARK_TYPES = {
    "int": (pa.int32(), pa.uint16()),
    "bigint": (pa.int64(), pa.uint32()),
    "string": (pa.string(), pa.large_string(), pa.string_view()),
    "binary": (pa.binary(), pa.large_binary(), pa.binary_view()),
    "date": (pa.date32(), pa.date64()),
    "timestamp_ntz": (pa.timestamp("ms"), pa.timestamp("us")),
}
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Footer(NamedTuple):
    """One file's validation error (`fault`), if any, and its date range, which is valid only if `knows_dates`."""

    path: str
    n_rows: int | None = None
    fault: str | None = None
    earliest: date | None = None
    latest: date | None = None
    knows_dates: bool | None = None


class FooterSummary(NamedTuple):
    """Aggregated results for all footers. `first_fault` is the first invalid file's error, prefixed with its path."""

    n_faulty: int
    first_fault: str | None
    earliest: date | None
    latest: date | None
    knows_dates: bool


class TableFooters:
    """Footer reader for the given files of the `table` at `location`. The files may omit the `supplied` columns."""

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        location: str,
        paths: Iterable[str],
        supplied: Iterable[str] = (),
    ) -> None:
        self._spark = spark
        self._hadoop = FileSystem(spark, location)
        depth = self._hadoop.depth(location)
        self._inspector = _FooterValidator(
            SCHEMAS[table], date_column(table), depth, frozenset(supplied)
        )
        self.paths = [
            path for path in paths if not path.rpartition("/")[2].startswith("_")
        ]

    def findings(self) -> FooterSummary:
        """Read all footers and summarize their errors and date range."""
        if len(self.paths) > FILES_WITHOUT_A_JOB:
            has_date_stats = F.count_if(~F.col("knows_dates")) == 0
            first_error = F.min(F.concat("path", F.lit(": "), "fault"))
            summary_df = self.table().agg(
                F.count("fault"),
                first_error,
                F.min("earliest"),
                F.max("latest"),
                has_date_stats,
            )
            return FooterSummary(*summary_df.first())
        footers = self._through_hadoop(self.paths)
        errors = [
            f"{footer.path}: {footer.fault}" for footer in footers if footer.fault
        ]
        date_bounds = [
            bound
            for footer in footers
            for bound in (footer.earliest, footer.latest)
            if bound
        ]
        summary_fields = (
            min(errors, default=None),
            min(date_bounds, default=None),
            max(date_bounds, default=None),
        )
        return FooterSummary(
            len(errors), *summary_fields, all(footer.knows_dates for footer in footers)
        )

    def table(self) -> DataFrame:
        """Return one row per file with the fields of its `Footer`."""
        paths_df = self._spark.createDataFrame(
            pa.table({"path": pa.array(self.paths, pa.string())})
        )
        repartitioned_df = paths_df.repartition(
            math.ceil(len(self.paths) / FILES_PER_TASK) or 1, "path"
        )
        scratch_path = make_scratch_path(self._spark, "footers")
        repartitioned_df.mapInArrow(
            self._inspector.through_arrow, _FOOTER_SCHEMA
        ).write.parquet(scratch_path)

        fallback_df = (
            self._spark.read.schema(_FOOTER_SCHEMA)
            .parquet(scratch_path)
            .filter(F.isnull("knows_dates"))
        )
        for rows in batched(
            fallback_df.select("path").toLocalIterator(), _FILES_PER_FALLBACK_BATCH
        ):
            footers = _to_record_batch(self._through_hadoop(row.path for row in rows))
            self._spark.createDataFrame(pa.table(footers)).coalesce(1).write.mode(
                "append"
            ).parquet(scratch_path)
        return (
            self._spark.read.schema(_FOOTER_SCHEMA)
            .parquet(scratch_path)
            .filter(F.isnotnull("knows_dates"))
        )

    def _through_hadoop(self, paths: Iterable[str]) -> list[Footer]:
        def read_footer(path: str) -> Footer:
            tail = self._hadoop.read_tail(unquote(path), _TRAILER_BYTES)
            if tail.endswith(_PARQUET_MAGIC):
                tail = self._hadoop.read_tail(
                    unquote(path), int.from_bytes(tail[:4], "little") + _TRAILER_BYTES
                )
            try:
                return self._inspector.footer(path, pa.BufferReader(tail))
            except OSError:
                # The bytes are already in memory, so this is a parse error rather than an access error.
                return Footer(
                    path, fault="the footer is damaged or encrypted", knows_dates=False
                )

        if len(paths := list(paths)) < 2:
            return list(map(read_footer, paths))
        with ThreadPoolExecutor(_THREADS) as pool:
            return list(pool.map(read_footer, paths))


@dataclass(frozen=True)
class _FooterValidator:
    """Validates file schemas against `columns`.

    Skips `supplied` columns and partition columns, which come from COLUMN=VALUE directories below the table's `depth`.
    """

    columns: dict[str, str]
    date_column: str | None
    depth: int
    supplied: frozenset[str]

    def through_arrow(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Read footers with Arrow. From the first inaccessible file in a batch onward, only `path` is populated."""
        for batch in batches:
            footers, paths = [], batch["path"].to_pylist()
            try:
                for path, file in zip(paths, _open_files(paths), strict=True):
                    footers.append(self.footer(path, file))
            except (OSError, ImportError, pa.ArrowException):
                footers += map(Footer, paths[len(footers) :])
            yield _to_record_batch(footers)

    def footer(self, path: str, file: pa.NativeFile) -> Footer:
        """The footer at the end of a file. Like Spark, this takes a file without any byte for one without rows."""
        if not file.size():
            return Footer(path, 0, knows_dates=True)
        try:
            metadata = pq.read_metadata(file)
        except pa.ArrowInvalid:
            return Footer(path, fault="not a Parquet file", knows_dates=False)
        actual_types = {
            field.name.lower(): _to_spark_type(field.type)
            for field in metadata.schema.to_arrow_schema()
        }
        subdirs = [
            unquote(subdir).lower()
            for subdir in urlsplit(path).path.split("/")[self.depth + 1 : -1]
        ]
        supplied = self.supplied.union(
            subdir.partition("=")[0] for subdir in subdirs if "=" in subdir
        )
        if error := schema_faults(
            {
                name: dtype
                for name, dtype in self.columns.items()
                if name not in supplied
            },
            actual_types,
        ):
            return Footer(path, metadata.num_rows, error, knows_dates=False)
        if self.date_column in supplied:
            # Spark uses the partition value even if the file has a column with the same name.
            return Footer(path, metadata.num_rows, knows_dates=False)
        date_bounds = (
            _get_row_group_date_bounds(metadata, self.date_column)
            if self.date_column
            else []
        )
        date_range = min(date_bounds or [], default=None), max(
            date_bounds or [], default=None
        )
        return Footer(
            path, metadata.num_rows, None, *date_range, date_bounds is not None
        )


def _open_files(paths: list[str]) -> Iterator[pa.NativeFile]:
    filesystems = {}
    for url in map(urlsplit, paths):
        root = f"{_ARROW_SCHEMES.get(url.scheme, url.scheme)}://{url.netloc}/"
        filesystem, prefix = filesystems[root] = filesystems.get(
            root
        ) or pafs.FileSystem.from_uri(root)
        with filesystem.open_input_file(prefix.rstrip("/") + unquote(url.path)) as file:
            yield file


def _to_spark_type(stored: pa.DataType) -> str:
    if pa.types.is_dictionary(stored):
        return _to_spark_type(stored.value_type)
    if pa.types.is_list(stored) or pa.types.is_large_list(stored):
        return f"array<{_to_spark_type(stored.value_type)}>"
    return next(
        (
            spark_type
            for spark_type, arrow_types in _SPARK_TYPES.items()
            if stored in arrow_types
        ),
        str(stored),
    )


def _get_row_group_date_bounds(
    metadata: pq.FileMetaData, column: str
) -> list[date] | None:
    """Return the min and max date of each row group with dates, or None if any statistics are missing or unreliable."""
    column_names = [
        metadata.schema.column(index).path.lower()
        for index in range(metadata.num_columns)
    ]
    epoch_days = []
    for row_group in filter(
        lambda row_group: row_group.num_rows,
        map(metadata.row_group, range(metadata.num_row_groups)),
    ):
        statistics = (
            row_group.column(column_names.index(column)).statistics
            if column in column_names
            else None
        )
        if statistics is not None and statistics.has_min_max:
            epoch_days += [statistics.min_raw, statistics.max_raw]
        elif statistics is None or statistics.null_count != row_group.num_rows:
            return None
    if not all(
        (_FIRST_GREGORIAN_DAY - _EPOCH).days <= epoch_day <= (date.max - _EPOCH).days
        for epoch_day in epoch_days
    ):
        return None
    return [_EPOCH + timedelta(epoch_day) for epoch_day in epoch_days]


def _to_record_batch(footers: list[Footer]) -> pa.RecordBatch:
    arrow_types = [
        pa.string(),
        pa.int64(),
        pa.string(),
        pa.date32(),
        pa.date32(),
        pa.bool_(),
    ]
    schema = pa.schema(list(zip(Footer._fields, arrow_types, strict=True)))
    return pa.RecordBatch.from_pylist([footer._asdict() for footer in footers], schema)
