"""Split a growing table into parts so that incremental jobs can track progress and read only unprocessed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from weighbridge.sources.tables import (
    Sources,
    locate,
    resolve_parquet_files,
    read_table,
)

# Spark evaluates file metadata filters once per file, so files are pruned without being opened.
_FILE_ID_EXPR = "xxhash64(_metadata.file_path)"
_FILE_VERSION_EXPR = "xxhash64(_metadata.file_size, _metadata.file_modification_time)"
_RECEIVED_DAY_EXPR = "CAST(unix_date(CAST(received_at AS DATE)) AS BIGINT)"


class TableParts:
    """Incremental reader for a table with a `received_at` column. `listing` has columns `part`, `version` and `path`.

    For Parquet, a part is a file, versioned by its size and modification time. Listing a directory opens no files, and
    only the files that are later read are validated against the schema. A catalog table's partitions can be stored
    anywhere, so its files are listed with a metadata-only scan. For any other table, a part is the rows received on
    one day, versioned by row count, so in-place updates are not detected.
    """

    def __init__(self, spark: SparkSession, sources: Sources, table: str) -> None:
        location = locate(sources, table)
        # List the files before creating the data scan, so that the scan includes every listed file.
        files_df = (
            spark.read.format("binaryFile").load(location)
            if isinstance(location, str)
            else None
        )
        self._files = resolve_parquet_files(spark, sources, table)
        df = self._files.rows if self._files else read_table(spark, sources, table)
        self._rows = df.withColumn(
            "part", F.expr(_FILE_ID_EXPR if self._files else _RECEIVED_DAY_EXPR)
        )

        file_exprs = [
            f"{_FILE_ID_EXPR} AS part",
            f"{_FILE_VERSION_EXPR} AS version",
            "_metadata.file_path AS path",
        ]
        if files_df:
            # Coalesce because Spark plans one task per 128 MB of files, even when their contents are not read.
            self.listing = files_df.selectExpr(*file_exprs).coalesce(
                spark.sparkContext.defaultParallelism
            )
        elif self._files:
            self.listing = df.selectExpr(*file_exprs).distinct()
        else:
            daily_counts_df = self._rows.groupBy("part").agg(
                F.count("*").alias("version")
            )
            self.listing = daily_counts_df.withColumn(
                "path", F.lit(None).cast("string")
            )

    def rows(self, parts: Sequence[Row] | None = None) -> DataFrame:
        """Read the given parts with a `part` column. Defaults to all parts, including any newer than the listing."""
        if self._files:
            self._files.check(parts and [entry.path for entry in parts])
        if parts is None:
            return self._rows
        part_ids = [entry.part for entry in parts]
        filtered_df = self._rows.filter(f"part IN ({', '.join(map(str, part_ids))})")
        return (
            filtered_df
            if self._files
            else filtered_df.filter(
                f"received_at >= date_from_unix_date({min(part_ids)})"
            )
        )
