"""Read and write the seven-column CSV format used to exchange ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions import csv_cells
from weighbridge.functions.measures import zero_if_null
from weighbridge.sources.schemas import LEDGER_COLUMNS, SCHEMAS, ddl
from weighbridge.sources.scratch import stage

# CSV header for exports, in ledger column order.
HEADER = ("Type", "Date", "SeriesID", "Account", "Group", "Series", "Value")

_CSV_OPTIONS = {
    "header": True,
    "encoding": csv_cells.PASSTHROUGH_ENCODING,
    "escape": '"',
    # The default is NUL, which would be dropped from quoted text. This character can't occur in Latin-1.
    "charToEscapeQuoteEscaping": "\N{REPLACEMENT CHARACTER}",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TEXT_COLUMNS = [
    name for name, dtype in SCHEMAS["ledger_entries"].items() if dtype == "string"
]


def write_export(ledger: DataFrame, folder: str) -> None:
    """Write a ledger to a new directory of Windows-1252 CSV files, each with a header and one row per line."""
    encoded_df = ledger.withColumns(
        {name: csv_cells.encode_cell(F.col(name)) for name in _TEXT_COLUMNS}
    )
    encoded_df.select(*LEDGER_COLUMNS).toDF(*HEADER).write.csv(folder, **_CSV_OPTIONS)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files in the `write_export` format, failing on a malformed line. Use `read_lines` for other files."""
    encoded_df = spark.read.csv(
        folder, schema=ddl("ledger_entries"), mode="FAILFAST", **_CSV_OPTIONS
    )
    return encoded_df.withColumns(
        {name: csv_cells.decode_cell(F.col(name)) for name in _TEXT_COLUMNS}
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the physical lines of a directory of exports as `file_id` (a hash of the path), `line_no` and `raw_line`.

    Large files are read in parallel blocks, so a line's number is its position within its block plus the line counts
    of the file's preceding blocks.
    """
    raw_df = spark.read.text(folder).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").cast("binary").alias("raw_line"),
    )
    lines_df = stage(raw_df, "csv-lines")
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        lines_df.groupBy("file_id", "block")
        .agg(F.count("*").alias("size"), F.min("position").alias("first"))
        .select(
            "file_id",
            "block",
            (
                zero_if_null(F.sum("size").over(preceding_window)) - F.col("first") + 1
            ).alias("shift"),
        )
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return lines_df.join(offsets_df, ["file_id", "block"]).select(
        "file_id", line_no, "raw_line"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse raw lines into typed ledger rows, skipping empty lines and the first line of each file.

    No row is rejected: missing and invalid fields become null and extra fields are dropped. The diagnostic columns
    `line_text`, `field_count`, `bad_date` and `bad_amount` add no cost unless they are selected.
    """
    data_lines_df = lines_df.filter(
        (F.col("line_no") != 1) & (F.length("raw_line") > 0)
    )
    fields = F.col("fields")
    fields_df = (
        data_lines_df.withColumn("line_text", csv_cells.decode_line(F.col("raw_line")))
        .withColumn("fields", csv_cells.split_fields(F.col("line_text")))
        .withColumns(
            {
                name: csv_cells.unquote_field(F.get(fields, index))
                for index, name in enumerate(LEDGER_COLUMNS)
            }
        )
        .withColumnsRenamed({"entry_date": "date_cell", "amount": "amount_cell"})
    )
    typed_df = fields_df.withColumns(
        {
            "entry_date": csv_cells.parse_date(F.col("date_cell")),
            "amount": csv_cells.parse_number(F.col("amount_cell")),
        }
    )
    return typed_df.select(
        "file_id",
        "line_no",
        *LEDGER_COLUMNS,
        F.size(fields).alias("field_count"),
        (F.isnotnull("date_cell") & F.isnull("entry_date")).alias("bad_date"),
        (F.isnotnull("amount_cell") & F.isnull("amount")).alias("bad_amount"),
        "line_text",
    )
