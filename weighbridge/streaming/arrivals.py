"""Monitor incoming data: aggregate fee lines by received date and ingest lines from CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.measures import is_actual, is_forecast, sum_where
from weighbridge.functions.text import fold
from weighbridge.sources.ledger_csv import parse_lines
from weighbridge.sources.schemas import LEDGER_COLUMNS
from weighbridge.sources.scratch import make_scratch_path
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Sources, make_new_file_validator, stream_table
from weighbridge.streaming.sinks import (
    AVAILABLE_NOW,
    TriggerConfig,
    write_stream_to_table,
    run,
)


def stream_daily_intake(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily totals of incoming fee lines, with separate metrics for lines billed for an earlier month.

    The `daily_intake` table has one row per received date and rate type. Late records are always counted, so no
    watermark is used; the streaming state is no larger than the table.
    """
    is_restatement = F.col("submission_date") < dates.month_start(
        F.col("received_at").cast("date")
    )
    daily_df = (
        stream_table(spark, sources, "fees", pace.files_per_batch)
        .groupBy(
            F.window("received_at", "1 day").alias("received_day"),
            fold("rate_type").alias("rate_key"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.sum("units").alias("units"),
            F.count_if(F.isnull("submission_date")).alias("undated_lines"),
            F.count_if(is_restatement).alias("restating_lines"),
            sum_where(is_restatement, "units").alias("restating_units"),
            F.min(F.when(is_restatement, F.col("submission_date"))).alias(
                "oldest_restated"
            ),
        )
        .withColumn("received_day", F.col("received_day.start").cast("date"))
    )
    store = Store(spark, target)
    validate = make_new_file_validator(spark, sources, "fees")
    return write_stream_to_table(
        daily_df,
        store,
        "daily_intake",
        daily_df.schema.toDDL(),
        lambda df, _: df,
        pace,
        validate,
        "complete",
    )


def stream_csv_intake(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Parse incoming CSV lines into typed columns and append them to the `ledger` Parquet directory.

    Spark's file sink logs the files of each committed batch, so readers see every line exactly once. Returns a
    per-file summary of the stored rows for reconciliation with the sender. If an input file is missing a column, the
    stream fails with an error naming that file, and nothing from its batch is committed.
    """
    root = target or make_scratch_path(spark, "csv-intake")
    lines_df = _require_non_null_lines(
        stream_table(spark, sources, "ledger_lines", pace.files_per_batch)
    )
    parsed_df = parse_lines(lines_df).select("file_id", "line_no", *LEDGER_COLUMNS)
    run(
        parsed_df.writeStream.format("parquet").option("path", f"{root}/ledger"),
        f"{root}/_checkpoints/ledger",
        pace,
    )
    return (
        spark.read.schema(parsed_df.schema)
        .parquet(f"{root}/ledger")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("entry_date")).alias("undated_rows"),
            F.count_if(F.isnull("amount")).alias("unvalued_rows"),
            F.min("entry_date").alias("first_date"),
            F.max("entry_date").alias("last_date"),
            sum_where(is_actual()).alias("ac"),
            sum_where(is_forecast()).alias("fc"),
        )
    )


def _require_non_null_lines(lines_df: DataFrame) -> DataFrame:
    """Fail the query if any column is null.

    A file sink cannot validate footers between batches. Valid lines have no nulls, so a null means a missing column.
    """
    missing_col = F.coalesce(
        *[F.when(F.isnull(name), name) for name in lines_df.columns]
    )
    error_message = F.format_string(
        "ledger_lines: %s: %s is missing", F.input_file_name(), missing_col
    )
    return lines_df.filter(
        F.when(F.isnull(missing_col), True).otherwise(F.raise_error(error_message))
    )
