"""Apply streaming delivery corrections to monthly tonnage totals.

One table stores the latest version of each delivery, partitioned into slices by id range, and a second stores the
totals per slice. Each micro-batch rewrites the affected slices and recomputes their totals. Old values are never
subtracted, so even a very large incorrect value leaves no floating-point error once it is corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.text import fold
from weighbridge.operators.rollups import sum_columns
from weighbridge.operators.upsert import ROWS_PER_SLICE, merge_by_id
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Sources, make_new_file_validator, stream_table
from weighbridge.streaming.sinks import (
    AVAILABLE_NOW,
    TriggerConfig,
    write_stream_to_table,
)

# Deduplication keeps the version of a delivery that sorts highest by these columns; nulls sort lowest.
PRECEDENCE_COLUMNS = ("received_at", "tons", "report_year", "report_month", "material")

VERSIONS_TABLE = "delivery_versions"
SLICE_TOTALS_TABLE = "slice_totals"

_TOTALS_SCHEMA = "month_start date, material_key string, delivery_count bigint, tons double, corrected_count bigint"


def stream_corrected_tonnage(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Maintain total tons per month and material, counting only the latest version of each delivery.

    Updates and duplicates may arrive out of order and arbitrarily late. `corrected_count` is the number of deliveries
    reported with more than one weight. A late correction rewrites about `rows_per_slice` rows.
    """
    store = Store(spark, target)

    def upsert_batch(batch_df: DataFrame, _existing_df: DataFrame) -> DataFrame:
        is_rewritten = F.col("id_slice").isin(
            merge_by_id(
                store, VERSIONS_TABLE, batch_df, _deduplicate_deliveries, rows_per_slice
            )
        )
        totals_df = _aggregate_by_slice(store.read(VERSIONS_TABLE).filter(is_rewritten))
        if SLICE_TOTALS_TABLE in store:
            totals_df = totals_df.unionByName(
                store.read(SLICE_TOTALS_TABLE).filter(~is_rewritten)
            )
        store.write(SLICE_TOTALS_TABLE, totals_df)
        monthly_groups = store.read(SLICE_TOTALS_TABLE).groupBy(
            "month_start", "material_key"
        )
        return monthly_groups.agg(
            *sum_columns("delivery_count", "tons", "corrected_count")
        )

    deliveries_df = stream_table(spark, sources, "deliveries", pace.files_per_batch)
    versions_df = deliveries_df.select(
        "delivery_id", *PRECEDENCE_COLUMNS, F.lit(False).alias("is_corrected")
    )
    validate = make_new_file_validator(spark, sources, "deliveries")
    return write_stream_to_table(
        versions_df,
        store,
        "corrected_tonnage",
        _TOTALS_SCHEMA,
        upsert_batch,
        pace,
        validate,
    )


def _deduplicate_deliveries(versions: DataFrame) -> DataFrame:
    """Return the latest version of each delivery.

    `is_corrected` is set if any version was already flagged or if `tons` differs between versions (null-safe).
    """
    is_corrected = F.max("is_corrected") | (
        F.min(F.struct("tons")) != F.max(F.struct("tons"))
    )
    return (
        versions.groupBy("delivery_id")
        .agg(
            F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("winner"),
            is_corrected.alias("is_corrected"),
        )
        .select("delivery_id", "winner.*", "is_corrected")
    )


def _aggregate_by_slice(latest_df: DataFrame) -> DataFrame:
    month_start = dates.month_key("report_year", "report_month").alias("month_start")
    return latest_df.groupBy(
        "id_slice", month_start, fold("material").alias("material_key")
    ).agg(
        F.count("*").alias("delivery_count"),
        *sum_columns("tons"),
        F.count_if("is_corrected").alias("corrected_count"),
    )
