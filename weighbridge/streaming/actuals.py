"""Incrementally update totals per leaf series as deliveries and fees arrive.

No watermark is used, because late records must always be counted. The stored totals are the only state: each
micro-batch is classified as in the nightly run and merged into them, so rules can be changed between restarts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.measures import ACTUAL, forecast_variance
from weighbridge.inputs import read_forecast_entries, read_rules
from weighbridge.operators.actuals import (
    ACTUAL_SOURCES,
    aggregate_actuals,
    merge_totals,
    source_rows,
)
from weighbridge.operators.ledger import filter_closed_months
from weighbridge.period import DEFAULT_PERIOD, Period, DateRange
from weighbridge.sources.schemas import MEMBER_COLUMNS, ddl
from weighbridge.sources.scratch import stage
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Sources, make_new_file_validator, stream_table
from weighbridge.streaming.sinks import (
    AVAILABLE_NOW,
    TriggerConfig,
    write_stream_to_table,
)

_ACTUALS_SCHEMA = f"{ddl('ledger_entries')}, source_rows bigint"
_ATTAINMENT_SCHEMA = """account string, series_id string, month_start date, ac double, fc double, attainment double,
    status string, last_received_at timestamp_ntz"""
_LEAF_MONTH_KEYS = ["account", "series_id", "month_start"]


def stream_actuals_ledger(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Merge incoming deliveries and fees into the stored actuals ledger.

    The `actuals` table has one row per date, series id and path. Open and future months are stored but excluded from
    the result, so they appear as soon as they close.
    """
    rules = read_rules(spark, sources)
    streams = {
        table: stream_table(spark, sources, table, pace.files_per_batch)
        for table in ACTUAL_SOURCES
    }

    def merge_batch(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        batch_totals_df = aggregate_actuals(batch_df, rules).withColumn(
            "scenario", F.lit(ACTUAL)
        )
        return merge_totals(
            batch_totals_df.unionByName(existing_df),
            ["scenario", "entry_date", *MEMBER_COLUMNS],
        )

    df = source_rows(streams, DateRange(period.first_actual, date.max))
    validate = make_new_file_validator(spark, sources, *ACTUAL_SOURCES)
    actuals_df = write_stream_to_table(
        df,
        Store(spark, target),
        "actuals",
        _ACTUALS_SCHEMA,
        merge_batch,
        pace,
        validate,
    )
    return filter_closed_months(actuals_df, period).drop("scenario")


def stream_forecast_attainment(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track incoming deliveries against the monthly forecast for each leaf series.

    The `attainment` table has one row per account, series id and month, with `status` 'over', 'within' or
    'no_forecast'. The result includes months through the open month. Forecasts are read once at startup.
    """
    rules = read_rules(spark, sources)
    entries_df = read_forecast_entries(spark, sources).withColumn(
        "month_start", dates.month_start("entry_date")
    )
    forecasts_df = stage(
        entries_df.groupBy(*_LEAF_MONTH_KEYS).agg(F.sum("amount").alias("fc")),
        "forecasts",
    )

    agg_exprs = [
        F.sum("ac").alias("ac"),
        F.max("last_received_at").alias("last_received_at"),
    ]
    status = (
        F.when(F.isnull("fc"), "no_forecast")
        .when(forecast_variance() > 0, "over")
        .otherwise("within")
    )

    def merge_batch(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        batch_totals_df = rules.place(
            rules.totals(batch_df, ["month_start"], *agg_exprs)
        )
        return (
            batch_totals_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*_LEAF_MONTH_KEYS)
            .agg(*agg_exprs)
            .join(forecasts_df, _LEAF_MONTH_KEYS, "left")
            .withColumns({"attainment": F.try_divide("ac", "fc"), "status": status})
            .select(*existing_df.columns)
        )

    deliveries_df = stream_table(spark, sources, "deliveries", pace.files_per_batch)
    df = source_rows(
        {"deliveries": deliveries_df}, DateRange(period.first_actual, date.max)
    ).withColumnsRenamed(
        {
            "entry_date": "month_start",
            "quantity": "ac",
            "received_at": "last_received_at",
        }
    )
    validate = make_new_file_validator(spark, sources, "deliveries")
    attainment_df = write_stream_to_table(
        df,
        Store(spark, target),
        "attainment",
        _ATTAINMENT_SCHEMA,
        merge_batch,
        pace,
        validate,
    )
    return attainment_df.filter(F.col("month_start") <= period.open_month)
