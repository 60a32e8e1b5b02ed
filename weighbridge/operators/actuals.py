"""Deliveries and fees in one shape, and their totals per leaf."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.dates import month_key, within
from weighbridge.operators.rule_matching import CONDITION_COLUMNS
from weighbridge.operators.rules import RuleSet
from weighbridge.period import DateRange, shift_month
from weighbridge.sources.schemas import MEMBER_COLUMNS


class SourceColumns(NamedTuple):
    """What a table of actuals calls its id and its quantity."""

    row_id: str
    quantity: str


ACTUAL_SOURCES = {
    "deliveries": SourceColumns("delivery_id", "tons"),
    "fees": SourceColumns("fee_id", "units"),
}


def row_date(table: str) -> Column:
    """The date of a row: a fee's submission date, or the first of a delivery's reported month if that is valid."""
    return (
        month_key("report_year", "report_month")
        if table == "deliveries"
        else F.col("submission_date")
    )


def dated_deliveries(deliveries: DataFrame, span: DateRange) -> DataFrame:
    """The deliveries dated within the span, with that date as `month_start`."""
    return deliveries.filter(_reported_within(span)).withColumn(
        "month_start", row_date("deliveries")
    )


def source_rows(
    tables: Mapping[str, DataFrame],
    span: DateRange | None = None,
    more: Sequence[str] = (),
) -> DataFrame:
    """The rows of deliveries, fees or both, optionally only those dated within a span.

    The columns are `source_table`, `row_id`, `entry_date`, `quantity`, `received_at` and all that rules can test,
    null where a table lacks them, and `more` columns that all tables have. Dates are never truncated.
    """
    return reduce(
        DataFrame.unionByName,
        [_to_common_schema(table, rows, span, more) for table, rows in tables.items()],
    )


def posting_date(not_before: date) -> Column:
    """The first day whose ledger has a source row: it has been received by then, and its month has closed."""
    return F.greatest(
        F.greatest(F.col("received_at").cast("date"), F.last_day("entry_date")) + 1,
        F.lit(not_before),
    )


def aggregate_actuals(
    rows: DataFrame,
    rules: RuleSet,
    by: Sequence[str] = ("entry_date",),
    levels: Sequence[str] = MEMBER_COLUMNS,
) -> DataFrame:
    """`amount` and `source_rows` per value of the rows' own columns `by` and of the `levels` that rules decide."""
    # This filter is constant for each table, so a table without rules isn't scanned at all.
    ruled = rows.filter(F.col("source_table").isin(rules.source_tables))
    partial = rules.totals(
        ruled, by, F.sum("quantity").alias("amount"), F.count("*").alias("source_rows")
    )
    return merge_totals(rules.place(partial), [*by, *levels])


def merge_totals(totals: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """Merge partial totals of actuals that share their keys."""
    return totals.groupBy(*keys).agg(
        F.sum("amount").alias("amount"),
        F.sum("source_rows").alias("source_rows"),
        *more,
    )


def _to_common_schema(
    table: str, rows: DataFrame, span: DateRange | None, more: Sequence[str]
) -> DataFrame:
    row_id, quantity = ACTUAL_SOURCES[table]
    if span:
        rows = rows.filter(
            _reported_within(span)
            if table == "deliveries"
            else within(row_date(table), span)
        )
    tested = [
        name if name in rows.columns else f"CAST(NULL AS STRING) AS {name}"
        for name in CONDITION_COLUMNS
    ]
    return rows.withColumn("entry_date", row_date(table)).selectExpr(
        f"'{table}' AS source_table",
        f"{row_id} AS row_id",
        "entry_date",
        f"{quantity} AS quantity",
        "received_at",
        *tested,
        *more,
    )


def _reported_within(span: DateRange) -> Column:
    """The date test on the stored year and month, because Parquet can't skip row groups by a computed date."""
    first = shift_month(span.first, int(span.first.day > 1))
    last = span.last
    return F.expr(
        f"""report_year BETWEEN {first.year} AND {last.year} AND report_month BETWEEN 1 AND 12
        AND (report_year > {first.year} OR report_month >= {first.month})
        AND (report_year < {last.year} OR report_month <= {last.month})"""
    )
