"""Audit reports for the nightly ledger: source row lineage, rule coverage, reconciliation and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.measures import zero_if_null, sum_where
from weighbridge.functions.text import fold
from weighbridge.inputs import read_csv_rows, read_rules, read_source_rows
from weighbridge.operators.actuals import aggregate_actuals
from weighbridge.operators.forecasts import is_in_window, with_effective_windows
from weighbridge.operators.joins import null_safe_join
from weighbridge.operators.rollups import sum_columns
from weighbridge.period import DEFAULT_PERIOD, Period
from weighbridge.sources.ledger_csv import HEADER
from weighbridge.sources.schemas import MEMBER_COLUMNS
from weighbridge.sources.scratch import stage
from weighbridge.sources.tables import Sources, read_table

_ROW_KEY = ("row_id", "source_table")


def actuals_lineage(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Trace ledger actuals to their source deliveries and fees and the rules that classified them.

    Returns one row per source row and matching account. `id_rule` is the rule that assigned the series id, and rows
    flagged `in_ledger` sum to the ledger's actuals. No shuffle is needed with fewer than a few dozen rules.
    """
    classified = read_rules(spark, sources).classify(read_source_rows(spark, sources))
    in_ledger = F.coalesce(
        dates.within("entry_date", period.closed), F.lit(False)
    ).alias("in_ledger")
    return classified.select(
        "source_table",
        "row_id",
        "entry_date",
        *MEMBER_COLUMNS,
        "id_rule",
        "quantity",
        in_ledger,
    )


def rule_coverage(spark: SparkSession, sources: Sources) -> DataFrame:
    """Count matches per rule to identify unused or overly broad rules.

    Returns one row per rule, including unused rules. Each rule is evaluated on the rows that pass its account's
    filter, regardless of date, and wins if no earlier rule with the same `decides` value matches.
    """
    rules = read_rules(spark, sources)
    rule_definitions = read_table(spark, sources, "series_rules").select(
        "rule_id", "account", "decides"
    )
    totals = rules.totals(
        read_source_rows(spark, sources),
        [],
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("quantity"),
    )
    precedence_window = Window.partitionBy(
        *rules.signature_columns, "account", "decides"
    )
    match_counts = (
        rules.matches(totals)
        .join(rule_definitions, "rule_id")
        .withColumn(
            "wins", F.col("rule_id") == F.min("rule_id").over(precedence_window)
        )
        .groupBy("rule_id")
        .agg(
            F.sum("row_count").alias("matched_rows"),
            sum_where("wins", "row_count").alias("won_rows"),
            sum_where("wins", "quantity").alias("won_quantity"),
        )
    )
    return rule_definitions.join(match_counts, "rule_id", "left").fillna(
        0, ["matched_rows", "won_rows"]
    )


def classification_conflicts(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find entities with rows whose assigned series id or labels have no match in `code_map`.

    Returns one row per id, path and entity in the closed months. `reason` is 'no_id', 'unknown_id' (the id is missing
    from `code_map`) or 'label_mismatch'. These conflicts make an id unusable as a key downstream.
    """
    rules = read_rules(spark, sources)
    code_map = read_table(spark, sources, "code_map")
    totals = rules.totals(
        read_source_rows(spark, sources, period.closed),
        [fold("entity").alias("entity_key")],
        F.count("*").alias("source_rows"),
        F.sum("quantity").alias("quantity"),
        F.min("entry_date").alias("first_date"),
        F.max("entry_date").alias("last_date"),
    )
    is_known_id = F.col("series_id").isin(code_map.select("series_id"))
    reason = (
        F.when(F.isnull("series_id"), "no_id")
        .when(is_known_id, "label_mismatch")
        .otherwise("unknown_id")
    )
    return (
        rules.place(totals)
        .join(code_map, list(MEMBER_COLUMNS), "left_anti")
        .withColumn("reason", reason)
        .groupBy(*MEMBER_COLUMNS, "entity_key", "reason")
        .agg(
            *sum_columns("source_rows", "quantity"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def ledger_reconciliation(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile source rows to the ledger by processing outcome.

    Returns one row per source table and `fate`, which is either 'posted' or the first filter that dropped the rows.
    `ledger_amount` counts a posted value once for each account or leaf it maps to.
    """
    outcomes = _classify_actual_outcomes(spark, sources, period).unionByName(
        _classify_forecast_outcomes(spark, sources)
    )
    posted_amount = sum_where(
        F.col("fate") == "posted", F.col("quantity") * F.col("postings")
    )
    return outcomes.groupBy("source_table", "fate").agg(
        *sum_columns("source_rows", "quantity"), posted_amount.alias("ledger_amount")
    )


def ledger_csv_faults(
    spark: SparkSession, sources: Sources, csv_folder: str | None = None
) -> DataFrame:
    """Find malformed CSV lines that would silently lose data on import.

    Returns one row per data line that does not have exactly seven fields or has an unparseable date or amount. Reads
    from `csv_folder` if given, otherwise from `ledger_lines`.
    """
    lines = read_csv_rows(spark, sources, csv_folder)
    is_malformed = (
        (F.col("field_count") != len(HEADER)) | F.col("bad_date") | F.col("bad_amount")
    )
    error_record = F.struct(
        "file_id", "line_no", "field_count", "bad_date", "bad_amount", "line_text"
    )
    # Avoid a filter here: predicate pushdown would repeat the parsing for each term of the condition.
    return lines.select(F.inline(F.when(is_malformed, F.array(error_record))))


def resent_rows_impact(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Measure how much superseded and duplicate rows overstate the ledger's actuals.

    Returns one row per account and fiscal year. A row is surplus if its id was received again later (regardless of
    the later row's entry date) or if it is an exact duplicate beyond the first occurrence.
    """
    rules = read_rules(spark, sources)
    source_rows = read_source_rows(spark, sources, period.closed)
    # Only the latest rows of a repeated id can count as exact duplicates, so only those are grouped by all columns.
    flagged = null_safe_join(
        source_rows, _find_duplicate_ids(read_source_rows(spark, sources)), _ROW_KEY
    ).withColumns(
        {
            "is_superseded": F.col("received_at") < F.col("last_received_at"),
            "copy_of": F.when(
                F.col("received_at") == F.col("last_received_at"),
                F.struct(*source_rows.columns),
            ),
        }
    )
    totals = rules.totals(
        flagged,
        [
            dates.fiscal_year("entry_date").alias("fiscal_year"),
            "is_superseded",
            "copy_of",
        ],
        F.count("*").alias("source_rows"),
        F.sum("quantity").alias("ledger_amount"),
    )

    is_superseded = F.col("is_superseded")
    row_count = F.col("source_rows")
    amount = F.col("ledger_amount")
    has_duplicates = F.isnotnull("copy_of") & (row_count > 1)
    row_quantity = F.col("copy_of.quantity")
    impact_columns = {
        "surplus_rows": F.when(is_superseded, row_count)
        .when(has_duplicates, row_count - 1)
        .otherwise(0),
        "surplus_amount": F.when(is_superseded, amount).when(
            has_duplicates, row_quantity * (row_count - 1)
        ),
        "net_amount": F.when(is_superseded, None)
        .when(has_duplicates, row_quantity)
        .otherwise(amount),
    }
    return (
        rules.place(totals.withColumns(impact_columns))
        .groupBy("account", "fiscal_year")
        .agg(
            *sum_columns(
                "source_rows",
                "surplus_rows",
                "ledger_amount",
                "surplus_amount",
                "net_amount",
            )
        )
    )


def ledger_restatement_history(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build the version history of closed-month totals as late-arriving rows restate them in nightly runs.

    Returns one row per account, series id, month and version. A source row is included from the day after receipt,
    once its month has closed. Each version is valid from `valid_from` until `valid_to` (null for the current version).
    """
    month_start = dates.month_start("entry_date")
    valid_from = F.greatest(
        F.date_add(F.col("received_at").cast("date"), 1), F.add_months(month_start, 1)
    )
    source_rows = read_source_rows(spark, sources, period.closed)
    changes = aggregate_actuals(
        source_rows.withColumns({"month_start": month_start, "valid_from": valid_from}),
        read_rules(spark, sources),
        by=["month_start", "valid_from"],
        levels=["account", "series_id"],
    )
    key_columns = ["account", "series_id", "month_start"]
    version_window = Window.partitionBy(*key_columns).orderBy("valid_from")
    return changes.select(
        *key_columns,
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
        F.row_number().over(version_window).alias("version_no"),
        F.col("source_rows").alias("new_rows"),
        F.sum("amount").over(version_window).alias("amount"),
    )


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return the ids that occur more than once, materialized so Spark can use their size to choose a broadcast join."""
    id_counts = df.groupBy(*_ROW_KEY).agg(
        F.max("received_at").alias("last_received_at"), F.count("*").alias("versions")
    )
    return stage(
        id_counts.filter(F.col("versions") > 1).drop("versions"), "repeated-ids"
    )


def _classify_actual_outcomes(
    spark: SparkSession, sources: Sources, period: Period
) -> DataFrame:
    rules = read_rules(spark, sources)
    entry_date = F.col("entry_date")
    totals = rules.totals(
        read_source_rows(spark, sources),
        ["source_table", "entry_date"],
        F.count("*").alias("source_rows"),
        F.sum("quantity").alias("quantity"),
    )
    outcome = (
        F.when(entry_date.isNull(), "undated")
        .when(entry_date < period.first_actual, "before_floor")
        .when(entry_date >= period.open_month, "not_closed")
        .when(F.col("postings") == 0, "no_account")
        .otherwise("posted")
    )
    totals_with_postings = totals.withColumn("postings", rules.account_count())
    return totals_with_postings.select(
        "source_table", outcome.alias("fate"), "source_rows", "quantity", "postings"
    )


def _classify_forecast_outcomes(spark: SparkSession, sources: Sources) -> DataFrame:
    vintages = with_effective_windows(
        read_table(spark, sources, "vintages")
    ).withColumn("is_known", F.lit(True))
    leaf_counts = (
        read_table(spark, sources, "code_map")
        .groupBy("source_code")
        .agg(F.count("*").alias("postings"))
    )
    outcome = (
        F.when(F.isnull("is_known"), "unknown_vintage")
        .when(F.isnull("window_start"), "no_window")
        .when(F.isnull("forecast_date"), "undated")
        .when(~is_in_window(), "outside_window")
        .when(F.isnull("postings"), "unmapped")
        .otherwise("posted")
    )
    return (
        read_table(spark, sources, "forecasts")
        .join(vintages, "vintage_id", "left")
        .join(leaf_counts, "source_code", "left")
        .select(
            F.lit("forecasts").alias("source_table"),
            outcome.alias("fate"),
            F.lit(1).alias("source_rows"),
            F.col("series_value").alias("quantity"),
            zero_if_null("postings").alias("postings"),
        )
    )
