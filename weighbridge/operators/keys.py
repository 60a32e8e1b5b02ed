"""Key integrity checks that must pass before a ledger is split into a star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions.measures import actual_date, sum_where
from weighbridge.operators.forecasts import get_governing_vintages
from weighbridge.operators.joins import null_safe_join
from weighbridge.sources.schemas import MEMBER_COLUMNS, PATH_COLUMNS
from weighbridge.sources.scratch import stage

# Violations that would drop or duplicate fact rows in the join to the series dimension.
BLOCKING_VIOLATIONS = ("null_id", "ambiguous_id")


def id_profiles(ledger: DataFrame) -> DataFrame:
    """Profile the ledger in one scan, returning a row per `series_id` for building a model's keys and dimensions.

    Each row has the id's minimum path, its `row_count`, and its `earliest`, `latest` and `last_actual` dates. If the
    id is not a valid key, the `reason` is 'null_id' or 'ambiguous_id'.
    """
    agg_funcs = {
        "row_count": F.sum,
        "earliest": F.min,
        "latest": F.max,
        "last_actual": F.max,
    }
    day = F.col("entry_date")
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    reason = F.when(F.isnull("series_id"), "null_id").when(
        F.count("*") > 1, "ambiguous_id"
    )
    return (
        ledger.withColumns(
            {
                "row_count": F.lit(1),
                "earliest": day,
                "latest": day,
                "last_actual": actual_date(),
            }
        )
        .groupBy(*MEMBER_COLUMNS)
        .agg(*aggregates)
        .groupBy("series_id")
        .agg(
            reason.alias("reason"),
            F.min(F.struct(*PATH_COLUMNS)).alias("path"),
            *aggregates,
        )
        .select("series_id", "path.*", "reason", *agg_funcs)
    )


def find_invalid_ids(ledger: DataFrame) -> DataFrame:
    """Return the `series_id` values that are not valid keys, with the `reason`."""
    return (
        id_profiles(ledger).filter(F.isnotnull("reason")).select("series_id", "reason")
    )


def find_key_violations(ledger: DataFrame) -> DataFrame:
    """Return one row per member (id and path) and `violation`, with `affected_rows` and a `blocking` flag.

    'null_id', 'ambiguous_id' (the id has multiple paths) and 'shared_path' (the path has multiple ids) affect all the
    member's rows. 'repeated_fact' affects rows with a duplicate scenario and date, and 'off_grain' affects rows not
    dated the first of the month.
    """
    fact_count = F.col("count")
    counts = (
        ledger.groupBy(*MEMBER_COLUMNS, "scenario", "entry_date")
        .count()
        .groupBy(*MEMBER_COLUMNS)
        .agg(
            F.sum(fact_count).alias("row_count"),
            sum_where(fact_count > 1, fact_count).alias("repeated_fact"),
            sum_where(F.dayofmonth("entry_date") != 1, fact_count).alias("off_grain"),
        )
    )
    counts = stage(counts, "members")
    members_with_id = counts.filter(F.isnotnull("series_id"))
    flagged = null_safe_join(
        counts,
        _find_duplicate_keys(members_with_id, ["series_id"], "is_ambiguous"),
        ["series_id"],
    )
    flagged = null_safe_join(
        flagged,
        _find_duplicate_keys(members_with_id, PATH_COLUMNS, "is_shared"),
        PATH_COLUMNS,
    )

    row_count = F.col("row_count")
    member_violations = {
        "null_id": F.when(F.isnull("series_id"), row_count),
        "ambiguous_id": F.when(F.col("is_ambiguous"), row_count),
        "shared_path": F.when(F.col("is_shared") & F.isnotnull("series_id"), row_count),
    }
    return (
        flagged.withColumns(member_violations)
        .unpivot(
            list(MEMBER_COLUMNS),
            [*member_violations, "repeated_fact", "off_grain"],
            "violation",
            "affected_rows",
        )
        .filter(F.isnotnull("affected_rows"))
        .select(
            "violation",
            *MEMBER_COLUMNS,
            "affected_rows",
            F.col("violation").isin(*BLOCKING_VIOLATIONS).alias("blocking"),
        )
    )


def with_overlap_count(vintages: DataFrame) -> DataFrame:
    """Return the governing vintages with `rival_count`: how many others contribute to the same fiscal year's totals."""
    return get_governing_vintages(vintages).withColumn(
        "rival_count", F.count("*").over(Window.partitionBy("fiscal_year")) - 1
    )


def _find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    return (
        df.groupBy(*keys).agg((F.count("*") > 1).alias(flag_column)).filter(flag_column)
    )
