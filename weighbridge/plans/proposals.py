"""What-if reports: the impact of proposed rules, and the allocation of forecasts to reporting entities."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.measures import AMOUNT_DECIMALS, sum_where
from weighbridge.functions.text import fold
from weighbridge.inputs import read_forecast_entries, read_rules, read_source_rows
from weighbridge.operators.rollups import sum_columns
from weighbridge.operators.rule_matching import DECISIONS
from weighbridge.operators.rules import RuleSet
from weighbridge.period import DEFAULT_PERIOD, Period, DateRange, shift_month
from weighbridge.sources.scratch import stage
from weighbridge.sources.tables import Sources

_RULE_TABLES = {"old": "series_rules", "new": "proposed_rules"}
_LEAF_KEYS = ["account", "series_id"]


def rule_change_impact(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Report the amounts that the proposed rules would add to, drop from or move within each account.

    Returns one row per account, closed month and differing pair of old and new assignments (series ID and labels).
    `change_type` is 'added', 'dropped', 'moved' (to another ID) or 'relabelled'. Both rule sets are evaluated in a
    single scan of the sources.
    """
    combined_rules = RuleSet(
        replace(rule, account=version + rule.account)
        for version, table in _RULE_TABLES.items()
        for rule in read_rules(spark, sources, table).rules
    )
    month_start = dates.month_start("entry_date").alias("month_start")
    aggs = [F.count("*").alias("source_rows"), F.sum("quantity").alias("amount")]
    totals = combined_rules.totals(
        read_source_rows(spark, sources, period.closed), [month_start], *aggs
    )

    # Rows matching the same rules in both sets get the same assignments, so the signature pairs old and new leaves.
    leaf = F.struct(*DECISIONS)
    leaf_aggs = [
        F.max(F.when(F.col("account").startswith(version), leaf)).alias(version)
        for version in _RULE_TABLES
    ]
    paired = (
        combined_rules.place(
            totals.withColumn("signature", F.struct(*combined_rules.signature_columns))
        )
        .groupBy(
            "signature",
            "month_start",
            F.substr("account", F.lit(len("old") + 1)).alias("name"),
        )
        .agg(
            *leaf_aggs,
            F.first("source_rows").alias("source_rows"),
            F.first("amount").alias("amount"),
        )
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "dropped")
        .when(~F.col("old.series_id").eqNullSafe(F.col("new.series_id")), "moved")
        .otherwise("relabelled")
    )
    label_cols = [
        F.col(version)[name].alias(f"{version}_{name}")
        for version in _RULE_TABLES
        for name in DECISIONS
    ]
    return (
        paired.filter(~F.col("old").eqNullSafe(F.col("new")))
        .groupBy(
            F.col("name").alias("account"),
            "month_start",
            change_type.alias("change_type"),
            *label_cols,
        )
        .agg(*sum_columns("source_rows", "amount"))
    )


def entity_forecast_allocation(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Allocate each leaf series' forecast for the open fiscal year to entities, alongside their actuals to date.

    Returns one row per leaf, month and entity with a forecast or an actual. `share` is the entity's share of the leaf's
    positive prior-year actuals. If no entity has a share, the full forecast goes to a row flagged `unallocated`, so
    `fc` always sums to the leaf's forecast.
    """
    rules = read_rules(spark, sources)
    year = period.open_year()
    rows = read_source_rows(
        spark, sources, DateRange(period.prior_year().first, period.closed.last)
    )
    # Prior-year rows get a null month so they aggregate into a single total.
    month_start = F.when(
        F.col("entry_date") >= year.first, dates.month_start("entry_date")
    ).alias("month_start")
    totals = rules.totals(
        rows,
        [fold("entity").alias("entity_key"), month_start],
        F.sum("quantity").alias("amount"),
    )
    prior_year_total = F.round(sum_where(F.isnull("month_start")), AMOUNT_DECIMALS)
    entity_totals = stage(
        rules.place(totals)
        .filter(F.isnotnull("series_id"))
        .groupBy(*_LEAF_KEYS, "entity_key")
        .agg(
            F.when(prior_year_total > 0, prior_year_total).alias("base"),
            _sum_by_month(year).alias("actuals"),
        ),
        "entities",
    )

    forecasts = read_forecast_entries(spark, sources).filter(
        dates.within("entry_date", year)
    )
    leaf_totals = stage(
        forecasts.select(*_LEAF_KEYS, month_start, "amount")
        .unionByName(
            entity_totals.select(*_LEAF_KEYS, "base"), allowMissingColumns=True
        )
        .groupBy(*_LEAF_KEYS)
        .agg(F.sum("base").alias("leaf_base"), _sum_by_month(year).alias("forecasts")),
        "leaves",
    )

    allocated = entity_totals.join(leaf_totals, _LEAF_KEYS).withColumns(
        {"unallocated": F.lit(False), "share": F.col("base") / F.col("leaf_base")}
    )
    unallocated = leaf_totals.filter(F.isnull("leaf_base")).withColumn(
        "unallocated", F.lit(True)
    )
    return (
        allocated.unionByName(unallocated, allowMissingColumns=True)
        .select("*", F.posexplode("forecasts").alias("month", "forecast"))
        .select(
            *_LEAF_KEYS,
            F.add_months(F.lit(year.first), "month").alias("month_start"),
            "entity_key",
            "unallocated",
            "share",
            (
                F.col("forecast")
                * F.when(F.col("unallocated"), 1).otherwise(F.col("share"))
            ).alias("fc"),
            F.get("actuals", "month").alias("ac"),
        )
        .dropna(how="all", subset=["fc", "ac"])
    )


def _sum_by_month(year: DateRange) -> Column:
    return F.array(
        *[
            sum_where(F.col("month_start") == shift_month(year.first, offset))
            for offset in range(12)
        ]
    )
