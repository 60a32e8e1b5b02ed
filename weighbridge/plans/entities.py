"""Entity-level and cross-account reports on the haulers and stations that contribute to the ledger.

Entities are identified by `entity_key`: the lowercased entity name with trailing spaces removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.measures import (
    AMOUNT_DECIMALS,
    is_actual,
    is_forecast,
    zero_if_null,
    sum_where,
)
from weighbridge.functions.text import fold
from weighbridge.inputs import build_ledger, read_rules, read_source_rows
from weighbridge.operators.actuals import dated_deliveries
from weighbridge.operators.joins import null_safe_join, with_year_totals
from weighbridge.operators.ranking import with_running_totals
from weighbridge.operators.rollups import month_range_window, sum_columns
from weighbridge.period import DEFAULT_PERIOD, Period, DateRange, shift_month
from weighbridge.sources.tables import Sources, read_table

# Normalized names of the materials that count as generated waste, and of the rate type at which that waste is taxed.
WET_MATERIALS = ("wet msw",)
DRY_MATERIALS = ("dry msw", "dry residual")
TAXED_RATE = "full et"

# The accounts of the public stations, and their group in the allocation account.
TONNAGE_ACCOUNT = "Metro Tonnage"
LOADS_ACCOUNT = "Metro Loads"
ALLOCATION_ACCOUNT = "Wet Allocation"
PUBLIC_GROUP = "Metro"

# Number of consecutive reported months after which an entity counts as a regular reporter.
MIN_CONSECUTIVE_MONTHS = 3


def entity_drill_through(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Break down each leaf series' actuals by hauler or station, with the year-over-year variance.

    Returns one row per account, series ID, entity and fiscal year, covering closed months only. `leaf_share` is the
    entity's share of the leaf's actuals.
    """
    rules = read_rules(spark, sources)
    source_rows = read_source_rows(spark, sources, period.closed)
    group_cols = [
        fold("entity").alias("entity_key"),
        dates.fiscal_year("entry_date").alias("fiscal_year"),
    ]
    mapped_totals = rules.place(
        rules.totals(source_rows, group_cols, F.sum("quantity").alias("amount"))
    )

    # Duplicate each total into the next fiscal year, where it serves as the prior-year value.
    entity_keys = ["account", "series_id", "entity_key"]
    offset = F.col("years_ahead")
    entity_totals = (
        mapped_totals.withColumn("years_ahead", F.explode(F.lit([0, 1])))
        .groupBy(*entity_keys, (F.col("fiscal_year") + offset).alias("fiscal_year"))
        .agg(
            sum_where(offset == 0).alias("ac"),
            sum_where(offset == 1).alias("py"),
            (F.min(offset) == 0).alias("occurs"),
        )
        .filter("occurs")
    )
    leaf_year_keys = ["account", "series_id", "fiscal_year"]
    leaf_totals = mapped_totals.groupBy(*leaf_year_keys).agg(
        F.sum("amount").alias("leaf_ac")
    )
    return (
        null_safe_join(
            entity_totals,
            F.broadcast(leaf_totals) if rules.has_fixed_ids else leaf_totals,
            leaf_year_keys,
        )
        .withColumns(
            {
                "var_py": F.col("ac") - F.col("py"),
                "leaf_share": F.try_divide("ac", "leaf_ac"),
            }
        )
        .select(*entity_keys, "fiscal_year", "ac", "py", "var_py", "leaf_share")
    )


def waste_generation_concentration(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Rank entities by wet and dry tonnage to show how concentrated waste generation is.

    Returns one row per fiscal year and entity with positive tonnage, ranked in descending order. `cumulative_share` is
    the share of the year's tonnage delivered by the entity and all those ranked above it.
    """
    material = fold("material")
    is_wet = material.isin(*WET_MATERIALS)
    is_dry = material.isin(*DRY_MATERIALS)
    entity_totals = (
        dated_deliveries(read_table(spark, sources, "deliveries"), period.closed)
        .filter(
            F.isnotnull("entity")
            & F.isnotnull("tons")
            & material.isin(*WET_MATERIALS, *DRY_MATERIALS)
        )
        .groupBy(
            dates.fiscal_year("month_start").alias("fiscal_year"),
            fold("entity").alias("entity_key"),
        )
        .agg(
            zero_if_null(sum_where(is_wet, "tons")).alias("wet_tons"),
            zero_if_null(sum_where(is_dry, "tons")).alias("dry_tons"),
        )
        .withColumn(
            "total_tons",
            F.round(F.col("wet_tons") + F.col("dry_tons"), AMOUNT_DECIMALS),
        )
        .filter(F.col("total_tons") > 0)
    )
    ranked = with_running_totals(
        with_year_totals(entity_totals, year_tons=F.sum("total_tons")),
        ["fiscal_year"],
        [F.col("total_tons").desc(), "entity_key"],
        entity_rank=F.lit(1),
        tons_so_far=F.col("total_tons"),
    )
    cumulative_share = (F.col("tons_so_far") / F.col("year_tons")).alias(
        "cumulative_share"
    )
    return ranked.select(*entity_totals.columns, "entity_rank", cumulative_share)


def taxed_tonnage_reconciliation(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile each entity's delivered tonnage with its taxed tonnage.

    Returns one row per entity and closed month with wet or dry deliveries or full-rate fees. `gap_tons` is delivered
    minus taxed tonnage. `running_gap` is its running total, which shows whether later months offset the difference.
    """
    is_delivery = F.col("source_table") == "deliveries"
    presence = (
        F.when(F.min(is_delivery), "deliveries_only")
        .when(F.max(is_delivery), "both")
        .otherwise("fees_only")
    )
    running_window = Window.partitionBy("entity_key").orderBy("month_start")
    return (
        read_source_rows(spark, sources, period.closed)
        .filter(
            fold("material").isin(*WET_MATERIALS, *DRY_MATERIALS)
            | (fold("rate_type") == TAXED_RATE)
        )
        .groupBy(
            fold("entity").alias("entity_key"),
            dates.month_start("entry_date").alias("month_start"),
        )
        .agg(
            presence.alias("presence"),
            sum_where(is_delivery, "quantity").alias("delivered_tons"),
            sum_where(~is_delivery, "quantity").alias("taxed_tons"),
        )
        .withColumn(
            "gap_tons", zero_if_null("delivered_tons") - zero_if_null("taxed_tons")
        )
        .withColumn("running_gap", F.sum("gap_tons").over(running_window))
    )


def station_tons_per_load(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the actual and forecast average load weight at each public station.

    Returns one row per scenario, station and month, dividing the tonnage account by the loads account.
    """
    return (
        build_ledger(
            spark,
            sources,
            period,
            accounts=[TONNAGE_ACCOUNT, LOADS_ACCOUNT],
            tables=["fees"],
        )
        .groupBy(
            "scenario",
            "group_name",
            dates.month_start("entry_date").alias("month_start"),
        )
        .agg(
            sum_where(F.col("account") == TONNAGE_ACCOUNT).alias("tons"),
            sum_where(F.col("account") == LOADS_ACCOUNT).alias("loads"),
        )
        .withColumn("tons_per_load", F.try_divide("tons", "loads"))
    )


def wet_allocation_share(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compare the public stations' actual and forecast shares of the district's wet waste.

    Returns one row per month with calendar year-to-date values. Actual columns are null from the open month onward.
    """
    is_public = F.col("group_name") == PUBLIC_GROUP
    monthly = (
        build_ledger(
            spark, sources, period, accounts=[ALLOCATION_ACCOUNT], tables=["deliveries"]
        )
        .groupBy(dates.month_start("entry_date").alias("month_start"))
        .agg(
            sum_where(is_actual()).alias("ac"),
            sum_where(is_forecast()).alias("fc"),
            sum_where(is_actual() & is_public).alias("public_ac"),
            sum_where(is_forecast() & is_public).alias("public_fc"),
        )
    )
    ytd_window = Window.partitionBy(F.year("month_start")).orderBy("month_start")
    ytd = monthly.withColumns(
        {
            name: F.sum(name).over(ytd_window)
            for name in ("ac", "fc", "public_ac", "public_fc")
        }
    )
    closed_ac = F.when(F.col("month_start") < period.open_month, F.col("ac"))
    return ytd.select(
        "month_start",
        closed_ac.alias("ac_ytd"),
        F.col("fc").alias("fc_ytd"),
        F.try_divide("public_ac", closed_ac).alias("ac_metro_share"),
        F.try_divide("public_fc", "fc").alias("fc_metro_share"),
    )


def missing_entity_reports(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find entities with no deliveries in a closed month despite reporting in each of the previous three.

    Returns one row per entity and missing month. `expected_tons` is the mean of those three months, and
    `resumed_month` is the next month in which the entity reported.
    """
    date_range = DateRange(
        shift_month(period.first_actual, -MIN_CONSECUTIVE_MONTHS), period.open_month
    )
    reported = (
        dated_deliveries(read_table(spark, sources, "deliveries"), date_range)
        .filter(F.isnotnull("entity"))
        .groupBy(fold("entity").alias("entity_key"), "month_start")
        .agg(*sum_columns("tons"))
    )
    entity_window = month_range_window("entity_key")
    trailing_window = entity_window.rangeBetween(1 - MIN_CONSECUTIVE_MONTHS, 0)
    expected = reported.select(
        "entity_key",
        F.add_months("month_start", 1).alias("due_month"),
        (F.sum("tons").over(trailing_window) / MIN_CONSECUTIVE_MONTHS).alias(
            "expected_tons"
        ),
        F.lead("month_start").over(entity_window).alias("resumed_month"),
        (F.count("*").over(trailing_window) == MIN_CONSECUTIVE_MONTHS).alias(
            "is_regular"
        ),
    )
    is_missing = ~F.col("resumed_month").eqNullSafe(F.col("due_month")) & dates.within(
        "due_month", period.closed
    )
    return expected.filter(F.col("is_regular") & is_missing).select(
        "entity_key",
        F.col("due_month").alias("month_start"),
        "expected_tons",
        "resumed_month",
    )
