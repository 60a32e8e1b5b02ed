"""Statistics and estimates for incoming delivery lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.functions.measures import zero_if_null, sum_where
from weighbridge.functions.text import fold
from weighbridge.operators.actuals import dated_deliveries
from weighbridge.operators.joins import null_safe_join, with_year_totals
from weighbridge.operators.rollups import sum_columns
from weighbridge.period import CALENDAR, DEFAULT_PERIOD, Period, shift_month
from weighbridge.sources.tables import Sources, read_table

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
SKETCH_PRECISION = 14

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

FREQUENT_PERCENT = 1
NOWCAST_MONTHS = 12

# Pseudo-count for rate smoothing: the prior is weighted as this many observations.
PRIOR_WEIGHT = 2


def active_entities_approx(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the number of distinct entities that deliver each material.

    Returns one row per material and period at three grains: month, fiscal year and all closed months. Only monthly
    HyperLogLog sketches are shuffled; the coarser grains are computed by merging them.
    """
    monthly_sketches = (
        _read_closed_deliveries(spark, sources, period)
        .filter(F.isnotnull("entity"))
        .groupBy(fold("material").alias("material_key"), "month_start")
        .agg(
            F.count("*").alias("line_count"),
            # Hash the name first: sketches ignore empty strings, which are valid entity names here.
            F.hll_sketch_agg(F.xxhash64(fold("entity")), SKETCH_PRECISION).alias(
                "entities"
            ),
        )
    )
    period_start_by_grain = F.create_map(
        *(F.lit("month"), F.col("month_start")),
        *(F.lit("year"), dates.fiscal_year_start("month_start")),
        *(F.lit("all"), F.lit(period.first_actual)),
    )
    return (
        monthly_sketches.select(
            "*", F.explode(period_start_by_grain).alias("grain", "period_start")
        )
        .groupBy("material_key", "grain", "period_start")
        .agg(
            *sum_columns("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("entities")).alias("entity_count"),
        )
    )


def delivery_size_percentiles(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute percentiles of tons per delivery line to show typical sizes and help spot data entry errors.

    Returns one row per material and fiscal year, covering closed-month lines with positive tonnage. The percentiles
    are approximate; the count and the maximum are exact.
    """
    percentiles = F.percentile_approx(
        "tons", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        _read_closed_deliveries(spark, sources, period)
        .filter(F.col("tons") > 0)
        .groupBy(
            fold("material").alias("material_key"),
            dates.fiscal_year("month_start").alias("fiscal_year"),
        )
        .agg(
            F.count("*").alias("line_count"),
            *[percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)],
            F.max("tons").alias("max_tons"),
        )
    )


def frequent_reporters(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find entities that account for at least 1% of a fiscal year's delivery lines.

    The counts are exact. With partial aggregation, each task shuffles one row per entity and year, so the most frequent
    entities are the cheapest per line.
    """
    line_counts = (
        _read_closed_deliveries(spark, sources, period)
        .filter(F.isnotnull("entity"))
        .groupBy(
            dates.fiscal_year("month_start").alias("fiscal_year"),
            fold("entity").alias("entity_key"),
        )
        .agg(F.count("*").alias("line_estimate"))
    )
    return (
        with_year_totals(line_counts, year_lines=F.sum("line_estimate"))
        .filter(F.col("line_estimate") * 100 >= F.col("year_lines") * FREQUENT_PERCENT)
        .select("fiscal_year", "entity_key", "year_lines", "line_estimate")
    )


def origin_imputation(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate the probability that each delivery in the current calendar year originated in the district.

    Lines with no origin are excluded from the wet allocation. `probability` is the entity's in-district rate in prior
    years, smoothed towards the mean rate across entities. Unseen entities fall back to that mean, which weights all
    entities equally because a large station is not representative of a small hauler.
    """
    origin = fold("origin")
    deliveries = read_table(spark, sources, "deliveries").select(
        "delivery_id",
        "received_at",
        F.when(origin == "in-district", True)
        .when(origin == "out-of-district", False)
        .alias("in_district"),
        fold("entity").alias("entity_key"),
    )
    is_recent = F.col("received_at") >= period.open_year(CALENDAR).first
    historical_counts = (
        deliveries.filter(~is_recent)
        .groupBy("entity_key")
        .agg(
            F.count("in_district").alias("known"),
            F.count_if("in_district").alias("inside"),
        )
    )
    entity_rate = F.try_divide("inside", "known")
    prior_rate = historical_counts.agg(
        _smoothed_rate(F.sum(entity_rate), F.count(entity_rate), F.lit(0.5))
    ).scalar()
    probability = _smoothed_rate(F.col("inside"), F.col("known"), prior_rate).alias(
        "probability"
    )
    joined = null_safe_join(
        deliveries.filter(is_recent), historical_counts, ["entity_key"]
    )
    return joined.select("delivery_id", "received_at", "in_district", probability)


def late_tonnage_nowcast(
    spark: SparkSession, sources: Sources, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate final tonnage for the last twelve closed months, allowing for late-arriving lines.

    Returns one row per material and month. `completeness` is the share of the material's historical tonnage that had
    arrived by the month's current age, and `nowcast_tons` is the reported tonnage divided by that share.
    """
    received_date = F.col("received_at").cast("date")
    is_recent = F.col("month_start") >= shift_month(period.today, -NOWCAST_MONTHS)
    # One column holds the age of recent months and the arrival delay of older lines, so a running sum can compare them.
    age_days = _days_since_close(
        F.when(is_recent, period.today).otherwise(received_date)
    )
    tons_by_age = (
        _read_closed_deliveries(spark, sources, period)
        .filter(F.isnotnull("tons") & (F.col("received_at") < period.today))
        .groupBy(
            fold("material").alias("material_key"),
            F.when(is_recent, F.col("month_start")).alias("month_start"),
            age_days.alias("age_days"),
        )
        .agg(F.sum("tons").alias("reported_tons"))
    )
    historical_tons = sum_where(F.isnull("month_start"), "reported_tons")
    age_window = Window.partitionBy("material_key").orderBy("age_days")
    arrived_tons = historical_tons.over(
        age_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    final_tons = historical_tons.over(
        age_window.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        tons_by_age.withColumn(
            "completeness",
            F.when((arrived_tons > 0) & (final_tons > 0), arrived_tons / final_tons),
        )
        .filter(F.isnotnull("month_start"))
        .withColumn("nowcast_tons", F.try_divide("reported_tons", "completeness"))
    )


def _read_closed_deliveries(
    spark: SparkSession, sources: Sources, period: Period
) -> DataFrame:
    return dated_deliveries(read_table(spark, sources, "deliveries"), period.closed)


def _smoothed_rate(successes: Column, trials: Column, prior: Column) -> Column:
    return (zero_if_null(successes) + prior * PRIOR_WEIGHT) / (
        zero_if_null(trials) + PRIOR_WEIGHT
    )


def _days_since_close(date_col: Column) -> Column:
    return F.datediff(date_col, F.add_months("month_start", 1))
