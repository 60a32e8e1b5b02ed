"""Publish the reporting tables: the star schema, its key validation results, the calendar and the cube."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions import clock, dates
from weighbridge.functions.columns import alias_columns
from weighbridge.functions.measures import zero_if_null, sum_where
from weighbridge.inputs import (
    read_ledger_with_bounds,
    read_calendar_bounds,
    read_csv_rows,
    read_ledger,
    read_work_calendar,
)
from weighbridge.operators import star
from weighbridge.operators.calendar import CalendarOptions, full_calendar, whole_years
from weighbridge.operators.joins import null_safe_join
from weighbridge.operators.keys import id_profiles, find_key_violations
from weighbridge.operators.rollups import sum_columns
from weighbridge.operators.views import CUBE_PARTITIONS, build_report_cube
from weighbridge.period import DEFAULT_PERIOD, FISCAL_START_MONTH, Period
from weighbridge.session import run_concurrently, enable_concurrent_writers
from weighbridge.sources.mirror import TableMirror
from weighbridge.sources.schemas import LEDGER_COLUMNS, PATH_COLUMNS
from weighbridge.sources.scratch import stage
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Sources

# Broadcast the rejected ids up to this size. Larger sets are joined to the ledger with a shuffle.
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ID = 64

# Maximum number of year partitions a task writes concurrently. Each open file has its own buffers.
_OPEN_YEARS = 16

_OBSERVED_DATE_METRICS = ("earliest", "latest", "last_actual")


class LedgerChangedError(RuntimeError):
    """Raised when the ledger's rows change between key validation and writing the model."""


def model_refresh(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    refreshed_at: datetime | None = None,
    csv_folder: str | None = None,
    compat: bool = False,
    incremental: bool = False,
) -> DataFrame:
    """Publish a new star schema from CSV exports, quarantining rows that violate its key.

    Rows whose id is null or has multiple paths go to `quarantine` with a reason; all others go to `fact`. Both are
    committed atomically with `series`, `dates` and `refresh`. `refreshed_at` defaults to now and is treated as UTC if
    naive; `compat` converts it using the legacy daylight saving rule. An `incremental` refresh rewrites only the
    changed fiscal years of the fact table. Returns fact totals per series, scenario and fiscal year.
    """
    ledger = stage(
        read_csv_rows(spark, sources, csv_folder).select(
            "file_id", "line_no", *LEDGER_COLUMNS
        ),
        "ledger",
    )
    store = Store(spark, target)
    publish_model(ledger, store, period, refreshed_at, compat, incremental)

    model = read_published_model(store)
    by_year = star.with_dates(model.fact, model.dates).groupBy(
        "series_id", "scenario", "fy"
    )
    totals = star.with_series(
        by_year.agg(F.count("*").alias("fact_rows"), *sum_columns("amount")),
        model.series,
    )
    return totals.select(
        "series_id", "scenario", "fy", *PATH_COLUMNS, "fact_rows", "amount"
    )


def publish_model(
    ledger: DataFrame,
    store: Store,
    period: Period,
    refreshed_at: datetime | None = None,
    compat: bool = False,
    incremental: bool = False,
) -> None:
    """Split a stored ledger into the tables described in `model_refresh` and commit them atomically.

    A single scan profiles the ids. The series and rejected ids come from that profile, and the date bounds and control
    totals are observed while it is written. The ledger is therefore rescanned only to copy its rows, and for the
    quarantine only if any ids were rejected. The control totals are saved in the commit metadata. If the written row
    counts don't match them, `LedgerChangedError` is raised and nothing is published.

    If `incremental`, the fact table is maintained as a `TableMirror`: one extra scan detects the changed years, and
    only those are copied.
    """
    profiles, metrics = _profile_ids(ledger)
    rejected = profiles.filter(
        F.isnotnull("reason") & F.lit(metrics["rejected_bytes"] > 0)
    ).select("series_id", "reason")
    if metrics["rejected_bytes"] <= MAX_BROADCAST_BYTES:
        rejected = F.broadcast(rejected)
    quarantine_df = null_safe_join(ledger, rejected, ["series_id"], "inner").hint(
        "rebalance"
    )
    valid_df = null_safe_join(ledger, rejected, ["series_id"], "left_anti")
    fact = star.build_fact_table(valid_df).withColumn(
        "fiscal_year", dates.fiscal_year("entry_date")
    )
    series = star.with_sort_ranks(
        profiles.filter(F.isnull("reason")).select("series_id", *PATH_COLUMNS)
    )
    bounds = store.spark.sql(
        f"VALUES ({', '.join(f'date_from_unix_date(:{name})' for name in _OBSERVED_DATE_METRICS)})",
        metrics,
    )

    def check_row_count(table: str, row_count: int) -> None:
        if row_count != metrics[table]:
            raise LedgerChangedError(
                f"{row_count} rows went to {table}, but its ids had {metrics[table]}"
            )

    def write_and_verify(table: str, df: DataFrame, *partition_by: str) -> None:
        observation = Observation()
        store.write(
            table, df.observe(observation, F.count("*").alias("rows")), partition_by
        )
        check_row_count(table, observation.get["rows"])

    def sync_fact() -> None:
        mirror = TableMirror(store, "fact")
        mirror.sync(fact, F.col("entry_date"))
        check_row_count(
            "fact", sum(digest.row_count for digest in mirror.digests.values())
        )

    run_concurrently(
        store.spark,
        (
            sync_fact
            if incremental
            else partial(write_and_verify, "fact", fact, "fiscal_year")
        ),
        partial(write_and_verify, "quarantine", quarantine_df),
        partial(store.write, "series", series),
        partial(
            store.write,
            "dates",
            star.build_date_dimension_from_bounds(
                whole_years(bounds.toDF(*_OBSERVED_DATE_METRICS)), period
            ),
        ),
        partial(
            store.write,
            "refresh",
            _build_refresh_timestamp(
                store.spark, refreshed_at or datetime.now(UTC), compat
            ),
        ),
    )
    store.commit(
        period=period.as_note(),
        row_counts={table: metrics[table] for table in ("fact", "quarantine")},
    )


def read_published_model(
    store: Store, fiscal_years: Collection[int] = ()
) -> star.StarModel:
    """Read the star schema written by `publish_model`.

    If `fiscal_years` is given, read facts only for those years and, for the prior-year measure, the year before each.
    """
    fact = store.read("fact")
    if fiscal_years:
        fact = fact.filter(
            F.col("fiscal_year").isin(
                *fiscal_years, *[year - 1 for year in fiscal_years]
            )
        )
    return star.StarModel(
        star.build_fact_table(fact), store.read("series"), store.read("dates")
    )


def validate_model_keys(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Validate the ledger against the star schema's key constraints and publish the results.

    `violations` has one row per id, path and violation type (see `find_key_violations`). It is published together
    with a single-row `verdict` table, whose `may_publish` is false if any violation is blocking.
    """
    store = Store(spark, target)
    blocking_count = F.count_if("blocking")
    store.write("violations", find_key_violations(read_ledger(spark, sources)))
    violations = store.read("violations")
    counts = [
        F.count("*").alias("violations"),
        blocking_count.alias("blocking_violations"),
    ]
    store.write(
        "verdict", violations.agg((blocking_count == 0).alias("may_publish"), *counts)
    )
    store.commit()
    return violations


def calendar_table(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    fiscal_start: int | None = FISCAL_START_MONTH,
    holidays: bool = True,
    weekday_base: int = 0,
    running_workdays: bool = True,
    compat: bool = False,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Publish the `calendar` table, with one row per day of the ledger's years and all date attributes.

    `first_day` and `last_day` override the bounds; if both are given, the ledger isn't read. See `CalendarOptions` for
    the options. If `holidays` is false, the holidays table isn't read and `is_holiday` is null.
    """
    overrides = {
        name: F.lit(day)
        for name, day in [("first_day", first_day), ("last_day", last_day)]
        if day
    }
    bounds = (
        spark.range(1)
        if first_day and last_day
        else read_calendar_bounds(spark, sources)
    ).withColumns(overrides)
    options = CalendarOptions(fiscal_start, weekday_base, running_workdays, compat)
    workdays = read_work_calendar(spark, sources) if holidays else None
    store = Store(spark, target)
    store.write("calendar", full_calendar(bounds, period.today, options, workdays))
    store.commit(period=period.as_note())
    return store.read("calendar")


def publish_report_cube(
    spark: SparkSession, sources: Sources, target: str | None = None
) -> DataFrame:
    """Precompute all report measures so that pages need no aggregation at query time.

    The `cube` table has one row per year type, year, month (0 for the whole year) and account, group or series. It is
    partitioned by year type and year, so a page reads only its own partition. File counts depend on partition size.
    """
    store = Store(spark, target)
    cube = build_report_cube(*read_ledger_with_bounds(spark, sources))
    store.write(
        "cube",
        enable_concurrent_writers(cube, _OPEN_YEARS),
        partition_by=CUBE_PARTITIONS,
    )
    store.commit()
    return store.read("cube")


def _profile_ids(ledger: DataFrame) -> tuple[DataFrame, dict[str, int | None]]:
    """Stage `id_profiles` and return it with its observed metrics.

    Dates are returned as epoch days because Python supports a narrower date range than Spark.
    """
    is_valid = F.isnull("reason")
    observation = Observation()
    date_aggs = dict(zip(_OBSERVED_DATE_METRICS, (F.min, F.max, F.max), strict=True))
    metrics = {
        name: agg_func(F.when(is_valid, F.unix_date(name)))
        for name, agg_func in date_aggs.items()
    } | {
        "fact": zero_if_null(sum_where(is_valid, "row_count")),
        "quarantine": zero_if_null(sum_where(~is_valid, "row_count")),
        "rejected_bytes": zero_if_null(
            sum_where(
                ~is_valid, zero_if_null(F.octet_length("series_id")) + _BYTES_PER_ID
            )
        ),
    }
    return (
        stage(id_profiles(ledger).observe(observation, *alias_columns(metrics)), "ids"),
        observation.get,
    )


def _build_refresh_timestamp(
    spark: SparkSession, instant: datetime, compat: bool
) -> DataFrame:
    utc = instant.astimezone(UTC).replace(tzinfo=None) if instant.tzinfo else instant
    local = (clock.legacy_local_time if compat else clock.local_time)(
        F.lit(utc.isoformat()).cast("timestamp_ntz")
    )
    return spark.range(1, numPartitions=1).select(
        *clock.refresh_timestamp_columns(local)
    )
