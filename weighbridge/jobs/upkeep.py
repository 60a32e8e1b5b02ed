"""Maintain the stored actuals ledger with incremental merges and backfills instead of a full rebuild."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from functools import reduce
from hashlib import sha256
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions import dates
from weighbridge.inputs import read_rules, read_source_rows
from weighbridge.operators.actuals import (
    ACTUAL_SOURCES,
    aggregate_actuals,
    merge_totals,
    posting_date,
    source_rows,
)
from weighbridge.operators.rules import RuleSet
from weighbridge.period import DEFAULT_PERIOD, ONE_DAY, Period, DateRange, year_span
from weighbridge.sources.parts import TableParts
from weighbridge.sources.schemas import MEMBER_COLUMNS
from weighbridge.sources.scratch import stage
from weighbridge.sources.store import Store
from weighbridge.sources.tables import Sources

log = logging.getLogger(__name__)

MERGED_TABLE = "actuals"
PARTS_TABLE = "source_parts"
TOTALS_TABLE = "part_totals"
SLICED_TABLE = "actuals_by_account"
KEY_COLUMNS = ("entry_date", *MEMBER_COLUMNS)
SLICE_COLUMNS = ("account_key", "fiscal_year")

# Each scan lists its parts explicitly, so new parts are read in batches of at most this size.
PARTS_PER_SCAN = 10_000
# Each merge appends a folder of totals. Above this limit, they are compacted into one.
MAX_TOTALS_FOLDERS = 32

_PART_KEY = ["source_table", "part"]
_PART_VERSION_KEY = [*_PART_KEY, "version"]


def merge_ledger_incrementally(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    first_load: date | None = None,
) -> DataFrame:
    """Update stored actuals to today, merging only data that has arrived or closed since the last run.

    The ledger as of a date holds the rows received before it. That date is committed with the table as a watermark, so
    the merge is idempotent. `change_type` records whether the last merge 'inserted', 'updated' or 'kept' a row. An
    empty target is initialised with the ledger as of `first_load`, by default one month ago.

    The store tracks processed source parts (see `TableParts`) and their totals by posting date. Each file is therefore
    read once, regardless of when it arrives or which dates it contains, and the totals of a rewritten or deleted file
    are retracted. If the rules have changed, the ledger is first rebuilt as of the watermark. A date before the
    watermark raises `ValueError`.
    """
    store = Store(spark, target)
    rules = read_rules(spark, sources)
    if MERGED_TABLE in store:
        stored_period = Period.from_note(store.notes["period"])
    else:
        stored_period = replace(
            period, today=first_load or _subtract_month(period.today)
        )
    if stored_period.first_actual != period.first_actual:
        raise ValueError(
            f"the stored ledger starts on {stored_period.first_actual}; another start needs a new target"
        )
    if period.today < stored_period.today:
        raise ValueError(
            f"the stored ledger is that of {stored_period.today}; an earlier day needs a new target"
        )

    tables = {table: TableParts(spark, sources, table) for table in ACTUAL_SOURCES}
    new_totals = stale_parts = None
    if store.notes.get("rules") == rules.fingerprint and PARTS_TABLE in store:
        new_totals, stale_parts = _detect_source_changes(store, tables, rules, period)
    else:
        _run_full_load(store, tables, rules, stored_period)
    if new_totals or stale_parts or stored_period.today < period.today:
        _merge(store, new_totals, stale_parts, stored_period.today, period.today)
        store.commit(period=period.as_note())
    return store.read(MERGED_TABLE)


def account_backfill(
    spark: SparkSession,
    sources: Sources,
    target: str | None = None,
    period: Period = DEFAULT_PERIOD,
    account: str = "Metro Tonnage",
    fiscal_year: int | None = None,
) -> DataFrame:
    """Backfill one account and fiscal year of the stored actuals, e.g. after late-arriving rows or a rule fix.

    `fiscal_year` defaults to the latest completed year. Only that partition is overwritten, and its rows are flagged
    `rebuilt` in the result. An empty target is initialised with the ledger as of the start of the open fiscal year.
    """
    store = Store(spark, target)
    rules = read_rules(spark, sources)
    if SLICED_TABLE not in store:
        df = _read_received_rows(
            spark, sources, replace(period, today=period.open_year().first)
        )
        store.write(SLICED_TABLE, _slices(df, rules), partition_by=SLICE_COLUMNS)
        store.commit()

    if account not in rules.accounts:
        log.warning(
            "no rule mentions the account %r, so its slice will be empty", account
        )
    fiscal_year = fiscal_year or period.year() - 1
    df = read_source_rows(spark, sources, year_span(fiscal_year).overlap(period.closed))
    partition_values = (sha256(account.encode()).hexdigest(), fiscal_year)
    store.replace_partitions(
        SLICED_TABLE,
        _slices(df, rules.only(account)),
        SLICE_COLUMNS,
        [partition_values],
    )
    store.commit(last_backfill={"account": account, "fiscal_year": fiscal_year})

    is_rebuilt = (F.col("account") == account) & (F.col("fiscal_year") == fiscal_year)
    return store.read(SLICED_TABLE).select(
        *KEY_COLUMNS, "amount", is_rebuilt.alias("rebuilt")
    )


def _subtract_month(day: date) -> date:
    month_end = day.replace(day=1) - ONE_DAY
    return month_end.replace(day=min(day.day, month_end.day))


def _read_received_rows(
    spark: SparkSession, sources: Sources, period: Period
) -> DataFrame:
    return read_source_rows(spark, sources, period.closed).filter(
        F.col("received_at") < period.today
    )


def _run_full_load(
    store: Store, tables: dict[str, TableParts], rules: RuleSet, period: Period
) -> None:
    """Read all parts and publish the ledger as of `period.today`, ignoring any stored state."""
    totals = _compute_part_totals(
        {table: parts.rows() for table, parts in tables.items()}, rules, period
    )
    store.write(PARTS_TABLE, _list_source_parts(tables))
    store.write(TOTALS_TABLE, totals.join(store.read(PARTS_TABLE), _PART_KEY, "semi"))
    ledger = merge_totals(
        store.read(TOTALS_TABLE).filter(F.col("due") <= period.today), KEY_COLUMNS
    )
    store.write(MERGED_TABLE, ledger.withColumn("change_type", F.lit("inserted")))
    store.commit(period=period.as_note(), rules=rules.fingerprint)


def _detect_source_changes(
    store: Store, tables: dict[str, TableParts], rules: RuleSet, period: Period
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the totals of new or modified parts, and the stale (modified or deleted) parts, each None if absent."""
    current_parts = stage(_list_source_parts(tables), "parts")
    stored_parts = store.read(PARTS_TABLE)
    new_parts = current_parts.join(stored_parts, _PART_VERSION_KEY, "anti")
    stale_parts = stage(
        stored_parts.join(current_parts, _PART_VERSION_KEY, "anti"), "withdrawn"
    )
    batch_totals = [
        _compute_part_totals({table: parts.rows(batch)}, rules, period)
        for table, parts in tables.items()
        for batch in batched(
            new_parts.filter(F.col("source_table") == table).toLocalIterator(),
            PARTS_PER_SCAN,
        )
    ]
    new_totals = (
        reduce(DataFrame.union, [stage(totals, "arrived") for totals in batch_totals])
        if batch_totals
        else None
    )
    stale_parts = None if stale_parts.isEmpty() else stale_parts
    if new_totals or stale_parts:
        store.write(PARTS_TABLE, current_parts)
    return new_totals, stale_parts


def _list_source_parts(tables: dict[str, TableParts]) -> DataFrame:
    listings = [
        parts.listing.select(F.lit(table).alias("source_table"), "*")
        for table, parts in tables.items()
    ]
    return reduce(DataFrame.union, listings)


def _compute_part_totals(
    tables: dict[str, DataFrame], rules: RuleSet, period: Period
) -> DataFrame:
    """Aggregate actuals per part, including open and future months to avoid rereading parts when those close."""
    df = source_rows(
        tables, DateRange(period.first_actual, date.max), ["part"]
    ).withColumn("due", posting_date(period.today))
    return aggregate_actuals(df, rules, [*_PART_KEY, "due", "entry_date"])


def _merge(
    store: Store,
    new_totals: DataFrame | None,
    stale_parts: DataFrame | None,
    watermark: date,
    today: date,
) -> None:
    """Merge totals that have arrived or become due since the watermark into the stored ledger."""
    stored_df = store.read(MERGED_TABLE)
    totals = store.read(TOTALS_TABLE)
    due = F.col("due")
    dfs = [stored_df.withColumn("was_stored", F.lit(True))]
    if stale_parts:
        # Re-aggregate the remaining parts. Subtracting would leave rounding errors, and zeros instead of nulls.
        stale_totals = totals.join(stale_parts, _PART_KEY, "semi")
        totals = totals.join(stale_parts, _PART_KEY, "anti")
        store.write(TOTALS_TABLE, totals)
        totals = store.read(TOTALS_TABLE)
        affected_keys = stale_totals.filter(due <= watermark).select(
            *KEY_COLUMNS, F.lit(True).alias("is_touched")
        )
        dfs = [
            dfs[0].select(*KEY_COLUMNS, "was_stored"),
            affected_keys,
            totals.filter(due <= watermark),
        ]
    changes = totals.filter(due > watermark)
    if new_totals:
        store.append(TOTALS_TABLE, new_totals)
        if len(store.folders(TOTALS_TABLE)) > MAX_TOTALS_FOLDERS:
            # Range-partition by posting date so that later merges can skip files of already posted totals.
            store.write(
                TOTALS_TABLE, store.read(TOTALS_TABLE).repartitionByRange("due", "part")
            )
        changes = changes.unionByName(new_totals)
    dfs.append(changes.filter(due <= today).withColumn("is_touched", F.lit(True)))

    change_type = F.when(F.count("was_stored") == 0, "inserted").when(
        F.count("is_touched") > 0, "updated"
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    merged_df = merge_totals(
        combined_df, KEY_COLUMNS, change_type.otherwise("kept").alias("change_type")
    )
    store.write(MERGED_TABLE, merged_df.filter(F.isnotnull("source_rows")))


def _slices(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Aggregate actuals and repartition them by account and fiscal year.

    Each partition holds only totals, so it is written as a single file. The account is hashed because not every
    account name is a valid directory name.
    """
    partition_cols = {
        "account_key": F.sha2("account", 256),
        "fiscal_year": dates.fiscal_year("entry_date"),
    }
    totals = (
        aggregate_actuals(df, rules)
        .select(*KEY_COLUMNS, "amount")
        .withColumns(partition_cols)
    )
    return totals.repartition(len(rules.accounts) or 1, *SLICE_COLUMNS)
