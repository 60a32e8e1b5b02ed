"""Tests for published job outputs, recovery after interruption, and reruns."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_parquet_files,
    make_arrow_table,
    assert_rows,
    assert_same,
    make_source_dfs,
    override_sources,
    rows_of,
    run_sql,
    stopped_at_commit,
)
from weighbridge import CatalogTable, DatabaseTable, Period, Store
from weighbridge.catalog import load_reference_sql
from weighbridge.inputs import read_rules, read_source_rows
from weighbridge.jobs import landing, mastering, nightly, publishing, upkeep
from weighbridge.operators import upsert
from weighbridge.operators.actuals import aggregate_actuals
from weighbridge.period import DEFAULT_PERIOD
from weighbridge.sources.schemas import SchemaMismatch, ddl
from weighbridge.sources.tables import read_table
from weighbridge.streaming.corrections import stream_corrected_tonnage


def expected(job, folder):
    return run_sql(folder, load_reference_sql(job))


def make_fee(month, units, received_at):
    return 1, date(2021, month, 1), "Metro South", "MSW", "Full ET", units, received_at


def test_interrupted_nightly_job_preserves_previous_snapshot(spark, awkward, target):
    snapshot = nightly.ledger_nightly(
        spark, awkward, target, Period(date(2021, 6, 9), date(2020, 3, 1))
    ).toArrow()
    actual_dates = [
        day
        for scenario, day in rows_of(snapshot, "scenario", "entry_date")
        if scenario == "AC"
    ]
    assert (actual_dates[0], actual_dates[-1].replace(day=1)) == (
        date(2020, 3, 1),
        date(2021, 5, 1),
    )

    with stopped_at_commit(1):
        nightly.ledger_nightly(spark, awkward, target)
    assert_same(Store(spark, target).read("ledger"), snapshot)
    assert_same(
        nightly.ledger_nightly(spark, awkward, target),
        expected(nightly.ledger_nightly, awkward),
    )


def test_nightly_pipeline_resumes_after_last_completed_stage(spark, awkward, target):
    with stopped_at_commit(2):
        nightly.sources_to_overview(spark, awkward, target)
    resumed_df = nightly.sources_to_overview(
        spark, {"vintages": f"{awkward}/vintages.parquet"}, target
    )
    assert_same(resumed_df, expected(nightly.sources_to_overview, awkward))
    reasons = {
        reason
        for [reason] in rows_of(Store(spark, target).read("key_report"), "reason")
    }
    assert reasons == {"null_id", "ambiguous_id", "overlapping_vintage"}

    def get_published_folders():
        store = Store(spark, target)
        return {
            folder
            for table in ("ledger", "key_report", "overview")
            for folder in store.folders(table)
        }

    previous_folders = get_published_folders()
    next_month = Period(date(2021, 12, 4))
    with stopped_at_commit(3):
        nightly.sources_to_overview(spark, awkward, target, next_month)
    assert get_published_folders() == previous_folders
    nightly.sources_to_overview(spark, {}, target, next_month)
    assert get_published_folders().isdisjoint(previous_folders)


def test_repeated_and_interrupted_merges_match_full_rebuild(spark, awkward, target):
    with stopped_at_commit(2):
        upkeep.merge_ledger_incrementally(
            spark, awkward, target, Period(date(2021, 3, 31))
        )
    assert Store(spark, target).notes["period"]["today"] == "2021-02-28"
    for today in (
        date(2021, 3, 31),
        date(2021, 3, 31),
        date(2021, 7, 1),
        date(2021, 12, 1),
    ):
        merged_df = upkeep.merge_ledger_incrementally(
            spark, awkward, target, Period(today)
        )

    df = read_source_rows(spark, awkward, Period(date(2021, 12, 1)).closed).filter(
        "received_at < DATE '2021-12-01'"
    )
    assert_same(
        merged_df.drop("change_type"), aggregate_actuals(df, read_rules(spark, awkward))
    )
    for incompatible_period in (
        Period(date(2022, 1, 1), date(2020, 1, 1)),
        Period(date(2021, 7, 1)),
    ):
        with pytest.raises(ValueError, match="new target"):
            upkeep.merge_ledger_incrementally(
                spark, awkward, target, incompatible_period
            )


def test_merge_reads_only_new_and_changed_files(spark, sample, tmp_path, target):
    sources = override_sources(
        str(tmp_path), series_rules=f"{sample}/series_rules.parquet"
    )
    append_parquet_files(
        tmp_path,
        deliveries=[],
        fees=[
            make_fee(3, 1.0, datetime(2021, 4, 1)),
            make_fee(12, 8.0, datetime(2021, 4, 1)),
        ],
    )
    [processed_file] = (tmp_path / "fees.parquet").iterdir()
    append_parquet_files(tmp_path, fees=[make_fee(10, 2.0, datetime(2021, 9, 1))])
    upkeep.merge_ledger_incrementally(
        spark, sources, target, Period(date(2021, 10, 3)), first_load=date(2021, 10, 3)
    )

    # Zero out the processed file, preserving its size and timestamps, to verify that it is not reopened.
    timestamps = processed_file.stat().st_atime_ns, processed_file.stat().st_mtime_ns
    processed_file.write_bytes(bytes(processed_file.stat().st_size))
    append_parquet_files(tmp_path, fees=[make_fee(3, 4.0, datetime(2021, 10, 20))])
    for path in (tmp_path / "fees.parquet").iterdir():
        os.utime(path, ns=timestamps)
    merged_df = upkeep.merge_ledger_incrementally(spark, sources, target)
    assert rows_of(merged_df, "amount", "change_type") == [
        (2.0, "inserted"),
        (5.0, "updated"),
    ]


@pytest.mark.parametrize("as_files", [True, False])
def test_merge_of_late_updated_and_deleted_rows_matches_full_rebuild(
    spark, sample, tmp_path, target, as_files
):
    def run_merge(today):
        sources = override_sources(
            str(tmp_path), series_rules=f"{sample}/series_rules.parquet"
        )
        if not as_files:
            sources["fees"] = read_table(spark, sources, "fees")
        ledger_df = upkeep.merge_ledger_incrementally(
            spark, sources, target, Period(today), first_load=today
        )
        return [
            (day.month, *rest)
            for day, *rest in rows_of(ledger_df, "entry_date", "amount", "change_type")
        ]

    def write_fees(filename, *fees):
        pq.write_table(
            make_arrow_table("fees", fees), tmp_path / "fees.parquet" / filename
        )

    append_parquet_files(
        tmp_path,
        deliveries=[],
        fees=[
            make_fee(3, 1.0, datetime(2021, 4, 1)),
            make_fee(10, 2.0, datetime(2021, 10, 1)),
        ],
    )
    write_fees(
        "april",
        make_fee(4, 1e20, datetime(2021, 5, 1)),
        make_fee(3, 1e20, datetime(2021, 5, 1)),
    )
    run_merge(date(2021, 10, 3))

    write_fees(
        "late",
        make_fee(9, 4.0, datetime(2021, 10, 2, 23, 59)),
        make_fee(9, 8.0, datetime(2021, 10, 3)),
    )
    assert run_merge(date(2021, 10, 3)) == [
        (3, 1e20, "kept"),
        (4, 1e20, "kept"),
        (9, 4.0, "inserted"),
    ]
    write_fees("april", make_fee(4, None, datetime(2021, 5, 1)))
    assert run_merge(date(2021, 10, 4)) == [
        (3, 1.0, "updated"),
        (4, None, "updated"),
        (9, 12.0, "updated"),
    ]
    (tmp_path / "fees.parquet" / "late").unlink()
    for _ in range(2):
        assert run_merge(date(2021, 11, 3)) == [
            (3, 1.0, "kept"),
            (4, None, "kept"),
            (10, 2.0, "inserted"),
        ]


def test_merge_fails_on_new_file_with_invalid_schema(spark, sample, tmp_path, target):
    folder = tmp_path / "a b%20é"
    sources = override_sources(
        append_parquet_files(folder, deliveries=[], fees=[]),
        series_rules=f"{sample}/series_rules.parquet",
    )
    upkeep.merge_ledger_incrementally(
        spark, sources, target, first_load=DEFAULT_PERIOD.today
    )
    append_parquet_files(
        folder,
        fees=make_arrow_table(
            "fees", [make_fee(3, 1.0, datetime(2021, 4, 1))]
        ).drop_columns("units"),
    )
    with pytest.raises(SchemaMismatch, match="1 of 1 files .* units is missing"):
        upkeep.merge_ledger_incrementally(spark, sources, target)
    assert Store(spark, target).version == 1


def test_merge_applies_catalog_table_updates(spark, sample, tmp_path, target):
    name = f"fees_{uuid4().hex}"
    folder = append_parquet_files(tmp_path, deliveries=[])
    spark.sql(f"CREATE TABLE {name} ({ddl('fees')}) USING parquet")
    sources = override_sources(
        folder, fees=CatalogTable(name), series_rules=f"{sample}/series_rules.parquet"
    )
    for units in (1.0, 2.0):
        make_source_dfs(spark, fees=[make_fee(3, units, datetime(2021, 4, 1))])[
            "fees"
        ].write.insertInto(name, overwrite=True)
        merged_df = upkeep.merge_ledger_incrementally(
            spark, sources, target, first_load=DEFAULT_PERIOD.today
        )
        assert rows_of(merged_df, "amount") == [(units,)]


def test_repeated_merges_compact_totals_folders(
    spark, sample, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(upkeep, "MAX_TOTALS_FOLDERS", 1)
    sources = override_sources(
        append_parquet_files(tmp_path, deliveries=[]),
        series_rules=f"{sample}/series_rules.parquet",
    )
    for exponent, today in enumerate(
        [date(2021, 11, 3), date(2021, 11, 4), date(2021, 12, 1)]
    ):
        append_parquet_files(
            tmp_path, fees=[make_fee(11, 2.0**exponent, datetime(2021, 11, 2))]
        )
        merged_df = upkeep.merge_ledger_incrementally(
            spark, sources, target, Period(today), first_load=today
        )
    assert rows_of(merged_df, "amount", "source_rows") == [(7.0, 3)]
    assert len(Store(spark, target).folders(upkeep.TOTALS_TABLE)) == 1


def test_merge_splits_new_files_across_multiple_scans(
    spark, sample, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(upkeep, "PARTS_PER_SCAN", 2)
    sources = override_sources(
        append_parquet_files(tmp_path, deliveries=[], fees=[]),
        series_rules=f"{sample}/series_rules.parquet",
    )
    upkeep.merge_ledger_incrementally(spark, sources, target)
    for exponent in range(5):
        append_parquet_files(
            tmp_path, fees=[make_fee(3, 2.0**exponent, datetime(2021, 4, 1))]
        )
    assert rows_of(
        upkeep.merge_ledger_incrementally(spark, sources, target),
        "amount",
        "source_rows",
    ) == [(31.0, 5)]


def test_merge_after_rule_change_matches_full_rebuild(spark, awkward, target):
    upkeep.merge_ledger_incrementally(spark, awkward, target, Period(date(2021, 10, 3)))
    updated_rules_df = read_table(spark, awkward, "series_rules").replace(
        "Central", "Middle", "outcome"
    )
    sources = override_sources(awkward, series_rules=updated_rules_df)
    rebuilt_df = upkeep.merge_ledger_incrementally(spark, sources)
    assert_same(upkeep.merge_ledger_incrementally(spark, sources, target), rebuilt_df)


def test_backfill_rewrites_only_target_partition(spark, awkward, target):
    with stopped_at_commit(2):
        upkeep.account_backfill(spark, awkward, target)
    previous_folders = set(Store(spark, target).folders(upkeep.SLICED_TABLE))
    for _ in range(2):
        assert_same(
            upkeep.account_backfill(spark, awkward, target),
            expected(upkeep.account_backfill, awkward),
        )
    [rewritten_folder] = (
        set(Store(spark, target).folders(upkeep.SLICED_TABLE)) - previous_folders
    )
    assert rewritten_folder.endswith("/fiscal_year=2021")
    assert set(rows_of(spark.read.parquet(rewritten_folder), "account")) == {
        ("Metro Tonnage",)
    }

    empty_sources = override_sources(
        awkward, **make_source_dfs(spark, deliveries=[], fees=[])
    )
    backfilled_df = upkeep.account_backfill(
        spark, empty_sources, target, account="Odd/Account=1%", fiscal_year=2020
    )
    assert backfilled_df.filter("rebuilt").isEmpty()
    assert (
        len(Store(spark, target).folders(upkeep.SLICED_TABLE))
        == len(previous_folders) - 1
    )


@pytest.mark.parametrize("account", ["", "very long " * 40])
def test_backfill_supports_empty_and_long_account_names(spark, account):
    rules = [
        {"rule_id": 1, "account": account, "source_table": "fees", "decides": "keep"}
    ]
    fees = [
        make_fee(3, 1.0, datetime(2021, 4, 1)),
        make_fee(3, 2.0, datetime(2021, 9, 1)),
    ]
    sources = make_source_dfs(spark, series_rules=rules, fees=fees, deliveries=[])
    backfilled_df = upkeep.account_backfill(spark, sources, account=account)
    assert rows_of(backfilled_df, "account", "amount", "rebuilt") == [
        (account, 3.0, True)
    ]


def test_upsert_result_is_independent_of_batching(spark, awkward, target):
    deliveries_df = read_table(spark, awkward, "deliveries")
    batches = [
        deliveries_df.filter(F.pmod(F.hash("tons", "entity"), 3) == bucket)
        for bucket in range(3)
    ]
    upsert.merge_deliveries(Store(spark, target), batches[2], rows_per_slice=35)
    with stopped_at_commit(1):
        upsert.merge_deliveries(Store(spark, target), batches[0])
    stored_ids_df = upsert.current_deliveries(Store(spark, target)).select(
        "delivery_id"
    )
    assert_same(stored_ids_df, batches[2].select("delivery_id").distinct())

    upsert.merge_deliveries(Store(spark, target), batches[1])
    upsert.merge_deliveries(Store(spark, target), batches[0])
    previous_folders = set(Store(spark, target).folders(upsert.CURRENT_TABLE))
    rerun_df = landing.deliveries_upsert(
        spark, {"deliveries": deliveries_df.orderBy("delivery_id").limit(1)}, target
    )
    assert_same(rerun_df, expected(landing.deliveries_upsert, awkward))
    assert len(previous_folders) == batches[2].count() // 35
    assert (
        len(previous_folders - set(Store(spark, target).folders(upsert.CURRENT_TABLE)))
        == 1
    )


@pytest.mark.parametrize("filter_words", [1, 16, 2**20])
@pytest.mark.parametrize("job", [landing.deliveries_upsert, stream_corrected_tonnage])
def test_large_batch_upsert_is_exact_regardless_of_filter_saturation(
    spark, awkward, monkeypatch, job, filter_words
):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(upsert, "FILTER_WORDS", filter_words)
    assert_same(job(spark, awkward), expected(job, awkward))


def test_large_batch_upsert_is_idempotent(spark, awkward, target, monkeypatch):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_IDS", 0)
    with stopped_at_commit(2):
        landing.deliveries_upsert(spark, awkward, target)
    for _ in range(2):
        assert_same(
            landing.deliveries_upsert(spark, awkward, target),
            expected(landing.deliveries_upsert, awkward),
        )


def test_partition_count_scales_with_row_count_for_sparse_ids(spark, target):
    def make_batch(start, stop):
        rows = [
            {"delivery_id": n * 2**53 + 1, "received_at": datetime(2021, 1, 1)}
            for n in range(start, stop)
        ]
        return make_source_dfs(spark, deliveries=rows)["deliveries"]

    store = Store(spark, target)
    upsert.merge_deliveries(store, make_batch(0, 400), rows_per_slice=100)
    before = set(store.folders(upsert.CURRENT_TABLE))
    upsert.merge_deliveries(store, make_batch(399, 1000), rows_per_slice=100)
    sizes = [
        size
        for _, size in rows_of(
            store.read(upsert.CURRENT_TABLE).groupBy("id_slice").count()
        )
    ]
    assert (
        sum(sizes),
        len(before),
        len(before - set(store.folders(upsert.CURRENT_TABLE))),
    ) == (1000, 4, 1)
    assert max(sizes) < 200


@pytest.mark.parametrize(
    ("most_broadcast", "without_id"), [(100, [1.0, 2.0]), (0, [2.0])]
)
def test_upsert_preserves_rows_with_null_or_unmatched_ids(
    spark, monkeypatch, most_broadcast, without_id
):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_IDS", most_broadcast)
    # A filter this small saturates and matches every ID.
    monkeypatch.setattr(upsert, "FILTER_WORDS", 1)
    store, updated_ids = Store(spark), range(10, 90)
    for ids, tons in [
        ([None, *range(100)], 1.0),
        ([], 4.0),
        ([None], 2.0),
        ([*updated_ids, 10], 3.0),
    ]:
        rows = [
            {"delivery_id": n, "tons": tons, "received_at": datetime(2021, 1, 1)}
            for n in ids
        ]
        upsert.merge_deliveries(
            store, make_source_dfs(spark, deliveries=rows)["deliveries"]
        )
    assert_rows(
        upsert.current_deliveries(store),
        "delivery_id tons",
        *[(None, tons) for tons in without_id],
        *[(n, 3.0 if n in updated_ids else 1.0) for n in range(100)],
    )


def test_partitioning_preserves_ids_beyond_double_precision(spark):
    store = Store(spark)
    ids = [2**63 - 1 - 100 * n for n in range(40)]
    for batch_ids in (ids, ids[:10]):
        rows = [
            {"delivery_id": n, "received_at": datetime(2021, 1, 1)} for n in batch_ids
        ]
        upsert.merge_deliveries(
            store,
            make_source_dfs(spark, deliveries=rows)["deliveries"],
            rows_per_slice=4,
        )
    assert_rows(upsert.current_deliveries(store), "delivery_id", *[(n,) for n in ids])


def test_upsert_applies_tiebreaker_columns_in_order(spark):
    columns = ["tons", "report_year", "report_month", "material", "entity", "origin"]
    max_values = dict(zip(columns, [-1.0, 0, 0, "", "", ""], strict=True))
    deliveries, expected_rows = [], []
    for index, column in enumerate(columns):
        base_row = {"delivery_id": index, "received_at": datetime(2021, 5, 5)}
        expected_rows.append(base_row | {column: max_values[column]})
        deliveries += [
            expected_rows[-1],
            base_row | {name: max_values[name] for name in columns[index + 1 :]},
        ]
    current_df = landing.deliveries_upsert(
        spark, make_source_dfs(spark, deliveries=deliveries)
    )
    assert_same(
        current_df.drop("first_received_at"),
        make_source_dfs(spark, deliveries=expected_rows)["deliveries"],
    )


def test_landing_copies_folders_catalog_tables_and_database_tables(
    spark, awkward, target
):
    # Derby is bundled with Spark and runs in memory in this JVM, so no port is opened.
    url = "jdbc:derby:memory:warehouse;create=true"
    read_table(spark, awkward, "fees").write.jdbc(url, "fees")
    read_table(spark, awkward, "forecasts").write.saveAsTable("planning")
    jdbc_options = {
        "partitionColumn": "fee_id",
        "lowerBound": "0",
        "upperBound": "500",
        "numPartitions": "3",
    }
    sources = override_sources(
        awkward,
        fees=DatabaseTable(url, "fees", jdbc_options),
        forecasts=CatalogTable("planning"),
    )

    assert_same(
        landing.source_landing(spark, sources, target),
        expected(landing.source_landing, awkward),
    )
    for table in ("deliveries", "fees", "forecasts", "vintages"):
        landed_df = Store(spark, f"{target}/{table}").read(table)
        assert_same(landed_df.drop("fiscal_year"), read_table(spark, awkward, table))


def test_landing_rerun_skips_completed_tables(spark, awkward, target):
    with pytest.raises(KeyError, match="fees"):
        landing.source_landing(
            spark,
            {
                name: path
                for name, path in override_sources(awkward).items()
                if name != "fees"
            },
            target,
        )
    totals_df = landing.source_landing(
        spark, {"fees": f"{awkward}/fees.parquet"}, target
    )
    assert_same(totals_df, expected(landing.source_landing, awkward))


def test_row_count_mismatch_blocks_publishing(spark, awkward, target):
    original_write = Store.write

    def write_truncated(store, table, df, partition_by):
        original_write(store, table, df.limit(1), partition_by)

    with patch.object(Store, "write", write_truncated), pytest.raises(
        landing.RowCountMismatchError
    ):
        landing.source_landing(spark, awkward, target)
    assert "fees" not in Store(spark, f"{target}/fees")


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward, target):
    landing.validate_sources(spark, awkward, target)
    store = Store(spark, target)
    for table in ("deliveries", "fees"):
        combined_df = store.read(f"{table}_clean").union(
            store.read(f"{table}_quarantine").drop("reasons")
        )
        assert_same(combined_df, read_table(spark, awkward, table))


def test_model_is_published_atomically(spark, awkward, target):
    lines = [
        b"Type,Date,SeriesID,Account,Group,Series,Value",
        *[b"AC,7/1/2020,E2a,Wet Allocation,Private,Total,10"] * 2,
        b"FC,7/1/2021,E2a,Wet Allocation,Private,Total,25",
        b"FC,,E2a,Wet Allocation,Private,Total,1",
        b"AC,7/1/1990,,Wet Allocation,Private,Total,2",
        b"AC,9/1/2021,B1a,Fee and Tax,Central,MSW,3",
        b"AC,9/1/2021,B1a,Fee and Tax,Central,Special,4",
    ]
    sources = make_source_dfs(
        spark,
        ledger_lines=[
            (1, line_no, line) for line_no, line in enumerate(lines, start=1)
        ],
    )
    refreshed_at = datetime(2023, 10, 20, 9, 30, tzinfo=timezone(timedelta(hours=2)))
    publishing.model_refresh(spark, sources, target, refreshed_at=refreshed_at)
    with stopped_at_commit(1):
        publishing.model_refresh(spark, awkward, target)

    store = Store(spark, target)
    quarantined = rows_of(store.read("quarantine"), "line_no", "reason")
    assert quarantined == [(6, "null_id"), (7, "ambiguous_id"), (8, "ambiguous_id")]
    assert store.notes["row_counts"] == {"fact": 4, "quarantine": 3}
    assert rows_of(store.read("fact"), "amount") == [(1,), (10,), (10,), (25,)]
    assert rows_of(store.read("series")) == [
        ("E2a", "Wet Allocation", "Private", "Total", 5, 6, 99)
    ]
    assert rows_of(
        store.read("dates")
        .groupBy("has_actuals")
        .agg(F.min("calendar_date"), F.max("calendar_date"))
    ) == [
        (False, date(2020, 7, 2), date(2021, 12, 31)),
        (True, date(2020, 1, 1), date(2020, 7, 1)),
    ]
    assert rows_of(store.read("refresh")) == [
        (datetime(2023, 10, 20, 0, 30), date(2023, 10, 20), "00:30:00")
    ]

    fy2022_df = publishing.read_published_model(store, range(2022, 2023)).evaluate(
        ["account"], F.col("fy") == "FY2022"
    )
    assert rows_of(fy2022_df, "account", "ac", "fc", "py") == [
        ("Wet Allocation", None, 25, 20)
    ]


def test_ledger_change_during_model_write_blocks_publishing(spark, awkward, target):
    original_id_profiles = publishing.id_profiles
    with (
        patch.object(
            publishing,
            "id_profiles",
            lambda df: original_id_profiles(df.filter("scenario = 'AC'")),
        ),
        pytest.raises(publishing.LedgerChangedError),
    ):
        publishing.publish_model(
            read_table(spark, awkward, "ledger_entries"),
            Store(spark, target),
            DEFAULT_PERIOD,
        )
    assert Store(spark, target).version == 0


def test_entity_master_groups_name_variants_and_keeps_each_row_once(
    spark, sample, target
):
    def make_fees(entity, count, rate_type="Full ET"):
        return [(1, None, entity, "MSW", rate_type, 1.0, datetime(2021, 1, 1))] * count

    station_fees = (
        make_fees("Metro South", 2)
        + make_fees("METRO SOUTH ", 3)
        + make_fees("\tMetro\xa0 South", 2)
    )
    other_fees = (
        make_fees(" Metro South", 1, "Exempt")
        + make_fees("acme", 1)
        + make_fees("Acme", 1)
        + make_fees("Äcme", 1)
    )
    deliveries = [
        {"delivery_id": 1, "entity": name, "received_at": datetime(2021, 1, 1)}
        for name in ("ACME", None)
    ]
    sources = override_sources(
        sample,
        **make_source_dfs(
            spark,
            deliveries=deliveries,
            fees=station_fees + other_fees + make_fees("\xa0\n", 2),
        ),
    )
    assert rows_of(mastering.publish_entity_master(spark, sources, target)) == [
        ("acme", "ACME", 3, 1, 2, 0),
        ("metro south", "Metro South", 4, 0, 8, 2),
        ("äcme", "Äcme", 1, 0, 1, 0),
    ]

    with stopped_at_commit(1):
        mastering.publish_entity_master(spark, sample, target)
    store = Store(spark, target)
    spellings = dict(rows_of(store.read("spellings"), "entity", "master_key"))
    for table in ("deliveries", "fees"):
        assert (
            set(rows_of(store.read(table), "entity", "master_key")) <= spellings.items()
        )
        combined_df = (
            store.read(table)
            .drop("master_key")
            .union(store.read(f"{table}_quarantine"))
        )
        assert_same(combined_df, sources[table])
    assert len(spellings) == 8


@pytest.mark.parametrize(
    ("ids", "verdict"),
    [(["A"], (True, 0)), (["A", "A"], (True, 1)), (["A", None], (False, 1))],
)
def test_only_blocking_violations_prevent_publishing(spark, target, ids, verdict):
    entries = [
        ("AC", date(2021, 1, 1), series_id, "Account", "Group", "Series", 1.0)
        for series_id in ids
    ]
    publishing.validate_model_keys(
        spark, make_source_dfs(spark, ledger_entries=entries), target
    )
    assert rows_of(
        Store(spark, target).read("verdict"), "may_publish", "violations"
    ) == [verdict]


def test_republishing_cube_replaces_all_year_partitions(spark, awkward, target):
    publishing.publish_report_cube(spark, awkward, target)
    entry = ("FC", date(2030, 8, 1), "A", "Account", "Group", None, 1.0)
    cube_df = publishing.publish_report_cube(
        spark, make_source_dfs(spark, ledger_entries=[entry]), target
    )
    assert cube_df.count() == 2 * 2 * 3
    assert sorted(
        folder.split("/", folder.count("/") - 1)[-1]
        for folder in Store(spark, target).folders("cube")
    ) == [
        "year_type=CY/year_no=2030",
        "year_type=FY/year_no=2031",
    ]


def test_cube_includes_cells_for_rows_with_null_amount_label_or_date(spark):
    entries = [
        *[("AC", date(2020, 3, 9), "A", "Account", None, None, 1.0)] * 2,
        ("AC", date(2020, 5, 1), "A", "Account", None, None, None),
        ("FC", date(2021, 3, 1), "A", "Account", None, None, 4.0),
        ("BU", date(2021, 4, 1), "A", "Account", None, None, 8.0),
        ("FC", None, "A", "Account", None, None, 16.0),
    ]
    cube_df = publishing.publish_report_cube(
        spark, make_source_dfs(spark, ledger_entries=entries)
    )
    expected_cells = [
        (2020, 0, 2.0, None, None, True),
        (2020, 3, 2.0, None, None, True),
        (2020, 5, None, None, None, True),
        (2021, 0, None, 4.0, 2.0, False),
        (2021, 3, None, 4.0, 2.0, False),
        (2021, 5, None, None, None, False),
        (None, 0, None, 16.0, None, False),
        (None, None, None, 16.0, None, False),
    ]
    assert_rows(
        cube_df.filter("year_type = 'CY'"),
        "depth year_no month_no ac fc py any_actuals",
        *[(depth, *cell) for depth in (1, 2, 3) for cell in expected_cells],
    )
