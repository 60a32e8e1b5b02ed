"""Tests for incremental syncs that rewrite only changed fiscal years and always match a full copy."""

from __future__ import annotations

import random
import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    assert_same,
    make_source_dfs,
    override_sources,
    rows_of,
    run_sql,
    stopped_at_commit,
)
from weighbridge import Period, Store
from weighbridge.catalog import expand_sql
from weighbridge.jobs.publishing import publish_model
from weighbridge.jobs.syncing import sync_model, sync_sources, report_source_sync_impact
from weighbridge.period import DEFAULT_PERIOD
from weighbridge.sources.mirror import DigestMismatch, TableMirror, compute_year_digests

SCHEMA = "day date, first string, second string"
RECEIVED_AT = datetime(2021, 10, 5)


def sync_mirror(spark, root, rows, schema=SCHEMA):
    mirror = TableMirror(Store(spark, root), "rows")
    mirror.sync(spark.createDataFrame(rows, schema), F.col("day"))
    mirror.store.commit()
    return mirror


def make_row(year, first="a", second="b"):
    return date(year, 1, 1), first, second


def make_fee(year, units, entity="Metro South"):
    return 1, date(year, 1, 1), entity, "MSW", "Full ET", units, RECEIVED_AT


def make_fee_sources(spark, source_dir, *fees):
    return override_sources(
        source_dir, **make_source_dfs(spark, fees=fees, deliveries=[], forecasts=[])
    )


def test_digest_ignores_row_order_but_detects_duplicates_nulls_and_column_boundaries(
    spark,
):
    variants = [
        [("ab", "c")],
        [("a", "bc")],
        [("a", None)],
        [(None, "a")],
        [("a", "")],
        [("a", "b"), ("c", "d")],
        [("a", "d"), ("c", "b")],
        [("a", "b"), ("a", "b")],
        [("c", "d"), ("c", "d")],
    ]
    rows = [(year, *row) for year, variant in enumerate(variants) for row in variant]
    schema = "fiscal_year int, first string, second string"
    digests = compute_year_digests(spark.createDataFrame(rows, schema))
    assert len(set(digests.values())) == len(variants)
    assert (
        compute_year_digests(spark.createDataFrame(rows[::-1], schema).repartition(3))
        == digests
    )


def test_sync_after_random_edits_matches_source_and_reuses_only_unchanged_partitions(
    spark, target
):
    partition_by_date = {
        None: "__HIVE_DEFAULT_PARTITION__",
        date(2020, 6, 30): "2020",
        date(9999, 12, 31): "10000",
    }
    partition_by_date |= {
        date(2020, 7, 1): "2021",
        date(2021, 6, 30): "2021",
        date(2021, 7, 1): "2022",
    }
    rng, before, previous_mirror = (
        random.Random(3),
        Counter(),
        sync_mirror(spark, target, []),
    )
    for _ in range(8):
        edited_dates = rng.sample(list(partition_by_date), 2)
        new_rows = [
            (day, rng.choice(["a", None]), "b")
            for day in edited_dates
            for _ in range(rng.randrange(4))
        ]
        after = Counter(
            [row for row in before.elements() if row[0] not in edited_dates] + new_rows
        )
        mirror = sync_mirror(spark, target, list(after.elements()))

        expected = {
            row: after[row] - before[row]
            for row in before | after
            if after[row] != before[row]
        }
        changes = rows_of(
            mirror.row_changes(previous_mirror), "day", "first", "second", "copies"
        )
        reused_dirs = set(mirror.store.folders("rows")) & set(
            previous_mirror.store.folders("rows")
        )
        unchanged = {partition_by_date[row[0]] for row in after} - {
            partition_by_date[row[0]] for row in expected
        }
        assert (
            Counter(
                rows_of(Store(spark, target).read("rows"), "day", "first", "second")
            )
            == after
        )
        assert {row[:3]: row[3] for row in changes} == expected
        assert {path.rpartition("=")[2] for path in reused_dirs} == unchanged
        before, previous_mirror = after, mirror
    assert sync_mirror(spark, target, []).store.read("rows").isEmpty()


def test_external_write_or_column_rename_invalidates_all_partitions(spark, target):
    store = sync_mirror(spark, target, [make_row(2020), make_row(2021)]).store
    store.drop_partitions("rows", [[2020]])
    store.commit()
    assert (
        sync_mirror(spark, target, [make_row(2020), make_row(2021)])
        .store.read("rows")
        .count()
        == 2
    )
    renamed = sync_mirror(
        spark,
        target,
        [make_row(2020), make_row(2021)],
        "day date, first string, third string",
    )
    assert rows_of(renamed.store.read("rows"), "third") == [("b",), ("b",)]


def test_sync_rejects_copy_with_same_row_count_but_different_values(
    spark, target, monkeypatch
):
    sync_mirror(spark, target, [make_row(2020)])
    original_save = Store._save

    def corrupt_and_save(store, table, df, partition_by):
        return original_save(
            store, table, df.withColumn("first", F.lit("other")), partition_by
        )

    monkeypatch.setattr(Store, "_save", corrupt_and_save)
    with pytest.raises(DigestMismatch, match="2021"):
        sync_mirror(spark, target, [make_row(2020), make_row(2021)])
    assert rows_of(Store(spark, target).read("rows"), "fiscal_year") == [(2020,)]


def test_sync_pushes_down_date_filters_for_changed_years(
    spark, target, tmp_path, monkeypatch, capsys
):
    mirror = sync_mirror(spark, target, [make_row(2018), make_row(2021)])
    source_path = str(tmp_path / "source")
    spark.createDataFrame(
        [make_row(2018), make_row(2021, "edited")], SCHEMA
    ).write.parquet(source_path)
    original_save = Store._save

    def explain_and_save(store, table, df, partition_by):
        df.explain("formatted")
        return original_save(store, table, df, partition_by)

    monkeypatch.setattr(Store, "_save", explain_and_save)
    mirror.sync(spark.read.parquet(source_path), F.col("day"))
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(day,2020-07-01), LessThan(day,2021-07-01)" in plan
    assert "Exchange" not in plan


def test_verify_repairs_corrupt_and_missing_partitions_and_reports_all_changes(
    spark, awkward, target, tmp_path
):
    unchanged = [make_fee(year, 1.0) for year in (2016, 2017, 2018)]
    sync_sources(
        spark,
        make_fee_sources(
            spark, awkward, *unchanged, make_fee(2019, 2.0), make_fee(2020, 3.0)
        ),
        target,
    )
    restored_dir = shutil.copytree(
        target, tmp_path / "restored", ignore=shutil.ignore_patterns("fiscal_year=2016")
    )
    for file in Path(restored_dir).glob("fees/*/fiscal_year=2017/*.parquet"):
        # Truncate the file to simulate corruption.
        file.write_bytes(file.read_bytes()[:-20])

    sources = make_fee_sources(
        spark, awkward, *unchanged, make_fee(2020, 4.0), make_fee(2021, 5.0)
    )
    assert_rows(
        sync_sources(spark, sources, str(restored_dir), verify=True),
        "fiscal_year change previous_row_count row_count quantity",
        (2016, "repaired", 1, 1, 1.0),
        (2017, "repaired", 1, 1, 1.0),
        (2018, "kept", 1, 1, 1.0),
        (2019, "removed", 1, 0, None),
        (2020, "rewritten", 1, 1, 4.0),
        (2021, "added", 0, 1, 5.0),
    )


def test_sync_impact_reports_updates_and_deletes_per_leaf_after_interrupted_run(
    spark, sample, target
):
    sync_sources(
        spark,
        make_fee_sources(
            spark,
            sample,
            make_fee(2019, 1.0),
            make_fee(2020, 2.0),
            make_fee(2020, 2.0),
            make_fee(2021, 3.0),
        ),
        target,
    )
    sources = make_fee_sources(
        spark,
        sample,
        make_fee(2019, 1.0),
        make_fee(2020, 2.0),
        make_fee(2021, 3.0, "Metro Central"),
    )
    with stopped_at_commit(1):
        report_source_sync_impact(spark, sources, target)
    impact_df = report_source_sync_impact(spark, sources, target)
    assert_rows(
        impact_df,
        "entry_date group_name rows_added rows_removed amount_change",
        (date(2020, 1, 1), "South", 0, 1, -2.0),
        (date(2021, 1, 1), "South", 0, 1, -3.0),
        (date(2021, 1, 1), "Central", 1, 0, 3.0),
    )
    assert report_source_sync_impact(spark, sources, target).isEmpty()
    assert_same(
        report_source_sync_impact(spark, sources, target, since_version=1), impact_df
    )


def test_monthly_sync_impact_matches_rows_received_that_month(spark, sample, target):
    sync_sources(spark, sample, target, Period(date(2021, 10, 3)))
    expected_sql = """
        SELECT entry_date, series_id, account, group_name, series,
               count(*) AS rows_added, 0::BIGINT AS rows_removed, sum(quantity) AS amount_change
        FROM {{posted_rows}} WHERE received_at >= '2021-10-03' AND received_at < '2021-11-03' GROUP BY ALL"""
    assert_same(
        report_source_sync_impact(spark, sample, target),
        run_sql(sample, expand_sql(expected_sql)),
    )


def test_synced_model_matches_full_rebuild_with_renamed_series_and_ambiguous_ids(
    spark, target
):
    def sync_and_compare(*entries):
        rows = [
            ("AC", date(year, 1, 1), key, "Account", "Group", series, 1.0)
            for year, key, series in entries
        ]
        sources = make_source_dfs(spark, ledger_entries=rows)
        rebuilt_store = Store(spark)
        result = rows_of(
            sync_model(spark, sources, target), "fiscal_year", "change", "fact_rows"
        )
        publish_model(sources["ledger_entries"], rebuilt_store, DEFAULT_PERIOD)
        for table in ("fact", "quarantine", "series", "dates"):
            assert_same(Store(spark, target).read(table), rebuilt_store.read(table))
        return result

    unchanged = [(2019, "B", "Second"), (2020, "B", "Second")]
    sync_and_compare((2018, "A", "First"), (2019, "A", "First"), *unchanged)
    changes = sync_and_compare(
        (2018, "A", "Renamed"), (2019, "A", "Renamed"), *unchanged, (2021, "B", "Rival")
    )
    assert changes == [(2018, "kept", 1), (2019, "rewritten", 1), (2020, "removed", 0)]
