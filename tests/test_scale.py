"""Tests for physical plan properties that matter at scale but are not visible in small results."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.support import assert_same, make_source_dfs, rows_of
from weighbridge import Store
from weighbridge.catalog import discover_queries
from weighbridge.inputs import (
    build_ledger,
    read_ledger_with_bounds,
    read_csv_rows,
    read_forecast_entries,
    read_ledger,
)
from weighbridge.jobs.consolidation import publish_series_label_history
from weighbridge.jobs.publishing import publish_model, publish_report_cube
from weighbridge.operators import pages, upsert
from weighbridge.operators.joins import salted_join, with_group_totals
from weighbridge.operators.selections import resolve_cell_keys, with_selection_key
from weighbridge.operators.star import StarModel
from weighbridge.operators.upsert import merge_deliveries
from weighbridge.operators.views import build_report_cube
from weighbridge.period import DEFAULT_PERIOD
from weighbridge.plans import (
    audit,
    calendars,
    dashboard,
    entities,
    intake,
    monitoring,
    variance,
    viewers,
)
from weighbridge.session import session_setting
from weighbridge.sources.tables import read_table

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_executed_plan(df).partition("\n+- == Initial Plan ==")[0]


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast and lowering AQE thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def test_plans_avoid_cross_joins_single_partition_sorts_and_row_wise_python_udfs(
    spark, awkward
):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(writer, path):
        write_plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_plan), ThreadPoolExecutor(
        6
    ) as pool:
        query_plans = list(
            pool.map(
                lambda query: get_executed_plan(query(spark, awkward)),
                discover_queries().values(),
            )
        )
    forbidden = re.compile(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
    )
    assert write_plans
    assert [plan for plan in write_plans + query_plans if forbidden.search(plan)] == []


def test_ledger_scans_each_source_once_and_pushes_down_date_filters(large, sample):
    plan = get_executed_plan(build_ledger(large, sample, DEFAULT_PERIOD))
    scanned_tables = re.findall(r"FileScan .*/(\w+)\.parquet", plan)
    # The small code map is scanned twice: to filter the forecasts, then to map their totals to leaves.
    assert sorted(scanned_tables) == [
        "code_map",
        "code_map",
        "deliveries",
        "fees",
        "forecasts",
        "vintages",
    ]
    assert "GreaterThanOrEqual(report_year,2015)" in plan
    assert "GreaterThanOrEqual(submission_date,2015-07-01)" in plan
    assert "received_at" not in plan


@pytest.mark.parametrize("row_by_row", [audit.actuals_lineage, read_csv_rows])
def test_row_level_transforms_avoid_shuffles_and_stay_under_jit_limit(
    spark, sample, capsys, row_by_row
):
    df = row_by_row(spark, sample)
    assert "Exchange" not in get_executed_plan(df)
    df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT
    )


def test_csv_line_is_split_once(spark, sample):
    assert (
        get_executed_plan(audit.ledger_csv_faults(spark, sample)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    "report",
    [
        entities.entity_drill_through,
        intake.frequent_reporters,
        monitoring.forecast_accuracy,
        variance.prior_year_bridge,
        variance.top_variance_drivers,
        variance.volume_mix_variance,
    ],
)
def test_totals_and_prior_years_do_not_rescan_sources(large, sample, report):
    scanned_tables = re.findall(
        r"FileScan .*/(\w+)\.parquet", get_final_plan(report(large, sample))
    )
    assert len(scanned_tables) == len(set(scanned_tables)) > 0


def test_cube_rolls_up_yearly_totals_from_monthly_totals(large, sample):
    cube_df = build_report_cube(*read_ledger_with_bounds(large, sample))
    assert get_final_plan(cube_df).count("FileScan") == 1


def test_cube_reads_each_shuffle_once_and_rebalances_before_exploding_years_into_cells(
    large, sample
):
    plan = get_final_plan(build_report_cube(*read_ledger_with_bounds(large, sample)))
    assert plan.count("Exchange hashpartitioning") == 3
    assert "ReusedExchange" not in plan
    assert re.search(r"Generate inline.*month_no(.*\n)+.*Exchange .*REBALANCE", plan)


@pytest.mark.parametrize(
    ("report", "n_scans"),
    [
        (dashboard.overview, 1),
        (viewers.filter_measures, 1),
        (calendars.calendar_periods, 0),
    ],
)
def test_calendar_bounds_require_no_extra_scan(large, sample, report, n_scans):
    assert (
        len(re.findall(r"FileScan .*entry_date", get_final_plan(report(large, sample))))
        == n_scans
    )


def test_forecasts_are_aggregated_before_joining_to_leaves(large, sample):
    plan = get_executed_plan(read_forecast_entries(large, sample))
    plan_nodes = re.findall(
        r"Join \[source_code.*, (\w+)\n|HashAggregate\(keys=\[(source_code)", plan
    )
    assert ["".join(node) for node in plan_nodes] == [
        "Inner",
        "source_code",
        "source_code",
        "LeftSemi",
    ]


def test_business_days_are_counted_without_a_join(large, sample):
    assert "Join" not in get_executed_plan(
        calendars.reporting_lag_workdays(large, sample)
    )


@pytest.mark.parametrize(
    ("condition", "n_scans"), [("true", 3), ("series_id = 'no such id'", 2)]
)
def test_publish_model_scans_ledger_only_to_extract_ids_and_copy_rows(
    large, sample, condition, n_scans
):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(writer, path):
        write_plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_plan):
        publish_model(
            read_ledger(large, sample).filter(condition), Store(large), DEFAULT_PERIOD
        )
    assert (
        len(re.findall("FileScan .*(ledger_entries|/fact/)", "\n".join(write_plans)))
        == n_scans
    )


def test_cube_file_count_depends_on_advisory_partition_size(large, sample, target):
    def count_files_per_partition(advisory_size):
        with (
            session_setting(
                large, "spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_size
            ),
            session_setting(
                large, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
            ),
        ):
            files = publish_report_cube(large, sample, target).inputFiles()
        return len(files) / len(Store(large, target).folders("cube"))

    assert count_files_per_partition("64m") == 1 < count_files_per_partition("16k")


def test_cube_writer_config_does_not_leak_into_shared_session(spark, awkward, target):
    concurrent_writer_flags = []
    original_write = DataFrameWriter.parquet

    def record_config(writer, path):
        sessions = (spark, writer._df.sparkSession)
        concurrent_writer_flags.append(
            [
                session.conf.get("spark.sql.maxConcurrentOutputFileWriters") != "0"
                for session in sessions
            ]
        )
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_config):
        publish_report_cube(spark, awkward, target)
    assert concurrent_writer_flags == [[False, True]]


def test_top_n_limit_is_applied_before_shuffle(large, sample):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(variance.top_variance_drivers(large, sample)),
    )


def test_group_totals_join_splits_skewed_partition(large):
    skewed_df = large.range(300_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 1000) AS team"
    )
    with_totals_df = with_group_totals(skewed_df, ["team"], size=F.count("*"))
    assert "skew=true" in get_final_plan(
        with_totals_df.agg(F.sum(F.col("id") / F.col("size")))
    )


def test_salted_join_distributes_hot_key_without_losing_rows(large):
    skewed_df = large.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS team"
    )
    teams_df = large.range(900).selectExpr("id AS team", "string(id) AS name")
    joined_df = salted_join(skewed_df, teams_df, ["team"], spread_by="id")
    assert_same(joined_df, skewed_df.join(teams_df, "team"))
    with session_setting(
        large, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert (
            max(
                size
                for _, size in rows_of(
                    joined_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 5_000
        )


def test_large_selections_resolve_keys_only_for_selected_groups_that_exist(spark):
    paths_df = spark.range(20_000).selectExpr(
        "'A' AS account", "string(id) AS group_name"
    )
    accounts = ["A", *map(str, range(30))]
    series = [f"series {number}" for number in range(20)]
    filters = [
        (n, "FY", None, accounts, [*map(str, range(n, 80_000, 2_000))], series, None)
        for n in range(20)
    ]
    selections_df = with_selection_key(
        make_source_dfs(spark, report_filters=filters)["report_filters"]
    )
    assert resolve_cell_keys(selections_df, paths_df).count() == 20 * 10 * 20


def test_viewer_pages_build_four_cells_per_month_for_single_series(spark):
    entries = [
        ("AC", date(year, 3, 1), name, name, name, name, 1.0)
        for year in (2019, 2021)
        for name in "AB"
    ]
    sources = make_source_dfs(
        spark,
        ledger_entries=entries,
        report_filters=[{"filter_id": 1, "year_type": "CY"}],
    )
    model = StarModel.from_ledger(sources["ledger_entries"], DEFAULT_PERIOD)
    with patch.object(
        pages, "cells_for_all_shapes", wraps=pages.cells_for_all_shapes
    ) as rollup_spy:
        pages_df = pages.build_viewer_pages(
            model, sources["report_filters"], DEFAULT_PERIOD
        )
    assert pages.cells_for_all_shapes(*rollup_spy.call_args.args).count() == 4 * len(
        entries
    )
    assert rows_of(pages_df.filter("page = 'overview'"), "account", "ac", "py") == [
        ("A", 2.0, 1.0),
        ("B", 2.0, 1.0),
    ]


def test_label_history_months_are_not_broadcast_even_when_files_are_small(
    spark, target
):
    entries = [
        (
            "AC",
            date(2021, month, 9),
            f"S{number}",
            "Account",
            "Group",
            "Old" if month < 4 else "New",
            1.0,
        )
        for number in range(20)
        for month in range(1, 13)
    ]
    with patch.object(
        Store, "write", autospec=True, side_effect=Store.write
    ) as write_spy:
        publish_series_label_history(
            spark, make_source_dfs(spark, ledger_entries=entries), target
        )
    [fact_df] = [
        call.args[2] for call in write_spy.call_args_list if call.args[1] == "fact"
    ]
    assert "Broadcast" not in get_final_plan(fact_df)
    assert rows_of(Store(spark, target).read("fact").groupBy("version_no").count()) == [
        (1, 60),
        (2, 180),
    ]


def test_small_upsert_shuffles_only_affected_rows(large, sample, target):
    deliveries_df = read_table(large, sample, "deliveries")
    store = Store(large, target)
    merge_deliveries(store, deliveries_df)
    upsert_rows = [
        (row_id, *deliveries_df.first()[1:])
        for row_id in (deliveries_df.first().delivery_id, 10**12)
    ]
    with patch.object(
        store, "replace_partitions", wraps=store.replace_partitions
    ) as replace_spy:
        merge_deliveries(
            store, make_source_dfs(large, deliveries=upsert_rows)["deliveries"]
        )
    plan = get_final_plan(replace_spy.call_args.args[1])
    assert plan.count("Exchange hashpartitioning") == 1
    assert sorted(re.findall(r"BroadcastHashJoin .*(Left\w+)", plan)) == [
        "LeftAnti",
        "LeftSemi",
    ]


def heaviest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("delivery_id").agg(F.max("tons").alias("tons"))


def test_large_upsert_shuffles_only_rows_with_conflicting_ids(
    large, target, monkeypatch
):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_IDS", 100)
    store = Store(large, target)
    combine_spy = Mock(wraps=heaviest)
    with patch.object(
        store, "replace_partitions", wraps=store.replace_partitions
    ) as replace_spy:
        for start, end, tons in [(0, 5_000, 1), (4_990, 6_000, 2)]:
            batch_df = large.range(start, end).selectExpr(
                "xxhash64(id) AS delivery_id", f"{tons} AS tons"
            )
            upsert.merge_by_id(
                store, "weights", batch_df, combine_spy, upsert.ROWS_PER_SLICE
            )
    assert [call.args[0].count() for call in combine_spy.call_args_list] == [0, 20]
    assert "NestedLoopJoin" not in get_executed_plan(
        replace_spy.call_args_list[0].args[1]
    )
    assert (
        get_final_plan(replace_spy.call_args.args[1]).count("Exchange hashpartitioning")
        == 1
    )
    assert rows_of(store.read("weights").groupBy("tons").count()) == [
        (1, 4_990),
        (2, 1_010),
    ]


@pytest.mark.parametrize("most_broadcast", [100, 0])
def test_upsert_scans_outside_batch_id_range_only_to_copy_rows(
    large, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_IDS", most_broadcast)
    large.range(1_000).selectExpr("id AS delivery_id", "id % 2 AS tons").write.parquet(
        str(tmp_path / "source")
    )
    source_df = large.read.parquet(str(tmp_path / "source"))
    store = Store(large)
    upsert.merge_by_id(store, "weights", source_df, heaviest, upsert.ROWS_PER_SLICE)
    with patch.object(
        store, "replace_partitions", wraps=store.replace_partitions
    ) as replace_spy:
        upsert.merge_by_id(
            store,
            "weights",
            source_df.filter("delivery_id / 10 >= 99"),
            heaviest,
            upsert.ROWS_PER_SLICE,
        )
    scans = re.findall(
        r"FileScan .*delivery_id.*", get_executed_plan(replace_spy.call_args.args[1])
    )
    assert ["GreaterThanOrEqual(delivery_id,990)" in scan for scan in scans].count(
        False
    ) == 1
    assert_same(store.read("weights").drop("id_slice"), source_df)


def test_upsert_recounts_only_partitions_that_could_exceed_size_limit(spark, target):
    def upsert_id_range(start, end):
        """Upsert IDs in [start, end) and return the number of stored rows counted and the resulting partition count."""
        store = Store(spark, target)
        batch_df = spark.range(start, end).selectExpr("id AS delivery_id", "1 AS tons")
        with patch.object(
            upsert, "_slice_sizes", wraps=upsert._slice_sizes
        ) as count_spy:
            upsert.merge_by_id(store, "weights", batch_df, heaviest, rows_per_slice=100)
        store.commit()
        return sum(call.args[0].count() for call in count_spy.call_args_list), len(
            store.folders("weights")
        )

    assert [upsert_id_range(0, 100), upsert_id_range(100, 150)] == [(0, 1), (0, 1)]
    # Replayed IDs raise the recorded partition size without adding rows, so they trigger a recount but no split.
    assert [upsert_id_range(0, 40), upsert_id_range(0, 40)] == [(0, 1), (150, 1)]
    assert [
        upsert_id_range(150, 400),
        upsert_id_range(390, 410),
        upsert_id_range(0, 10),
    ] == [(150, 4), (0, 4), (0, 4)]

    store_without_sizes = Store(spark, target)
    store_without_sizes.remark("weights")
    store_without_sizes.commit()
    n_counted_rows, n_partitions = upsert_id_range(410, 550)
    assert (n_counted_rows, n_partitions) == (pytest.approx(110, abs=11), 5)
    assert rows_of(Store(spark, target).read("weights"), "delivery_id") == rows_of(
        spark.range(550)
    )


@pytest.mark.parametrize(
    ("delivery_id", "most_files"), [("id", 8 + 7), ("xxhash64(id)", 8)]
)
def test_large_upsert_limits_file_count_regardless_of_id_order(
    spark, target, monkeypatch, delivery_id, most_files
):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_IDS", 100)
    batch_df = spark.range(4_000, numPartitions=8).selectExpr(
        f"{delivery_id} AS delivery_id", "1 AS tons"
    )
    store = Store(spark, target)
    assert (
        len(
            upsert.merge_by_id(store, "weights", batch_df, heaviest, rows_per_slice=500)
        )
        == 8
    )
    assert len(store.read("weights").inputFiles()) <= most_files
    assert_same(store.read("weights").drop("id_slice"), batch_df)
