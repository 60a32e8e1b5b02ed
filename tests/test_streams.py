"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from time import monotonic, sleep
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_parquet_files,
    make_arrow_table,
    assert_same,
    override_sources,
    rows_of,
    run_sql,
    stopped_at_commit,
)
from weighbridge import Period, Store
from weighbridge.catalog import load_reference_sql
from weighbridge.sources.tables import read_table
from weighbridge.streaming import arrivals, sinks
from weighbridge.streaming.actuals import (
    stream_actuals_ledger,
    stream_forecast_attainment,
)
from weighbridge.streaming.arrivals import stream_csv_intake, stream_daily_intake
from weighbridge.streaming.corrections import stream_corrected_tonnage
from weighbridge.streaming.sinks import TriggerConfig

TABLES = generate_edge_case_tables(seed=2)
STREAMING_TABLES = ("deliveries", "fees", "ledger_lines")
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_source_batches(source_dir, *batch_indices: int) -> str:
    """Write one third of each streaming table per batch index. Static tables are written with batch 0."""
    for batch_index in batch_indices:
        append_parquet_files(
            source_dir,
            **{name: TABLES[name][batch_index::3] for name in STREAMING_TABLES},
        )
    return append_parquet_files(
        source_dir,
        **{
            name: rows
            for name, rows in TABLES.items()
            if 0 in batch_indices and name not in STREAMING_TABLES
        },
    )


@pytest.mark.parametrize(
    "stream",
    [
        stream_actuals_ledger,
        stream_forecast_attainment,
        stream_corrected_tonnage,
        stream_daily_intake,
    ],
)
def test_processes_rows_exactly_once_across_restarts(spark, tmp_path, target, stream):
    sources = write_source_batches(tmp_path, 0, 1)
    with stopped_at_commit(1, after=True):
        stream(spark, sources, target, pace=ONE_FILE_PER_BATCH)
    with stopped_at_commit(1):
        stream(spark, sources, target, pace=ONE_FILE_PER_BATCH)
    write_source_batches(tmp_path, 2)
    assert_same(
        stream(spark, sources, target, pace=ONE_FILE_PER_BATCH),
        run_sql(sources, load_reference_sql(stream)),
    )
    assert Store(spark, target).version == 3


def test_retention_expires_only_versions_from_current_run(spark, tmp_path, target):
    stream_corrected_tonnage(
        spark, write_source_batches(tmp_path, 0), target, rows_per_slice=50
    )
    previous_run_dirs = set(Path(target).glob("*/write=*"))
    sources = write_source_batches(tmp_path, 1, 2)
    trigger_config = TriggerConfig(files_per_batch=1, keep_versions=1)
    append_parquet_files(tmp_path, deliveries=TABLES["deliveries"][:1])
    totals_df = stream_corrected_tonnage(spark, sources, target, trigger_config)
    assert_same(
        totals_df, run_sql(sources, load_reference_sql(stream_corrected_tonnage))
    )
    assert sorted(
        int(commit.stem) for commit in Path(target).glob("_commits/*.json")
    ) == [1, 4]
    assert {
        Path(path.removeprefix("file:"))
        for path in Store(spark, target).superseded_folders()
    } == previous_run_dirs
    assert Store(spark, target).read("delivery_versions").count() == len(
        {row[0] for row in TABLES["deliveries"]}
    )


def test_stream_fails_on_schema_mismatch_after_startup(spark, tmp_path, target):
    sources = write_source_batches(tmp_path, 0)
    original_run = sinks.run

    def run_with_invalid_file(*args):
        append_parquet_files(
            tmp_path,
            fees=make_arrow_table("fees", TABLES["fees"]).drop_columns("units"),
        )
        original_run(*args)

    with patch.object(sinks, "run", run_with_invalid_file), pytest.raises(
        PySparkException, match="units is missing"
    ):
        stream_actuals_ledger(spark, sources, target)
    assert Store(spark, target).version == 0


@pytest.mark.parametrize("column", ["line_no", "raw_line"])
def test_csv_stream_fails_on_missing_column(spark, tmp_path, target, column):
    def run_with_invalid_file(*args):
        append_parquet_files(
            tmp_path,
            ledger_lines=make_arrow_table(
                "ledger_lines", TABLES["ledger_lines"]
            ).drop_columns(column),
        )
        sinks.run(*args)

    sources = write_source_batches(tmp_path, 0)
    error_pattern = rf"/\w+\.parquet: {column} is missing"
    with patch.object(arrivals, "run", run_with_invalid_file), pytest.raises(
        PySparkException, match=error_pattern
    ):
        stream_csv_intake(spark, sources, target)
    assert spark.read.schema("file_id bigint").parquet(f"{target}/ledger").isEmpty()


def test_csv_lines_are_appended_once(spark, tmp_path, target):
    stream_csv_intake(spark, write_source_batches(tmp_path, 0), target)
    sources = write_source_batches(tmp_path, 1, 2)
    totals_df = stream_csv_intake(spark, sources, target, ONE_FILE_PER_BATCH)
    assert_same(totals_df, run_sql(sources, load_reference_sql(stream_csv_intake)))
    data_lines = [
        (file_id, line_no)
        for file_id, line_no, line in TABLES["ledger_lines"]
        if line and line_no > 1
    ]
    assert (
        rows_of(spark.read.parquet(f"{target}/ledger"), "file_id", "line_no")
        == data_lines
    )


def test_open_month_is_excluded_until_closed(spark, sample, tmp_path, target):
    fee = (
        1,
        date(2021, 11, 1),
        "Metro South",
        "MSW",
        "Full ET",
        4.0,
        datetime(2021, 11, 2),
    )
    source_dir = append_parquet_files(tmp_path, deliveries=[], fees=[fee])
    sources = override_sources(
        source_dir, series_rules=f"{sample}/series_rules.parquet"
    )
    assert stream_actuals_ledger(spark, sources, target).isEmpty()
    closed_df = stream_actuals_ledger(spark, sources, target, Period(date(2021, 12, 1)))
    assert rows_of(closed_df, "series_id", "amount") == [("B2a", 4.0)]


def test_correction_retracts_previous_version_without_precision_loss(
    spark, tmp_path, target
):
    def make_delivery(delivery_id, month, tons, received_at):
        return delivery_id, 2021, month, "Glass", "Hauler", None, tons, received_at

    early = datetime(2021, 4, 1)
    late = datetime(9000, 1, 1, 0, 0, 0, 1)
    initial_rows = [
        make_delivery(1, 1, 0.1, early),
        make_delivery(2, 1, 1e26, early),
        make_delivery(3, 2, 7.0, early),
        make_delivery(4, 3, 2.0, early),
    ]
    tiny_delivery = make_delivery(2**62, 4, 4e-13, early)
    stream_corrected_tonnage(
        spark,
        append_parquet_files(tmp_path, deliveries=[*initial_rows, tiny_delivery]),
        target,
        rows_per_slice=1,
    )
    corrections = [
        make_delivery(2, 1, 0.2, late),
        make_delivery(3, 3, None, late),
        make_delivery(4, 1, 2.0, late),
        make_delivery(1, 1, 0.1, early),
    ]
    assert rows_of(
        stream_corrected_tonnage(
            spark, append_parquet_files(tmp_path, deliveries=corrections), target
        )
    ) == [
        (date(2021, 1, 1), "glass", 3, pytest.approx(2.3, rel=1e-15), 1),
        (date(2021, 3, 1), "glass", 1, None, 1),
        (date(2021, 4, 1), "glass", 1, 4e-13, 0),
    ]


def test_deduplicates_repeatedly_resent_id(spark, tmp_path):
    sources = append_parquet_files(
        tmp_path, deliveries=[(7, *row[1:]) for row in TABLES["deliveries"]] * 30
    )
    append_parquet_files(tmp_path, deliveries=TABLES["deliveries"] * 6)
    assert_same(
        stream_corrected_tonnage(spark, sources),
        run_sql(sources, load_reference_sql(stream_corrected_tonnage)),
    )


@pytest.mark.parametrize(
    ("stream", "table"),
    [(stream_daily_intake, "fees"), (stream_csv_intake, "ledger_lines")],
)
def test_stream_starts_with_empty_source_dir(spark, tmp_path, stream, table):
    assert stream(spark, {table: str(tmp_path)}).isEmpty()


def test_stream_reads_partitioned_source(spark, awkward, tmp_path):
    read_table(spark, awkward, "deliveries").write.partitionBy("report_year").parquet(
        str(tmp_path / "years")
    )
    totals_df = stream_corrected_tonnage(spark, {"deliveries": str(tmp_path / "years")})
    assert_same(
        totals_df, run_sql(awkward, load_reference_sql(stream_corrected_tonnage))
    )


def test_stream_fails_when_existing_totals_have_no_checkpoint(spark, awkward, target):
    store = Store(spark, target)
    store.write("actuals", spark.range(1))
    store.commit()
    with pytest.raises(FileNotFoundError, match="_checkpoints"):
        stream_actuals_ledger(spark, awkward, target)


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, target):
    def wait_for_batches(count):
        deadline = monotonic() + 120
        while (
            Store(spark, target).version < count
            and not future.done()
            and monotonic() < deadline
        ):
            sleep(0.2)

    sources = append_parquet_files(tmp_path, fees=TABLES["fees"][::2])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_intake,
            spark,
            sources,
            target,
            TriggerConfig(interval="1 second"),
        )
        wait_for_batches(1)
        append_parquet_files(tmp_path, fees=TABLES["fees"][1::2])
        wait_for_batches(2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert_same(
            future.result(), run_sql(sources, load_reference_sql(stream_daily_intake))
        )
