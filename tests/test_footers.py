"""Tests for per-file Parquet schema validation and date ranges read from footer statistics."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, assert_same, rows_of
from weighbridge import CatalogTable, Store
from weighbridge.inputs import read_calendar_bounds
from weighbridge.jobs.landing import audit_source_files
from weighbridge.sources import footers
from weighbridge.sources.schemas import SchemaMismatch, ddl
from weighbridge.sources.tables import read_table_with_date_range, read_table


@pytest.fixture(params=["on the spot", "in tasks", "out of Arrow's reach"])
def each_way(request, monkeypatch):
    if request.param != "on the spot":
        monkeypatch.setattr(footers, "FILES_WITHOUT_A_JOB", 0)
        monkeypatch.setattr(footers, "FILES_PER_TASK", 2)
    if request.param == "out of Arrow's reach":
        monkeypatch.setattr(footers, "_ARROW_SCHEMES", {"file": "unknown"})


@pytest.fixture
def folder(tmp_path) -> Path:
    """Create an empty ledger directory whose path requires URL escaping."""
    (path := tmp_path / "a b%20é" / "ledger_entries.parquet").mkdir(parents=True)
    return path


def make_ledger_table(*days):
    return make_arrow_table(
        "ledger_entries",
        [("AC", day, "A", "Account", "Group", "Series", 1.0) for day in days],
    )


def register_catalog_table(spark, folder, columns=None, clause=""):
    name = f"ledger_{uuid4().hex}"
    columns = columns or ddl("ledger_entries")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet {clause} LOCATION '{folder}'"
    )
    return name, {"ledger_entries": CatalogTable(name)}


def extremes(spark, folder, sources=None):
    _, date_range_df = read_table_with_date_range(
        spark, sources or str(folder.parent), "ledger_entries"
    )
    return *rows_of(date_range_df)[0], (
        "scanned" if date_range_df.inputFiles() else "known"
    )


@pytest.mark.usefixtures("each_way")
def test_schema_mismatch_identifies_invalid_file(spark, folder):
    valid_table = make_ledger_table(date(2020, 1, 1))
    for name in "abdef":
        pq.write_table(valid_table, folder / name)
    (folder / "without any byte").touch()
    assert read_table(spark, str(folder.parent), "ledger_entries").count() == 5

    pq.write_table(valid_table.drop_columns("amount"), folder / "c")
    with pytest.raises(
        SchemaMismatch, match="1 of 7 files .*/c: amount is missing, expected double"
    ):
        read_table(spark, str(folder.parent), "ledger_entries")
    # Intentionally corrupt two files.
    (folder / "b").write_text("something else altogether")
    with pytest.raises(SchemaMismatch, match="2 of 7 files .*/b: not a Parquet file"):
        read_table(spark, str(folder.parent), "ledger_entries")
    file_bytes = (folder / "a").read_bytes()
    (folder / "a").write_bytes(b"\xff" * len(file_bytes) + file_bytes[-8:])
    with pytest.raises(
        SchemaMismatch, match="3 of 7 files .*/a: the footer is damaged"
    ):
        read_table(spark, str(folder.parent), "ledger_entries")


@pytest.mark.usefixtures("each_way")
def test_date_range_uses_footer_statistics_and_scans_when_missing(spark, folder):
    pq.write_table(make_ledger_table(), folder / "empty")
    pq.write_table(make_ledger_table(None), folder / "undated")
    assert extremes(spark, folder) == (None, None, "known")
    pq.write_table(
        make_ledger_table(date(2021, 3, 1), None, date(2016, 2, 29)),
        folder / "groups",
        row_group_size=1,
    )
    pq.write_table(make_ledger_table(date(2022, 6, 1)), folder / "later")
    assert extremes(spark, folder) == (date(2016, 2, 29), date(2022, 6, 1), "known")
    assert rows_of(read_calendar_bounds(spark, str(folder.parent))) == [
        (date(2016, 1, 1), date(2022, 12, 31))
    ]
    pq.write_table(
        make_ledger_table(date(2030, 1, 1)), folder / "silent", write_statistics=False
    )
    assert extremes(spark, folder) == (date(2016, 2, 29), date(2030, 1, 1), "scanned")


def test_pre_gregorian_dates_fall_back_to_scan(spark, folder):
    pq.write_table(make_ledger_table(date(1500, 1, 1)), folder / "old")
    assert extremes(spark, folder) == (date(1500, 1, 1), date(1500, 1, 1), "scanned")


def test_partition_columns_are_discovered_only_below_table_root(spark, folder):
    ledger_df = spark.createDataFrame(
        make_ledger_table(date(2020, 1, 1), date(2021, 1, 1))
    )
    ledger_df.write.mode("append").partitionBy("scenario", "entry_date").parquet(
        str(folder)
    )
    assert_same(read_table(spark, str(folder.parent), "ledger_entries"), ledger_df)
    assert extremes(spark, folder) == (date(2020, 1, 1), date(2021, 1, 1), "scanned")
    with pytest.raises(SchemaMismatch, match="scenario is missing"):
        read_table(spark, {"ledger_entries": f"{folder}/scenario=AC"}, "ledger_entries")


def test_accepts_alternate_encodings_and_column_name_casing(spark, folder):
    plain = make_ledger_table(date(2020, 1, 1))
    encoded = plain.set_column(0, "SCENARIO", plain["scenario"].dictionary_encode())
    pq.write_table(
        encoded.set_column(3, "account", plain["account"].cast(pa.large_string())),
        folder / "recoded",
    )
    assert_same(read_table(spark, str(folder.parent), "ledger_entries"), plain)


def test_audit_reports_invalid_files_and_incorrect_footer_statistics(
    spark, folder, target
):
    table = make_ledger_table(date(2020, 1, 1), date(2021, 1, 1))
    pq.write_table(table, folder / "sound")
    pq.write_table(
        make_ledger_table(date(2019, 1, 1)), folder / "silent", write_statistics=False
    )
    pq.write_table(
        table.set_column(1, "entry_date", table["entry_date"].cast(pa.string())),
        folder / "mistyped",
    )

    # Intentionally corrupt the footer statistics by replacing the max date with the min date.
    file_bytes = (folder / "sound").read_bytes()
    footer_start = -8 - int.from_bytes(file_bytes[-8:-4], "little")
    min_bytes, max_bytes = (
        days.to_bytes(4, "little")
        for days in table["entry_date"].cast(pa.int32()).to_pylist()
    )
    (folder / "lying").write_bytes(
        file_bytes[:footer_start]
        + file_bytes[footer_start:].replace(max_bytes, min_bytes)
    )

    summary_df = audit_source_files(
        spark, str(folder.parent), target, ["ledger_entries"]
    )
    assert rows_of(summary_df) == [
        ("ledger_entries", 3, date(2019, 1, 1), date(2021, 1, 1), 1, 1)
    ]
    flagged_files_df = (
        Store(spark, target).read("files").filter("is_misleading OR fault IS NOT NULL")
    )
    assert [
        (Path(path).name, fault)
        for path, fault in rows_of(flagged_files_df, "path", "fault")
    ] == [
        ("lying", None),
        ("mistyped", "entry_date is string, expected date"),
    ]


def test_partition_value_overrides_dates_in_files(spark, folder):
    (partition := folder / "entry_date=2022-06-01").mkdir()
    pq.write_table(make_ledger_table(date(2001, 1, 1)), partition / "moved")
    assert extremes(spark, folder) == (date(2022, 6, 1), date(2022, 6, 1), "scanned")


def test_catalog_table_uses_footers_for_validation_and_date_range(spark, folder):
    valid_table = make_ledger_table(date(2020, 1, 1), date(2021, 1, 1))
    pq.write_table(valid_table, folder / "sound")
    name, sources = register_catalog_table(spark, folder)
    assert extremes(spark, folder, sources) == (
        date(2020, 1, 1),
        date(2021, 1, 1),
        "known",
    )

    pq.write_table(valid_table.drop_columns("amount"), folder / "short")
    # Intentionally write a corrupt file.
    (folder / "text").write_text("something else altogether")
    spark.catalog.refreshTable(name)
    with pytest.raises(
        SchemaMismatch, match="2 of 3 files .*/short: amount is missing"
    ):
        read_table(spark, sources, "ledger_entries")
    summary_df = audit_source_files(spark, sources, tables=["ledger_entries"])
    assert rows_of(summary_df, "row_count", "faulty_files", "misleading_files") == [
        (2, 2, 0)
    ]


def test_catalog_supplies_partition_columns_and_default_values(spark, folder, tmp_path):
    columns = ddl("ledger_entries").removesuffix(", amount double")
    name, sources = register_catalog_table(
        spark, folder, columns, "PARTITIONED BY (scenario)"
    )
    (external_dir := tmp_path / "elsewhere").mkdir()
    pq.write_table(
        make_ledger_table(date(2020, 1, 1)).drop_columns(["scenario", "amount"]),
        external_dir / "old",
    )
    spark.sql(
        f"ALTER TABLE {name} ADD PARTITION (scenario = 'FC') LOCATION '{external_dir}'"
    )
    spark.sql(f"ALTER TABLE {name} ADD COLUMN amount double DEFAULT 5")
    assert rows_of(
        read_table(spark, sources, "ledger_entries"), "scenario", "amount"
    ) == [("FC", 5.0)]


def test_view_date_range_ignores_underlying_file_statistics(spark, folder):
    pq.write_table(
        make_ledger_table(date(2020, 1, 1), date(2021, 1, 1)), folder / "sound"
    )
    name, _ = register_catalog_table(spark, folder)
    spark.sql(
        f"CREATE VIEW recent_{name} AS SELECT * FROM {name} WHERE entry_date > DATE '2020-06-01'"
    )
    sources = {"ledger_entries": CatalogTable(f"recent_{name}")}
    assert extremes(spark, folder, sources) == (
        date(2021, 1, 1),
        date(2021, 1, 1),
        "scanned",
    )
