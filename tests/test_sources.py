"""Tests for source readers, the scratch directory and the store."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import append_parquet_files, make_arrow_table, assert_same, rows_of
from weighbridge import CatalogTable, Store
from weighbridge.sources.schemas import SchemaMismatch
from weighbridge.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    make_scratch_path,
    stage,
    workspace,
)
from weighbridge.sources.tables import read_table, stream_table


def values(spark, *rows: str):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(part, amount)")


@pytest.mark.parametrize(
    "read", [read_table, lambda *args: stream_table(*args, files_per_batch=1)]
)
def test_schema_mismatch_lists_missing_and_mistyped_columns(spark, tmp_path, read):
    source_dir = append_parquet_files(
        tmp_path, vintages=pa.table({"vintage_id": ["1"], "vintage_name": ["Fall"]})
    )
    with pytest.raises(
        SchemaMismatch,
        match="vintage_id is string, expected bigint; start_date is missing",
    ):
        read(spark, source_dir, "vintages")


def test_schema_is_revalidated_after_file_changes(spark, tmp_path):
    table = make_arrow_table("holidays", [(None, "Closed")])
    path = tmp_path / "holidays.parquet"
    pq.write_table(table, path)
    assert read_table(spark, str(tmp_path), "holidays").count() == 1
    pq.write_table(table.drop_columns("holiday_date"), path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "holidays")


def test_undeclared_columns_are_dropped(spark, tmp_path):
    table = make_arrow_table("holidays", [(None, "Closed")]).add_column(
        0, "remark", [["unused"]]
    )
    spark.createDataFrame(table).createOrReplaceTempView("closing_days")
    for sources in (
        append_parquet_files(tmp_path, holidays=table),
        {"holidays": CatalogTable("closing_days")},
    ):
        assert_same(
            read_table(spark, sources, "holidays"), table.drop_columns("remark")
        )


def test_stage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    staged_df = stage(spark.range(3), "numbers")
    assert staged_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        make_scratch_path(cluster_session, "anything")


def test_writes_become_visible_atomically_on_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write("one", spark.range(1))
    store.commit(day="Monday")
    store.write("one", spark.range(2))
    store.write("two", spark.range(2))
    before_commit = Store(spark, str(tmp_path))
    store.commit(day="Tuesday")
    after_commit = Store(spark, str(tmp_path))

    assert (
        before_commit.read("one").count(),
        "two" in before_commit,
        before_commit.notes,
    ) == (1, False, {"day": "Monday"})
    assert (
        after_commit.read("one").count(),
        "two" in after_commit,
        after_commit.notes,
    ) == (2, True, {"day": "Tuesday"})
    assert Store(spark, str(tmp_path), version=1).read("one").count() == 1
    superseded_dirs = [f"file:{folder}" for folder in before_commit.folders("one")]
    assert (
        before_commit.superseded_folders()
        == after_commit.superseded_folders()
        == superseded_dirs
    )
    assert after_commit.superseded_folders(keep_versions=5) == []


def test_append_keeps_existing_files_and_is_isolated_until_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append("numbers", spark.range(2))
    store.commit()
    store.append("numbers", spark.range(1, 3))
    snapshot = Store(spark, str(tmp_path))
    assert (rows_of(snapshot.read("numbers")), rows_of(store.read("numbers"))) == (
        [(0,), (1,)],
        [(0,), (1,), (1,), (2,)],
    )
    assert set(snapshot.folders("numbers")) < set(store.folders("numbers"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write("numbers", spark.range(3))
    store.commit()
    with pytest.raises(PySparkException, match="stopped"):
        store.write(
            "numbers",
            spark.range(9).selectExpr("IF(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert Store(spark, str(tmp_path)).read("numbers").count() == 3


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert Store(spark, str(tmp_path)).notes == {"by": "first"}


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for _ in range(10):
            writers = [Store(spark, str(tmp_path)) for _ in range(8)]
            futures = [
                pool.submit(writer.commit, by=writer_id)
                for writer_id, writer in enumerate(writers)
            ]
            successful_ids = [
                writer_id
                for writer_id, future in enumerate(futures)
                if not future.exception()
            ]
            assert successful_ids == [Store(spark, str(tmp_path)).notes["by"]]


def test_workspace_is_deleted_on_exit(spark):
    with workspace(spark) as materialize:
        [file] = materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
        assert Path(file.removeprefix("file://")).exists()
    assert not Path(file.removeprefix("file://")).exists()


def test_finds_latest_version_after_old_commits_expire(spark, tmp_path):
    for version in range(11):
        store = Store(spark, str(tmp_path))
        assert store.version == version
        store.commit()
    (tmp_path / "_commits" / "00000001.json").unlink()
    assert Store(spark, str(tmp_path)).version == 11


def test_replaces_only_specified_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write(
        "parts",
        values(spark, "('kept', 1)", "(NULL, 2)", "('a/b=c %', 3)", "('emptied', 4)"),
        ["part"],
    )
    original_dirs = set(store.folders("parts"))
    store.replace_partitions(
        "parts", values(spark, "('a/b=c %', 5)"), ["part"], [["a/b=c %"], ["emptied"]]
    )
    assert rows_of(store.read("parts")) == [(None, 2), ("a/b=c %", 5), ("kept", 1)]
    assert len(original_dirs & set(store.folders("parts"))) == 2
    assert all(Path(folder).exists() for folder in original_dirs)

    with pytest.raises(ValueError, match="outside"):
        store.replace_partitions(
            "parts", values(spark, "('kept', 6)"), ["part"], [["emptied"]]
        )
