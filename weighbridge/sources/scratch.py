"""Materialize intermediate tables in the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from weighbridge.session import session_setting
from weighbridge.sources.filesystem import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A function that materializes a DataFrame under a label and reads it back.
Stage = Callable[[DataFrame, str], DataFrame]


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. Its contents are deleted when the application exits."""
    return f"{_get_application_dir(spark, _get_checkpoint_dir(spark))}/{label}-{uuid4().hex}"


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to a scratch table and read it back.

    This truncates the lineage and lets Spark plan downstream joins from the table's actual size, not an estimate.
    """
    return _materialize_to_parquet(rows, make_scratch_path(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a staging function for large intermediate tables, which are deleted when the context exits.

    Shuffle files are cleaned up as soon as their job finishes, so only one step's shuffle data is on disk at a time.
    Use the module-level `stage` for any result that must outlive the context.
    """
    app_dir = _get_application_dir(spark, _get_checkpoint_dir(spark))
    with (
        FileSystem(spark, app_dir).transient_folder(
            app_dir, "workspace"
        ) as workspace_dir,
        session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"),
    ):
        yield lambda rows, label: _materialize_to_parquet(
            rows, f"{workspace_dir}/{label}-{uuid4().hex}"
        )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
    )


@cache
def _get_application_dir(spark: SparkSession, shared_folder: str) -> str:
    return FileSystem(spark, shared_folder).temporary_folder(
        shared_folder, "weighbridge"
    )
