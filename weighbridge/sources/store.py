"""Publish Parquet tables atomically, so that readers see all of a run's changes or none.

Every write goes to a new folder and nothing is overwritten. A small, numbered commit file then records the current
folders, so a failed run leaves the previous tables untouched:

    ROOT/TABLE/write=ID/[partition folders/]part-*.parquet
    ROOT/_commits/00000001.json
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weighbridge.sources.filesystem import FileSystem
from weighbridge.sources.scratch import make_scratch_path
from weighbridge.sources.tables import empty_table

log = logging.getLogger(__name__)

# Maps each table name to its `folders`, `schema` and optional `remarks`.
Tables = dict[str, dict[str, Any]]


class Store:
    """A snapshot of the tables under `root` at `version` (default: latest), plus this instance's uncommitted writes.

    `notes` holds metadata committed with the tables, such as the date they cover. Without a root, the store uses
    the shared scratch folder and is deleted when the application exits. Each root supports one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else make_scratch_path(spark, "store")
        self._files = FileSystem(spark, self.root)
        self.version = self._latest_version() if version is None else version
        commit = (
            json.loads(self._files.read_text(self._commit_path(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = commit.get("notes", {})
        self._published: Tables = commit.get("tables", {})
        self._saved: Tables = commit.get("saved", self._published)
        self._tables = dict(self._published)
        self._own_commits: dict[str, set[str]] = {}

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def folders(self, table: str) -> list[str]:
        """Return the table's current data folders, for external readers."""
        if table not in self:
            raise LookupError(f"no table {table} has been published under {self.root}")
        return [
            f"{self.root}/{table}/{folder}" for folder in self._tables[table]["folders"]
        ]

    def read(self, table: str) -> DataFrame:
        """Read a table. Filters on its partition columns use partition pruning."""
        return self._scan(table, self.folders(table))

    def salvage(self, table: str) -> DataFrame:
        """Read a table, skipping missing folders and corrupt files."""
        return self._scan(
            table,
            list(filter(self._files.exists, self.folders(table))),
            ignoreCorruptFiles=True,
        )

    def remark(self, table: str, **metadata: Any) -> None:
        """Set table-level metadata. Unlike the store's `notes`, it is cleared when the table changes."""
        self._tables[table] = self._tables[table] | {"remarks": metadata}

    def remarks(self, table: str) -> dict[str, Any]:
        """Return the metadata set since the table last changed, or an empty dict if the table does not exist."""
        return self._tables.get(table, {}).get("remarks", {})

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the entire table."""
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": self._save(table, df, partition_by),
        }

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if needed. Existing files are not modified."""
        existing = self._tables[table]["folders"] if table in self else []
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": existing + self._save(table, df, ()),
        }

    def write_files(self, table: str, write_fn: Callable[[str], None]) -> str:
        """Replace a non-Parquet table by calling `write_fn` on a new folder, and return that folder's path."""
        folder = self._new_folder(table)
        write_fn(folder)
        self._tables[table] = {"folders": [folder.rpartition("/")[2]]}
        return folder

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions: Iterable[Sequence[Any]],
    ) -> None:
        """Replace the given partitions with `df`, dropping those it has no rows for. Other partitions are unchanged."""
        replaced = {tuple(map(str, values)) for values in partitions}
        new_folders = self._save(table, df, partition_by)
        if unexpected := set(map(_parse_partition_values, new_folders)) - replaced:
            raise ValueError(
                f"{table}: rows lie outside the partitions being replaced, in {sorted(unexpected)}"
            )
        existing = self._tables[table]["folders"] if table in self else []
        retained = [
            folder
            for folder in existing
            if _parse_partition_values(folder) not in replaced
        ]
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": retained + new_folders,
        }

    def drop_partitions(self, table: str, partitions: Iterable[Sequence[Any]]) -> None:
        """Drop the given partitions from a table. Their files are retained for earlier versions."""
        dropped = {tuple(map(str, values)) for values in partitions}
        retained = [
            path
            for path in self._tables[table]["folders"]
            if _parse_partition_values(path) not in dropped
        ]
        self._tables[table] = {
            "schema": self._tables[table]["schema"],
            "folders": retained,
        }

    def commit(self, **notes: Any) -> None:
        """Atomically publish the pending writes and notes.

        Raises `FileExistsError` if another writer has committed in the meantime. Local and Hadoop file systems also
        reject one of two simultaneous commits; object stores lack atomic renames and may not detect the conflict.
        """
        self._record(self._tables, notes)
        log.info(
            "published version %d of %s with %s",
            self.version,
            self.root,
            sorted(self._tables),
        )

    def save(self, **notes: Any) -> None:
        """Commit the notes and checkpoint pending writes for `resume`. Readers still see only the published tables."""
        self._record(self._published, notes)

    def resume(self) -> None:
        """Restore the pending writes saved by an interrupted run."""
        self._tables = dict(self._saved)

    def expire(self, keep_versions: int) -> None:
        """Delete this instance's commits except the last `keep_versions`, and its writes that only they referenced."""
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        for commit_path in list(self._own_commits)[:-keep_versions]:
            unreferenced = self._own_commits.pop(commit_path).difference(
                *self._own_commits.values()
            )
            self._files.remove_own(commit_path, *unreferenced)

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the write folders not referenced by any of the last `keep_versions` versions.

        The store never deletes data written by other runs. A retention job may delete these folders once their readers
        have finished and no run is writing.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        commit_paths = self._files.glob(f"{self.root}/_commits/*.json")[-keep_versions:]
        folders = set().union(
            *[
                self._needed(json.loads(self._files.read_text(path)))
                for path in commit_paths
            ]
        )
        in_use = {folder.rpartition("/")[2] for folder in folders}
        return [
            path
            for path in self._files.glob(f"{self.root}/*/write=*")
            if path.rpartition("/")[2] not in in_use
        ]

    def _scan(self, table: str, folders: list[str], **options: bool) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            basePath=f"{self.root}/{table}", **options
        )
        return reader.parquet(*folders).select(*schema.names)

    def _record(self, published: Tables, notes: dict[str, Any]) -> None:
        commit = {"notes": self.notes | notes, "tables": published}
        if self._tables != published:
            commit["saved"] = self._tables
        self._files.create_text(
            self._commit_path(self.version + 1), json.dumps(commit, indent=1)
        )
        self.notes |= notes
        self.version += 1
        self._published, self._saved = dict(published), dict(self._tables)
        self._own_commits[self._commit_path(self.version)] = self._needed(commit)

    def _needed(self, commit: dict[str, Any]) -> set[str]:
        """Return the folders referenced by a commit, along with their parent write folders."""
        return {
            f"{self.root}/{table}/{relative_path}"
            for tables in (commit["tables"], commit.get("saved", {}))
            for table, entry in tables.items()
            for folder in entry["folders"]
            for relative_path in (folder, folder.partition("/")[0])
        }

    def _new_folder(self, table: str) -> str:
        """Return a unique write path. The `w` prefix stops Spark from inferring an all-digit id as numeric."""
        return self._files.unused_path(f"{self.root}/{table}/write=w")

    def _save(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> list[str]:
        """Write `df` to a new folder and return its leaf folders, relative to the table root."""
        folder = self._new_folder(table)
        df.write.partitionBy(*partition_by).parquet(folder)
        leaf_folders = self._files.glob(
            "/".join([folder, *[f"{column}=*" for column in partition_by]])
        )
        return [
            "/".join(path.split("/")[-1 - len(partition_by) :]) for path in leaf_folders
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _latest_version(self) -> int:
        latest = self._files.last_match(f"{self.root}/_commits/*.json")
        return int(latest.removesuffix(".json")) if latest else 0


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )
