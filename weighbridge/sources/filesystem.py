"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import accumulate
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(self._settings)
        self._own_paths: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a file."""
        return self._hadoop.isFile(self._path(path))

    def depth(self, path: str) -> int:
        """Return the number of components in the fully qualified `path`."""
        return self._hadoop.makeQualified(self._path(path)).depth()

    def glob(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or ()
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the matching file or directory that sorts last, or None if nothing matches."""
        matches = self._hadoop.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_tail(self, path: str, n_bytes: int) -> bytes:
        """Read up to the last `n_bytes` of a file. It may be on another file system, as table partitions can be."""
        hadoop_path = self._path(path)
        filesystem = hadoop_path.getFileSystem(self._settings)
        size = filesystem.getFileStatus(hadoop_path).getLen()
        stream = filesystem.open(hadoop_path)
        try:
            stream.seek(max(size - n_bytes, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, raising `FileExistsError` if the path already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self._claim(temp_path, path)
        finally:
            self._hadoop.delete(temp_path, False)
        self._own_paths.add(path)

    def _claim(self, temp_path: JavaObject, path: str) -> None:
        """Publish `temp_path` as `path` without overwriting an existing file.

        A local rename would overwrite a concurrent writer's file, so a hard link is used. HDFS rejects such a rename.
        """
        if self._hadoop.getUri().getScheme() == "file":
            # If linking fails, either the path already exists or the file system doesn't support hard links.
            with suppress(OSError):
                os.link(
                    *[
                        self._hadoop.makeQualified(hadoop_path).toUri().getPath()
                        for hadoop_path in (temp_path, self._path(path))
                    ]
                )
                return
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def unused_path(self, prefix: str) -> str:
        """Return `prefix` with a unique suffix, and register that path as owned by this instance."""
        self._own_paths.add(path := prefix + uuid4().hex)
        return path

    def remove_own(self, *paths: str) -> None:
        """Delete each given path if this instance owns it or one of its ancestors. Other paths are skipped."""
        for path in paths:
            if not self._own_paths.isdisjoint(
                accumulate(path.split("/"), "{}/{}".format)
            ):
                self._hadoop.delete(self._path(path), True)
        self._own_paths.difference_update(paths)

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._hadoop.mkdirs(self._path(temp_dir))
        self._hadoop.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def transient_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory that is deleted when the `with` block exits."""
        temp_dir = self.temporary_folder(parent, prefix)
        try:
            yield temp_dir
        finally:
            self._hadoop.delete(self._path(temp_dir), True)
