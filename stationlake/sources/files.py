"""Hadoop FileSystem helpers for file operations outside the DataFrame API."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Method paths are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        # Look up the class by full name: each step of an attribute chain searches the classpath.
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, even if the path is relative or has no scheme."""
        return self._fs.makeQualified(self._locate("")).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._locate(""))

    def make_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._locate(name))
        self._fs.deleteOnExit(self._locate(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Like `make_temporary`, but delete the subdirectory when the block exits."""
        temp_dir = self.make_temporary(prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._hadoop_path(temp_dir), True)
            self._fs.cancelDeleteOnExit(self._hadoop_path(temp_dir))

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._locate(name))

    def data_files(self, subdir: str = "") -> list[str]:
        """Recursively list the files Spark would read in `subdir`, as paths relative to it."""
        paths = []
        for status in self._fs.listStatus(self._locate(subdir)):
            entry = status.getPath().getName()
            if entry.startswith(("_", ".")):
                continue
            if status.isDirectory():
                paths += [
                    f"{entry}/{file}" for file in self.data_files(f"{subdir}/{entry}")
                ]
            else:
                paths.append(entry)
        return paths

    def subfolders(self, subdir: str) -> list[str]:
        """Return the directory names in `subdir`, or an empty list if it does not exist."""
        statuses = (
            self._fs.listStatus(self._locate(subdir)) if self.exists(subdir) else []
        )
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def move(self, source: str, target: str) -> None:
        """Rename a file, creating the target's parent directory if needed."""
        destination = self._locate(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._locate(source), destination):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def move_all(self, renames: Mapping[str, str]) -> None:
        """Rename files concurrently, since each rename is a round trip to storage."""
        with ThreadPoolExecutor(max_workers=16) as pool:
            list(pool.map(self.move, renames.keys(), renames.values()))

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)
