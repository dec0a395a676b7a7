"""Versioning for tables that are overwritten in full.

Each version has its own directory under `_versions` and becomes visible once its marker file is
written. Older versions are left unchanged so running queries can finish. Until the first
overwrite, the data is stored directly in the table's root directory.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from stationlake.sources.files import Folder

_PUBLISHED_MARKERS_DIR = "_versions/published"


class TableVersions:
    """The version history of a table. `path` may be the table root or any version directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Folder(spark, re.sub("/_versions/[0-9a-f]{32}/*$", "", path))

    def current(self) -> str:
        """Return the path of the latest published version, or the table root if there is none."""
        markers = self._markers()
        return self._folder_of(markers[-1]) if markers else self._table.path

    def earlier(self) -> list[str]:
        """Return the paths of superseded versions, oldest first."""
        return [self._folder_of(marker) for marker in self._markers()[:-1]]

    def draft(self) -> str:
        """Return a staging path for a new version, invisible to readers until published."""
        return f"{self._table.path}/_versions/{uuid.uuid4().hex}"

    def publish(self, staging_path: str) -> None:
        """Atomically make the fully written data at `staging_path` the current version."""
        marker = f"{_PUBLISHED_MARKERS_DIR}/{len(self._markers()):09d}.json"
        self._table.write_json(
            marker, {"folder": staging_path.removeprefix(f"{self._table.path}/")}
        )

    def _markers(self) -> list[str]:
        return (
            sorted(self._table.data_files(_PUBLISHED_MARKERS_DIR))
            if self._table.exists(_PUBLISHED_MARKERS_DIR)
            else []
        )

    def _folder_of(self, marker: str) -> str:
        version_dir = self._table.read_json(f"{_PUBLISHED_MARKERS_DIR}/{marker}")[
            "folder"
        ]
        return f"{self._table.path}/{version_dir}"
