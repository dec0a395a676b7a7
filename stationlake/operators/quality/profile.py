"""Table profiling: schema, input files, partition count and record count."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stationlake.schemas import BIGINT, INT, TEXT, TableSpec
from stationlake.session import run_concurrently
from stationlake.sources.catalog import Namespace
from stationlake.sources.dataset import create_metadata_df
from stationlake.sources.files import Folder

log = logging.getLogger(__name__)

PROFILE = TableSpec(
    "profile",
    dict(
        table_name=TEXT,
        column_name=TEXT,
        position=INT,
        data_type=TEXT,
        total_columns=INT,
        total_records=BIGINT,
        input_files=INT,
        partitions=INT,
        error=TEXT,
    ),
)

_MAX_LISTED_FILES = 10


@dataclass(frozen=True)
class TableProfile:
    """Structural metadata for a table, or the `error` raised when reading it."""

    table: str
    columns: tuple[tuple[str, str], ...] = ()
    files: tuple[str, ...] = ()
    partitions: int | None = None
    records: int | None = None
    error: str | None = None

    def __str__(self) -> str:
        if self.error:
            return f"{self.table} cannot be read: {self.error}"
        lines = [
            f"{self.table}: {len(self.columns)} columns, {len(self.files)} files,"
            f" {self.partitions} partitions,"
            f" {'uncounted' if self.records is None else self.records} records",
            "columns: " + ", ".join(f"{name} {dtype}" for name, dtype in self.columns),
            *self.files[:_MAX_LISTED_FILES],
        ]
        if len(self.files) > _MAX_LISTED_FILES:
            lines.append(f"and {len(self.files) - _MAX_LISTED_FILES} other files")
        return "\n  ".join(lines)

    def rows(self) -> list[dict]:
        """Return one row per column, or a single row with the error."""
        if self.error:
            return [{"table_name": self.table, "error": self.error}]
        return [
            {
                "table_name": self.table,
                "column_name": name,
                "position": position,
                "data_type": dtype,
                "total_columns": len(self.columns),
                "total_records": self.records,
                "input_files": len(self.files),
                "partitions": self.partitions,
            }
            for position, (name, dtype) in enumerate(self.columns, start=1)
        ]


def profile_table(name: str, df: DataFrame, count_records: bool = True) -> TableProfile:
    """Profile a table and log the result. Data files are opened only to count records."""
    profile = TableProfile(
        name,
        tuple(df.dtypes),
        tuple(sorted(df.inputFiles())),
        df.rdd.getNumPartitions(),
        df.count() if count_records else None,
    )
    log.info("%s", profile)
    return profile


def profile_namespace(
    namespace: Namespace, count_records: bool = True
) -> list[TableProfile]:
    """Profile every persistent table in a namespace, recording read errors instead of raising."""

    def try_profile_table(name: str) -> TableProfile:
        try:
            # Check explicitly, because the catalog reads a table with a missing directory as empty.
            table_path = namespace.folder_of(name)
            if table_path and not Folder(namespace.spark, table_path).exists(""):
                raise FileNotFoundError(f"{table_path} does not exist")
            return profile_table(name, namespace.read(name), count_records)
        except (PySparkException, Py4JJavaError, FileNotFoundError) as exc:
            profile = TableProfile(name, error=str(getattr(exc, "java_exception", exc)))
            log.warning("%s", profile)
            return profile

    names = namespace.table_names()
    return run_concurrently(
        namespace.spark, [partial(try_profile_table, name) for name in names]
    )


def profiles_to_df(spark: SparkSession, profiles: Iterable[TableProfile]) -> DataFrame:
    """Convert profiles to a DataFrame with one row per table and column."""
    return create_metadata_df(
        spark, (row for profile in profiles for row in profile.rows()), PROFILE
    )
