"""The silver and gold namespaces of the Spark catalog."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationlake.schemas import TableSpec
from stationlake.session import session_with_one_file_per_task, run_concurrently
from stationlake.sources.dataset import current_path, table_path
from stationlake.sources.files import Folder
from stationlake.sources.scratch import create_scratch_folder
from stationlake.sources.stored import StoredTable, write_and_count
from stationlake.sources.versions import TableVersions

_SORT_PROPERTY = "sorted_by"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Namespace:
    """A namespace of ZSTD Parquet tables, such as `silver` or `spark_catalog.silver`.

    With a `location`, tables are external and stored in its subdirectories, so recreating them in
    a new session picks up the existing data. Without one, the catalog manages their location.
    """

    spark: SparkSession
    name: str
    location: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, layer: str) -> Namespace:
        """Return a unique namespace in scratch storage, isolated from any real warehouse."""
        return cls(
            spark, f"{layer}_{uuid.uuid4().hex}", create_scratch_folder(spark, layer)
        )

    def create(self, specs: Iterable[TableSpec] = ()) -> None:
        """Create the namespace and the given tables if they do not exist."""
        location_clause = self._location_clause(self.location)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._qualify()} {location_clause}"
        )
        run_concurrently(
            self.spark, [partial(self._create_table, spec) for spec in specs]
        )

    def register(self, spec: TableSpec, path: str | None) -> None:
        """Register a table over the Parquet data at `path`, unless the table already exists."""
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self._qualify(spec.name)} ({spec.schema.toDDL()})"
            f" USING parquet OPTIONS (compression 'zstd') {self._location_clause(path)}"
        )
        if spec.sorted_by:
            statement += f" TBLPROPERTIES ({_SORT_PROPERTY} {_quote_literal(','.join(spec.sorted_by))})"
        self.spark.sql(statement)

    def table_names(self) -> list[str]:
        """Return the sorted table names, excluding temporary views."""
        tables = self.spark.sql(f"SHOW TABLES IN {self._qualify()}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def sort_order(self, table: str) -> str | None:
        """Return the comma-separated sort columns from the table properties, if set."""
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self._qualify(table)}"
        ).collect()
        return dict(properties).get(_SORT_PROPERTY)

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self._qualify(table))

    def read_in_ranges(self, spec: TableSpec) -> DataFrame:
        """Read a clustered table with one key range per task. Plain Parquet needs no shuffle."""
        if not (location := self.folder_of(spec.name)):
            return spec.cluster(self.read(spec.name))
        return (
            session_with_one_file_per_task(self.spark)
            .read.schema(spec.schema)
            .parquet(location)
        )

    def folder_of(self, table: str) -> str | None:
        """Where a table's rows lie, or None if it is not plain Parquet."""
        describe_rows = self.spark.sql(
            f"DESCRIBE EXTENDED {self._qualify(table)}"
        ).collect()
        details = {row.col_name: row.data_type for row in describe_rows}
        return details["Location"] if details.get("Provider") == "parquet" else None

    def replace(self, tables: Iterable[tuple[TableSpec, DataFrame]]) -> dict[str, int]:
        """Overwrite several tables concurrently and return their new row counts.

        Columns are matched by name and cast to the declared types. Each table is staged and then
        swapped atomically, so readers see the old data until the swap, or if the write fails.
        """
        writes = {spec.name: partial(self._overwrite, spec, df) for spec, df in tables}
        return dict(
            zip(writes, run_concurrently(self.spark, writes.values()), strict=True)
        )

    @contextmanager
    def editing(self, spec: TableSpec) -> Iterator[StoredTable]:
        """Open a table for appends and merges, and refresh it in the catalog on exit."""
        table = self._qualify(spec.name)
        if not (location := self.folder_of(spec.name)):
            raise ValueError(
                f"{table} is not a plain Parquet table, so it can only be replaced"
            )
        try:
            yield StoredTable(self.spark, location, spec)
        finally:
            self.spark.catalog.refreshTable(table)

    def _create_table(self, spec: TableSpec) -> None:
        path = None
        if self.location:
            Folder(self.spark, table_path(self.location, spec)).create()
            path = current_path(self.spark, self.location, spec)
        self.register(spec, path)

    def _location_clause(self, path: str | None) -> str:
        # Use a full URI because the catalog resolves relative paths against its warehouse dir.
        return (
            f"LOCATION {_quote_literal(Folder(self.spark, path).uri())}" if path else ""
        )

    def _overwrite(self, spec: TableSpec, df: DataFrame) -> int:
        table = self._qualify(spec.name)
        df = spec.arrange(df)
        if not (location := self.folder_of(spec.name)):
            return write_and_count(
                df, lambda observed_df: observed_df.write.insertInto(table, True)
            )
        versions = TableVersions(self.spark, location)
        staging_path = versions.draft()
        row_count = write_and_count(
            df,
            lambda observed_df: observed_df.write.parquet(
                staging_path, compression="zstd"
            ),
        )
        versions.publish(staging_path)
        self.spark.sql(f"ALTER TABLE {table} SET {self._location_clause(staging_path)}")
        return row_count

    def _qualify(self, *table: str) -> str:
        return _quote_identifier(*self.name.split("."), *table)
