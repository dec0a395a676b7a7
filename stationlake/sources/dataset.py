"""Helpers for datasets: directories with one `<table>.parquet` file or directory per table.

The warehouse's silver and gold directories use this layout, so reports can read them directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stationlake.schemas import BRONZE, TableSpec
from stationlake.sources.bronze import read_bronze
from stationlake.sources.versions import TableVersions


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the root path of a table in a dataset."""
    return f"{data_dir}/{spec.name}.parquet"


def current_path(spark: SparkSession, data_dir: str, spec: TableSpec) -> str:
    """Return the path of the table's latest published version, or `table_path` if it has none."""
    return TableVersions(spark, table_path(data_dir, spec)).current()


def table_glob(spark: SparkSession, data_dir: str, spec: TableSpec) -> str:
    """Return `current_path` as a glob, so a streaming source can also read a single-file table."""
    parent_dir, _, name = current_path(spark, data_dir, spec).rpartition("/")
    return f"{parent_dir}/{{{name}}}"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from a dataset using its declared schema."""
    if spec is BRONZE:
        return read_bronze(spark, table_path(data_dir, spec))
    return spark.read.schema(spec.schema).parquet(current_path(spark, data_dir, spec))


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Mapping], spec: TableSpec
) -> DataFrame:
    """Create a small DataFrame of table or column metadata. Missing keys become null."""
    arrow_table = pa.Table.from_pylist(list(rows), schema=to_arrow_schema(spec.schema))
    return spark.createDataFrame(arrow_table, spec.schema)
