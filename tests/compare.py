"""Compare Spark results with DuckDB results and with each other, as multisets of rows."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stationlake.definitions import load_sql_definition


def current_folder(table_path: Path) -> Path:
    """Resolve the folder of a table's current version, as a non-Spark reader would."""
    markers = sorted(table_path.glob("_versions/published/*.json"))
    return (
        table_path / json.loads(markers[-1].read_text())["folder"]
        if markers
        else table_path
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB over the tables of a dataset."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{current_folder(path)}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against a dataset."""
    return run_sql(data_dir, load_sql_definition(name))


def to_normalized_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, sorting by non-float values before floats."""

    def sort_key(row: tuple) -> list:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = [
            round(value, 6) if isinstance(value, float) else -math.inf for value in row
        ]
        return [non_floats, floats]

    columns = (column.to_pylist() for column in to_normalized_table(result).columns)
    return sorted(zip(*columns, strict=True), key=sort_key)


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dicts keyed by column name, in no particular order."""
    return to_normalized_table(result).to_pylist()


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=2e-9)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows, including duplicates."""
    actual = to_normalized_table(actual)
    expected = to_normalized_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"


@contextmanager
def plans_with(spark: SparkSession, pattern: str) -> Iterator[list[str]]:
    """Capture the block's physical plans that match `pattern`; the list is populated on exit."""

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    plans = []
    last_id = max((run.executionId() for run in list_executions()), default=-1)
    yield plans
    new_plans = (
        run.physicalPlanDescription()
        for run in list_executions()
        if run.executionId() > last_id
    )
    plans += (plan for plan in new_plans if re.search(pattern, plan))


def capture_write_plans(spark: SparkSession) -> AbstractContextManager[list[str]]:
    """Capture the physical plans of file writes executed in the block."""
    return plans_with(spark, "WriteFiles")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of the block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
