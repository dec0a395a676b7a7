"""The bronze layer: validated raw records in Parquet, partitioned by region.

A malformed line can put arbitrary text in the region field, which may not be a valid directory
name. Such rows are partitioned by a hash of the value and keep the original in `region_text`, so
a bad line neither fails the load nor changes on a round trip.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, when

from stationlake.schemas import BRONZE, CSV_HEADERS, DATE, TEXT, TableSpec

BRONZE_FILES = TableSpec(
    BRONZE.name, dict(BRONZE.columns, region_text=TEXT), partitioned_by=("region",)
)

_SAFE_PARTITION_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9 ._-]{0,62}\z"


def _region_partition_value(region: Column) -> Column:
    return when(region.rlike(_SAFE_PARTITION_PATTERN), region).otherwise(
        sha2(region, 256)
    )


def to_files(bronze_df: DataFrame, unfiled: Column | None = None) -> DataFrame:
    """Convert bronze rows to the storage schema. Rows matching `unfiled` get a null partition."""
    region = col("region")
    partition_value = (
        _region_partition_value(region)
        if unfiled is None
        else when(~unfiled, _region_partition_value(region))
    )
    return bronze_df.withColumns(
        {
            "region": partition_value,
            "region_text": when(~region.eqNullSafe(partition_value), region),
        }
    )


def from_files(stored_df: DataFrame) -> DataFrame:
    """Restore the bronze schema, reversing `to_files`. Supports batch and streaming input."""
    return stored_df.withColumn("region", coalesce("region_text", "region")).select(
        *BRONZE.columns
    )


def read_bronze(
    spark: SparkSession, path: str, regions: Sequence[str] = ()
) -> DataFrame:
    """Read bronze, optionally pruned to the partitions for `regions`.

    The explicit schema keeps a region such as '01' from being inferred as a number.
    """
    stored_df = spark.read.schema(BRONZE_FILES.schema).parquet(path)
    if regions:
        partition_values = [_region_partition_value(lit(region)) for region in regions]
        stored_df = stored_df.filter(col("region").isin(partition_values))
    return from_files(stored_df)


def read_bronze_by_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read an externally written bronze table that uses the CSV headers as column names."""
    columns = dict(dict.fromkeys(CSV_HEADERS, TEXT), source_file=TEXT, parsed_date=DATE)
    source_spec = TableSpec(BRONZE.name, columns)
    return source_spec.conform(
        spark.read.schema(source_spec.schema).parquet(path)
    ).toDF(*BRONZE.columns)


def get_bronze_reader(
    columns: Collection[str],
) -> Callable[[SparkSession, str], DataFrame]:
    """Return the bronze reader matching `columns`, which may use standard or CSV header names.

    Raises `ValueError` if any column is missing. With an explicit schema it would be read as null,
    and cleaning would then drop every row.
    """
    header_columns = [*CSV_HEADERS, "source_file", "parsed_date"]
    missing_columns, reader = min(
        ([name for name in BRONZE.columns if name not in columns], read_bronze),
        (
            [name for name in header_columns if name not in columns],
            read_bronze_by_headers,
        ),
        key=lambda candidate: len(candidate[0]),
    )
    if missing_columns:
        raise ValueError(f"bronze lacks the columns {', '.join(missing_columns)}")
    return reader


def read_bronze_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read bronze with the schema inferred from its files, which may differ from `BRONZE`."""
    declared_df = spark.read.schema(BRONZE.schema).parquet(path)
    if not declared_df.inputFiles():
        return declared_df
    inferred_schema = spark.read.parquet(path).drop("region_text").schema
    for field in inferred_schema:
        if field.name in BRONZE_FILES.partitioned_by:
            field.dataType = TEXT
    return spark.read.schema(inferred_schema).parquet(path)
