"""Compaction of the small files produced by appends to bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from stationlake.session import run_concurrently
from stationlake.sources.bronze import (
    BRONZE_FILES,
    from_files,
    read_bronze,
    read_bronze_by_headers,
    to_files,
)


class CompactionError(RuntimeError):
    """Raised when the compacted row count differs from the source. The output must not be used."""


def compact_bronze(
    spark: SparkSession,
    bronze_path: str,
    target_path: str,
    rows_per_file: int = 10_000_000,
    by_header: bool = False,
) -> int:
    """Compact bronze into the new folder `target_path`, then verify and return the row count.

    Rebalancing puts each small region in one partition and splits large ones to Spark's advisory
    partition size. Sorting by source file limits how many files a later replacement rewrites. The
    source folder is not modified; point readers at the new one after this function returns.

    With `by_header`, source columns are resolved by CSV header and written with the standard names.
    """
    bronze = (read_bronze_by_headers if by_header else read_bronze)(spark, bronze_path)
    writer = (
        to_files(bronze)
        .hint("rebalance", "region")
        .sortWithinPartitions("region", "source_file")
        .write.partitionBy("region")
        .options(compression="zstd", maxRecordsPerFile=rows_per_file)
    )
    source_count, _ = run_concurrently(
        spark, [bronze.count, lambda: writer.parquet(target_path)]
    )
    target_count = read_bronze(spark, target_path).count()
    if target_count != source_count:
        raise CompactionError(
            f"{target_path} has {target_count} rows, but {bronze_path} has {source_count}"
        )
    return target_count


def describe_regions(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Return the row, source file and data file counts and the date range of each bronze region."""
    raw_bronze = spark.read.schema(BRONZE_FILES.schema).parquet(bronze_path)
    return (
        from_files(raw_bronze)
        .groupBy("region", "source_file", "parsed_date", "_metadata.file_path")
        .count()
        .groupBy("region")
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("source_file").alias("source_files"),
            F.min("parsed_date").alias("first_date"),
            F.max("parsed_date").alias("last_date"),
            count_distinct("file_path").alias("data_files"),
        )
    )
