"""Reports on a dataset's deliveries and bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.bronze import arrivals, content, records
from stationlake.schemas import BRONZE, CSV_LINES, SOURCE_FILES
from stationlake.sources.dataset import read_table, table_path
from stationlake.sources.deliveries import open_delivery


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input, accepted and rejected records per delivered file, with rejections by cause."""
    return records.count_outcomes(open_delivery(spark, table_path(data_dir, CSV_LINES)))


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect header drift and records with too few or too many fields before loading a delivery."""
    return records.check_files(open_delivery(spark, table_path(data_dir, CSV_LINES)))


def bronze_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landed files produced no rows, are no longer listed, or were loaded repeatedly."""
    return arrivals.reconcile_files(
        read_table(spark, data_dir, BRONZE), read_table(spark, data_dir, SOURCE_FILES)
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late readings arrive, which determines the lookback window for a refresh."""
    return arrivals.measure_lateness(
        read_table(spark, data_dir, BRONZE), read_table(spark, data_dir, SOURCE_FILES)
    )


def bronze_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and value range of each raw measure per region."""
    return content.profile_measures(read_table(spark, data_dir, BRONZE))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, maximum length and estimated cardinality of each bronze column."""
    return content.profile_columns(read_table(spark, data_dir, BRONZE))
