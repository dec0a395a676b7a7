"""Data quality reports on a dataset's silver star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.quality import (
    conflicts,
    consistency,
    coverage,
    layout,
    sensors,
)
from stationlake.operators.silver.star import Star
from stationlake.schemas import SILVER_TABLES
from stationlake.sources.dataset import current_path


def silver_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each silver file's size and out-of-order row count to find tables needing a rewrite."""
    audit_dfs = (
        layout.audit_files(spark, current_path(spark, data_dir, spec), spec)
        for spec in SILVER_TABLES
    )
    return reduce(DataFrame.union, audit_dfs)


def reading_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's inconsistent readings, which indicate a faulty instrument."""
    return consistency.count_inconsistencies(Star.from_dataset(spark, data_dir))


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-measure conflicts between duplicate readings from different source files."""
    return conflicts.find_conflicts(Star.from_dataset(spark, data_dir).fact)


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals in which a station reported no data."""
    return coverage.find_outages(Star.from_dataset(spark, data_dir))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of hours reported per station and month, including empty months."""
    return coverage.measure_completeness(Star.from_dataset(spark, data_dir))


def sensor_fault_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperatures from a sensor that is stuck or spiking."""
    return sensors.flag_sensor_faults(Star.from_dataset(spark, data_dir))


def neighbor_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperatures that are outliers relative to the nearest stations in the same hour."""
    return sensors.find_spatial_outliers(Star.from_dataset(spark, data_dir))
