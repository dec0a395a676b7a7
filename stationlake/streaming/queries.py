"""Run each streaming job over all available data in a dataset, writing to scratch storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.silver.star import Star
from stationlake.schemas import BRONZE, FACT, SOURCE_FILES
from stationlake.sources.catalog import Namespace
from stationlake.sources.dataset import table_path, table_glob
from stationlake.sources.scratch import create_scratch_folder
from stationlake.streaming import incidents, lateness, loads, monitors
from stationlake.streaming.runner import StreamRun


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(spark, create_scratch_folder(spark, "checkpoint"))


def _run_fact_stream(spark: SparkSession, data_dir: str, job: Callable) -> DataFrame:
    star = Star.from_dataset(spark, data_dir)
    return job(
        _create_stream_run(spark),
        table_glob(spark, data_dir, FACT),
        star,
        create_scratch_folder(spark, "table"),
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into an empty silver star schema and return its fact table."""
    silver = Namespace.scratch(spark, "silver")
    loads.append_to_silver(
        _create_stream_run(spark), table_glob(spark, data_dir, BRONZE), silver
    )
    return silver.read(FACT.name)


def stream_station_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a table of every station's current conditions."""
    return monitors.track_latest_readings(
        _create_stream_run(spark),
        table_glob(spark, data_dir, BRONZE),
        create_scratch_folder(spark, "table"),
    )


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze, write late readings to a separate table, and return per-station metrics."""
    return lateness.track_late_readings(
        _create_stream_run(spark),
        table_glob(spark, data_dir, BRONZE),
        table_path(data_dir, SOURCE_FILES),
        create_scratch_folder(spark, "late-readings"),
        create_scratch_folder(spark, "progress"),
    )


def stream_regional_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table into a table of daily risk per state."""
    return _run_fact_stream(spark, data_dir, monitors.track_regional_risk)


def stream_sliding_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table into 24-hour sliding rainfall totals per state, for flood warnings."""
    return _run_fact_stream(spark, data_dir, monitors.track_sliding_rainfall)


def stream_alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table and sessionize its alerts into state-wide incidents."""
    return _run_fact_stream(spark, data_dir, incidents.track_incidents)
