"""Queries for a dataset's bronze-to-silver transformations and views of its star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.labels import KNOWN_LABELS
from stationlake.operators.silver import grain, model, readings
from stationlake.operators.silver.star import Star
from stationlake.schemas import BRONZE
from stationlake.sources.dataset import read_table


def standardize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse bronze strings into typed readings with canonical column names."""
    return readings.standardize(read_table(spark, data_dir, BRONZE))


def classify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's weather categories and alert alongside the underlying measures."""
    id_cols = ("source_file", "observation_id", "station_code", "date", "hour")
    return readings.classify(standardize_readings(spark, data_dir)).select(
        *id_cols, "temperature", "humidity", "wind_speed", *KNOWN_LABELS
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, labeled readings with non-null keys and physically valid measures."""
    return readings.clean(read_table(spark, data_dir, BRONZE))


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts by drop reason, region and month."""
    return readings.count_cleaning_outcomes(read_table(spark, data_dir, BRONZE))


def silver_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: one keyed row per reported position of a station."""
    return model.LOCATION.build(
        readings.clean_without_dedup(read_table(spark, data_dir, BRONZE))
    )


def silver_dim_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one keyed row per date and hour string, with calendar fields."""
    return model.DATE_TIME.build(
        readings.clean_without_dedup(read_table(spark, data_dir, BRONZE))
    )


def business_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide table for tools that do not support joins."""
    return Star.from_dataset(spark, data_dir).flatten()


def station_hour_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one reading per station, date and hour, with the original row count."""
    return grain.deduplicate_station_hours(Star.from_dataset(spark, data_dir))
