"""Per-station time series and statistics queries over a dataset's silver star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.silver.star import Star
from stationlake.operators.stations import indices, portraits, series, spells


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily weather per station, counting each hour once even if reported repeatedly."""
    return series.summarize_days(Star.from_dataset(spark, data_dir))


def station_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's yearly frost, heat and rain indices, as used in climate reports."""
    return indices.compute_yearly_indices(station_daily_summary(spark, data_dir))


def rolling_flood_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24- and 72-hour rainfall per station, and the resulting flood risk."""
    return series.compute_rolling_rainfall(Star.from_dataset(spark, data_dir))


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to six hours in hourly temperature series by linear interpolation."""
    return series.interpolate_gaps(Star.from_dataset(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's consecutive alert hours into episodes with their actual duration."""
    return spells.find_alert_episodes(Star.from_dataset(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's runs of consecutive days without rain."""
    return spells.find_dry_spells(Star.from_dataset(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs of days in each station's hottest decile, which a fixed threshold would miss."""
    return spells.find_warm_spells(Star.from_dataset(spark, data_dir))


def station_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's position history as dated versions, to track relocations."""
    return portraits.build_position_history(Star.from_dataset(spark, data_dir))


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's all-time extremes and when they were reached."""
    return portraits.find_station_extremes(Star.from_dataset(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's wind observations by direction and strength."""
    return portraits.compute_wind_rose(Star.from_dataset(spark, data_dir))
