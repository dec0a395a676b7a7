"""Query entry points that fit each model to a dataset's silver star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.models import (
    extremes,
    forecasts,
    homogenization,
    outliers,
    radiation,
    trends,
    zones,
)
from stationlake.operators.silver.star import Star


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's seasonally adjusted temperature trend."""
    return trends.fit_trends(Star.from_dataset(spark, data_dir))


def station_temperature_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's temperature offset from its region, controlling for the days it reported."""
    return trends.fit_offsets(Star.from_dataset(spark, data_dir))


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's ten-year return level of hourly rainfall."""
    return extremes.fit_return_levels(Star.from_dataset(spark, data_dir))


def series_homogenization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct level shifts in daily temperatures caused by sensor changes or station relocations."""
    return homogenization.homogenize(Star.from_dataset(spark, data_dir))


def unusual_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each station's joint distribution of temperature, humidity and wind."""
    return outliers.find_outliers(Star.from_dataset(spark, data_dir))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into five zones by temperature, humidity and rain frequency."""
    return zones.assign_zones(Star.from_dataset(spark, data_dir))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-hour-ahead temperature forecasts and actuals for the latest year."""
    return forecasts.forecast_temperature(Star.from_dataset(spark, data_dir))


def rain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-hour rain probabilities and observed outcomes for the latest year."""
    return forecasts.forecast_rain(Star.from_dataset(spark, data_dir))


def alert_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an alert within six hours for the latest year's alert-free hours."""
    return forecasts.warn_of_alerts(Star.from_dataset(spark, data_dir))


def solar_radiation_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate solar radiation for every station hour of the latest year, measured or not."""
    return radiation.estimate_radiation(Star.from_dataset(spark, data_dir))
