"""Impute missing solar radiation from solar elevation and weather conditions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, dayofyear, greatest, lit, radians, sin

from stationlake.functions.aggregates import mean
from stationlake.functions.clock import epoch_hour_to_date, epoch_hour_to_timestamp
from stationlake.models.learning import (
    diurnal_features,
    hour_angle,
    rolling_24h_mean,
    predict_latest_year,
    build_station_history,
)
from stationlake.operators.silver.star import Star

_AXIAL_TILT = math.radians(23.44)


def _solar_elevation_sine() -> Column:
    """Return the sine of the solar elevation, proportional to clear-sky radiation; 0 at night."""
    days_from_solstice = dayofyear(epoch_hour_to_date(col("epoch_hour"))) + 10
    declination = -_AXIAL_TILT * cos(days_from_solstice * (2 * math.pi / 365.25))
    latitude = radians("latitude")
    diurnal_term = cos(latitude) * cos(declination) * cos(hour_angle())
    return greatest(sin(latitude) * sin(declination) + diurnal_term, lit(0.0))


def estimate_radiation(star: Star) -> DataFrame:
    """Return measured and estimated radiation for every station hour of the latest year.

    The model learns from earlier years how much humid, rainy or cool weather attenuates sunlight.
    Radiation is not a feature, so it also works for stations whose sensor has failed permanently.
    """
    sin_elevation = _solar_elevation_sine()
    features = diurnal_features() | {
        "sun": sin_elevation,
        "sun_dampness": sin_elevation * col("humidity") / 100,
        "sun_rain": sin_elevation * col("wet"),
        "sun_wet_day": sin_elevation * rolling_24h_mean("wet"),
        "sun_warming": sin_elevation
        * (col("temperature") - rolling_24h_mean("temperature")),
    }
    history = build_station_history(star, radiation=mean("solar_radiation"))
    return predict_latest_year(history, features, col("radiation"), {}).select(
        "station_code",
        epoch_hour_to_timestamp(col("epoch_hour")).alias("observed_at"),
        col("label").alias("measured_radiation"),
        greatest("prediction", lit(0.0)).alias("estimated_radiation"),
    )
