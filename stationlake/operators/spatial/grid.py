"""Inverse distance weighting (IDW) of station values onto a one-degree latitude/longitude grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from stationlake.functions import geo
from stationlake.functions.aggregates import mean
from stationlake.operators.silver.star import Star
from stationlake.operators.spatial.neighbors import compute_station_positions


def _explode_degree_range(low: Column, high: Column) -> Column:
    return explode(sequence(floor(low).cast("int"), ceil(high).cast("int")))


def compute_grid_weights(positions: DataFrame, radius_km: float) -> DataFrame:
    """Return each station's grid points within `radius_km`, weighted by inverse squared distance.

    Grid points are generated around each station, so empty parts of the grid are never processed.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    angular_radius = radius_km / geo.EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    lon_delta = degrees(asin(math.sin(angular_radius) / cos(radians(latitude))))
    covers_pole = F.abs(latitude) + lat_delta >= 90
    west = when(covers_pole, -180).otherwise(longitude - lon_delta)
    east = when(covers_pole, 179).otherwise(longitude + lon_delta)
    distance = geo.distance_km(latitude, longitude, col("grid_lat"), col("grid_lon"))
    return (
        positions.withColumn(
            "grid_lat",
            _explode_degree_range(latitude - lat_delta, latitude + lat_delta),
        )
        .withColumn("grid_lon", _explode_degree_range(west, east))
        .filter(col("grid_lat").between(-89, 89) & (distance <= radius_km))
        .select(
            "station_code",
            "grid_lat",
            (pmod(col("grid_lon") + 180, 360) - 180).alias("grid_lon"),
            F.pow(greatest(distance, lit(1.0)), -2).alias("weight"),
        )
    )


def interpolate_temperature(star: Star, radius_km: float = 150.0) -> DataFrame:
    """Interpolate daily mean temperature at grid points within `radius_km` of a reporting station."""
    daily_temps = star.station_days(temperature=mean("temperature"))
    weights = compute_grid_weights(compute_station_positions(star.locations), radius_km)
    weighted_mean = F.sum(col("temperature") * col("weight")) / F.sum("weight")
    return (
        daily_temps.join(weights, "station_code")
        .groupBy("date", "grid_lat", "grid_lon")
        .agg(count("*").alias("stations"), weighted_mean.alias("temperature"))
    )
