"""Spatial queries over a dataset's silver star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.silver.star import Star
from stationlake.operators.spatial import grid, neighbors, tracks


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each station's five nearest neighbors, for use in cross-station checks."""
    locations = Star.from_dataset(spark, data_dir).locations
    return neighbors.find_nearest_neighbors(
        neighbors.compute_station_positions(locations)
    )


def gridded_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily station temperatures onto a one-degree grid for maps."""
    return grid.interpolate_temperature(Star.from_dataset(spark, data_dir))


def weather_event_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent alerts into weather events, with their extent and duration."""
    return tracks.track_events(Star.from_dataset(spark, data_dir))
