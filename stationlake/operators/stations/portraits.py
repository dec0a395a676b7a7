"""All-time station profiles: position history, extremes and wind rose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from stationlake.functions import labels
from stationlake.functions.aggregates import count_rows, highest, lowest, mean
from stationlake.functions.clock import epoch_hour_to_timestamp
from stationlake.functions.geo import has_valid_coordinates
from stationlake.operators.silver.star import Star
from stationlake.schemas import MISSING_CODE

# Maps each record type to its aggregate function and measure column.
_EXTREME_SPECS = {
    "hottest": (highest, "temperature"),
    "coldest": (lowest, "temperature"),
    "driest": (lowest, "humidity"),
    "wettest": (highest, "rainfall_hourly"),
    "windiest": (highest, "wind_gust"),
}


def build_position_history(star: Star) -> DataFrame:
    """Build an SCD Type 2 history of station positions, with an exclusive `valid_to`.

    Each day uses its most frequently observed position; ties go to the lowest coordinates.
    """
    counts = star.summarize(
        star.with_date(star.fact),
        ["station_code", "date", "latitude", "longitude"],
        observations=count_rows(),
    ).filter(has_valid_coordinates())
    position = struct("latitude", "longitude")
    daily_positions = counts.groupBy("station_code", "date").agg(
        min_by(position, struct(-col("observations"), position)).alias("position")
    )
    station_window = Window.partitionBy("station_code")
    date_window = station_window.orderBy("date")
    return (
        daily_positions.withColumn(
            "moved", ~col("position").eqNullSafe(lag("position").over(date_window))
        )
        .withColumn("version", count_if("moved").over(date_window).cast("int"))
        .groupBy("station_code", "version")
        .agg(
            F.min("position.latitude").alias("latitude"),
            F.min("position.longitude").alias("longitude"),
            F.min("date").alias("valid_from"),
            lead(F.min("date"))
            .over(station_window.orderBy("version"))
            .alias("valid_to"),
            count("*").alias("observed_days"),
        )
    )


def find_station_extremes(star: Star) -> DataFrame:
    """Return each station's extremes, with the first hour, last hour and hour count for each."""
    metrics = {
        record_type: agg_fn(nullif(col(measure), lit(MISSING_CODE)))
        for record_type, (agg_fn, measure) in _EXTREME_SPECS.items()
    }
    station_window = Window.partitionBy("station_code")
    extreme_cols = {
        name: when(col(name) == metric.merge(col(name)).over(station_window), col(name))
        for name, metric in metrics.items()
    }
    return (
        star.station_hours(**metrics)
        .withColumns(extreme_cols)
        .unpivot(
            ["station_code", "epoch_hour"], list(_EXTREME_SPECS), "record_type", "value"
        )
        .filter(col("value").isNotNull())
        .groupBy("station_code", "record_type")
        .agg(
            F.max("value").alias("record_value"),
            epoch_hour_to_timestamp(F.min("epoch_hour")).alias("first_at"),
            epoch_hour_to_timestamp(F.max("epoch_hour")).alias("last_at"),
            count("*").alias("times_reached"),
        )
    )


def compute_wind_rose(star: Star) -> DataFrame:
    """Compute wind frequency and mean speed per station, compass sector and wind level."""
    direction = col("wind_direction")
    speed = col("wind_speed")
    wind_readings = star.fact.filter(
        labels.is_valid_direction(direction) & speed.isNotNull()
    ).withColumns(
        {
            "sector": labels.wind_sector(direction),
            "wind_level": labels.wind_level(speed),
        }
    )
    group_cols = ("station_code", "sector", "wind_level")
    wind_stats = star.summarize(
        wind_readings, group_cols, observations=count_rows(), avg_speed=mean(speed)
    )
    share = col("observations") / F.sum("observations").over(
        Window.partitionBy("station_code")
    )
    return wind_stats.select(
        *group_cols, "observations", share.alias("share"), "avg_speed"
    )
