"""Sensor fault and spatial outlier detection for temperatures that pass range validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    lead,
    lit,
    size,
    sort_array,
    when,
)

from stationlake.functions.aggregates import highest
from stationlake.functions.clock import epoch_hour_to_timestamp
from stationlake.functions.exact import from_units, to_units
from stationlake.operators.silver.star import Star
from stationlake.operators.spatial.neighbors import (
    sorted_array_median,
    with_neighbor_values,
)


def flag_sensor_faults(
    star: Star, stuck_hours: int = 6, spike_degrees: float = 7.0
) -> DataFrame:
    """Flag station hours that are `stuck` on one value or `spike` against both adjacent hours."""
    station_window = Window.partitionBy("station_code").orderBy("epoch_hour")

    def temperature_delta(offset: int) -> Column:
        """Return the fixed-point difference from the hour at `offset`, or null if it is missing."""
        is_adjacent = (
            lead("epoch_hour", offset).over(station_window)
            == col("epoch_hour") + offset
        )
        return when(
            is_adjacent, col("units") - lead("units", offset).over(station_window)
        )

    prev_delta = col("over_previous")
    next_delta = col("over_next")
    threshold = to_units(lit(spike_degrees))
    is_spike = ((prev_delta > threshold) & (next_delta > threshold)) | (
        (prev_delta < -threshold) & (next_delta < -threshold)
    )
    is_stuck = count("*").over(Window.partitionBy("station_code", "run")) >= stuck_hours
    return (
        star.station_hours(temperature=highest("temperature"))
        .withColumn("units", to_units("temperature"))
        .withColumns(
            {"over_previous": temperature_delta(-1), "over_next": temperature_delta(1)}
        )
        .withColumn("run", count_if(~prev_delta.eqNullSafe(0)).over(station_window))
        .select(
            "station_code",
            epoch_hour_to_timestamp(col("epoch_hour")).alias("observed_at"),
            "temperature",
            when(is_stuck, "stuck").when(is_spike, "spike").alias("flag"),
        )
        .filter(col("flag").isNotNull())
    )


def find_spatial_outliers(
    star: Star, max_deviation: float = 8.0, min_neighbors: int = 2
) -> DataFrame:
    """Return station hours more than `max_deviation` degrees from the nearest stations' median."""
    hourly_df = star.station_hours(temperature=highest("temperature"))
    deviations_df = (
        with_neighbor_values(star, hourly_df, "epoch_hour", "temperature")
        .withColumn("others", sort_array(array_compact("neighbor_values")))
        .withColumn("neighbors", size("others"))
        .withColumn("median", sorted_array_median(col("others"), to_units))
        .withColumn("deviation", to_units("temperature") - col("median"))
    )
    return deviations_df.filter(
        (col("neighbors") >= min_neighbors)
        & (F.abs("deviation") > to_units(lit(max_deviation)))
    ).select(
        "station_code",
        epoch_hour_to_timestamp(col("epoch_hour")).alias("observed_at"),
        "temperature",
        "neighbors",
        from_units(col("median")).alias("neighbor_median"),
        from_units(col("deviation")).alias("deviation"),
    )
