"""Hourly and daily time series per station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lead, lit, sequence, when

from stationlake.functions.aggregates import highest, lowest, mean
from stationlake.functions.clock import epoch_hour_to_date, epoch_hour_to_timestamp
from stationlake.functions.exact import from_units, round_units, to_units
from stationlake.functions.labels import flood_risk
from stationlake.operators.silver.star import Star


def summarize_days(star: Star) -> DataFrame:
    """Aggregate daily weather per station, weighting hours equally regardless of reading count."""
    gust = col("wind_gust")
    hourly = star.station_hours(
        temperature=mean("temperature"),
        humidity=mean("humidity"),
        min_temp=lowest("temperature"),
        max_temp=highest("temperature"),
        rainfall=highest("rainfall_hourly"),
        gust=highest(when(gust >= 0, gust)),
    )
    return hourly.groupBy(
        "station_code", epoch_hour_to_date(col("epoch_hour")).alias("date")
    ).agg(
        count("*").alias("hours"),
        avg("temperature").alias("avg_temp"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        avg("humidity").alias("avg_humidity"),
        from_units(F.sum(to_units("rainfall"))).alias("total_rainfall"),
        F.max("gust").alias("max_gust"),
    )


def compute_rolling_rainfall(star: Star) -> DataFrame:
    """Compute flood risk and rainfall over the last 24 and 72 clock hours per measured station-hour."""
    hour_window = Window.partitionBy("station_code").orderBy("epoch_hour")

    def rolling_agg(hours: int, agg_expr: Column) -> Column:
        return agg_expr.over(hour_window.rangeBetween(1 - hours, 0))

    rainfall_star = star.with_fact(star.fact.filter(col("rainfall_hourly").isNotNull()))
    return (
        rainfall_star.station_hours(rainfall=highest("rainfall_hourly"))
        .withColumn("units", to_units("rainfall"))
        .select(
            "station_code",
            epoch_hour_to_timestamp(col("epoch_hour")).alias("observed_at"),
            "rainfall",
            round_units(rolling_agg(24, F.sum("units")), 2).alias("rain_24h"),
            round_units(rolling_agg(72, F.sum("units")), 2).alias("rain_72h"),
            rolling_agg(24, count("*")).alias("hours_24h"),
        )
        .withColumn("flood_risk", flood_risk(col("rain_24h")))
    )


def interpolate_gaps(star: Star, max_gap_hours: int = 6) -> DataFrame:
    """Return hourly mean temperatures, linearly interpolating gaps of up to `max_gap_hours`."""
    hour_window = Window.partitionBy("station_code").orderBy("epoch_hour")
    hour = col("epoch_hour")
    temperature = col("temperature")
    step = col("step")
    segments = star.station_hours(temperature=mean("temperature")).withColumns(
        {
            "length": lead(hour).over(hour_window) - hour,
            "rise": lead(temperature).over(hour_window) - temperature,
        }
    )
    gap_hours = col("length") - 1
    hours_to_fill = when(gap_hours <= max_gap_hours, gap_hours).otherwise(0)
    temp_delta = when(step > 0, col("rise") * step / col("length")).otherwise(0.0)
    return segments.withColumn("step", explode(sequence(lit(0), hours_to_fill))).select(
        "station_code",
        epoch_hour_to_timestamp(hour + step).alias("observed_at"),
        (temperature + temp_delta).alias("temperature"),
        (step > 0).alias("is_filled"),
    )
