"""Runs of consecutive hours or days with the same weather condition (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, unix_date, when

from stationlake.functions.aggregates import highest
from stationlake.functions.clock import epoch_hour_to_timestamp, run_id
from stationlake.functions.labels import is_alert
from stationlake.operators.silver.star import Star


def _aggregate_spells(days: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate each station's runs of consecutive dates into start, end, length and `agg_exprs`."""
    return (
        days.withColumn("run", run_id(unix_date("date"), "station_code"))
        .groupBy("station_code", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("days"),
            *agg_exprs,
        )
        .drop("run")
    )


def find_alert_episodes(star: Star) -> DataFrame:
    """Find runs of consecutive alert hours per station and alert type, with their peak values."""
    group_cols = ("station_code", "alert_type")
    peak_measures = {
        "max_temp": "temperature",
        "max_humidity": "humidity",
        "max_wind_speed": "wind_speed",
    }
    alert_hours = star.summarize(
        star.with_clock(star.with_alert(star.fact).filter(is_alert())),
        [*group_cols, "epoch_hour"],
        **{name: highest(measure) for name, measure in peak_measures.items()},
    )
    return (
        alert_hours.withColumn("run", run_id(col("epoch_hour"), *group_cols))
        .groupBy(*group_cols, "run")
        .agg(
            epoch_hour_to_timestamp(F.min("epoch_hour")).alias("first_hour"),
            epoch_hour_to_timestamp(F.max("epoch_hour")).alias("last_hour"),
            count("*").alias("duration_hours"),
            *(F.max(name).alias(name) for name in peak_measures),
        )
        .drop("run")
    )


def find_dry_spells(star: Star) -> DataFrame:
    """Find runs of days with zero measured rainfall. A day without a measurement ends the run."""
    next_day_window = (
        Window.partitionBy("station_code").orderBy(unix_date("date")).rangeBetween(1, 1)
    )
    dry_days = (
        star.station_days(rain=highest("rainfall_hourly"))
        .withColumn("rain_next_day", F.max("rain").over(next_day_window))
        .filter(col("rain") <= 0)
    )
    return _aggregate_spells(
        dry_days, (count_if(col("rain_next_day") > 0) > 0).alias("ended_by_rain")
    )


def find_warm_spells(star: Star, percentile: int = 90) -> DataFrame:
    """Find runs of days whose high is at or above `percentile` of the station's daily highs."""
    rank_window = Window.partitionBy("station_code").orderBy("high")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    meets_percentile = (
        row_number().over(rank_window) * 100
        >= count("*").over(full_window) * percentile
    )
    warm_days = (
        star.station_days(high=highest("temperature"))
        .withColumn("top_high", when(meets_percentile, col("high")))
        .withColumn("threshold", F.min("top_high").over(full_window))
        .filter(col("high") >= col("threshold"))
    )
    return _aggregate_spells(
        warm_days,
        F.max("threshold").alias("threshold"),
        F.max("high").alias("peak_temp"),
    )
