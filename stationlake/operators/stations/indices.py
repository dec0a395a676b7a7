"""Yearly climate indices per station, based on the WMO's indices of climate extremes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    unix_date,
    when,
    year,
)

from stationlake.functions.exact import from_units, to_units

_DEGREE_DAY_BASE_CELSIUS = 18.0


def compute_yearly_indices(
    daily_summary: DataFrame, full_day_hours: int = 18
) -> DataFrame:
    """Compute frost, hot and wet day counts, peak rainfall and degree days from `summarize_days`.

    Partial days are included, since they can still record rain, heat or frost. `incomplete_days`
    counts days with fewer than `full_day_hours` hours, which may be missing night or midday
    readings. Five-day rainfall requires five consecutive measured days and is attributed to the
    year in which the window ends.
    """
    min_temp = col("min_temp")
    max_temp = col("max_temp")
    avg_temp = col("avg_temp")
    rain = col("total_rainfall")
    five_day_window = (
        Window.partitionBy("station_code")
        .orderBy(unix_date("date"))
        .rangeBetween(-4, 0)
    )
    five_day_rain = when(
        count(rain).over(five_day_window) == 5,
        from_units(F.sum(to_units(rain)).over(five_day_window)),
    )

    def sum_degree_days(temp_diff: Column) -> Column:
        return F.sum(greatest(temp_diff, lit(0.0)))

    return (
        daily_summary.withColumn("five_day_rain", five_day_rain)
        .groupBy("station_code", year("date").alias("year"))
        .agg(
            count("*").alias("days"),
            count_if(col("hours") < full_day_hours).alias("incomplete_days"),
            count_if(min_temp < 0).alias("frost_days"),
            count_if(max_temp > 25).alias("summer_days"),
            count_if(min_temp > 20).alias("tropical_nights"),
            avg(max_temp - min_temp).alias("avg_daily_range"),
            sum_degree_days(_DEGREE_DAY_BASE_CELSIUS - avg_temp).alias(
                "heating_degree_days"
            ),
            sum_degree_days(avg_temp - _DEGREE_DAY_BASE_CELSIUS).alias(
                "cooling_degree_days"
            ),
            count_if(rain >= 1).alias("wet_days"),
            count_if(rain >= 10).alias("heavy_rain_days"),
            F.max(rain).alias("max_rain_1_day"),
            F.max("five_day_rain").alias("max_rain_5_days"),
        )
    )
