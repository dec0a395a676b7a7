"""Detect and correct level shifts in station temperatures by comparison with neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    lit,
    pmod,
    unix_date,
)

from stationlake.functions.aggregates import mean
from stationlake.functions.clock import epoch_hour_to_date
from stationlake.models import steps
from stationlake.operators.silver.star import Star
from stationlake.operators.spatial.neighbors import with_neighbor_values
from stationlake.sources.scratch import materialize

# Pickle the change point module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(steps)


def daily_temperatures(star: Star) -> DataFrame:
    """Return the mean `temperature` and its `anomaly` per station and date.

    The anomaly is relative to the station's mean for each hour of the day, so missing night-time
    readings do not give a day a warm bias.
    """
    hourly_baseline = avg("temperature").over(
        Window.partitionBy("station_code", pmod("epoch_hour", 24))
    )
    return (
        star.station_hours(temperature=mean("temperature"))
        .repartition("station_code")
        .withColumn("anomaly", col("temperature") - hourly_baseline)
        .groupBy("station_code", epoch_hour_to_date(col("epoch_hour")).alias("date"))
        .agg(avg("temperature").alias("temperature"), avg("anomaly").alias("anomaly"))
    )


def detect_shifts(
    star: Star, daily_df: DataFrame, min_score: float, min_shift: float
) -> DataFrame:
    """Return each station's change point dates, with the `shift` in degrees and its `score`.

    Each group holds one station's daily values and those of its five neighbours, so it is small:
    at most 366 narrow rows per year.
    """

    def detect_station_shifts(station_pdf: pd.DataFrame) -> pd.DataFrame:
        station_pdf = station_pdf.sort_values("day")
        neighbors = np.array(station_pdf["neighbor_values"].tolist(), dtype=float).T
        differences = station_pdf["anomaly"].to_numpy() - neighbors
        change_points = steps.detect_change_points(
            station_pdf["day"].to_numpy(), differences, min_score, min_shift
        )
        shifts = pd.DataFrame(change_points, columns=["day", "shift", "score"])
        return shifts.assign(station_code=station_pdf["station_code"].iloc[0])

    return (
        with_neighbor_values(
            star, daily_df.withColumn("day", unix_date("date")), "day", "anomaly"
        )
        .groupBy("station_code")
        .applyInPandas(
            detect_station_shifts,
            "station_code string, day int, shift double, score double",
        )
        .select(
            "station_code", date_from_unix_date("day").alias("date"), "shift", "score"
        )
    )


def homogenize(star: Star, min_score: float = 4.0, min_shift: float = 0.5) -> DataFrame:
    """Return daily temperatures with each earlier `segment` adjusted to the level of the latest.

    `shift` and `score` (a t-statistic) are set on the first day of a new segment and null elsewhere.
    """
    daily_df = materialize(daily_temperatures(star), "days")
    asc_window = Window.partitionBy("station_code").orderBy("date")
    desc_window = Window.partitionBy("station_code").orderBy(desc("date"))
    later_shifts = F.sum("shift").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_df.join(
            detect_shifts(star, daily_df, min_score, min_shift),
            ["station_code", "date"],
            "left",
        )
        .withColumn("adjustment", coalesce(later_shifts, lit(0.0)))
        .select(
            "station_code",
            "date",
            (count("shift").over(asc_window) + 1).cast("int").alias("segment"),
            "temperature",
            "adjustment",
            (col("temperature") + col("adjustment")).alias("adjusted_temperature"),
            "shift",
            "score",
        )
    )
