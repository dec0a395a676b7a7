"""Station temperature trends and offsets, adjusted for seasonality and regional weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, regr_slope, unix_date

from stationlake.functions.aggregates import mean
from stationlake.operators.silver.star import Star
from stationlake.session import cached
from stationlake.sources.scratch import materialize

_DAYS_PER_DECADE = 3652.5
_MAX_BROADCAST_ROWS = 1_000_000
_ROWS_PER_PARTITION = 50_000


def fit_trends(star: Star) -> DataFrame:
    """Fit a least-squares slope per station to daily anomalies from the calendar month's mean."""
    month_window = Window.partitionBy("station_code", month("date"))
    slope = regr_slope("anomaly", unix_date("date"))
    return (
        star.station_days(value=mean("temperature"))
        .withColumn("anomaly", col("value") - avg("value").over(month_window))
        .groupBy("station_code")
        .agg(
            count("*").alias("days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.round(slope * _DAYS_PER_DECADE, 9).alias("trend_per_decade"),
        )
    )


def _repartition_by_row_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by `keys`, sized by row count because AQE does not coalesce cached partitions."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        min(max_partitions, df.count() // _ROWS_PER_PARTITION + 1), *keys
    )


def fit_offsets(star: Star, iterations: int = 10) -> DataFrame:
    """Decompose daily means into a level per region and date plus an offset per station.

    Uses backfitting: starting from offsets of 0, each iteration sets the levels and then the
    offsets to the mean residual of the other. The data stays partitioned by station, so an
    iteration shuffles only partial sums per date as long as the levels are small enough to broadcast.
    """
    station_keys = ["region", "station_code"]
    date_keys = ["region", "date"]
    daily_df = star.summarize(
        star.with_date(star.fact), [*station_keys, "date"], value=mean("temperature")
    )
    value = col("value")
    offset = avg(value - col("level"))
    with cached(
        _repartition_by_row_count(materialize(daily_df, "daily"), station_keys)
    ) as cached_df:
        levels = cached_df.groupBy(*date_keys).agg(avg(value).alias("level"))
        join_hint = "broadcast" if levels.count() <= _MAX_BROADCAST_ROWS else "merge"
        for _ in range(iterations - 1):
            levels = (
                cached_df.join(levels.hint(join_hint), date_keys)
                .withColumn("offset", offset.over(Window.partitionBy(*station_keys)))
                .groupBy(*date_keys)
                .agg(avg(value - col("offset")).alias("level"))
            )
        offsets = (
            cached_df.join(levels.hint(join_hint), date_keys)
            .groupBy(*station_keys)
            .agg(
                count("*").alias("days"),
                avg(value).alias("mean_temp"),
                F.round(offset, 9).alias("temp_offset"),
            )
        )
        return materialize(offsets, "offsets")
