"""Reconcile the bronze table against the landing folder's file listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, month, try_divide, when, year

from stationlake.functions.text import fold_case


def _get_arrival_dates(source_files: DataFrame) -> DataFrame:
    arrival_date = col("arrived_at").cast("date").alias("arrival_date")
    return source_files.select("source_file", arrival_date)


def reconcile_files(bronze: DataFrame, source_files: DataFrame) -> DataFrame:
    """Return the load status, row count and duplicate row count for each source file."""
    file_counts = (
        bronze.groupBy(*bronze.columns)
        .count()
        .groupBy("source_file")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - 1).alias("repeated_rows"),
        )
    )
    status = (
        when(col("row_count").isNull(), "no_rows")
        .when(col("arrival_date").isNull(), "unlisted")
        .otherwise("loaded")
    )
    return (
        file_counts.join(_get_arrival_dates(source_files), "source_file", "full")
        .select(
            "source_file",
            status.alias("status"),
            "arrival_date",
            "row_count",
            "repeated_rows",
        )
        .fillna(0)
    )


def measure_lateness(bronze: DataFrame, source_files: DataFrame) -> DataFrame:
    """Summarize arrival delay in days per region and month; next-day arrival counts as on time."""
    daily_counts = bronze.groupBy("source_file", "region", "parsed_date").count()
    delay = datediff("arrival_date", "parsed_date")

    def count_readings_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    mean_delay = try_divide(
        F.sum(delay * col("count")), count_readings_if(delay.isNotNull())
    )
    return (
        daily_counts.join(_get_arrival_dates(source_files), "source_file", "left")
        .groupBy(
            fold_case(col("region")).alias("region"),
            year("parsed_date").alias("year"),
            month("parsed_date").alias("month"),
        )
        .agg(
            F.sum("count").alias("readings"),
            count_readings_if(delay.isNull()).alias("unlisted_readings"),
            count_readings_if(delay > 1).alias("late_readings"),
            mean_delay.alias("avg_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )
