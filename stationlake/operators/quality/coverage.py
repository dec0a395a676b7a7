"""Station data coverage: outages, monthly completeness and mergeable summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    get,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    when,
    xxhash64,
    year,
)

from stationlake.functions.aggregates import count_rows
from stationlake.functions.clock import epoch_hour_to_date, epoch_hour_to_timestamp
from stationlake.functions.sketches import distinct_sketch
from stationlake.operators.silver.star import Star
from stationlake.schemas import BIGINT, BINARY, INT, TEXT, TableSpec

REGION_MONTH_KEY = ("region", "year", "month")
COVERAGE_SUMMARY = TableSpec(
    "coverage_summary",
    dict(region=TEXT, year=INT, month=INT, observations=BIGINT, station_hours=BINARY),
    sorted_by=REGION_MONTH_KEY,
)


def find_outages(star: Star) -> DataFrame:
    """Return each gap of missing hours between two consecutive observations of a station."""
    station_window = Window.partitionBy("station_code").orderBy("epoch_hour")
    gap_start = col("previous_hour") + 1
    gap_end = col("epoch_hour") - 1
    return (
        star.station_hours(observations=count_rows())
        .withColumn("previous_hour", lag("epoch_hour").over(station_window))
        .filter(gap_start <= gap_end)
        .select(
            "station_code",
            epoch_hour_to_timestamp(gap_start).alias("first_missing"),
            epoch_hour_to_timestamp(gap_end).alias("last_missing"),
            (gap_end - gap_start + 1).alias("missing_hours"),
        )
    )


def measure_completeness(star: Star) -> DataFrame:
    """Return the fraction of hours reported per station and month, from its first to last month."""
    reported_df = (
        star.station_hours(observations=count_rows())
        .groupBy(
            "station_code",
            trunc(epoch_hour_to_date(col("epoch_hour")), "month").alias("start"),
        )
        .agg(
            F.sum("observations").alias("observations"),
            count("*").alias("reported_hours"),
        )
    )
    # Fill gaps by exploding each reported month into all months before the next reported one.
    next_month = lead("start").over(Window.partitionBy("station_code").orderBy("start"))
    month_span = coalesce(months_between(next_month, "start").cast("int"), lit(1))
    months_df = reported_df.withColumn("span", month_span).withColumn(
        "offset", explode(sequence(lit(0), col("span") - 1))
    )
    month = add_months("start", col("offset"))

    def zero_if_unreported(name: str) -> Column:
        return when(col("offset") == 0, col(name)).otherwise(0).alias(name)

    return months_df.select(
        "station_code",
        year(month).alias("year"),
        F.month(month).alias("month"),
        (dayofmonth(last_day(month)) * 24).alias("expected_hours"),
        zero_if_unreported("observations"),
        zero_if_unreported("reported_hours"),
    ).withColumn("completeness", col("reported_hours") / col("expected_hours"))


def summarize_coverage(star: Star) -> DataFrame:
    """Return the observation count and an HLL sketch of station hours per region and month."""
    return (
        star.with_location(star.with_date(star.fact))
        .groupBy(*REGION_MONTH_KEY)
        .agg(
            count("*").alias("observations"),
            distinct_sketch(xxhash64("station_code", "date_time_key")).alias(
                "station_hours"
            ),
        )
    )


def _coverage_merge_exprs() -> list[Column]:
    return [
        F.sum("observations").alias("observations"),
        hll_union_agg("station_hours").alias("station_hours"),
    ]


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge coverage summaries into one row per region and month."""
    return summaries.groupBy(*REGION_MONTH_KEY).agg(*_coverage_merge_exprs())


def roll_up_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate station hours per month, year, region and overall, using only the summaries."""
    levels = lit(["month", "year", "region", "all"])
    return (
        summaries.rollup(*REGION_MONTH_KEY)
        .agg(
            get(levels, bit_count(grouping_id())).alias("level"),
            *_coverage_merge_exprs(),
        )
        .select(
            "level",
            *REGION_MONTH_KEY,
            "observations",
            hll_sketch_estimate("station_hours").alias("approx_station_hours"),
        )
    )
