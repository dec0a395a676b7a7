"""Climate normals and monthly anomalies per state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    floor,
    grouping,
    pmod,
    rank,
    struct,
    try_divide,
    when,
)

from stationlake.functions.aggregates import (
    count_rows,
    count_non_null,
    count_where,
    highest,
    lowest,
    mean,
    exact_sum,
)
from stationlake.functions.exact import from_total, sum_totals
from stationlake.operators.silver.star import Star
from stationlake.sources.scratch import materialize

_STATE_SEASON_KEYS = ("region", "state", "season")


def roll_up_climate(star: Star) -> DataFrame:
    """Aggregate climate metrics for every combination of location level and time level.

    The nine grouping sets run on data pre-aggregated by station and season, not on the readings.
    """
    location_cols = ("region", "state")
    time_cols = ("year", "season")
    station_seasons = star.summarize(
        star.with_date(star.fact, "left"),
        [*location_cols, *time_cols, "station_code"],
        how="left",
        readings=count_rows(),
        temp_units=exact_sum("temperature"),
        min_temp=lowest("temperature"),
        max_temp=highest("temperature"),
        rain_units=exact_sum("rainfall_hourly"),
    )

    def grouping_level(coarse_col: str, fine_col: str) -> Column:
        label = when(grouping(fine_col) == 0, fine_col).when(
            grouping(coarse_col) == 0, coarse_col
        )
        return label.otherwise("all")

    grouping_sets = [
        location_cols[:i] + time_cols[:j] for i in range(3) for j in range(3)
    ]
    metrics = {
        "readings": F.sum("readings"),
        "stations": count_distinct("station_code"),
        "avg_temp": from_total(sum_totals("temp_units"), F.sum("readings")),
        "min_temp": F.min("min_temp"),
        "max_temp": F.max("max_temp"),
        "total_rainfall": from_total(sum_totals("rain_units")),
    }
    return (
        station_seasons.groupingSets(grouping_sets, *location_cols, *time_cols)
        .agg(
            grouping_level(*location_cols).alias("place_level"),
            grouping_level(*time_cols).alias("time_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("place_level", "time_level", *location_cols, *time_cols, *metrics)
    )


def rank_conditions(star: Star) -> DataFrame:
    """Rank weather conditions by frequency per state and season; ties share a rank."""
    counts = star.summarize(
        star.with_condition(star.with_date(star.fact)),
        [*_STATE_SEASON_KEYS, "temp_category", "humidity_category", "wind_level"],
        observations=count_rows(),
    )
    season_window = Window.partitionBy(*_STATE_SEASON_KEYS)
    return counts.withColumns(
        {
            "share": col("observations") / F.sum("observations").over(season_window),
            "frequency_rank": rank().over(season_window.orderBy(desc("observations"))),
        }
    )


def compare_with_normal(star: Star) -> DataFrame:
    """Compare each state's monthly mean with that month's all-year normal and prior-year mean."""
    group_cols = ["region", "state", "year", "month"]
    monthly_means = star.summarize(
        star.with_date(star.fact), group_cols, avg_temp=mean("temperature")
    )
    month_window = Window.partitionBy("region", "state", "month")
    normal_temp = avg("avg_temp").over(month_window)
    prior_year_temp = F.max("avg_temp").over(
        month_window.orderBy("year").rangeBetween(-1, -1)
    )
    return monthly_means.withColumns(
        {
            "normal_temp": normal_temp,
            "normal_years": count("*").over(month_window),
            "anomaly": F.round(col("avg_temp") - normal_temp, 9),
            "change_from_last_year": F.round(col("avg_temp") - prior_year_temp, 9),
        }
    )


def _with_running_count(histogram: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add each group's total count (`observations`) and running count by temperature (`so_far`).

    The count accumulates across 0.1-degree buckets (at most 801) and then within each bucket, so no
    task sorts a whole group, even if all its temperatures are distinct.
    """
    # A struct join key is null-safe, so rows with a null state still match.
    bucket_key = struct(*group_cols, floor(col("temperature") * 10).alias("tenth"))
    bucketed = materialize(histogram, "histogram").withColumn("band", bucket_key)
    running_window = Window.partitionBy(
        *(f"band.{name}" for name in group_cols)
    ).orderBy("band.tenth")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        bucketed.groupBy("band")
        .agg(F.sum("readings").alias("size"))
        .select(
            "band",
            (F.sum("size").over(running_window) - col("size")).alias("colder"),
            F.sum("size").over(group_window).alias("observations"),
        )
    )
    bucket_running_count = F.sum("readings").over(
        Window.partitionBy("band").orderBy("temperature")
    )
    return bucketed.join(bucket_offsets, "band").withColumn(
        "so_far", col("colder") + bucket_running_count
    )


def compute_diurnal_profile(star: Star) -> DataFrame:
    """Summarize temperature, humidity, radiation and rain frequency per state, season and hour.

    Temperature quantiles are exact, computed from a histogram with one row per distinct value.
    """
    group_cols = [*_STATE_SEASON_KEYS, "hour_of_day"]
    histogram = star.summarize(
        star.with_clock(star.fact).withColumn(
            "hour_of_day", pmod("epoch_hour", 24).cast("int")
        ),
        [*group_cols, "temperature"],
        readings=count_rows(),
        humidity_units=exact_sum("humidity"),
        humidity_count=count_non_null("humidity"),
        radiation_units=exact_sum("solar_radiation"),
        radiation_count=count_non_null("solar_radiation"),
        rain_count=count_non_null("rainfall_hourly"),
        rainy_count=count_where(col("rainfall_hourly") > 0),
    )
    cumulative_histogram = _with_running_count(histogram, group_cols)

    def quantile(percent: int) -> Column:
        position = (col("observations") - 1) * percent / 100
        lower, upper = (
            F.min(when(col("so_far") > index, col("temperature")))
            for index in (floor(position), ceil(position))
        )
        return lower + (position % 1) * (upper - lower)

    return cumulative_histogram.groupBy(*group_cols, "observations").agg(
        quantile(10).alias("temp_p10"),
        quantile(50).alias("temp_median"),
        quantile(90).alias("temp_p90"),
        from_total(sum_totals("humidity_units"), F.sum("humidity_count")).alias(
            "avg_humidity"
        ),
        from_total(sum_totals("radiation_units"), F.sum("radiation_count")).alias(
            "avg_radiation"
        ),
        try_divide(F.sum("rainy_count"), F.sum("rain_count")).alias("rain_share"),
    )
