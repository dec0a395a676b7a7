"""Reports that build on the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    make_date,
    min_by,
    regexp_replace,
    row_number,
    struct,
    substring_index,
    when,
)

from stationlake.functions.aggregates import count_rows, highest, exact_sum
from stationlake.functions.exact import from_total, round_total, sum_values
from stationlake.functions.labels import is_alert
from stationlake.functions.text import decode_path
from stationlake.joins import broadcast_if_small
from stationlake.operators.gold.snapshots import STATE_MONTH_KEY, STATE_YEAR_KEY
from stationlake.operators.silver.star import Star
from stationlake.sources.scratch import materialize

_STATE_MONTH_KEY = ("region", "state", "year", "month")


def roll_up_precipitation(star: Star, hourly_precipitation: DataFrame) -> DataFrame:
    """Aggregate the hourly precipitation table into totals and averages per state and month."""
    rainfall_sum = sum_values("total_rainfall")
    return (
        star.with_date(hourly_precipitation, "left")
        .groupBy(*_STATE_MONTH_KEY)
        .agg(
            count("*").alias("hours"),
            from_total(rainfall_sum).alias("total_rainfall"),
            from_total(rainfall_sum, count("total_rainfall")).alias("avg_rainfall"),
            from_total(sum_values("drought_index"), count("*")).alias("drought_level"),
            count_if(col("flood_risk") > 0).alias("flood_hours"),
        )
    )


def count_rainy_days(star: Star) -> DataFrame:
    """Count days with readings, with non-null rainfall, and with rain, per state and month."""
    daily_rainfall = star.summarize(
        star.with_date(star.fact, "left"),
        [*_STATE_MONTH_KEY, "date"],
        how="left",
        wettest=highest("rainfall_hourly"),
    )
    max_rainfall = when(col("date").isNotNull(), col("wettest"))
    return daily_rainfall.groupBy(*_STATE_MONTH_KEY).agg(
        count("date").alias("observed_days"),
        count(max_rainfall).alias("measured_days"),
        count_if(max_rainfall > 0).alias("rainy_days"),
    )


def build_yearly_overview(
    climate: DataFrame, risk: DataFrame, extremes: DataFrame
) -> DataFrame:
    """Combine the three snapshots into one row per state and year.

    Unlike a join, a union followed by one aggregation matches null keys and cannot fan out rows.
    """
    unioned = climate.unionByName(
        risk.filter(is_alert()), allowMissingColumns=True
    ).unionByName(extremes, allowMissingColumns=True)
    month_count = count("rainy_days_count")
    return unioned.groupBy(*STATE_YEAR_KEY).agg(
        month_count.alias("months"),
        from_total(sum_values("avg_temp_monthly"), month_count).alias("avg_temp"),
        from_total(sum_values("total_rainfall_monthly")).alias("total_rainfall"),
        coalesce(F.sum("risk_index_score"), lit(0.0)).alias("risk_score"),
        coalesce(F.sum("extreme_event_count"), lit(0)).alias("extreme_event_count"),
        F.max("avg_severity").alias("avg_severity"),
    )


def rank_riskiest_days(risk: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` days by total risk per state and year, with their top-scoring alert."""
    score = col("risk_index_score")
    daily_risk = (
        risk.dropna(subset=STATE_YEAR_KEY)
        .filter(is_alert())
        .groupBy(*STATE_YEAR_KEY, make_date("year", "month", "day").alias("date"))
        .agg(
            F.sum(score).alias("risk_score"),
            min_by("alert_type", struct(-score, "alert_type")).alias("main_alert"),
        )
    )
    rank_window = Window.partitionBy(*STATE_YEAR_KEY).orderBy(
        desc("risk_score"), "date"
    )
    return (
        daily_risk.withColumn("risk_rank", row_number().over(rank_window))
        .filter(col("risk_rank") <= top_n)
        .select(
            "region", "state", "year", "risk_rank", "date", "risk_score", "main_alert"
        )
    )


def build_source_lineage(star: Star) -> DataFrame:
    """Report each source file's contribution to the monthly climate table, per state and month.

    Rows ingested with only a file name rather than a full path have a null `folder`.
    """
    file_totals = star.summarize(
        star.with_date(star.fact, "left"),
        [*STATE_MONTH_KEY, "source_file"],
        how="left",
        readings=count_rows(),
        temp_units=exact_sum("temperature"),
        rain_units=exact_sum("rainfall_hourly"),
    )
    file_totals = materialize(
        file_totals.withColumn("group", struct(*STATE_MONTH_KEY)), "contributions"
    )
    group_totals = materialize(
        file_totals.groupBy("group").agg(F.sum("readings").alias("all")), "state-months"
    )
    source_file = col("source_file")
    is_path = source_file.rlike(r"/(?:[^/%]|%\p{XDigit}{2})*+\z")
    file_name = when(
        is_path, decode_path(substring_index(source_file, "/", -1))
    ).otherwise(source_file)
    return file_totals.join(broadcast_if_small(group_totals), "group").select(
        *STATE_MONTH_KEY,
        when(is_path, regexp_replace(source_file, r"/[^/]*+\z", "")).alias("folder"),
        file_name.alias("file_name"),
        "readings",
        (col("readings") / col("all")).alias("share"),
        round_total("temp_units", 2, col("readings")).alias("avg_temp"),
        round_total("rain_units", 2).alias("total_rainfall"),
    )
