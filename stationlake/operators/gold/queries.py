"""Gold tables and reports computed from a dataset's silver star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.gold import hourly, reports, snapshots
from stationlake.operators.silver.star import Star
from stationlake.sources.scratch import materialize


def gold_weather_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature, rainfall, wind and gust metrics per state and hour."""
    return hourly.build_weather_aggregate(
        hourly.compute_hourly_totals(Star.from_dataset(spark, data_dir))
    )


def gold_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rainfall with drought and flood scores per state and hour."""
    return hourly.build_precipitation(
        hourly.compute_hourly_totals(Star.from_dataset(spark, data_dir))
    )


def gold_weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly rainfall and drought level with month and year, for monthly reporting."""
    star = Star.from_dataset(spark, data_dir)
    return hourly.build_weather_monthly(
        star, hourly.build_precipitation(hourly.compute_hourly_totals(star))
    )


def gold_extreme_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-hour event for each reading that raised an alert."""
    return hourly.build_extreme_events(Star.from_dataset(spark, data_dir))


def gold_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly temperature, rainfall and anomaly against the network mean."""
    return snapshots.build_monthly_climate(
        snapshots.compute_monthly_totals(Star.from_dataset(spark, data_dir))
    )


def gold_regional_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score risk per state, day and alert type from alert hours and severity."""
    return snapshots.build_regional_risk(
        snapshots.compute_daily_totals(Star.from_dataset(spark, data_dir))
    )


def gold_extreme_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize extreme events per state and year."""
    return snapshots.build_extreme_yearly(
        snapshots.compute_daily_totals(Star.from_dataset(spark, data_dir))
    )


def modal_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently reported wind direction per state and hour."""
    return hourly.compute_modal_direction(Star.from_dataset(spark, data_dir))


def monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly rainfall and its drought and flood scores to calendar months."""
    star = Star.from_dataset(spark, data_dir)
    return reports.roll_up_precipitation(
        star, hourly.build_precipitation(hourly.compute_hourly_totals(star))
    )


def monthly_rainy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calendar days on which it rained anywhere in a state, per month."""
    return reports.count_rainy_days(Star.from_dataset(spark, data_dir))


def state_year_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine climate, risk and extreme events into one dashboard row per state and year."""
    totals = materialize(
        snapshots.compute_daily_totals(Star.from_dataset(spark, data_dir)),
        "daily-totals",
    )
    return reports.build_yearly_overview(
        snapshots.build_monthly_climate(totals),
        snapshots.build_regional_risk(totals),
        snapshots.build_extreme_yearly(totals),
    )


def top_risk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five highest-risk days per state and year."""
    return reports.rank_riskiest_days(gold_regional_risk(spark, data_dir))
