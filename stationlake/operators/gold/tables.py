"""Build all seven gold tables together, for the jobs that write them.

One scan of the fact table produces totals per state, hour and alert, whose row count is bounded by
the calendar and the number of states. Every table derives from these totals: the two precipitation
tables via the weather aggregate, and the snapshots via daily totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationlake import schemas
from stationlake.operators.gold import hourly, snapshots
from stationlake.operators.silver.star import Star
from stationlake.schemas import TableSpec

TableOutputs = list[tuple[TableSpec, DataFrame]]


def compute_shared_totals(star: Star) -> DataFrame:
    """Aggregate every metric the gold tables need, per state, hour and alert key."""
    metrics = hourly.hourly_metrics() | snapshots.climate_metrics()
    return star.summarize(
        star.fact, [*hourly.STATE_HOUR_KEY, "alert_key"], how="left", **metrics
    )


def build_hourly_tables(star: Star, totals: DataFrame) -> TableOutputs:
    """Build the weather aggregate and extreme events from the output of `compute_shared_totals`.

    Rows are range-partitioned by hour, so a later update to one hour touches only one file.
    """
    totals = totals.repartitionByRange("date_time_key")
    hourly_totals = totals.groupBy(*hourly.STATE_HOUR_KEY).agg(
        *(
            metric.merge(col(name)).alias(name)
            for name, metric in hourly.hourly_metrics().items()
        )
    )
    return [
        (schemas.WEATHER_AGGREGATE, hourly.build_weather_aggregate(hourly_totals)),
        (schemas.EXTREME_EVENTS, hourly.build_extreme_events_from_counts(star, totals)),
    ]


def build_precipitation_tables(
    star: Star, weather_aggregate: DataFrame
) -> TableOutputs:
    """Build both precipitation tables row by row from `weather_aggregate`, without a shuffle."""
    precipitation = hourly.build_precipitation(weather_aggregate)
    return [
        (schemas.PRECIPITATION, precipitation),
        (schemas.WEATHER_MONTHLY, hourly.build_weather_monthly(star, precipitation)),
    ]


def roll_up_totals_by_day(star: Star, totals: DataFrame) -> DataFrame:
    """Sum `compute_shared_totals` output per state, day and alert; the fact table is not read."""
    enriched = star.with_alert(star.with_date(totals, "left"), "left")
    return enriched.groupBy(*snapshots.RISK_KEY, "severity").agg(
        *snapshots.sum_metric_exprs()
    )


def build_snapshot_tables(daily_totals: DataFrame) -> TableOutputs:
    """Build the three snapshots from `roll_up_totals_by_day` output covering all hours."""
    return [
        (schemas.MONTHLY_CLIMATE, snapshots.build_monthly_climate(daily_totals)),
        (schemas.REGIONAL_RISK, snapshots.build_regional_risk(daily_totals)),
        (schemas.EXTREME_YEARLY, snapshots.build_extreme_yearly(daily_totals)),
    ]
