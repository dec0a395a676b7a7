"""Gold tables with one row per state and hour, or per reading that raised an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from stationlake import schemas
from stationlake.functions import labels
from stationlake.functions.aggregates import (
    Figure,
    count_non_null,
    highest,
    lowest,
    exact_sum,
)
from stationlake.functions.exact import round_total
from stationlake.operators.silver.star import Star

STATE_HOUR_KEY = ("date_time_key", "region", "state")


def hourly_metrics() -> dict[str, Figure]:
    """Return the unrounded aggregates used to build the hourly tables."""
    return {
        "temp_units": exact_sum("temperature"),
        "temp_count": count_non_null("temperature"),
        "min_temp": lowest("temperature_min"),
        "max_temp": highest("temperature_max"),
        "rain_units": exact_sum("rainfall_hourly"),
        "wind_units": exact_sum("wind_speed"),
        "wind_count": count_non_null("wind_speed"),
        "max_gust": highest("wind_gust"),
        "direction": highest("wind_direction"),
    }


def compute_hourly_totals(star: Star) -> DataFrame:
    """Aggregate `hourly_metrics` per state and hour. Spark prunes those not used downstream."""
    return star.summarize(star.fact, STATE_HOUR_KEY, how="left", **hourly_metrics())


def build_weather_aggregate(totals: DataFrame) -> DataFrame:
    """Build temperature, rainfall and wind metrics from the output of `compute_hourly_totals`.

    `dominant_direction` is the hour's maximum direction, so it is deterministic and valid values
    take precedence over the missing-value code. Use `compute_modal_direction` for the mode.
    """
    metrics = {
        "avg_temp": round_total("temp_units", 2, col("temp_count")),
        "total_rainfall": round_total("rain_units", 2),
        "wind_speed": round_total("wind_units", 2, col("wind_count")),
        "dominant_direction": F.round("direction", 2),
    }
    return schemas.WEATHER_AGGREGATE.conform(totals.withColumns(metrics))


def build_precipitation(hourly_df: DataFrame) -> DataFrame:
    """Build hourly rainfall with drought and flood scores based on the rounded amount.

    `hourly_df` is the output of `compute_hourly_totals`, or of `build_weather_aggregate`, which
    already contains the rounded amount.
    """
    if "rain_units" in hourly_df.columns:
        hourly_df = hourly_df.withColumn("total_rainfall", round_total("rain_units", 2))
    rainfall = col("total_rainfall")
    return hourly_df.select(*STATE_HOUR_KEY, rainfall).withColumns(
        {
            "drought_index": labels.drought_index(rainfall),
            "flood_risk": labels.flood_risk(rainfall),
        }
    )


def build_weather_monthly(star: Star, hourly_precipitation: DataFrame) -> DataFrame:
    """Add month and year to the output of `build_precipitation`. The grain remains hourly."""
    renamed = hourly_precipitation.withColumnsRenamed(
        {"total_rainfall": "avg_rainfall", "drought_index": "drought_level"}
    )
    return schemas.WEATHER_MONTHLY.conform(star.with_date(renamed, "left"))


def _to_event_rows(alert_readings: DataFrame) -> DataFrame:
    events = alert_readings.withColumns(
        {"event_type": col("alert_type"), "duration": lit(1)}
    )
    return schemas.EXTREME_EVENTS.conform(events)


def build_extreme_events(star: Star) -> DataFrame:
    """Build a one-hour event per reading with an alert, filtering before the location join."""
    alert_readings = star.with_alert(star.fact).filter(labels.is_alert())
    return _to_event_rows(star.with_location(alert_readings, "left"))


def build_extreme_events_from_counts(star: Star, totals: DataFrame) -> DataFrame:
    """Build the extreme events from the `readings` count per state, hour and alert key.

    Events within a group are identical, so rows are replicated, in chunks to limit array size.
    """
    chunk_size = lit(4096)
    reading_count = col("readings")
    return _to_event_rows(
        star.with_alert(totals)
        .filter(labels.is_alert())
        .withColumn("done", explode(sequence(lit(0), reading_count - 1, chunk_size)))
        .withColumn(
            "copy",
            explode(sequence(lit(1), least(reading_count - col("done"), chunk_size))),
        )
    )


def compute_modal_direction(star: Star) -> DataFrame:
    """Return the most frequent wind direction per state and hour; ties go to the smallest."""
    direction = col("wind_direction")
    readings = star.fact.withColumn(
        "direction", when(labels.is_valid_direction(direction), direction)
    )
    direction_counts = star.summarize(
        readings,
        [*STATE_HOUR_KEY, "direction"],
        how="left",
        votes=count_non_null("direction"),
    )
    return direction_counts.groupBy(*STATE_HOUR_KEY).agg(
        min_by("direction", struct(-col("votes"), "direction")).alias(
            "dominant_direction"
        ),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
    )
