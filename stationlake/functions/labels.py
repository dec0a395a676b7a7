"""Threshold rules for weather categories, alerts and risk scores.

Each rule uses the first matching condition. Nulls match no condition and get the fallback label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, when

NO_ALERT = "normal"

# All labels the rules below can produce, keyed by column name.
KNOWN_LABELS = {
    "temp_category": ("cold", "normal", "hot"),
    "humidity_category": ("dry", "normal", "humid"),
    "wind_level": ("low", "medium", "high"),
    "alert_type": (NO_ALERT, "heatwave", "storm_risk", "windstorm"),
    "severity": ("low", "medium", "high"),
}

# Compass sectors, clockwise from north.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def _bucketize(value: Column, upper_bounds: tuple[float, ...], labels: tuple) -> Column:
    """Return the label of the first upper bound greater than `value`, or else the last label."""
    case_expr = when(value < upper_bounds[0], labels[0])
    for upper_bound, label in zip(upper_bounds[1:], labels[1:-1], strict=True):
        case_expr = case_expr.when(value < upper_bound, label)
    return case_expr.otherwise(labels[-1])


def temp_category(celsius: Column) -> Column:
    """Classify temperature in Celsius as cold (below 10), normal (below 25) or hot."""
    return _bucketize(celsius, (10, 25), KNOWN_LABELS["temp_category"])


def humidity_category(percent: Column) -> Column:
    """Classify humidity as dry (below 40%), normal (below 70%) or humid."""
    return _bucketize(percent, (40, 70), KNOWN_LABELS["humidity_category"])


def wind_level(speed: Column) -> Column:
    """Classify wind speed as low (below 3 m/s), medium (below 8 m/s) or high."""
    return _bucketize(speed, (3, 8), KNOWN_LABELS["wind_level"])


def is_valid_direction(degrees: Column) -> Column:
    """Check that a wind direction is in range, which excludes missing-value sentinels."""
    return degrees.between(0, 360)


def wind_sector(degrees: Column) -> Column:
    """Map a direction to its 45-degree compass sector. Lower bounds are inclusive."""
    upper_bounds = tuple(22.5 + 45 * index for index in range(len(SECTORS)))
    return _bucketize(degrees, upper_bounds, (*SECTORS, SECTORS[0]))


def alert_type(temperature: Column, humidity: Column, wind_speed: Column) -> Column:
    """Return a single alert type per reading, prioritizing heat, then humidity, then wind."""
    return (
        when(temperature > 40, "heatwave")
        .when(humidity > 90, "storm_risk")
        .when(wind_speed > 15, "windstorm")
        .otherwise(NO_ALERT)
    )


def is_alert() -> Column:
    """Check whether `alert_type` indicates an alert. Return null if the type is null."""
    return col("alert_type") != NO_ALERT


def severity(alert: Column) -> Column:
    """Map an alert type to its severity: low for no alert, medium for windstorm, otherwise high."""
    return (
        when(alert == NO_ALERT, "low")
        .when(alert == "windstorm", "medium")
        .otherwise("high")
    )


def severity_score(label: Column) -> Column:
    """Map low, medium and high to 1, 2 and 3, and any other value to 0."""
    return coalesce(array_position(lit(list(KNOWN_LABELS["severity"])), label), lit(0))


def drought_index(rainfall: Column) -> Column:
    """Score drought from rainfall: 0.9 below 20 mm, 0.5 below 50 mm, otherwise 0.1."""
    return _bucketize(rainfall, (20, 50), (0.9, 0.5, 0.1))


def flood_risk(rainfall: Column) -> Column:
    """Score flood risk from rainfall: 1 above 100 mm, 0.5 above 50 mm, otherwise 0."""
    return when(rainfall > 100, 1.0).when(rainfall > 50, 0.5).otherwise(0.0)
