"""Surrogate keys for the silver star schema.

Each surrogate key is a hash of the natural key. Keys can therefore be derived from a reading
without a dimension lookup, and independent loads produce the same keys without coordination.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)
from pyspark.sql.types import DataType, DoubleType


def hash_key(*cols: Column | str) -> Column:
    """Return the hex SHA-256 of `cols` joined by '||', skipping nulls and their separators."""
    return sha2(concat_ws("||", *cols), 256)


def location_key() -> Column:
    """Build the surrogate key for a reported station location."""
    # Adding zero normalizes -0.0 to 0.0, so equal coordinates cast to the same string.
    latitude, longitude = (
        (col(name) + 0.0).cast("string") for name in ("latitude", "longitude")
    )
    return hash_key("station_code", "state", "region", latitude, longitude)


def date_time_key() -> Column:
    """Build the surrogate key for a date and hour string."""
    return hash_key(col("date").cast("string"), "hour")


def condition_key() -> Column:
    """Build the surrogate key for a combination of temperature, humidity and wind categories."""
    return hash_key("temp_category", "humidity_category", "wind_level")


def alert_key() -> Column:
    """Build the surrogate key for an alert type and severity."""
    return hash_key("alert_type", "severity")


def fact_key() -> Column:
    """Build the surrogate key for a reading from its observation ID, time and location."""
    return hash_key("observation_id", "date_time_key", "location_key")


def row_digest(column_types: Mapping[str, DataType]) -> Column:
    """Compute a 16-byte row hash over the given columns, treating nulls as equal."""
    normalized_cols = (
        (col(name) + 0.0).alias(name) if data_type == DoubleType() else name
        for name, data_type in column_types.items()
    )
    return substring(unhex(sha2(to_json(struct(*normalized_cols)), 256)), 1, 16)
