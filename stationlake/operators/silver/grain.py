"""Deduplication of the fact table to its station-hour grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from stationlake.functions.aggregates import count_rows, lowest
from stationlake.operators.silver.star import Star

_GRAIN = ("station_code", "date", "hour")
_DEDUP_ORDER = (
    "observation_id",
    "source_file",
    "temperature",
    "humidity",
    "rainfall_hourly",
    "wind_speed",
)


def deduplicate_station_hours(star: Star) -> DataFrame:
    """Return the first observation and the number of `copies` per station, date and hour string.

    Rows are ordered by `_DEDUP_ORDER`, ascending with nulls last. Using a min aggregate instead of
    a ranking window lets each task drop its duplicates before the shuffle.
    """
    sort_key = struct(
        *(
            field
            for name in _DEDUP_ORDER
            for field in (col(name).isNull().alias(f"no_{name}"), col(name))
        )
    )
    deduped_df = star.summarize(
        star.with_date(star.fact), _GRAIN, first=lowest(sort_key), copies=count_rows()
    )
    return deduped_df.select(
        *_GRAIN, *(f"first.{name}" for name in _DEDUP_ORDER), "copies"
    )
