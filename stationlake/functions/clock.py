"""Time helpers based on UTC epoch hours, so results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    get,
    lit,
    row_number,
    substring,
    timestamp_seconds,
    unix_date,
    when,
)

# Three-month seasons starting in December. The same labels apply to both hemispheres.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

_HOUR_PATTERN = r"\A([01][0-9]|2[0-3]):00\z"


def hour_of_day(hour: Column) -> Column:
    """Parse an HH:00 string to 0-23. Return null for other formats, such as '0300 UTC'."""
    return when(hour.rlike(_HOUR_PATTERN), substring(hour, 1, 2).try_cast("int"))


def epoch_hour(date: Column, hour: Column) -> Column:
    """Convert a date and hour string to hours since the Unix epoch; null if the hour is invalid."""
    return unix_date(date).cast("bigint") * 24 + hour_of_day(hour)


def epoch_hour_to_timestamp(epoch_hours: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(epoch_hours * 3600)


def epoch_hour_to_date(epoch_hours: Column) -> Column:
    """Return the UTC date of an epoch hour."""
    return date_from_unix_date(floor(epoch_hours / 24).cast("int"))


def season(month: Column) -> Column:
    """Map a month number to its season label."""
    return get(lit(list(SEASONS)), floor(month % 12 / 3).cast("int"))


def run_id(position: Column, *partition_cols: str) -> Column:
    """Assign an ID to each run of consecutive `position` values (gaps and islands).

    Positions must be distinct integers within each window partition.
    """
    return position - row_number().over(
        Window.partitionBy(*partition_cols).orderBy(position)
    )
