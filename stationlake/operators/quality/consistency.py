"""Cross-field consistency checks for measures that are valid alone but contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from stationlake.functions.aggregates import count_non_null, count_where
from stationlake.operators.silver.star import Star
from stationlake.schemas import MISSING_CODE

# Maps each check name to a (lower, upper) pair of measures; lower must never exceed upper.
CONSISTENCY_CHECKS = {
    "dew_point_above_temperature": ("dew_point", "temperature"),
    "wind_above_gust": ("wind_speed", "wind_gust"),
    "temperature_min_above_max": ("temperature_min", "temperature_max"),
    "dew_point_min_above_max": ("dew_point_min", "dew_point_max"),
    "humidity_min_above_max": ("humidity_min", "humidity_max"),
    "pressure_min_above_max": ("pressure_min", "pressure_max"),
}


def _is_above(lower_col: str, upper_col: str) -> Column:
    """Return whether `lower_col` exceeds `upper_col`, or null if either measure is missing."""
    has_both = (col(lower_col) != MISSING_CODE) & (col(upper_col) != MISSING_CODE)
    return when(has_both, col(lower_col) > col(upper_col))


def count_inconsistencies(star: Star) -> DataFrame:
    """Count the `tested` and `failed` observations per station and consistency check."""
    aggregates, check_structs = {}, []
    for check, measures in CONSISTENCY_CHECKS.items():
        aggregates[f"tested_{check}"] = count_non_null(_is_above(*measures))
        aggregates[f"failed_{check}"] = count_where(_is_above(*measures))
        count_cols = (
            col(f"{metric}_{check}").alias(metric) for metric in ("tested", "failed")
        )
        check_structs.append(struct(lit(check).alias("check_name"), *count_cols))
    return (
        star.summarize(star.fact, ["station_code"], **aggregates)
        .select("station_code", inline(array(*check_structs)))
        .withColumn("failure_rate", try_divide("failed", "tested"))
    )
