"""Conversion of raw bronze rows to clean readings in three steps: standardize, clean, classify."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    month,
    stack,
    trim,
    when,
    year,
)

from stationlake.functions import labels
from stationlake.functions.text import fold_case, parse_number
from stationlake.schemas import DATE, DOUBLE, MEASURES, RAW_FIELDS, TEXT, TableSpec

_NUMERIC_COLUMNS = (*MEASURES, "latitude", "longitude", "elevation_m")
_CASE_INSENSITIVE_COLUMNS = ("region", "state", "station_name")
_IDENTITY_COLUMNS = ("date", "hour", "station_code")
_NON_NEGATIVE_COLUMNS = (
    "rainfall_hourly",
    "pressure",
    "solar_radiation",
    "humidity",
    "wind_speed",
)
_CANONICAL_NAMES = {name: field.canonical for field in RAW_FIELDS for name in field}

READING = TableSpec(
    "reading",
    dict.fromkeys((*(field.canonical for field in RAW_FIELDS), "source_file"), TEXT)
    | dict.fromkeys(_NUMERIC_COLUMNS, DOUBLE)
    | {"date": DATE},
)


def standardize(bronze: DataFrame) -> DataFrame:
    """Apply canonical column names and types and normalize strings, without dropping rows.

    Input columns may use their CSV header, bronze or canonical name. Missing columns are not added
    and unknown columns pass through. If two columns map to the same canonical name, the first is
    used. `parsed_date` becomes `date`.
    """
    columns: dict[str, Column] = {}
    for position, (source_name, dtype) in enumerate(bronze.dtypes):
        name = _CANONICAL_NAMES.get(source_name, source_name)
        column = col(f"_{position}")
        if name in _NUMERIC_COLUMNS:
            column = parse_number(column)
        elif name in _CASE_INSENSITIVE_COLUMNS:
            column = fold_case(column)
        elif dtype == "string":
            column = trim(column)
        columns.setdefault(name, column)
    if "parsed_date" in columns:
        columns["date"] = columns.pop("parsed_date")
    # Reference columns by position to handle headers with dots and duplicate column names.
    positional_df = bronze.toDF(
        *(f"_{position}" for position in range(len(bronze.columns)))
    )
    return positional_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def classify(readings: DataFrame) -> DataFrame:
    """Add the temperature, humidity and wind categories, the alert type and its severity."""
    temperature = col("temperature")
    humidity = col("humidity")
    wind = col("wind_speed")
    classified_df = readings.withColumns(
        {
            "temp_category": labels.temp_category(temperature),
            "humidity_category": labels.humidity_category(humidity),
            "wind_level": labels.wind_level(wind),
            "alert_type": labels.alert_type(temperature, humidity, wind),
        }
    )
    return classified_df.withColumn("severity", labels.severity(col("alert_type")))


def _validation_rules() -> dict[str, Column]:
    """Return the ordered validity predicates, keyed by failure reason. A null result fails."""
    return {
        "missing_key": reduce(
            and_, (col(name).isNotNull() for name in _IDENTITY_COLUMNS)
        ),
        "negative_value": least(lit(0.0), *_NON_NEGATIVE_COLUMNS) >= 0,
        "bad_temperature": col("temperature").between(-20, 60),
        "bad_humidity": col("humidity") <= 100,
    }


def drop_invalid_readings(readings: DataFrame) -> DataFrame:
    """Keep the standardized readings with non-null keys and physically valid measures."""
    return readings.filter(reduce(and_, _validation_rules().values()))


def clean_without_dedup(bronze: DataFrame) -> DataFrame:
    """Like `clean`, but skip deduplication to avoid a shuffle when duplicates are harmless."""
    return classify(drop_invalid_readings(standardize(bronze)))


def clean(bronze: DataFrame) -> DataFrame:
    """Standardize, validate, deduplicate and classify bronze rows.

    Deduplication includes the source file, so a reading delivered in two files is kept twice.
    """
    return classify(drop_invalid_readings(standardize(bronze)).distinct())


def count_cleaning_outcomes(bronze: DataFrame) -> DataFrame:
    """Count the rows that `clean` keeps, and those it drops by reason, per region and month."""
    readings = standardize(bronze)
    drop_reasons = [
        when(~is_valid.eqNullSafe(True), reason)
        for reason, is_valid in _validation_rules().items()
    ]
    first_row_outcome = (coalesce(*drop_reasons, lit("kept")), lit(1).cast("bigint"))
    duplicate_outcome = (lit("duplicate"), col("count") - 1)
    return (
        readings.groupBy(*readings.columns)
        .count()
        .select(
            "region",
            year("date").alias("year"),
            month("date").alias("month"),
            stack(lit(2), *first_row_outcome, *duplicate_outcome).alias(
                "outcome", "readings"
            ),
        )
        .filter(col("readings") > 0)
        .groupBy("region", "year", "month", "outcome")
        .agg(F.sum("readings").alias("readings"))
    )
