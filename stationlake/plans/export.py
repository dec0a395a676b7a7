"""CSV export of hourly gold data, for consumers who lack access to silver to resolve its keys."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_format, lit

from stationlake.operators.gold.hourly import STATE_HOUR_KEY
from stationlake.operators.silver.star import Star
from stationlake.plans.warehouse import Warehouse
from stationlake.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    EXTREME_EVENTS,
    PRECIPITATION,
    TEXT,
    WEATHER_AGGREGATE,
    TableSpec,
)
from stationlake.sources.stored import StoredTable, StagedRows, write_and_count

_WEATHER_COLUMNS = (
    "avg_temp",
    "min_temp",
    "max_temp",
    "total_rainfall",
    "wind_speed",
    "max_gust",
)
_SCORE_COLUMNS = ("drought_index", "flood_risk")

HOURLY_RECORD = TableSpec(
    "hourly_record",
    dict(
        date_time_key=TEXT,
        date=DATE,
        hour=TEXT,
        region=TEXT,
        state=TEXT,
        **dict.fromkeys(_WEATHER_COLUMNS + _SCORE_COLUMNS, DOUBLE),
        extreme_events=BIGINT,
    ),
)
_EXPORT_SPEC = TableSpec(
    "export", dict(HOURLY_RECORD.columns, month=TEXT), partitioned_by=("month",)
)

# RFC 4180, preserving whitespace. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_hourly_records(warehouse: Warehouse) -> DataFrame:
    """Build one record per state and hour in gold, with date, weather, rain scores and event count.

    Unlike a join, a union followed by one aggregation matches null keys and cannot fan out rows.
    """
    silver, gold = warehouse
    unioned = gold.read(WEATHER_AGGREGATE.name).select(
        *STATE_HOUR_KEY, *_WEATHER_COLUMNS, lit(True).alias("has_weather")
    )
    for df in (
        gold.read(PRECIPITATION.name).select(*STATE_HOUR_KEY, *_SCORE_COLUMNS),
        gold.read(EXTREME_EVENTS.name).select(
            *STATE_HOUR_KEY, lit(True).alias("is_event")
        ),
    ):
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    hourly = unioned.groupBy(*STATE_HOUR_KEY).agg(
        *(
            F.max(name).alias(name)
            for name in (*_WEATHER_COLUMNS, *_SCORE_COLUMNS, "has_weather")
        ),
        F.count("is_event").alias("extreme_events"),
    )
    return HOURLY_RECORD.conform(
        Star.from_namespace(silver).with_date(hourly.filter("has_weather"), "left")
    )


def export_hourly(warehouse: Warehouse, export_path: str) -> int:
    """Write `build_hourly_records` output as CSV partitioned by month, and return the row count.

    Files from a previous export are replaced in the same way as for any `StoredTable`.
    """
    month = coalesce(date_format("date", "yyyy-MM"), lit("unknown"))
    records = (
        build_hourly_records(warehouse)
        .withColumn("month", month)
        .hint("rebalance", "month")
        .sortWithinPartitions("month", "date", "hour", "region", "state")
    )
    table = StoredTable(records.sparkSession, export_path, _EXPORT_SPEC)
    staging_path = table.workspace()
    count = write_and_count(
        records,
        lambda df: df.write.partitionBy("month").csv(staging_path, **_CSV_OPTIONS),
    )
    return table.rewrite(StagedRows(staging_path, count))


def read_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read an export using its declared schema."""
    # By default Spark reads empty strings as null. A unique `nullValue` keeps the two distinct.
    reader = spark.read.schema(_EXPORT_SPEC.schema).options(
        multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(export_path, **_CSV_OPTIONS).drop("month")
