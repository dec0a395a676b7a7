"""Schemas and physical layout of every stored table."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class RawField(NamedTuple):
    """The CSV header, raw column name and canonical column name of one source field."""

    header: str
    raw: str
    canonical: str


# The data loggers' export format in field order: CSV header, bronze column, silver and gold name.
RAW_FIELDS = (
    RawField("index", "row_index", "observation_id"),
    RawField("Data", "data", "date"),
    RawField("Hora", "hora", "hour"),
    RawField("PRECIPITAÇÃO TOTAL, HORÁRIO (mm)", "precipitacao", "rainfall_hourly"),
    RawField(
        "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)", "pressao", "pressure"
    ),
    RawField(
        "PRESSÃO ATMOSFERICA MAX.NA HORA ANT. (AUT) (mB)", "pressao_max", "pressure_max"
    ),
    RawField(
        "PRESSÃO ATMOSFERICA MIN. NA HORA ANT. (AUT) (mB)",
        "pressao_min",
        "pressure_min",
    ),
    RawField("RADIACAO GLOBAL (Kj/m²)", "radiacao", "solar_radiation"),
    RawField(
        "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)", "temperatura", "temperature"
    ),
    RawField("TEMPERATURA DO PONTO DE ORVALHO (°C)", "orvalho", "dew_point"),
    RawField(
        "TEMPERATURA MÁXIMA NA HORA ANT. (AUT) (°C)",
        "temperatura_max",
        "temperature_max",
    ),
    RawField(
        "TEMPERATURA MÍNIMA NA HORA ANT. (AUT) (°C)",
        "temperatura_min",
        "temperature_min",
    ),
    RawField(
        "TEMPERATURA ORVALHO MAX. NA HORA ANT. (AUT) (°C)",
        "orvalho_max",
        "dew_point_max",
    ),
    RawField(
        "TEMPERATURA ORVALHO MIN. NA HORA ANT. (AUT) (°C)",
        "orvalho_min",
        "dew_point_min",
    ),
    RawField("UMIDADE RELATIVA DO AR, HORARIA (%)", "umidade", "humidity"),
    RawField("UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)", "umidade_max", "humidity_max"),
    RawField("UMIDADE REL. MIN. NA HORA ANT. (AUT) (%)", "umidade_min", "humidity_min"),
    RawField("VENTO, DIREÇÃO HORARIA (gr) (° (gr))", "vento_direcao", "wind_direction"),
    RawField("VENTO, RAJADA MAXIMA (m/s)", "vento_rajada", "wind_gust"),
    RawField("VENTO, VELOCIDADE HORARIA (m/s)", "vento_velocidade", "wind_speed"),
    RawField("region", "region", "region"),
    RawField("state", "state", "state"),
    RawField("station", "station", "station_name"),
    RawField("station_code", "station_code", "station_code"),
    RawField("latitude", "latitude", "latitude"),
    RawField("longitude", "longitude", "longitude"),
    RawField("height", "height", "elevation_m"),
)
RAW_COLUMNS = tuple(field.raw for field in RAW_FIELDS)
CSV_HEADERS = tuple(field.header for field in RAW_FIELDS)

# The weather measures, in the column order of the hourly fact table.
MEASURES = (
    "rainfall_hourly",
    "pressure",
    "pressure_max",
    "pressure_min",
    "solar_radiation",
    "temperature",
    "temperature_max",
    "temperature_min",
    "dew_point",
    "dew_point_max",
    "dew_point_min",
    "humidity",
    "humidity_max",
    "humidity_min",
    "wind_direction",
    "wind_speed",
    "wind_gust",
)

# Sentinel value that a data logger writes for a missing sensor reading.
MISSING_CODE = -9999.0

# Approximate maximum number of rows per range partition when sorting a clustered table.
ROWS_PER_RANGE = 250_000

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def range_partition_count(rows: DataFrame, row_count: int) -> int:
    """Return the shuffle partition count, increased if needed to sort `row_count` rows in memory."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(row_count / ROWS_PER_RANGE))


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its column names, data types and file layout."""

    name: str
    columns: dict[str, DataType]
    sorted_by: tuple[str, ...] = ()
    partitioned_by: tuple[str, ...] = ()
    clustered: bool = False

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns from `rows` by name and cast them to the declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype.simpleString()}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def cluster(self, rows: DataFrame, row_count: int = 0) -> DataFrame:
        """Conform `rows` and, if the table is `clustered`, range-partition them by the sort keys.

        Each key then spans only one or two files, so merges and filters can skip the rest.
        If `row_count` is given, larger tables get more partitions rather than larger ones.
        """
        rows = self.conform(rows)
        if not self.clustered:
            return rows
        range_keys = (*self.sorted_by, F.hash(*self.columns))
        num_partitions = range_partition_count(rows, row_count)
        if num_partitions == range_partition_count(rows, 0):
            # Omit the partition count so that Spark can coalesce small partitions.
            return rows.repartitionByRange(*range_keys)
        return rows.repartitionByRange(num_partitions, *range_keys)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` and sort within partitions so that every output file is sorted."""
        rows = self.conform(rows)
        if not self.sorted_by:
            return rows
        return rows.sortWithinPartitions(*self.partitioned_by, *self.sorted_by)


RAW_RECORD = TableSpec("raw_record", dict.fromkeys(RAW_COLUMNS, TEXT))
CSV_LINES = TableSpec(
    "csv_lines", dict(source_file=TEXT, line_no=BIGINT, line_text=TEXT)
)
SOURCE_FILES = TableSpec(
    "source_files", dict(source_file=TEXT, arrived_at=TIMESTAMP_NTZ)
)
BRONZE = TableSpec(
    "bronze_readings", dict(RAW_RECORD.columns, source_file=TEXT, parsed_date=DATE)
)
QUARANTINE = TableSpec(
    "quarantine", dict(BRONZE.columns, error_reason=TEXT, ingestion_timestamp=TIMESTAMP)
)

DIM_LOCATION = TableSpec(
    "dim_location",
    dict(
        location_key=TEXT,
        station_code=TEXT,
        region=TEXT,
        state=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    sorted_by=("location_key",),
)
DIM_DATE_TIME = TableSpec(
    "dim_date_time",
    dict(
        date_time_key=TEXT,
        date=DATE,
        hour=TEXT,
        day=INT,
        month=INT,
        year=INT,
        season=TEXT,
    ),
    sorted_by=("date", "hour"),
)
DIM_CONDITION = TableSpec(
    "dim_weather_condition",
    dict(
        condition_key=TEXT, temp_category=TEXT, humidity_category=TEXT, wind_level=TEXT
    ),
    sorted_by=("condition_key",),
)
DIM_ALERT = TableSpec(
    "dim_alert",
    dict(alert_key=TEXT, alert_type=TEXT, severity=TEXT),
    sorted_by=("alert_key",),
)
FACT = TableSpec(
    "fact_hourly_observation",
    dict(
        fact_key=TEXT,
        observation_id=TEXT,
        date_time_key=TEXT,
        location_key=TEXT,
        condition_key=TEXT,
        alert_key=TEXT,
        source_file=TEXT,
        **dict.fromkeys(MEASURES, DOUBLE),
    ),
    sorted_by=("date_time_key", "location_key"),
    clustered=True,
)
DIMENSION_TABLES = (DIM_LOCATION, DIM_DATE_TIME, DIM_CONDITION, DIM_ALERT)
SILVER_TABLES = (FACT, *DIMENSION_TABLES)

WEATHER_AGGREGATE = TableSpec(
    "fact_weather_aggregate",
    dict(
        date_time_key=TEXT,
        region=TEXT,
        state=TEXT,
        avg_temp=DOUBLE,
        min_temp=DOUBLE,
        max_temp=DOUBLE,
        total_rainfall=DOUBLE,
        wind_speed=DOUBLE,
        max_gust=DOUBLE,
        dominant_direction=TEXT,
    ),
    sorted_by=("date_time_key",),
    clustered=True,
)
PRECIPITATION = TableSpec(
    "fact_precipitation_analysis",
    dict(
        date_time_key=TEXT,
        region=TEXT,
        state=TEXT,
        total_rainfall=DOUBLE,
        drought_index=DOUBLE,
        flood_risk=DOUBLE,
    ),
    sorted_by=("date_time_key",),
    clustered=True,
)
WEATHER_MONTHLY = TableSpec(
    "fact_weather_monthly",
    dict(
        date_time_key=TEXT,
        month=INT,
        year=INT,
        region=TEXT,
        state=TEXT,
        avg_rainfall=DOUBLE,
        drought_level=DOUBLE,
    ),
    sorted_by=("date_time_key",),
    clustered=True,
)
EXTREME_EVENTS = TableSpec(
    "fact_extreme_events",
    dict(
        date_time_key=TEXT,
        region=TEXT,
        state=TEXT,
        event_type=TEXT,
        duration=INT,
        severity=TEXT,
    ),
    sorted_by=("date_time_key", "event_type"),
    clustered=True,
)
MONTHLY_CLIMATE = TableSpec(
    "fact_monthly_climate_snapshot",
    dict(
        region=TEXT,
        state=TEXT,
        month=INT,
        year=INT,
        avg_temp_monthly=DOUBLE,
        total_rainfall_monthly=DOUBLE,
        rainy_days_count=BIGINT,
        temp_anomaly=DOUBLE,
    ),
)
REGIONAL_RISK = TableSpec(
    "fact_regional_risk_daily_snapshot",
    dict(
        day=INT,
        month=INT,
        year=INT,
        region=TEXT,
        state=TEXT,
        alert_type=TEXT,
        cumulative_alert_duration=INT,
        risk_index_score=DOUBLE,
    ),
)
EXTREME_YEARLY = TableSpec(
    "fact_extreme_event_yearly_snapshot",
    dict(
        year=INT,
        region=TEXT,
        state=TEXT,
        extreme_event_count=BIGINT,
        total_event_duration=BIGINT,
        avg_severity=DOUBLE,
    ),
)
GOLD_TABLES = (
    WEATHER_AGGREGATE,
    PRECIPITATION,
    WEATHER_MONTHLY,
    EXTREME_EVENTS,
    MONTHLY_CLIMATE,
    REGIONAL_RISK,
    EXTREME_YEARLY,
)
