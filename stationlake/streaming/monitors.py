"""Streaming jobs that maintain current-state tables.

Each micro-batch of facts is aggregated the same way as the stored fact table, which avoids skew
from high-volume locations, and the results are merged into the target table. The dimension tables
must already contain the keys of incoming facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, window

from stationlake.functions.aggregates import count_rows, exact_sum
from stationlake.functions.clock import epoch_hour, epoch_hour_to_timestamp
from stationlake.functions.exact import TOTAL_TYPE, round_total, sum_totals
from stationlake.functions.labels import flood_risk
from stationlake.operators.gold.snapshots import (
    RISK_KEY,
    compute_daily_totals,
    build_regional_risk,
)
from stationlake.operators.silver.readings import clean_without_dedup
from stationlake.operators.silver.star import Star
from stationlake.schemas import (
    BIGINT,
    DOUBLE,
    REGIONAL_RISK,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from stationlake.sources.stored import StoredTable
from stationlake.streaming.runner import StreamRun

# Column order matters: the columns after `station_code` are the sort key for the latest reading.
STATION_LATEST = TableSpec(
    "station_latest",
    dict(
        station_code=TEXT,
        observed_at=TIMESTAMP,
        source_file=TEXT,
        observation_id=TEXT,
        temperature=DOUBLE,
        humidity=DOUBLE,
        wind_speed=DOUBLE,
        alert_type=TEXT,
        severity=TEXT,
    ),
)
SLIDING_RAINFALL = TableSpec(
    "sliding_rainfall",
    dict(
        region=TEXT,
        state=TEXT,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        observations=BIGINT,
        total_rainfall=DOUBLE,
        flood_risk=DOUBLE,
        rain_units=TOTAL_TYPE,
    ),
)

_WINDOW_KEY = ("region", "state", "window_start", "window_end")


def track_latest_readings(
    run: StreamRun, bronze_path: str, table_path: str
) -> DataFrame:
    """Upsert the latest clean reading per station, ignoring older readings that arrive late."""
    station_key, *order_columns = STATION_LATEST.columns
    latest_readings = (
        clean_without_dedup(run.follow_bronze(bronze_path))
        .withColumn(
            "observed_at", epoch_hour_to_timestamp(epoch_hour(col("date"), col("hour")))
        )
        .filter(col("observed_at").isNotNull())
        .groupBy(station_key)
        .agg(F.max(struct(*order_columns)).alias("newest"))
        .select(station_key, "newest.*")
    )
    table = StoredTable(run.spark, table_path, STATION_LATEST)
    run.upsert_changes(latest_readings, table, [station_key])
    return table.read()


def _aggregate_risks(risks: DataFrame) -> DataFrame:
    alert_hours = col("cumulative_alert_duration")
    score = col("risk_index_score")
    weight = coalesce(F.max(try_divide(score, alert_hours)), lit(0.0))
    return risks.groupBy(*RISK_KEY).agg(
        F.sum(alert_hours).alias("cumulative_alert_duration"),
        (F.sum(alert_hours) * weight).alias("risk_index_score"),
    )


def track_regional_risk(
    run: StreamRun, fact_path: str, star: Star, table_path: str
) -> DataFrame:
    """Maintain the daily risk snapshot; late-arriving facts update the row for their event date."""
    table = StoredTable(run.spark, table_path, REGIONAL_RISK)

    def write_batch(facts: DataFrame, load_id: str) -> None:
        table.merge(
            build_regional_risk(compute_daily_totals(star.with_fact(facts))),
            RISK_KEY,
            _aggregate_risks,
            load_id,
        )

    run.for_each_load(run.follow_fact(fact_path), write_batch)
    return table.read()


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    return (
        windows.groupBy(*_WINDOW_KEY)
        .agg(
            F.sum("observations").alias("observations"),
            sum_totals("rain_units").alias("rain_units"),
        )
        .withColumn("total_rainfall", round_total("rain_units", 2))
        .withColumn("flood_risk", flood_risk(col("total_rainfall")))
    )


def track_sliding_rainfall(
    run: StreamRun, fact_path: str, star: Star, table_path: str
) -> DataFrame:
    """Maintain rainfall and flood risk per state over 24-hour windows that slide every 6 hours."""
    table = StoredTable(run.spark, table_path, SLIDING_RAINFALL)
    sliding_window = window(
        epoch_hour_to_timestamp(col("epoch_hour")), "24 hours", "6 hours"
    )
    window_bounds = {
        "window_start": col("window.start"),
        "window_end": col("window.end"),
    }

    def write_batch(facts: DataFrame, load_id: str) -> None:
        hourly_totals = star.summarize(
            star.with_clock(facts.filter(col("rainfall_hourly").isNotNull())),
            ["region", "state", "epoch_hour"],
            observations=count_rows(),
            rain_units=exact_sum("rainfall_hourly"),
        )
        windows = _aggregate_windows(
            hourly_totals.select("*", sliding_window).withColumns(window_bounds)
        )
        table.merge(windows, _WINDOW_KEY, _aggregate_windows, load_id)

    run.for_each_load(run.follow_fact(fact_path), write_batch)
    return table.read().drop("rain_units")
