"""Sessionize alerts into incidents by state and alert type.

Spark's session windows are finalized once the watermark passes. Here a late reading can arrive at
any time and bridge two existing incidents, so the stored table serves as the streaming state and
each micro-batch is merged into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, sequence, unix_seconds

from stationlake.functions.aggregates import count_rows, highest
from stationlake.functions.clock import epoch_hour_to_timestamp
from stationlake.functions.labels import is_alert
from stationlake.joins import rows_matching
from stationlake.operators.silver.star import Star
from stationlake.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP, TableSpec
from stationlake.sources.scratch import materialized
from stationlake.sources.stored import StoredTable
from stationlake.streaming.runner import StreamRun

_INCIDENT_GROUP_KEY = ("region", "state", "alert_type")

INCIDENTS = TableSpec(
    "incidents",
    dict(
        region=TEXT,
        state=TEXT,
        alert_type=TEXT,
        first_hour=TIMESTAMP,
        last_hour=TIMESTAMP,
        observations=BIGINT,
        max_temp=DOUBLE,
    ),
)


def build_hourly_incidents(star: Star) -> DataFrame:
    """Aggregate alerts into single-hour incidents per state and alert type."""
    hourly_df = star.summarize(
        star.with_clock(star.with_alert(star.fact).filter(is_alert())),
        [*_INCIDENT_GROUP_KEY, "epoch_hour"],
        observations=count_rows(),
        max_temp=highest("temperature"),
    )
    hour = epoch_hour_to_timestamp(col("epoch_hour"))
    return INCIDENTS.conform(
        hourly_df.withColumns({"first_hour": hour, "last_hour": hour})
    )


def merge_incidents(incidents_df: DataFrame, gap_hours: int) -> DataFrame:
    """Merge incidents of the same state and type that overlap or are at most `gap_hours` apart."""
    window = Window.partitionBy(*_INCIDENT_GROUP_KEY).orderBy("first_hour", "last_hour")
    previous_max_end = F.max("last_hour").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = unix_seconds("first_hour") - unix_seconds(previous_max_end)
    return (
        incidents_df.withColumn("starts_anew", gap_seconds > gap_hours * 3600)
        .withColumn("chain", count_if("starts_anew").over(window))
        .groupBy(*_INCIDENT_GROUP_KEY, "chain")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            F.sum("observations").alias("observations"),
            F.max("max_temp").alias("max_temp"),
        )
        .drop("chain")
    )


def find_incidents_within_gap(
    stored_df: DataFrame, new_df: DataFrame, gap_hours: int
) -> DataFrame:
    """Return stored incidents that share a day with a new incident padded by `gap_hours`."""

    def explode_days(margin_seconds: int) -> Column:
        first_day = floor((unix_seconds("first_hour") - margin_seconds) / 86400)
        last_day = floor((unix_seconds("last_hour") + margin_seconds) / 86400)
        return explode(sequence(first_day, last_day))

    new_days_df = new_df.withColumn("day", explode_days(gap_hours * 3600))
    matched_df = rows_matching(
        stored_df.withColumn("day", explode_days(0)),
        new_days_df,
        [*_INCIDENT_GROUP_KEY, "day"],
    )
    return matched_df.drop("day").distinct()


def track_incidents(
    run: StreamRun, fact_path: str, star: Star, table_path: str, gap_hours: int = 3
) -> DataFrame:
    """Maintain one row per incident, including open ones, replacing any that extend or merge."""
    table = StoredTable(run.spark, table_path, INCIDENTS)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with (
            materialized(
                build_hourly_incidents(star.with_fact(batch_df)), "alert-hours"
            ) as new_df,
            materialized(
                find_incidents_within_gap(table.read(), new_df, gap_hours), "incidents"
            ) as candidates_df,
        ):
            merged_df = merge_incidents(candidates_df.unionByName(new_df), gap_hours)
            table.replace(
                candidates_df.select(*_INCIDENT_GROUP_KEY, "first_hour"),
                merged_df,
                load_id,
            )

    run.for_each_load(run.follow_fact(fact_path), process_batch)
    return table.read()
