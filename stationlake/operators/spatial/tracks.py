"""Weather events: connected components of same-type alerts that are adjacent in space and time.

Locations are bucketed into one-degree cells. Two cell-hours are adjacent if their hours and both
cell indices differ by at most one. Consecutive hours of a cell are always adjacent, so they are
first merged into runs (identified by the `stay` column), which makes the graph much smaller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    monotonically_increasing_id,
    sequence,
    struct,
)

from stationlake.functions.aggregates import count_rows
from stationlake.functions.clock import epoch_hour_to_timestamp, run_id
from stationlake.functions.geo import has_valid_coordinates
from stationlake.functions.labels import is_alert
from stationlake.joins import aggregate_by_location
from stationlake.operators.silver.star import Star
from stationlake.operators.spatial.components import connected_components
from stationlake.sources.scratch import materialize

_CELL_KEY = ("alert_type", "cell_lat", "cell_lon")
_CELL_HOUR_KEY = (*_CELL_KEY, "epoch_hour")


def _extract_alert_cell_hours(star: Star) -> DataFrame:
    """Return the distinct cell-hours in which each station raised each alert type."""
    cells = star.locations.filter(has_valid_coordinates()).withColumns(
        {
            "cell_lat": floor("latitude").cast("int"),
            "cell_lon": floor("longitude").cast("int"),
        }
    )
    alerts = star.with_clock(star.with_alert(star.fact).filter(is_alert()))
    group_cols = [*_CELL_HOUR_KEY, "station_code"]
    counts = aggregate_by_location(
        alerts, cells, group_cols, "inner", readings=count_rows()
    )
    return counts.drop("readings")


def _find_cell_runs(cell_hours: DataFrame) -> DataFrame:
    """Find runs of consecutive hours per cell. Their IDs are stable only once materialized."""
    return (
        cell_hours.select(*_CELL_HOUR_KEY)
        .distinct()
        .withColumn("run", run_id(col("epoch_hour"), *_CELL_KEY))
        .groupBy(*_CELL_KEY, "run")
        .agg(F.min("epoch_hour").alias("first"), F.max("epoch_hour").alias("last"))
        .select(
            monotonically_increasing_id().alias("stay"), *_CELL_KEY, "first", "last"
        )
    )


def _explode_run_hours(runs: DataFrame, end_hour: Column) -> DataFrame:
    return runs.select(
        "stay", *_CELL_KEY, explode(sequence("first", end_hour)).alias("epoch_hour")
    )


def _find_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Return pairs of runs in adjacent cells where one starts during or right after the other."""
    run_starts = runs.select("stay", *_CELL_KEY, "first").toDF("left", *_CELL_HOUR_KEY)
    for axis in ("cell_lat", "cell_lon"):
        adjacent_index = explode(sequence(col(axis) - 1, col(axis) + 1))
        run_starts = run_starts.withColumn(axis, adjacent_index)
    return (
        run_starts.join(_explode_run_hours(runs, col("last") + 1), list(_CELL_HOUR_KEY))
        .select("left", col("stay").alias("right"))
        .filter(col("left") != col("right"))
    )


def track_events(star: Star) -> DataFrame:
    """Return one row per event, with its starting cell, first and last hour, and extent."""
    cell_hours = materialize(_extract_alert_cell_hours(star), "sightings")
    runs = materialize(_find_cell_runs(cell_hours), "stays")
    components = connected_components(_find_adjacent_runs(runs)).toDF(
        "stay", "component"
    )
    events = (
        _explode_run_hours(runs, col("last"))
        .join(components, "stay", "left")
        .join(cell_hours, list(_CELL_HOUR_KEY))
        .groupBy("alert_type", coalesce("component", "stay"))
        .agg(
            F.min(struct("epoch_hour", "cell_lat", "cell_lon")).alias("start"),
            F.max("epoch_hour").alias("end"),
            count_distinct("epoch_hour", "cell_lat", "cell_lon").alias("cell_hours"),
            count_distinct("cell_lat", "cell_lon").alias("cells"),
            count_distinct("station_code").alias("stations"),
        )
    )
    return events.select(
        "alert_type",
        epoch_hour_to_timestamp(col("start.epoch_hour")).alias("first_hour"),
        col("start.cell_lat").alias("start_lat"),
        col("start.cell_lon").alias("start_lon"),
        epoch_hour_to_timestamp(col("end")).alias("last_hour"),
        "cell_hours",
        "cells",
        "stations",
    )
