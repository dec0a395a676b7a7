"""Builders for the silver fact and dimension tables, with surrogate keys derived without joins."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    dayofmonth,
    desc_nulls_last,
    from_json,
    grouping,
    lit,
    month,
    pmod,
    row_number,
    substring,
    transform,
    when,
    xxhash64,
    year,
)

from stationlake import schemas
from stationlake.functions import keys
from stationlake.functions.clock import season
from stationlake.joins import lookup
from stationlake.operators.silver.readings import (
    classify,
    drop_invalid_readings,
    standardize,
)
from stationlake.schemas import FACT, MEASURES, TableSpec

_MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition: its natural key, attributes and derived columns."""

    spec: TableSpec
    natural_key: tuple[str, ...]
    derive: Callable[[], dict[str, Column]]
    attributes: tuple[str, ...] = ()

    @property
    def source_columns(self) -> tuple[str, ...]:
        """The columns selected from the readings."""
        return (*self.natural_key, *self.attributes)

    def build(self, readings: DataFrame) -> DataFrame:
        """Build one dimension row per distinct member in `readings`, treating nulls as equal."""
        return self.complete(readings.select(*self.source_columns).distinct())

    def complete(self, members: DataFrame) -> DataFrame:
        """Add derived columns to already deduplicated `members` and conform them to the schema."""
        return self.spec.conform(members.withColumns(self.derive()))


def _calendar_columns() -> dict[str, Column]:
    return {
        "date_time_key": keys.date_time_key(),
        "day": dayofmonth("date"),
        "month": month("date"),
        "year": year("date"),
        "season": season(month("date")),
    }


LOCATION = Dimension(
    schemas.DIM_LOCATION,
    ("station_code", "region", "state", "latitude", "longitude"),
    lambda: {"location_key": keys.location_key()},
)
DATE_TIME = Dimension(schemas.DIM_DATE_TIME, ("date", "hour"), _calendar_columns)
CONDITION = Dimension(
    schemas.DIM_CONDITION,
    ("temp_category", "humidity_category", "wind_level"),
    lambda: {"condition_key": keys.condition_key()},
)
ALERT = Dimension(
    schemas.DIM_ALERT,
    ("alert_type",),
    lambda: {"alert_key": keys.alert_key()},
    ("severity",),
)
DIMENSIONS = (LOCATION, DATE_TIME, CONDITION, ALERT)


def extract_dimension_members(readings: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return the distinct members of all four dimensions in one pass, tagged by `dimension`.

    Any `agg_exprs` are aggregated over each member's readings.
    """
    grouping_sets = [dimension.source_columns for dimension in DIMENSIONS]
    name_exprs = [
        when(grouping(dimension.natural_key[0]) == 0, dimension.spec.name)
        for dimension in DIMENSIONS
    ]
    grouped = readings.groupingSets(
        grouping_sets, *(name for columns in grouping_sets for name in columns)
    )
    return grouped.agg(coalesce(*name_exprs).alias("dimension"), *agg_exprs)


def select_dimension_rows(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Select one dimension's rows from the output of `extract_dimension_members`."""
    return dimension.complete(members.filter(col("dimension") == dimension.spec.name))


def count_label_combinations(readings: DataFrame) -> DataFrame:
    """Count readings per combination of weather condition and alert, including their keys."""
    counts_df = readings.groupBy(
        *CONDITION.source_columns, *ALERT.source_columns
    ).count()
    return counts_df.withColumns(CONDITION.derive() | ALERT.derive()).select(
        *CONDITION.spec.columns, *ALERT.spec.columns, col("count").alias("readings")
    )


def has_complete_location() -> Column:
    """Return whether all location fields are non-null; if not, the fact's location key is null."""
    return reduce(and_, (col(name).isNotNull() for name in LOCATION.natural_key))


def build_fact(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one fact row per reading, with `extra_cols` appended after the fact columns."""
    keyed_df = readings.withColumns(
        {
            "date_time_key": keys.date_time_key(),
            "location_key": when(has_complete_location(), keys.location_key()),
            "condition_key": keys.condition_key(),
            "alert_key": keys.alert_key(),
        }
    )
    return keyed_df.withColumn("fact_key", keys.fact_key()).select(
        *FACT.columns, *extra_cols
    )


def _compute_hour_ranges(
    readings: DataFrame, salt: Column, members: DataFrame | None = None
) -> tuple[int, Column]:
    """Return the partition count and partition ID column for balanced `date_time_key` ranges.

    Spark's built-in range partitioning would parse every column a second time to sample the rows.
    A histogram over the key's first three hex digits reads only two columns, and also allows a
    skewed hour to be split. Readings with the same hour and `salt` hash stay in one partition. If
    `members` is given with a `count` column, the readings are not scanned at all.
    """
    bucket = conv(substring(keys.date_time_key(), 1, 3), 16, 10).cast("int")
    if members is None:
        hours_df = readings.withColumn("count", lit(1))
    else:
        hours_df = members.filter(col("dimension") == DATE_TIME.spec.name)
    histogram = (
        hours_df.groupBy(bucket.alias("cell"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    bucket_sizes = np.zeros(16**3 + 1, np.int64)
    bucket_sizes[histogram["cell"].to_numpy() + 1] = histogram["count"].to_numpy()
    total_rows = max(int(bucket_sizes.sum()), 1)
    conf = readings.sparkSession.conf
    num_partitions = schemas.range_partition_count(readings, total_rows)
    if conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        num_partitions = min(num_partitions, math.ceil(total_rows / _MIN_ROWS_PER_FILE))

    offsets = from_json(lit(str(bucket_sizes.cumsum().tolist())), "array<long>")

    def estimate_rank(bucket_id: Column) -> Column:
        return offsets[bucket_id] + pmod(
            salt, offsets[bucket_id + 1] - offsets[bucket_id]
        )

    return num_partitions, (
        transform(array(bucket), estimate_rank)[0] * num_partitions / total_rows
    ).cast("int")


def _repartition_valid_readings(
    readings: DataFrame, num_partitions: int, partition_id: Column
) -> DataFrame:
    return (
        drop_invalid_readings(readings)
        .withColumn("range", partition_id)
        .repartitionById(num_partitions, "range")
    )


def build_clustered_fact(
    bronze: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Build the fact table from clean bronze readings, range-partitioned by `date_time_key`.

    Duplicates land in the same partition, so a single shuffle both clusters and deduplicates the
    rows. To save a scan of bronze, pass as `members` the output of `extract_dimension_members` for
    its valid readings, with a `count` column.
    """
    readings = standardize(bronze)
    salt = xxhash64("station_code", "source_file", "observation_id")
    partitioning = _compute_hour_ranges(readings, salt, members)
    return build_fact(
        classify(_repartition_valid_readings(readings, *partitioning).distinct())
    )


def build_latest_fact(bronze: DataFrame, source_files: DataFrame) -> DataFrame:
    """Build the fact table from clean bronze readings, keeping the last-arrived row per fact key.

    Files missing from `source_files` are treated as oldest. Ties are broken by file name and then
    by measures, both descending, so the result is deterministic. The output is range-partitioned by
    `date_time_key`. All versions of a key land in the same partition, so a single shuffle both
    clusters and deduplicates the rows, and the wide surrogate keys are computed only after it.
    """
    readings = standardize(bronze)
    coordinates = (
        when(has_complete_location(), col(name) + 0.0)
        for name in ("latitude", "longitude")
    )
    partitioning = _compute_hour_ranges(
        readings, xxhash64("observation_id", *coordinates)
    )
    with_arrival_df = lookup(
        readings, source_files, "source_file", "left", spread_by="observation_id"
    )
    versions_df = build_fact(
        classify(_repartition_valid_readings(with_arrival_df, *partitioning)),
        "range",
        "arrived_at",
    )
    # The other partition columns are functionally dependent on the fact key. Including them makes
    # the window's sort also satisfy the table's sort order.
    dedup_window = Window.partitionBy(*FACT.sorted_by, "fact_key", "range").orderBy(
        *(desc_nulls_last(name) for name in ("arrived_at", "source_file", *MEASURES))
    )
    return (
        versions_df.withColumn("precedence", row_number().over(dedup_window))
        .filter(col("precedence") == 1)
        .select(*FACT.columns)
    )
