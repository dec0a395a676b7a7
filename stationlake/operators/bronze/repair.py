"""Repair quarantined records whose date or region can be inferred unambiguously."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    max_by,
    nullif,
    trim,
    when,
)

from stationlake.functions.text import parse_loose_date
from stationlake.joins import lookup
from stationlake.schemas import QUARANTINE
from stationlake.sources.scratch import materialize


def _get_dominant_regions(bronze: DataFrame) -> DataFrame:
    """Return the region found in at least 90% of each station's rows, ignoring case."""
    return (
        bronze.select(trim("station_code").alias("code"), "region")
        .filter(col("code") != "")
        .groupBy("code", lower("region"))
        .agg(F.min("region").alias("home"), count("*").alias("rows"))
        .groupBy("code")
        .agg(
            max_by("home", "rows").alias("home"),
            (10 * F.max("rows") >= 9 * F.sum("rows")).alias("is_clear"),
        )
        .filter("is_clear")
    )


def repair_records(quarantine: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return all quarantined records, repairing those that can be made valid.

    Dates in other formats are normalized, and a missing region is imputed from the station's rows
    in `bronze`. Records that would still lack a valid date or a region are left unchanged.
    """
    dominant_regions = materialize(_get_dominant_regions(bronze), "home-regions")
    keyed = quarantine.withColumn("code", trim("station_code"))
    candidates = lookup(
        keyed, dominant_regions, "code", "left", spread_by="row_index"
    ).withColumns(
        {
            "new_date": parse_loose_date(col("data")),
            "new_region": coalesce(nullif(col("region"), lit("")), "home"),
        }
    )

    is_repairable = col("new_date").isNotNull() & col("new_region").isNotNull()
    repairs = {
        "data": col("new_date").cast("string"),
        "parsed_date": col("new_date"),
        "region": col("new_region"),
    }
    updates = {
        name: when(is_repairable, value).otherwise(col(name))
        for name, value in repairs.items()
    }
    return QUARANTINE.conform(candidates.withColumns(updates))
