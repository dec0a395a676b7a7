"""Incremental jobs that merge a new load into stored tables instead of rebuilding them."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, month, when, year

from stationlake.joins import anti_join
from stationlake.operators.gold import snapshots
from stationlake.operators.quality import coverage
from stationlake.operators.silver import model
from stationlake.operators.silver.readings import clean_without_dedup
from stationlake.operators.silver.star import Star
from stationlake.schemas import BOOLEAN, FACT, MONTHLY_CLIMATE, TableSpec
from stationlake.session import run_concurrently
from stationlake.sources.catalog import Namespace
from stationlake.sources.scratch import materialized
from stationlake.sources.stored import StoredTable

log = logging.getLogger(__name__)

CLIMATE_WITH_TOTALS = TableSpec(
    "monthly_climate",
    dict(MONTHLY_CLIMATE.columns, has_new_rows=BOOLEAN, **snapshots.TOTAL_COLUMNS),
)


def upsert_fact(bronze: DataFrame, source_files: DataFrame, silver: Namespace) -> None:
    """Upsert new bronze rows into the fact table. A key's latest version replaces all its rows."""
    updates = model.build_latest_fact(bronze, source_files)
    with silver.editing(FACT) as fact:
        fact.upsert(fact.write_aside(updates), ["fact_key"])


def merge_dimensions(readings: DataFrame, silver: Namespace) -> dict[str, int]:
    """Insert missing dimension rows for cleaned `readings`; return the inserted count per table."""

    def insert_missing(members: DataFrame, dimension: model.Dimension) -> int:
        with silver.editing(dimension.spec) as table:
            required_rows = model.select_dimension_rows(members, dimension)
            missing_rows = anti_join(required_rows, table.read(), dimension.natural_key)
            return table.append(missing_rows.hint("rebalance"))

    with materialized(model.extract_dimension_members(readings), "members") as members:
        inserts = {
            dimension.spec.name: partial(insert_missing, members, dimension)
            for dimension in model.DIMENSIONS
        }
        inserted_counts = dict(
            zip(inserts, run_concurrently(silver.spark, inserts.values()), strict=True)
        )
    log.info("rows added to the dimensions: %s", inserted_counts)
    return inserted_counts


def merge_silver(
    bronze: DataFrame, source_files: DataFrame, silver: Namespace
) -> DataFrame:
    """Merge new bronze rows into the star schema and return the affected `date_time_key`s.

    Dimensions are written first, so that readers never see orphaned fact rows.
    """
    readings = clean_without_dedup(bronze)
    merge_dimensions(readings, silver)
    upsert_fact(bronze, source_files, silver)
    return model.DATE_TIME.build(readings).select("date_time_key")


class MonthlyClimateTable:
    """Monthly climate snapshot, stored with unrounded totals to support incremental updates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, CLIMATE_WITH_TOTALS)

    def initialize(self, star: Star) -> None:
        """Populate the table from the full star schema. Subsequent calls are no-ops."""
        totals = snapshots.compute_monthly_totals(star)
        snapshot = snapshots.with_climate_columns(totals).withColumn(
            "has_new_rows", lit(False)
        )
        self._table.rewrite(snapshot, load_id="initial")

    def add(self, readings: DataFrame, load_id: str) -> None:
        """Add cleaned readings, new or late-arriving, without scanning the fact table.

        A `load_id` that was already applied is skipped. Every load changes the overall mean, so the
        anomaly is rewritten for all months.
        """
        metrics = snapshots.climate_metrics()
        location_cols = {
            name: when(model.has_complete_location(), col(name))
            for name in ("region", "state")
        }
        new_totals = (
            readings.withColumns(
                location_cols | {"month": month("date"), "year": year("date")}
            )
            .groupBy(*snapshots.STATE_MONTH_KEY)
            .agg(*(metric.partial.alias(name) for name, metric in metrics.items()))
        )
        existing_totals = self._table.read().select(*new_totals.columns)
        merged_totals = (
            existing_totals.withColumn("is_new", lit(False))
            .union(new_totals.withColumn("is_new", lit(True)))
            .groupBy(*snapshots.STATE_MONTH_KEY)
            .agg(*snapshots.sum_metric_exprs(), bool_or("is_new").alias("has_new_rows"))
        )
        self._table.rewrite(
            snapshots.with_climate_columns(merged_totals), f"load-{load_id}"
        )

    def read(self) -> DataFrame:
        """Return the snapshot, with `has_new_rows` flagging the months updated by the last load."""
        return self._table.read().select(*MONTHLY_CLIMATE.columns, "has_new_rows")


def merge_coverage(star: Star, summary_path: str, load_id: str) -> DataFrame:
    """Merge the observations in `star` into the stored coverage summaries and return the result."""
    table = StoredTable(star.fact.sparkSession, summary_path, coverage.COVERAGE_SUMMARY)
    summaries = coverage.summarize_coverage(star)
    table.merge(summaries, coverage.REGION_MONTH_KEY, coverage.merge_summaries, load_id)
    return table.read()
