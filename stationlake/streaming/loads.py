"""Streaming loads from CSV files to bronze, and from bronze to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.operators.silver.model import build_fact
from stationlake.operators.silver.readings import clean_without_dedup
from stationlake.plans.incremental import merge_dimensions
from stationlake.plans.ingest import append_records
from stationlake.schemas import FACT, SILVER_TABLES
from stationlake.sources.catalog import Namespace
from stationlake.sources.deliveries import Delivery, read_lines
from stationlake.sources.files import Folder
from stationlake.streaming.repeats import SeenReadings
from stationlake.streaming.runner import StreamRun


def ingest_new_files(
    run: StreamRun,
    source_path: str,
    bronze_path: str,
    quarantine_path: str,
    with_folder: bool = False,
) -> None:
    """Ingest each new CSV file in `source_path` exactly once, even if interrupted between writes."""
    # Create the output folders so downstream streams can start before the first file arrives.
    for path in (bronze_path, quarantine_path):
        Folder(run.spark, path).create()
    run.for_each_load(
        Delivery(read_lines(run.reader(), source_path, with_folder)).records(),
        lambda records, load_id: append_records(
            records, bronze_path, quarantine_path, load_id
        ),
    )


def append_to_silver(run: StreamRun, bronze_path: str, silver: Namespace) -> None:
    """Append new bronze rows to the silver star schema, deduplicating across all micro-batches."""
    silver.create(SILVER_TABLES)
    seen_readings = SeenReadings(run.spark, run.checkpoint)

    def write_batch(bronze: DataFrame, load_id: str) -> None:
        new_readings = seen_readings.admit(bronze, load_id)
        merge_dimensions(clean_without_dedup(bronze), silver)
        # Write the fact table last so downstream consumers can resolve all its foreign keys.
        with silver.editing(FACT) as fact:
            fact.append(build_fact(new_readings), load_id)

    run.for_each_load(run.follow_bronze(bronze_path), write_batch)
