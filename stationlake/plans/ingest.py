"""Ingestion jobs that route each delivered record to either bronze or quarantine.

The delivery is read and parsed once, without shuffling or caching. That pass stages valid and
rejected records in separate partitions. The valid files are then moved into bronze once, and only
the small set of rejected records is read again to add the quarantine metadata.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, when

from stationlake.operators.bronze.records import (
    get_accepted_records,
    map_fields_by_header,
    is_rejected,
    prepare_records,
    get_rejected_records,
)
from stationlake.operators.bronze.repair import repair_records
from stationlake.schemas import QUARANTINE
from stationlake.session import folders_side_by_side
from stationlake.sources.bronze import BRONZE_FILES, from_files, to_files
from stationlake.sources.deliveries import Delivery, open_delivery
from stationlake.sources.scratch import materialize
from stationlake.sources.stored import StoredTable, StagedRows

log = logging.getLogger(__name__)


class IngestCounts(NamedTuple):
    """Counts of input records, valid records (bronze) and invalid records (quarantine)."""

    input: int
    valid: int
    invalid: int


def _parse_delivery(delivery: Delivery, by_header: bool) -> DataFrame:
    return map_fields_by_header(delivery) if by_header else delivery.records()


def _stage_and_split_records(
    records: DataFrame, staging_path: str
) -> tuple[StagedRows, DataFrame]:
    """Write all records to `staging_path` and return the valid and rejected records separately."""
    labeled_df = prepare_records(records).withColumn(
        "outcome", when(is_rejected(), "bad").otherwise("good")
    )
    is_invalid = col("outcome") == "bad"
    observation = Observation()
    output_df = to_files(labeled_df, unfiled=is_invalid).observe(
        observation, count_if(~is_invalid).alias("valid")
    )
    with folders_side_by_side(records.sparkSession):
        output_df.write.parquet(
            staging_path, partitionBy=["outcome", "region"], compression="zstd"
        )
    staged_df = records.sparkSession.read.schema(output_df.schema).parquet(staging_path)
    valid_rows = StagedRows(f"{staging_path}/outcome=good", observation.get["valid"])
    return valid_rows, get_rejected_records(from_files(staged_df.filter(is_invalid)))


def _route_records(
    records: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    write_fn: Callable[[StoredTable, DataFrame | StagedRows], int],
    load_id: str | None = None,
) -> IngestCounts:
    bronze = StoredTable(records.sparkSession, bronze_path, BRONZE_FILES)
    quarantine = StoredTable(records.sparkSession, quarantine_path, QUARANTINE)
    valid_count, invalid_count = (
        table.added_by(load_id) if load_id else None for table in (bronze, quarantine)
    )
    if valid_count is None or invalid_count is None:
        valid_rows, rejected_df = _stage_and_split_records(records, bronze.workspace())
        valid_count = write_fn(bronze, valid_rows)
        invalid_count = write_fn(quarantine, rejected_df)
    counts = IngestCounts(valid_count + invalid_count, valid_count, invalid_count)
    log.info("read %d records: %d valid, %d invalid", *counts)
    return counts


def append_records(
    records: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    load_id: str | None = None,
) -> IngestCounts:
    """Validate and append raw records, skipping any table that has already committed `load_id`."""

    def append(table: StoredTable, rows: DataFrame | StagedRows) -> int:
        return table.append(rows, load_id)

    return _route_records(records, bronze_path, quarantine_path, append, load_id)


def ingest(
    spark: SparkSession,
    source: str,
    bronze_path: str,
    quarantine_path: str,
    by_header: bool = False,
    load_id: str | None = None,
    with_folder: bool = False,
) -> IngestCounts:
    """Append the CSV files at `source` to bronze and quarantine.

    Fields are mapped by position, or by each file's header names if `by_header` is set. Passing a
    `load_id` makes the load idempotent, so a resumed or repeated run adds each record only once.
    `with_folder` records each file's full path instead of its name.
    """
    records = _parse_delivery(open_delivery(spark, source, with_folder), by_header)
    return append_records(records, bronze_path, quarantine_path, load_id)


def replace_files(
    spark: SparkSession,
    source: str,
    bronze_path: str,
    quarantine_path: str,
    by_header: bool = False,
    with_folder: bool = False,
) -> IngestCounts:
    """Like `ingest`, but each file replaces all rows previously loaded under the same file name.

    The old rows are removed even if the new version has no records. The job is idempotent.
    """
    delivery = open_delivery(spark, source, with_folder)
    file_names = materialize(delivery.files().select("source_file"), "file-names")
    records = _parse_delivery(delivery, by_header)
    return _route_records(
        records,
        bronze_path,
        quarantine_path,
        lambda table, rows: table.replace(file_names, rows),
    )


def repair_quarantine(
    spark: SparkSession, bronze_path: str, quarantine_path: str, load_id: str
) -> int:
    """Move repairable records from quarantine to bronze and return the number moved.

    Records are first repaired in place, so resuming with the same `load_id` moves the same records.
    """
    bronze = StoredTable(spark, bronze_path, BRONZE_FILES)
    quarantine = StoredTable(spark, quarantine_path, QUARANTINE)
    quarantine.rewrite(
        repair_records(quarantine.read(), from_files(bronze.read())), f"mend-{load_id}"
    )
    moved_count = bronze.append(
        to_files(get_accepted_records(quarantine.read())), f"move-{load_id}"
    )
    quarantine.rewrite(quarantine.read().filter(is_rejected()), f"move-{load_id}")
    log.info("moved %d mended records to bronze", moved_count)
    return moved_count
