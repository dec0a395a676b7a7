"""Deduplicate readings across micro-batches, with no limit on the time between duplicates.

The fact table lacks some columns of the deduplication key, and the full history would not fit in a
state store, so a digest of each reading is stored as Parquet, one folder per batch. A duplicate
always has the same source file as its original. An index of file names therefore narrows the
comparison to a few earlier batches, usually none.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationlake.functions.keys import row_digest
from stationlake.joins import anti_join, filter_by_values
from stationlake.operators.silver.readings import READING, clean, clean_without_dedup
from stationlake.schemas import BINARY, TEXT, TableSpec
from stationlake.sources.scratch import materialized
from stationlake.sources.stored import StoredTable

SEEN_READINGS = TableSpec("seen_readings", dict(source_file=TEXT, digest=BINARY))
SEEN_FILES = TableSpec(
    "seen_files", dict(source_file=TEXT, load_id=TEXT), sorted_by=("source_file",)
)


class SeenReadings:
    """Deduplication state: digests of the clean readings processed so far, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._files = StoredTable(spark, f"{path}/{SEEN_FILES.name}", SEEN_FILES)

    def admit(self, bronze: DataFrame, load_id: str) -> DataFrame:
        """Record a batch and return its previously unseen clean readings. Idempotent on replay."""
        digest = row_digest(READING.columns)
        digest_table = self._digests_of(load_id)
        digest_table.append(
            clean_without_dedup(bronze).withColumn("digest", digest), load_id
        )
        with materialized(
            digest_table.read().select("source_file").distinct(), "batch-files"
        ) as files:
            overlapping_loads = (
                filter_by_values(self._files.read(), files)
                .select("load_id")
                .distinct()
                .collect()
            )
            self._files.append(files.withColumn("load_id", lit(load_id)), load_id)

        prior_digests = [
            self._digests_of(other_id).read()
            for (other_id,) in overlapping_loads
            if other_id != load_id
        ]
        if not prior_digests:
            return clean(bronze)
        readings = clean(bronze).withColumn("digest", digest)
        seen_digests = reduce(DataFrame.union, prior_digests)
        return anti_join(readings, seen_digests, ["digest"]).drop("digest")

    def _digests_of(self, load_id: str) -> StoredTable:
        folder = f"{self._path}/{SEEN_READINGS.name}/load_id={quote(load_id, safe='')}"
        return StoredTable(self._spark, folder, SEEN_READINGS)
