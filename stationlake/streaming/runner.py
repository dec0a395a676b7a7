"""Run streaming queries and write their micro-batches with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stationlake.schemas import FACT
from stationlake.sources.bronze import BRONZE_FILES, from_files
from stationlake.sources.files import Folder
from stationlake.sources.stored import StoredTable
from stationlake.sources.versions import TableVersions


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and rate limit settings for one streaming job.

    Progress is stored in `checkpoint`, a folder on shared storage; a job restarted with the same
    checkpoint resumes where it stopped. The job processes all available data and exits, or keeps
    polling at an `interval` such as '1 minute'. Files are processed oldest first, at most
    `files_per_batch` per micro-batch if that is set.
    """

    spark: SparkSession
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self) -> DataStreamReader:
        """Return a stream reader configured with this run's rate limit."""
        # By default Spark would skip a new file whose modification time is over a week old.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def follow_bronze(self, path: str) -> DataFrame:
        """Read a bronze folder as a stream."""
        return from_files(self.reader().schema(BRONZE_FILES.schema).parquet(path))

    def follow_fact(self, path: str) -> DataFrame:
        """Read the fact table's current version as a stream. After a full load, start a new run."""
        return (
            self.reader()
            .schema(FACT.schema)
            .parquet(TableVersions(self.spark, path).current())
        )

    def for_each_load(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, str], object]
    ) -> None:
        """Call `write_batch` with each micro-batch and a load id that is stable across replays."""

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch ids restart with a new checkpoint, but its new query id keeps load ids unique.
            query_id = Folder(self.spark, self.checkpoint).read_json("metadata")["id"]
            write_batch(batch, f"{query_id}-{batch_id}")

        self._run(stream, "append", on_batch)

    def upsert_changes(
        self, aggregate: DataFrame, table: StoredTable, key_columns: Sequence[str]
    ) -> None:
        """Upsert the aggregate rows that each micro-batch updates. Idempotent on replay."""
        self._run(
            aggregate, "update", lambda updates, _: table.upsert(updates, key_columns)
        )

    def _run(self, stream: DataFrame, output_mode: str, on_batch: Callable) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(on_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
