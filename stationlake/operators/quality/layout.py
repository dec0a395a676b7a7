"""Audits of the size and sort order of a table's data files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, struct, xxhash64

from stationlake.schemas import TableSpec


def _summarize_row_batches(
    df: DataFrame, spec: TableSpec, chunk_size: int
) -> DataFrame:
    """Return the row count, out-of-order count and first and last sort key per chunk of a file.

    A chunk is a run of consecutive rows. The scan yields a file's rows in their stored order, so
    they are compared within the scan task, without a shuffle.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file_ids = batch["file"].to_numpy()
            positions = batch["position"].to_numpy()
            keys = batch["key"]
            is_start = np.append(
                True, (file_ids[1:] != file_ids[:-1]) | (np.diff(positions) != 1)
            )
            is_start |= positions % chunk_size == 0
            is_unsorted = np.zeros(len(batch), bool)
            for column in reversed(keys.flatten()):
                rank = pc.rank(
                    column, null_placement="at_start", tiebreaker="dense"
                ).to_numpy()
                is_unsorted[1:] = np.where(
                    rank[1:] == rank[:-1], is_unsorted[1:], rank[1:] < rank[:-1]
                )
            starts = np.flatnonzero(is_start)
            sizes = np.diff(starts, append=len(batch))
            yield pa.record_batch(
                {
                    "file": file_ids[starts],
                    "position": positions[starts],
                    "rows": sizes,
                    "unsorted": np.add.reduceat(
                        (is_unsorted & ~is_start).astype(np.int64), starts
                    ),
                    "first": keys.take(starts),
                    "last": keys.take(starts + sizes - 1),
                }
            )

    keys_df = df.select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("position"),
        struct(*spec.sorted_by).alias("key"),
    )
    key_type = keys_df.schema["key"].dataType.simpleString()
    return keys_df.mapInArrow(
        summarize_batches,
        f"file long, position long, rows long, unsorted long, first {key_type}, last {key_type}",
    )


def audit_files(
    spark: SparkSession, path: str, spec: TableSpec, chunk_size: int = 1 << 16
) -> DataFrame:
    """Return the byte size, row count and out-of-order count per file of a sorted Parquet table.

    A row is out of order if it sorts before the previous row. Empty files are included. Only one
    row is shuffled per Arrow batch or per `chunk_size` rows.
    """
    chunks_df = _summarize_row_batches(
        spark.read.schema(spec.schema).parquet(path), spec, chunk_size
    )
    previous_last_key = lag("last").over(Window.partitionBy("file").orderBy("position"))
    counts_df = (
        chunks_df.withColumn("steps_back", col("first") < previous_last_key)
        .groupBy("file")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("unsorted") + count_if("steps_back")).alias("unsorted_rows"),
        )
    )
    files_df = spark.read.format("binaryFile").load(path)
    files_df = files_df.select(
        xxhash64("_metadata.file_path").alias("file"),
        lit(spec.name).alias("table_name"),
        col("_metadata.file_name"),
        col("length").alias("size_bytes"),
    )
    return files_df.join(counts_df, "file", "left").drop("file").fillna(0)
