"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def _get_shared_folder(spark: SparkSession) -> Folder:
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    return Folder(spark, shared_dir)


def _write_and_read(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory that is shared by all executors and deleted on application exit."""
    return _get_shared_folder(spark).make_temporary(f"stationlake-{purpose}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame that reads them back.

    This truncates lineage, survives executor loss and gives Spark accurate size statistics.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up after the block so long-running streams leak no files."""
    with _get_shared_folder(rows.sparkSession).temporary(
        f"stationlake-{purpose}"
    ) as scratch_dir:
        yield _write_and_read(rows, scratch_dir)
