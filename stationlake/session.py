"""SparkSession setup and helpers for caching, concurrent actions and timeouts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Thread
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_CANCEL_GRACE_SECONDS = 5
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Master, memory and shuffle partitions depend on the cluster and are left to spark-submit.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Bronze has few region partitions, so concurrent writers let each task skip the sort.
    _MAX_FILE_WRITERS_KEY: "16",
    # Correlating all measures exceeds the default field limit for whole-stage codegen.
    "spark.sql.codegen.maxFields": "200",
    # One load overflows the default codegen cache, so every micro-batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Entries in `conf` override `DEFAULT_SPARK_CONF`."""
    merged_conf = {**DEFAULT_SPARK_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=merged_conf).getOrCreate()


def session_with_one_file_per_task(spark: SparkSession) -> SparkSession:
    """Return a new session with the config of `spark` that scans at most one file per task."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    max_partition_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


@contextmanager
def folders_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers within the block, unless already configured.

    Each task then keeps one file open per output partition, even in an externally built session.
    By default Spark first sorts a task's rows by partition, at many times their on-disk size.
    """
    if spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_FILE_WRITERS_KEY, DEFAULT_SPARK_CONF[_MAX_FILE_WRITERS_KEY])
    try:
        yield
    finally:
        spark.conf.unset(_MAX_FILE_WRITERS_KEY)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_with_timeout(
    spark: SparkSession, action: Callable[[], Result], seconds: float
) -> Result:
    """Run `action`, raising `TimeoutError` if it does not finish within `seconds`.

    On timeout, its running Spark jobs are cancelled, along with any it submits later.
    """
    job_group = f"stationlake-{uuid.uuid4().hex}"
    future = Future()

    def run_action() -> None:
        spark.sparkContext.setJobGroup(
            job_group, "a stage with a time limit", interruptOnCancel=True
        )
        try:
            future.set_result(action())
        except BaseException as exc:
            future.set_exception(exc)

    worker = Thread(target=inheritable_thread_target(spark)(run_action), daemon=True)
    worker.start()
    worker.join(seconds)
    if not future.done():
        spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs(job_group)
        worker.join(_CANCEL_GRACE_SECONDS)
        raise TimeoutError(f"not done after {seconds:g} seconds")
    return future.result()
