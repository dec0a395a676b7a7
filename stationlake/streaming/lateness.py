"""Detect late readings, which arrive after their station has already delivered a later date.

A row's *watermark* (the `mark` column) is the latest date that its station delivered in files that
arrived strictly earlier. The row is late if it is dated before its watermark. This depends only on
arrival times, not on the order in which bronze is read, so the job logs the watermark of each file,
station and date in a state table. An out-of-order file can only advance the watermarks of later
arrivals, so each batch re-evaluates only what arrived after its own earliest file. Nothing is
re-evaluated as long as bronze is read in arrival order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    struct,
    trim,
    when,
)

from stationlake.joins import broadcast_if_small, lookup, filter_by_values
from stationlake.schemas import (
    BIGINT,
    BRONZE,
    DATE,
    INT,
    SOURCE_FILES,
    TEXT,
    TIMESTAMP_NTZ,
    TableSpec,
)
from stationlake.sources.bronze import read_bronze
from stationlake.sources.scratch import materialized
from stationlake.sources.stored import StoredTable
from stationlake.streaming.runner import StreamRun

LATE_READINGS = TableSpec(
    "late_readings", dict(BRONZE.columns, arrived_at=TIMESTAMP_NTZ, days_behind=INT)
)
STATION_PROGRESS = TableSpec(
    "station_progress",
    dict(
        station_code=TEXT,
        readings=BIGINT,
        late_readings=BIGINT,
        max_days_behind=INT,
        newest_date=DATE,
    ),
)
# `data_file` is the bronze file that contains the rows. `was_behind` is null on first evaluation.
LATENESS_STATE = TableSpec(
    "ratings",
    dict(
        source_file=TEXT,
        station_code=TEXT,
        parsed_date=DATE,
        data_file=TEXT,
        arrived_at=TIMESTAMP_NTZ,
        readings=BIGINT,
        mark=DATE,
        was_behind=INT,
        load_id=TEXT,
    ),
)

_FILE_DAY_KEY = ["source_file", "station_code", "parsed_date"]
_PART_KEY = [*_FILE_DAY_KEY, "data_file"]
_ARRIVAL_KEY = ["station_code", "arrived_at"]


def _days_behind() -> Column:
    return greatest(datediff("mark", "parsed_date"), lit(0))


def _with_source_metadata(bronze: DataFrame) -> DataFrame:
    with_path = bronze.select("*", col("_metadata.file_path").alias("data_file"))
    return with_path.dropna(subset="station_code").withColumn(
        "station_code", trim("station_code")
    )


def _compute_watermarks(parts: DataFrame) -> DataFrame:
    """Return the latest date among earlier-arriving `parts` for each station and arrival time.

    The running maximum is computed across arrival days and then within each day, so that a site
    with very many loggers is never sorted in a single task.
    """
    preceding = (Window.unboundedPreceding, -1)
    station_day_key = ["station_code", "arrival_day"]
    prior_days_window = (
        Window.partitionBy("station_code")
        .orderBy("arrival_day")
        .rowsBetween(*preceding)
    )
    intraday_window = (
        Window.partitionBy(*station_day_key)
        .orderBy("arrived_at")
        .rowsBetween(*preceding)
    )
    arrivals = (
        parts.withColumn("arrival_day", col("arrived_at").cast("date"))
        .groupBy(*station_day_key, "arrived_at")
        .agg(F.max("parsed_date").alias("newest"))
    )
    daily_watermarks = arrivals.groupBy(*station_day_key).agg(
        F.max(F.max("newest")).over(prior_days_window).alias("day_mark")
    )
    watermark = greatest("day_mark", F.max("newest").over(intraday_window))
    return arrivals.join(daily_watermarks, station_day_key).select(
        *_ARRIVAL_KEY, watermark.alias("new_mark")
    )


def _find_affected_parts(new_parts: DataFrame, state: DataFrame) -> DataFrame:
    """Return the parts in `state` that arrived with or after their station's earliest new part."""
    (earliest_arrival,) = new_parts.select(F.min("arrived_at").cast("string")).first()
    first_arrivals = new_parts.groupBy("station_code").agg(
        F.min("arrived_at").alias("first")
    )
    recent_state = state.filter(
        col("arrived_at") >= lit(earliest_arrival).cast(TIMESTAMP_NTZ)
    )
    return (
        lookup(
            recent_state,
            first_arrivals,
            "station_code",
            "inner",
            spread_by="source_file",
        )
        .filter(col("arrived_at") >= col("first"))
        .groupBy(*_PART_KEY, "arrived_at", "readings")
        .agg(F.max("mark").alias("mark"))
        .withColumn("was_behind", _days_behind())
    )


def _assign_watermarks(
    new_parts: DataFrame, affected_parts: DataFrame, progress: DataFrame
) -> DataFrame:
    """Return `new_parts` with their watermarks, plus the `affected_parts` whose watermark advances."""
    # Earlier arrivals are summarized by the first existing watermark, or else by `progress`.
    first_watermarks = affected_parts.groupBy("station_code").agg(
        F.min(struct("mark")).alias("first")
    )
    lower_bound = when(col("first").isNull(), col("newest_date")).otherwise(
        col("first.mark")
    )
    parts = new_parts.unionByName(affected_parts, allowMissingColumns=True)
    watermarks = _compute_watermarks(parts)
    for table in (first_watermarks, progress.select("station_code", "newest_date")):
        watermarks = lookup(
            watermarks, table, "station_code", "left", spread_by="arrived_at"
        )
    watermarks = watermarks.select(
        *_ARRIVAL_KEY, greatest("new_mark", lower_bound).alias("new_mark")
    )
    return (
        parts.join(watermarks, _ARRIVAL_KEY)
        .filter(col("was_behind").isNull() | ~col("new_mark").eqNullSafe(col("mark")))
        .withColumn("mark", col("new_mark"))
    )


def _to_progress_deltas(state_updates: DataFrame) -> DataFrame:
    """Convert each state update into a delta for its station's progress metrics."""
    is_newly_late = (_days_behind() > 0) & (coalesce("was_behind", lit(0)) == 0)
    return state_updates.select(
        "station_code",
        when(col("was_behind").isNull(), col("readings"))
        .otherwise(0)
        .alias("readings"),
        when(is_newly_late, col("readings")).otherwise(0).alias("late_readings"),
        _days_behind().alias("max_days_behind"),
        col("parsed_date").alias("newest_date"),
    )


def _combine_progress(progress: DataFrame) -> DataFrame:
    sum_columns = ("readings", "late_readings")
    max_columns = ("max_days_behind", "newest_date")
    return progress.groupBy("station_code").agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        *(F.max(name).alias(name) for name in max_columns),
    )


def track_late_readings(
    run: StreamRun,
    bronze_path: str,
    listing_path: str,
    late_path: str,
    progress_path: str,
) -> DataFrame:
    """Write late rows to `late_path` for backfill, and return per-station progress metrics.

    Each micro-batch looks up its arrival times in the source file listing. Rows from unlisted
    files and rows without a station are skipped.
    """
    late_table = StoredTable(run.spark, late_path, LATE_READINGS)
    progress_table = StoredTable(run.spark, progress_path, STATION_PROGRESS)
    state_table = StoredTable(
        run.spark, f"{run.checkpoint}/{LATENESS_STATE.name}", LATENESS_STATE
    )

    def append_state_updates(rows: DataFrame, load_id: str) -> None:
        listing = run.spark.read.schema(SOURCE_FILES.schema).parquet(listing_path)
        counts = rows.groupBy(*_PART_KEY).agg(count("*").alias("readings"))
        with materialized(counts, "parts") as parts:
            arrivals = filter_by_values(listing, parts.select("source_file").distinct())
            with (
                materialized(
                    parts.join(broadcast_if_small(arrivals), "source_file"), "new"
                ) as new_parts,
                materialized(
                    _find_affected_parts(new_parts, state_table.read()), "affected"
                ) as affected_parts,
            ):
                state_updates = _assign_watermarks(
                    new_parts, affected_parts, progress_table.read()
                )
                state_table.append(
                    state_updates.withColumn("load_id", lit(load_id)), load_id
                )

    def write_late_readings(
        rows: DataFrame, state_updates: DataFrame, load_id: str
    ) -> None:
        late_parts = state_updates.withColumn("days_behind", _days_behind()).filter(
            col("days_behind") > 0
        )
        revised_parts = late_parts.filter(col("was_behind").isNotNull())
        write = late_table.append
        if not revised_parts.isEmpty():
            bronze = _with_source_metadata(read_bronze(run.spark, bronze_path))
            rows = rows.unionByName(
                filter_by_values(bronze, revised_parts.select("data_file").distinct())
            )
            write = partial(late_table.replace, revised_parts.select(*_FILE_DAY_KEY))
        write(
            lookup(rows, late_parts, _PART_KEY, "inner", spread_by="row_index"), load_id
        )

    def write_batch(rows: DataFrame, load_id: str) -> None:
        # Both outputs are derived from the state log, so a replayed batch makes the same changes.
        if state_table.added_by(load_id) is None:
            append_state_updates(rows, load_id)
        with materialized(
            state_table.read().filter(col("load_id") == load_id), "rated"
        ) as state_updates:
            write_late_readings(rows, state_updates, load_id)
            progress_table.merge(
                _to_progress_deltas(state_updates),
                ["station_code"],
                _combine_progress,
                load_id,
            )

    run.for_each_load(
        _with_source_metadata(run.follow_bronze(bronze_path)), write_batch
    )
    return progress_table.read()
