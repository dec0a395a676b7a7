"""Tests for streaming jobs across micro-batches, including restarts after a mid-batch failure."""

from __future__ import annotations

import os
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from stationlake.operators.silver.star import Star
from stationlake.schemas import BRONZE, FACT, QUARANTINE, SOURCE_FILES
from stationlake.sources.bronze import read_bronze
from stationlake.sources.catalog import Namespace
from stationlake.sources.dataset import read_table, table_path
from stationlake.sources.files import Folder
from stationlake.sources.stored import StoredTable
from stationlake.streaming import incidents, lateness, loads, monitors
from stationlake.streaming.repeats import SeenReadings
from stationlake.streaming.runner import StreamRun
from tests.builders import (
    HEADER_LINE,
    DataSet,
    read_archived_files,
    to_arrow_table,
    hour_at,
    make_csv_record,
    write_csv_files,
)
from tests.compare import (
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    run_sql,
)
from tests.failures import stopped_at


@pytest.fixture
def run(spark, tmp_path):
    return StreamRun(spark, str(tmp_path / "checkpoint"), files_per_batch=1)


def read_in_random_order(data_dir, spec):
    table = pq.read_table(table_path(data_dir, spec))
    return table.take(np.random.default_rng(6).permutation(table.num_rows))


def run_stream_with_restart(table, source_dir, job):
    """Split `table` into three files and stream them through `job` with one restart.

    The job processes the first file, is interrupted during the second, and is then restarted.
    """
    source_dir.mkdir()
    boundaries = np.linspace(0, table.num_rows, 4).astype(int)
    for i, (start, end) in enumerate(pairwise(boundaries)):
        path = source_dir / f"{i}.parquet"
        pq.write_table(table[start:end], path)
        os.utime(path, (1e9 + i, 1e9 + i))
        if i == 0:
            job()
    with stopped_at(Folder, "move", lambda folder, source, target: "loads/" in target):
        job()
    return job()


@pytest.mark.parametrize(
    ("track", "name"),
    [
        (monitors.track_regional_risk, "stream_regional_risk"),
        (monitors.track_sliding_rainfall, "stream_sliding_rainfall"),
        (incidents.track_incidents, "stream_alert_sessions"),
    ],
)
def test_fact_streams_match_batch_results(
    spark, run, awkward_data, tmp_path, track, name
):
    star = Star.from_dataset(spark, awkward_data)
    facts_dir = tmp_path / "facts"
    result_df = run_stream_with_restart(
        read_in_random_order(awkward_data, FACT),
        facts_dir,
        lambda: track(run, str(facts_dir), star, f"{tmp_path}/out"),
    )
    assert_tables_equal(result_df, run_reference_sql(awkward_data, name))


def test_older_reading_does_not_overwrite_latest(run, awkward_data, tmp_path):
    bronze_dir = tmp_path / "bronze"
    latest_df = run_stream_with_restart(
        read_in_random_order(awkward_data, BRONZE),
        bronze_dir,
        lambda: monitors.track_latest_readings(
            run, str(bronze_dir), f"{tmp_path}/latest"
        ),
    )
    assert_tables_equal(
        latest_df, run_reference_sql(awkward_data, "stream_station_latest")
    )


def test_append_to_silver_deduplicates_across_batches(
    spark, run, awkward_data, tmp_path
):
    bronze_dir = tmp_path / "bronze"
    silver = Namespace.scratch(spark, "silver")
    run_stream_with_restart(
        read_in_random_order(awkward_data, BRONZE),
        bronze_dir,
        lambda: loads.append_to_silver(run, str(bronze_dir), silver),
    )
    assert_tables_equal(
        silver.read(FACT.name), run_reference_sql(awkward_data, "bronze_to_silver")
    )
    for table in ("dim_location", "dim_date_time"):
        assert_tables_equal(
            silver.read(table), run_reference_sql(awkward_data, f"silver_{table}")
        )
    expected_dims = run_reference_sql(awkward_data, "silver_condition_alert_dims")
    for table in map(silver.read, ("dim_weather_condition", "dim_alert")):
        assert sorted(collect_sorted_rows(table)) == sorted(
            set(collect_sorted_rows(expected_dims.select(table.columns)))
        )


def test_deduplication_reads_only_batches_sharing_a_source_file(
    spark, awkward_data, tmp_path
):
    def read_batch(source_file):
        return read_table(spark, awkward_data, BRONZE).filter(
            f"source_file = '{source_file}'"
        )

    seen = SeenReadings(spark, str(tmp_path))
    seen.admit(read_batch("f3.csv"), "unrelated")
    (tmp_path / "seen_readings/load_id=unrelated/damaged.parquet").write_text(
        "not Parquet"
    )
    assert seen.admit(read_batch("f4.csv"), "original").count() > 0
    assert seen.admit(read_batch("f4.csv"), "repeat").count() == 0


@pytest.mark.parametrize("order", ["arrived_at", "hash(b)"])
def test_lateness_is_independent_of_row_order_and_batching(
    spark, run, awkward_data, tmp_path, order
):
    ordered_sql = f"""
        SELECT b.* FROM bronze_readings b LEFT JOIN source_files USING (source_file)
        ORDER BY {order}"""
    late_rows_sql = """
        WITH listed AS (
            SELECT * REPLACE (trim(station_code, ' ') AS station_code)
            FROM bronze_readings JOIN source_files USING (source_file)
        )
        FROM (
            SELECT *, ((
                SELECT max(e.parsed_date) FROM listed e
                WHERE e.station_code = l.station_code AND e.arrived_at < l.arrived_at
            ) - parsed_date)::INT AS days_behind
            FROM listed l
        ) WHERE days_behind > 0"""
    bronze_dir = tmp_path / "bronze"
    late_dir = str(tmp_path / "late")
    source_files_path = table_path(awkward_data, SOURCE_FILES)
    summary_df = run_stream_with_restart(
        run_sql(awkward_data, ordered_sql),
        bronze_dir,
        lambda: lateness.track_late_readings(
            run, str(bronze_dir), source_files_path, late_dir, f"{tmp_path}/tally"
        ),
    )
    expected = run_reference_sql(awkward_data, "stream_late_readings")
    assert_tables_equal(summary_df, expected)
    assert (
        spark.read.parquet(late_dir).count()
        == sum(expected["late_readings"].to_pylist())
        > 0
    )
    assert_tables_equal(
        spark.read.parquet(late_dir), run_sql(awkward_data, late_rows_sql)
    )


def test_batch_does_not_rewrite_files_of_unaffected_incidents(spark, run, tmp_path):
    data, facts_dir = DataSet(), tmp_path / "facts"
    alerts = [
        data.observe(data.place("S1"), hour_at(offset), alert=("heatwave", "high"))
        for offset in (0, 239, 242)
    ]
    star = Star.from_dataset(spark, data.write(tmp_path / "data"))
    files_by_batch = []
    facts_dir.mkdir()
    for i, alert in enumerate(alerts):
        pq.write_table(to_arrow_table([alert], FACT), facts_dir / f"{i}.parquet")
        incidents_df = incidents.track_incidents(
            run, str(facts_dir), star, f"{tmp_path}/out"
        )
        files_by_batch.append(set(incidents_df.inputFiles()))
    assert files_by_batch[0] < files_by_batch[2]
    assert collect_sorted_rows(incidents_df.select("observations")) == [(1,), (2,)]


def test_ingests_each_landing_file_exactly_once(spark, small_data, tmp_path):
    run = StreamRun(spark, str(tmp_path / "checkpoint"))
    landing_dir = write_csv_files(tmp_path / "landing", read_archived_files(small_data))
    bronze_dir = str(tmp_path / "bronze")
    quarantine_dir = str(tmp_path / "quarantine")
    with stopped_at(StoredTable, "append", lambda table, *_: table.spec is QUARANTINE):
        loads.ingest_new_files(run, landing_dir, bronze_dir, quarantine_dir)
    for _ in range(2):
        loads.ingest_new_files(run, landing_dir, bronze_dir, quarantine_dir)

    expected = run_reference_sql(small_data, "ingest_bronze")
    assert_tables_equal(read_bronze(spark, bronze_dir), expected)
    rejected_df = spark.read.parquet(quarantine_dir).drop("ingestion_timestamp")
    assert_tables_equal(rejected_df, run_reference_sql(small_data, "rejected_records"))

    # A newly copied file must be ingested even if it retains an old modification time.
    write_csv_files(
        tmp_path / "landing", {"late.csv": [HEADER_LINE, make_csv_record()]}
    )
    os.utime(tmp_path / "landing/late.csv", (1e9, 1e9))
    loads.ingest_new_files(run, landing_dir, bronze_dir, quarantine_dir)
    assert read_bronze(spark, bronze_dir).count() == expected.num_rows + 1
