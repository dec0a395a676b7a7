"""End-to-end CLI tests that run typical command sequences against a small warehouse."""

from __future__ import annotations

import shlex
import uuid
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from stationlake.cli import main
from stationlake.plans.gate import QualityGateError
from stationlake.schemas import SOURCE_FILES
from tests.builders import HEADER_LINE, to_arrow_table, make_csv_record, write_csv_files
from tests.compare import current_folder, collect_sorted_rows

FOLDER_ARGS = "--bronze @/bronze --quarantine @/quarantine"
MONTHLY_CLIMATE_PATH = "lake/gold/fact_monthly_climate_snapshot.parquet"
HOURLY_FACT_PATH = "lake/silver/fact_hourly_observation.parquet"


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands `@` to tmp_path, WAREHOUSE to the warehouse options and GOLD to the gold database."""
    suffix = uuid.uuid4().hex
    warehouse_args = f"--warehouse @/lake --silver silver_{suffix} --gold gold_{suffix}"
    lines = [
        make_csv_record(),
        make_csv_record(
            row_index="2", data="2024/01/06", temperatura="30", umidade="95"
        ),
    ]
    write_csv_files(tmp_path / "landing", {"a.csv": [HEADER_LINE, *lines]})
    write_csv_files(
        tmp_path / "correction",
        {"b.csv": [HEADER_LINE, make_csv_record(temperatura="10")]},
    )
    listing = [
        dict(source_file=f"{name}.csv", arrived_at=datetime(2024, 2, 1))
        for name in "ab"
    ]
    pq.write_table(to_arrow_table(listing, SOURCE_FILES), tmp_path / "listing")

    def run_command(command_line):
        args = shlex.split(
            command_line.replace("WAREHOUSE", warehouse_args).replace(
                "GOLD", f"gold_{suffix}"
            )
        )
        main([arg.replace("@", str(tmp_path)) for arg in args])

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    def read_column(table_path, column):
        df = spark.read.parquet(str(current_folder(tmp_path / table_path)))
        return [value for (value,) in collect_sorted_rows(df.select(column))]

    return read_column


def test_rebuild_repair_and_merge(command, stored):
    command(
        f"rebuild --source @/landing {FOLDER_ARGS} WAREHOUSE --runs @/runs --run-id 1"
    )
    assert stored(MONTHLY_CLIMATE_PATH, "avg_temp_monthly") == [20.0]

    command(f"repair {FOLDER_ARGS} --load-id 1")
    command(
        "refresh --bronze @/bronze WAREHOUSE --runs @/runs --run-id 2 --block empty_fact"
    )
    assert stored(MONTHLY_CLIMATE_PATH, "avg_temp_monthly") == [25.0]

    command(
        "ingest --source @/correction --bronze @/new --quarantine @/quarantine --load-id 3"
    )
    command("merge --bronze @/new --listing @/listing --state @/state WAREHOUSE")
    assert stored(MONTHLY_CLIMATE_PATH, "avg_temp_monthly") == [20.0]

    command("query station_daily_summary --data @/lake/silver --output @/days")
    assert stored("days", "avg_temp") == [10.0, 30.0]


def test_pipeline_stages_run_individually(command, stored, caplog):
    command("setup WAREHOUSE")
    with pytest.raises(QualityGateError, match="empty_fact"):
        command("gate WAREHOUSE --report @/report")

    command("check-files --source @/landing --output @/checked")
    assert stored("checked", "invalid_count") == [1]
    command(
        "replace-files --source @/landing --bronze @/raw --quarantine @/quarantine --by-header"
    )
    command("compact --bronze @/raw --target @/bronze")
    command("profile-bronze --bronze @/bronze")
    assert "29 columns, 1 files, 1 partitions, 1 records" in caplog.text
    command("load-silver --bronze @/bronze WAREHOUSE")
    command("profile-silver WAREHOUSE --no-count")
    command("load-gold WAREHOUSE")
    assert stored(MONTHLY_CLIMATE_PATH, "avg_temp_monthly") == [20.0]

    command(
        "sql 'SELECT avg_temp FROM GOLD.fact_weather_aggregate' WAREHOUSE --output @/answer"
    )
    assert stored("answer", "avg_temp") == [20.0]

    command("init-climate --table @/climate WAREHOUSE")
    command("add-climate --table @/climate --bronze @/bronze --load-id 1")
    assert stored("climate", "readings") == [2]
    command(
        f"add-coverage --fact @/{HOURLY_FACT_PATH} --table @/coverage --load-id 1 WAREHOUSE"
    )
    assert stored("coverage", "observations") == [1]


def test_reload_lineage_withdraw_and_export(command, stored, tmp_path):
    command(f"ingest --source @/landing {FOLDER_ARGS} --load-id 1 --with-folder")
    command(f"ingest --source @/correction {FOLDER_ARGS} --load-id 2")
    command(
        "reload --bronze @/bronze WAREHOUSE --runs @/runs --run-id 1 --time-limit 600"
    )
    command("lineage WAREHOUSE --output @/origins")
    assert stored("origins", "file_name") == ["a.csv", "b.csv"]
    assert stored("origins", "folder") == [f"file:{tmp_path}/landing", None]

    command("withdraw --files a.csv b.csv --bronze @/bronze --state @/state WAREHOUSE")
    assert stored(MONTHLY_CLIMATE_PATH, "avg_temp_monthly") == [20.0]
    command("export --export @/published WAREHOUSE")
    (exported_file,) = (tmp_path / "published").glob("month=2024-01/*.csv")
    assert ",2024-01-05,12:00,se,aa,20.0," in exported_file.read_text()

    command("leftovers WAREHOUSE --output @/leftovers")
    stale_dirs = [
        folder.removeprefix("file:") for folder in stored("leftovers", "folder")
    ]
    assert any(
        folder.startswith(f"{tmp_path}/{MONTHLY_CLIMATE_PATH}/")
        for folder in stale_dirs
    )
    assert str(current_folder(tmp_path / MONTHLY_CLIMATE_PATH)) not in stale_dirs


def test_chained_streaming_jobs(command, stored, tmp_path):
    def run_streams():
        command(f"stream-ingest --source @/landing {FOLDER_ARGS} --checkpoint @/1")
        command("stream-silver --bronze @/bronze WAREHOUSE --checkpoint @/2")
        command(
            f"stream-risk --fact @/{HOURLY_FACT_PATH} --table @/risk WAREHOUSE --checkpoint @/3"
        )

    run_streams()
    heatwave_record = make_csv_record(station_code="S2", region="01", temperatura="45")
    write_csv_files(tmp_path / "landing", {"b.csv": [HEADER_LINE, heatwave_record]})
    run_streams()
    assert stored("risk", "region") == ["01", "se"]

    command(
        f"stream-incidents --fact @/{HOURLY_FACT_PATH} --table @/incidents WAREHOUSE --checkpoint @/4"
    )
    assert stored("incidents", "alert_type") == ["heatwave"]
    command(
        f"stream-rainfall --fact @/{HOURLY_FACT_PATH} --table @/rain WAREHOUSE --checkpoint @/5"
    )
    assert stored("rain", "observations") == [1] * 8
    command("stream-latest --bronze @/bronze --table @/latest --checkpoint @/6")
    assert stored("latest", "temperature") == [20.0, 45.0]
    output_args = "--late @/late --table @/tally"
    command(
        f"stream-late --bronze @/bronze --listing @/listing {output_args} --checkpoint @/7"
    )
    assert stored("tally", "late_readings") == [0, 0]
