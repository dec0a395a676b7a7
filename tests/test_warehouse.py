"""Tests for full refreshes, the quality gate and incremental loads, with failures and retries."""

from __future__ import annotations

import re
import time
from datetime import datetime

import pytest

from stationlake import schemas
from stationlake.operators.silver.readings import clean, clean_without_dedup
from stationlake.operators.silver.star import Star
from stationlake.plans import (
    changed_hours,
    export,
    gate,
    incremental,
    refresh,
    reload,
    retraction,
)
from stationlake.plans.warehouse import Warehouse, load_gold, load_silver
from stationlake.schemas import BRONZE, CSV_HEADERS, FACT, SOURCE_FILES
from stationlake.sources.bronze import BRONZE_FILES, read_bronze, to_files
from stationlake.sources.catalog import Namespace
from stationlake.sources.dataset import read_table, table_path
from stationlake.sources.stored import StoredTable
from tests.builders import DataSet, hour_at, hash_key
from tests.compare import (
    assert_tables_equal,
    run_reference_sql,
    plans_with,
    collect_dicts,
    collect_sorted_rows,
    settings,
    capture_write_plans,
)
from tests.failures import stopped_at

GOLD_TABLE_DEFINITIONS = {
    schemas.WEATHER_AGGREGATE.name: "gold_weather_aggregate",
    schemas.PRECIPITATION.name: "gold_precipitation",
    schemas.WEATHER_MONTHLY.name: "gold_weather_monthly",
    schemas.EXTREME_EVENTS.name: "gold_extreme_events",
    schemas.MONTHLY_CLIMATE.name: "gold_monthly_climate",
    schemas.REGIONAL_RISK.name: "gold_regional_risk",
    schemas.EXTREME_YEARLY.name: "gold_extreme_yearly",
}


def create_warehouse_with_silver(spark, data_dir):
    warehouse = Warehouse.scratch(spark)
    warehouse.create()
    specs = schemas.SILVER_TABLES
    warehouse.silver.replace(
        (spec, read_table(spark, data_dir, spec)) for spec in specs
    )
    return warehouse


def assert_gold_consistent_with_silver(warehouse):
    for table, query_name in GOLD_TABLE_DEFINITIONS.items():
        assert_tables_equal(
            warehouse.gold.read(table),
            run_reference_sql(warehouse.silver.location, query_name),
        )


def test_load_gold_overwrites_previous_load(spark, small_data, awkward_data):
    warehouse = create_warehouse_with_silver(spark, awkward_data)
    load_gold(create_warehouse_with_silver(spark, small_data).silver, warehouse.gold)
    load_gold(*warehouse)
    assert_gold_consistent_with_silver(warehouse)


def test_load_gold_computes_hourly_and_daily_aggregates_once(spark, awkward_data):
    warehouse = create_warehouse_with_silver(spark, awkward_data)
    with plans_with(
        spark, "Location: .*gold-totals"
    ) as scan_plans, capture_write_plans(spark) as write_plans:
        load_gold(*warehouse)
    rainfall_write_pattern = re.compile(
        r"Arguments: \S+/fact_(precipitation_analysis|weather_monthly)"
    )
    assert len(scan_plans) == 3
    assert [
        "partitioning" in plan
        for plan in filter(rainfall_write_pattern.search, write_plans)
    ] == [False, False]
    assert_gold_consistent_with_silver(warehouse)


def test_load_gold_keeps_null_keys_and_counts_duplicate_dimension_rows(spark, tmp_path):
    data = DataSet()
    for offset, location_key in enumerate(
        [data.place("S1"), data.place("S2", state=None), None] * 2
    ):
        data.observe(
            location_key,
            hour_at(offset),
            rainfall_hourly=30.005,
            alert=("heatwave", "high"),
        )
        data.observe(location_key, hour_at(offset + 1), temperature=10.0)
        data.observe(location_key, hour_at(offset), date_time_key=None, alert_key=None)
    for spec in (FACT, schemas.DIM_LOCATION, schemas.DIM_DATE_TIME):
        data.rows[spec.name].append(data.rows[spec.name][0])
    warehouse = create_warehouse_with_silver(spark, data.write(tmp_path))
    load_gold(*warehouse)
    assert_gold_consistent_with_silver(warehouse)


def test_load_gold_builds_rainfall_tables_with_non_parquet_weather_aggregate(
    spark, awkward_data
):
    silver = create_warehouse_with_silver(spark, awkward_data).silver
    gold = Namespace.scratch(spark, "g")
    spec = schemas.WEATHER_AGGREGATE
    gold.create()
    spark.sql(f"CREATE TABLE {gold.name}.{spec.name} ({spec.schema.toDDL()}) USING orc")
    load_gold(silver, gold)
    assert_gold_consistent_with_silver(Warehouse(silver, gold))


def test_load_silver_scans_bronze_twice_and_splits_skewed_hour(spark, tmp_path):
    data = DataSet()
    for i in range(400):
        data.add_bronze(row_index=str(i))
        data.add_bronze(row_index=str(i), hora=f"{i % 24:02}:00", latitude=None)
        data.add_bronze(row_index=str(i), data="2024-03-01", temperatura="99")
    data.add_bronze(row_index="0")
    data.add_bronze(hora=None)
    data_dir = data.write(tmp_path)
    silver = Namespace.scratch(spark, "silver")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), plans_with(
        spark, f"Location: .*{BRONZE.name}"
    ) as scan_plans:
        load_silver(table_path(data_dir, BRONZE), silver)
    fact_df = silver.read(FACT.name)
    rows_per_file = [
        row["count"] for row in fact_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert len(scan_plans) == 2
    assert len(rows_per_file) == 4 and max(rows_per_file) < 250
    assert_tables_equal(fact_df, run_reference_sql(data_dir, "bronze_to_silver"))


def test_refresh_stops_on_failure_and_resumes_from_failed_stage(
    spark, small_data, tmp_path
):
    warehouse = Warehouse.scratch(spark)
    run_log = refresh.RunLog(spark, str(tmp_path), "2025/01/01")
    bronze_path = table_path(small_data, BRONZE)
    for stage in ("load_silver", "load_gold"):
        with stopped_at(refresh, stage):
            refresh.refresh_warehouse(bronze_path, warehouse, run_log)
    counts_by_layer = refresh.refresh_warehouse(bronze_path, warehouse, run_log)

    assert [(entry["stage"], entry["status"]) for entry in run_log.entries()] == [
        ("bronze_profile", "succeeded"),
        ("bronze_to_silver", "failed"),
        ("bronze_to_silver", "succeeded"),
        ("silver_profile", "succeeded"),
        ("silver_to_gold", "failed"),
        ("silver_to_gold", "succeeded"),
    ]
    row_counts = {
        (layer, *table)
        for layer, tables in counts_by_layer.items()
        for table in tables.items()
    }
    assert row_counts == set(
        collect_sorted_rows(run_reference_sql(small_data, "daily_warehouse_refresh"))
    )
    for table in ("dim_location", "dim_date_time"):
        assert_tables_equal(
            warehouse.silver.read(table),
            run_reference_sql(small_data, f"silver_{table}"),
        )
    assert_gold_consistent_with_silver(warehouse)


def test_refresh_rejects_invalid_bronze_schema_before_loading_silver(
    spark, small_data, tmp_path
):
    run_log = refresh.RunLog(spark, str(tmp_path), "wrong folder")
    with pytest.raises(ValueError, match="lacks the columns"):
        refresh.refresh_warehouse(
            table_path(small_data, FACT), Warehouse.scratch(spark), run_log
        )
    assert [entry["stage"] for entry in run_log.entries()] == ["bronze_profile"]


def test_load_silver_accepts_csv_header_names_and_rejects_invalid_input(
    spark, small_data, tmp_path
):
    silver = Namespace.scratch(spark, "silver")
    renamed_df = read_table(spark, small_data, BRONZE).toDF(
        *CSV_HEADERS, "source_file", "parsed_date"
    )
    renamed_df.write.partitionBy("region").parquet(f"{tmp_path}/whole")
    renamed_df.drop("Hora").write.parquet(f"{tmp_path}/partial")
    load_silver(f"{tmp_path}/whole", silver)
    with pytest.raises(ValueError, match="lacks the columns Hora$"):
        load_silver(f"{tmp_path}/partial", silver)
    with pytest.raises(ValueError, match="no data files"):
        load_silver(table_path(silver.location, FACT), silver)
    assert_tables_equal(
        silver.read(FACT.name), run_reference_sql(small_data, "bronze_to_silver")
    )


def test_stage_timeout_cancels_jobs_and_leaves_tables_unchanged(
    spark, tmp_path, monkeypatch
):
    def slow_load_silver(bronze_path, silver):
        df = spark.range(10**15).filter("hash(id) = 0 AND xxhash64(id) = 0")
        silver.replace(
            [
                (
                    schemas.DIM_ALERT,
                    df.select("id", "id", "id").toDF(*schemas.DIM_ALERT.columns),
                )
            ]
        )

    monkeypatch.setattr(reload, "load_silver", slow_load_silver)
    warehouse = Warehouse.scratch(spark)
    run_log = refresh.RunLog(spark, str(tmp_path), "1", time_limit=2)
    with pytest.raises(TimeoutError):
        reload.reload_warehouse("unread", warehouse, run_log)
    assert [(entry["stage"], entry["status"]) for entry in run_log.entries()] == [
        ("bronze_to_silver", "failed")
    ]
    assert "_versions" not in warehouse.silver.folder_of(schemas.DIM_ALERT.name)
    deadline = time.monotonic() + 30
    while spark.sparkContext.statusTracker().getActiveJobsIds():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_time_dimension_derives_missing_calendar_columns_from_date(spark, small_data):
    expected_df = read_table(spark, small_data, schemas.DIM_DATE_TIME)
    actual_df = Star(lambda spec: expected_df.drop("day", "year")).date_times
    assert_tables_equal(actual_df.select(expected_df.columns), expected_df)


def test_quality_gate_prevents_gold_load_only_for_blocking_rules(
    spark, awkward_data, tmp_path
):
    warehouse = create_warehouse_with_silver(spark, awkward_data)
    report_path = str(tmp_path / "report")
    with pytest.raises(gate.QualityGateError, match="unknown_label"):
        gate.validate_and_load_gold(warehouse, report_path)
    assert warehouse.gold.read(schemas.PRECIPITATION.name).isEmpty()
    assert_tables_equal(
        spark.read.parquet(report_path),
        run_reference_sql(awkward_data, "silver_quality_gate"),
    )

    assert all(
        gate.validate_and_load_gold(warehouse, report_path, ["empty_fact"]).values()
    )
    with pytest.raises(ValueError, match="no such rules"):
        gate.validate_and_load_gold(warehouse, report_path, ["misspelt"])


def test_silver_merge_is_idempotent(spark, awkward_data):
    silver = create_warehouse_with_silver(spark, awkward_data).silver
    bronze_df, source_files_df = (
        read_table(spark, awkward_data, spec) for spec in (BRONZE, SOURCE_FILES)
    )
    incremental.merge_silver(bronze_df, source_files_df, silver)

    assert not any(
        incremental.merge_dimensions(clean_without_dedup(bronze_df), silver).values()
    )
    incremental.upsert_fact(bronze_df, source_files_df, silver)
    assert_tables_equal(
        silver.read(FACT.name), run_reference_sql(awkward_data, "silver_fact_upsert")
    )


def test_monthly_climate_table_ignores_duplicate_load(spark, small_data, tmp_path):
    for _ in range(2):
        table = incremental.MonthlyClimateTable(spark, str(tmp_path))
        table.initialize(Star.from_dataset(spark, small_data))
        table.add(clean(read_table(spark, small_data, BRONZE)), "monday")
    assert_tables_equal(
        table.read(), run_reference_sql(small_data, "gold_incremental_refresh")
    )


def test_refresh_recomputes_only_changed_hours_after_interruption(spark, tmp_path):
    data = DataSet()
    location_key = data.place("S1")
    late_location_key = hash_key("S2", "aa", "se", -20.5, -45.25)
    for day in range(1, 10):
        data.observe(location_key, datetime(2024, 1, day), rainfall_hourly=30.0)
    data.observe(late_location_key, datetime(2023, 6, 1), temperature=5.0)
    incorrect_fact = data.observe(
        location_key, datetime(2024, 1, 5, 12), alert=("heatwave", "high")
    )
    incorrect_fact["fact_key"] = hash_key(
        "1", incorrect_fact["date_time_key"], location_key
    )
    data.add_bronze(row_index="1", data="2024-01-05", hora="12:00")
    data.add_bronze(station_code="S2", data="2024-02-01", umidade="95")
    data_dir = data.write(tmp_path / "data")
    state_dir = str(tmp_path / "state")
    warehouse = create_warehouse_with_silver(spark, data_dir)
    assert changed_hours.refresh_hours(warehouse, state_dir) == 11

    bronze_df, source_files_df = (
        read_table(spark, data_dir, spec) for spec in (BRONZE, SOURCE_FILES)
    )
    affected_hours = incremental.merge_silver(
        bronze_df, source_files_df, warehouse.silver
    )
    with stopped_at(Namespace, "replace"):
        changed_hours.refresh_hours(warehouse, state_dir, affected_hours)

    assert changed_hours.refresh_hours(warehouse, state_dir, affected_hours) == 3
    assert_gold_consistent_with_silver(warehouse)
    (event,) = collect_dicts(warehouse.gold.read(schemas.EXTREME_EVENTS.name))
    assert event["event_type"] == "storm_risk"


def test_refresh_shuffles_each_hourly_table_once(spark, tmp_path):
    data = DataSet()
    data.observe(data.place("S1"), datetime(2024, 1, 1), alert=("heatwave", "high"))
    warehouse = create_warehouse_with_silver(spark, data.write(tmp_path / "data"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), capture_write_plans(
        spark
    ) as plans:
        changed_hours.refresh_hours(warehouse, str(tmp_path / "state"))
    gold_plans = filter(
        re.compile(r"Arguments: \S+/fact_\w+\.parquet/_changes").search, plans
    )
    assert [plan.count("rangepartitioning") for plan in gold_plans] == [1] * 4


def test_single_hour_correction_rewrites_at_most_two_files_per_table(spark, tmp_path):
    data, correction = DataSet(), DataSet()
    for station in range(12):
        common_fields = dict(
            station_code=f"S{station}", state=f"A{station}", umidade="95"
        )
        correction.add_bronze(
            "b.csv", data="2024-01-05", hora="12:00", temperatura="30", **common_fields
        )
        for offset in range(240):
            data.add_bronze(
                data=f"2024-01-{offset // 24 + 1:02}",
                hora=f"{offset % 24:02}:00",
                **common_fields,
            )
    data_dir = data.write(tmp_path / "data")
    correction_dir = correction.write(tmp_path / "new")
    warehouse = Warehouse.scratch(spark)
    state_dir = str(tmp_path / "state")

    def list_clustered_files():
        return [
            set(df.inputFiles()) for _, spec, df in warehouse.tables() if spec.clustered
        ]

    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": "16"}):
        load_silver(table_path(data_dir, BRONZE), warehouse.silver)
        changed_hours.refresh_hours(warehouse, state_dir)
        load_gold(*warehouse)
    files_before = list_clustered_files()
    bronze_df, source_files_df = (
        read_table(spark, correction_dir, spec) for spec in (BRONZE, SOURCE_FILES)
    )
    affected_hours = incremental.merge_silver(
        bronze_df, source_files_df, warehouse.silver
    )
    changed_hours.refresh_hours(warehouse, state_dir, affected_hours)

    assert [len(files) for files in files_before] == [16] * 5
    assert all(
        1 <= len(old - new) <= 2
        for old, new in zip(files_before, list_clustered_files(), strict=True)
    )
    assert_gold_consistent_with_silver(warehouse)


def test_interrupted_retraction_removes_file_from_all_layers_on_retry(spark, tmp_path):
    input_data, expected_data = DataSet(), DataSet()
    for data in (input_data, expected_data):
        data.add_bronze("good.csv")
        data.add_bronze("BAD.csv", data="2024-02-01", temperatura="10")
    input_data.add_bronze(" bad.csv")
    input_data.add_bronze(
        "bad.csv", data="2024-03-01", station_code="S2", temperatura="45"
    )
    input_data.add_bronze("bad.csv", latitude=None)
    input_dir = input_data.write(tmp_path / "given")
    expected_dir = expected_data.write(tmp_path / "wanted")
    bronze_path = str(tmp_path / "bronze")
    warehouse = Warehouse.scratch(spark)
    StoredTable(spark, bronze_path, BRONZE_FILES).append(
        to_files(read_table(spark, input_dir, BRONZE))
    )
    load_silver(bronze_path, warehouse.silver)
    load_gold(*warehouse)

    retracted_files_df = spark.sql("SELECT 'bad.csv ' AS source_file")
    with stopped_at(retraction, "refresh_hours"):
        retraction.retract_files(
            retracted_files_df, bronze_path, warehouse, f"{tmp_path}/state"
        )
    for _ in range(2):
        retraction.retract_files(
            retracted_files_df, bronze_path, warehouse, f"{tmp_path}/state"
        )

    assert_tables_equal(
        read_bronze(spark, bronze_path), read_table(spark, expected_dir, BRONZE)
    )
    assert_tables_equal(
        warehouse.silver.read(FACT.name),
        run_reference_sql(expected_dir, "bronze_to_silver"),
    )
    for table in ("dim_location", "dim_date_time"):
        assert_tables_equal(
            warehouse.silver.read(table),
            run_reference_sql(expected_dir, f"silver_{table}"),
        )
    assert collect_sorted_rows(
        warehouse.silver.read("dim_alert").select("alert_type")
    ) == [("normal",)]
    assert_gold_consistent_with_silver(warehouse)


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    data = DataSet()
    for state in (
        None,
        "",
        " a ",
        'b,"c"',
        "d\ne",
        "f\rg",
        "h\r\n",
        '""',
        "\\N",
        "i\\",
        "#é",
        "\x00",
    ):
        data.observe(
            data.place("S1", state=state), datetime(2021, 1, 1), wind_gust=-9999.0
        )
    data.observe(
        None, datetime(2021, 2, 1), date_time_key="unknown", temperature_min=1e-7
    )
    data_dir = data.write(tmp_path / "data")
    export_dir = str(tmp_path / "export")
    warehouse = create_warehouse_with_silver(spark, data_dir)
    load_gold(*warehouse)
    assert [export.export_hourly(warehouse, export_dir) for _ in range(2)] == [13, 13]
    assert_tables_equal(
        export.read_export(spark, export_dir),
        run_reference_sql(data_dir, "gold_hourly_export"),
    )
