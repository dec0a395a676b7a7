"""Tests for table profiles, file audits and the accuracy of approximate statistics."""

from __future__ import annotations

import shutil
from bisect import bisect_left, bisect_right
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from stationlake.operators.quality import coverage, layout, profile
from stationlake.operators.silver.star import Star
from stationlake.plans import incremental, refresh
from stationlake.registry import QUERIES
from stationlake.schemas import BRONZE, DIM_ALERT, DIM_CONDITION, FACT, SILVER_TABLES
from stationlake.sources.catalog import Namespace
from stationlake.sources.dataset import table_path
from tests.builders import DataSet
from tests.compare import collect_dicts, collect_sorted_rows, run_sql


def get_expected_column_metadata(data_dir, spec):
    row_count = pq.read_metadata(table_path(data_dir, spec)).num_rows
    return {
        (name, position, data_type.simpleString(), len(spec.columns), row_count)
        for position, (name, data_type) in enumerate(spec.columns.items(), start=1)
    }


def test_bronze_profile_describes_every_column(spark, data):
    rows = collect_sorted_rows(QUERIES["bronze_profile"](spark, data))
    assert {row[:5] for row in rows} == get_expected_column_metadata(data, BRONZE)
    assert {row[5:] for row in rows} == {(1, 1)}


def test_silver_profile_includes_all_tables_and_excludes_views(spark, data):
    spark.range(1).createOrReplaceTempView("passing_view")
    rows = collect_sorted_rows(QUERIES["silver_profile"](spark, data))
    expected = {
        (spec.name, *row)
        for spec in SILVER_TABLES
        for row in get_expected_column_metadata(data, spec)
    }
    assert {row[:6] for row in rows} == expected
    assert {row[-1] for row in rows} == {None}


def test_report_lists_ten_files_and_reads_numeric_partition_as_string(spark, tmp_path):
    (tmp_path / "region=01").mkdir()
    for i in range(12):
        pq.write_table(
            pa.table({"hora": ["00:00"]}), tmp_path / f"region=01/{i}.parquet"
        )
    bronze_profile = refresh.profile_bronze(spark, str(tmp_path), count_records=False)
    assert bronze_profile.columns == (("hora", "string"), ("region", "string"))
    assert bronze_profile.records is None
    assert str(bronze_profile).count(".parquet") == 10 and "2 other files" in str(
        bronze_profile
    )


def test_read_errors_are_raised_for_bronze_and_reported_for_silver(spark, tmp_path):
    with pytest.raises(AnalysisException):
        refresh.profile_bronze(spark, str(tmp_path / "absent"))

    silver = Namespace.scratch(spark, "silver")
    silver.create([DIM_ALERT, DIM_CONDITION])
    Path(table_path(silver.location, DIM_ALERT), "damaged.parquet").write_text(
        "not Parquet at all"
    )
    corrupt, valid = profile.profile_namespace(silver)
    assert corrupt.error and corrupt.rows() == [
        {"table_name": "dim_alert", "error": corrupt.error}
    ]
    assert (valid.error, valid.records) == (None, 0)


@pytest.mark.parametrize("stretch_rows", [1, 2, 3, 100])
def test_audit_detects_unsorted_rows_within_and_across_chunks(
    spark, tmp_path, stretch_rows
):
    files = {
        "sorted.parquet": ("aabbcc", [None, "x", "x", "x", "a", "b"]),
        "shuffled.parquet": ("abaccb", ["x", "x", "x", "x", None, "x"]),
    }
    for name, (time_keys, location_keys) in files.items():
        pq.write_table(
            pa.table([list(time_keys), location_keys], names=FACT.sorted_by),
            tmp_path / name,
        )
    audit_df = layout.audit_files(spark, str(tmp_path), FACT, stretch_rows)
    assert collect_sorted_rows(audit_df) == [
        (FACT.name, name, (tmp_path / name).stat().st_size, 6, unsorted_count)
        for name, unsorted_count in [("shuffled.parquet", 3), ("sorted.parquet", 0)]
    ]


def test_audit_includes_empty_files(spark, tmp_path):
    dataset = DataSet()
    dataset.rows[DIM_ALERT.name] += [{"alert_key": key} for key in "acb"]
    rows = collect_dicts(QUERIES["silver_file_audit"](spark, dataset.write(tmp_path)))
    expected = {spec.name: (0, 0) for spec in SILVER_TABLES} | {DIM_ALERT.name: (3, 1)}
    assert {
        row["table_name"]: (row["row_count"], row["unsorted_rows"]) for row in rows
    } == expected
    assert all(
        row["size_bytes"] == (tmp_path / row["file_name"]).stat().st_size
        for row in rows
    )


def test_silver_profile_reports_table_with_missing_data(spark, small_data, tmp_path):
    for name in {spec.name for spec in SILVER_TABLES} - {DIM_ALERT.name}:
        shutil.copy(f"{small_data}/{name}.parquet", tmp_path)
    error_rows = [
        row
        for row in collect_dicts(QUERIES["silver_profile"](spark, str(tmp_path)))
        if row["error"]
    ]
    assert [(row["table_name"], row["total_records"]) for row in error_rows] == [
        (DIM_ALERT.name, None)
    ]


def test_value_profile_is_exact_except_for_approx_distinct(spark, data):
    bronze = pq.read_table(table_path(data, BRONZE))
    rows = collect_dicts(QUERIES["approx_distinct_profile"](spark, data))
    assert sorted(row["column_name"] for row in rows) == sorted(BRONZE.columns)
    for row in rows:
        values = bronze[row["column_name"]].drop_null().cast(pa.string()).to_pylist()
        assert row["null_count"] == bronze.num_rows - len(values)
        assert row["max_length"] == max(map(len, values), default=None)
        assert row["approx_distinct"] == pytest.approx(len(set(values)), rel=0.03)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data):
    query = """
        SELECT region, state, measure, list(value ORDER BY value)
        FROM (FROM fact_hourly_observation JOIN dim_location USING (location_key))
        UNPIVOT (value FOR measure IN (temperature, humidity, wind_speed, rainfall_hourly))
        GROUP BY ALL"""
    values_by_group = {
        row[:3]: row[3] for row in collect_sorted_rows(run_sql(data, query))
    }
    rows = collect_sorted_rows(QUERIES["approx_measure_quantiles"](spark, data))
    assert len(rows) == 5 * len(values_by_group)
    for *group_key, percentile, count, value in rows:
        values = values_by_group[tuple(group_key)]
        tolerance = count / 1000 + 1
        assert count == len(values) and value in values
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_coverage_merged_across_batches_counts_each_station_hour_once(
    spark, data, tmp_path
):
    star = Star.from_dataset(spark, data)
    for bucket in (0, 1, 1):
        batch = star.with_fact(star.fact.filter(pmod(F.hash("fact_key"), 2) == bucket))
        summaries = incremental.merge_coverage(batch, str(tmp_path), f"half-{bucket}")
    query = """
        SELECT ['month', 'year', 'region', 'all'][bit_count(grouping(region, year, month)) + 1],
            region, year, month, count(*), count(DISTINCT (station_code, date_time_key))
        FROM fact_hourly_observation
        JOIN dim_date_time USING (date_time_key) JOIN dim_location USING (location_key)
        GROUP BY ROLLUP (region, year, month)"""
    expected = {row[:-1]: row[-1] for row in collect_sorted_rows(run_sql(data, query))}
    estimates = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(coverage.roll_up_coverage(summaries))
    }
    assert estimates == pytest.approx(expected, rel=0.03)
