"""Tests for standardizing and cleaning readings and generating surrogate keys."""

from __future__ import annotations

from datetime import date

from stationlake.operators.silver import model, readings
from stationlake.schemas import BRONZE, CSV_HEADERS
from stationlake.sources.dataset import read_table
from tests.builders import DataSet, hash_key
from tests.compare import (
    assert_tables_equal,
    run_reference_sql,
    collect_dicts,
    collect_sorted_rows,
)


def create_bronze_df(spark, data_dir, *rows):
    dataset = DataSet()
    for fields in rows:
        dataset.add_bronze(**fields)
    return read_table(spark, dataset.write(data_dir), BRONZE)


def test_standardize_accepts_csv_headers_as_column_names(spark, small_data):
    bronze_df = read_table(spark, small_data, BRONZE).toDF(
        *CSV_HEADERS, "source_file", "parsed_date"
    )
    assert_tables_equal(
        readings.standardize(bronze_df),
        run_reference_sql(small_data, "standardize_readings"),
    )


def test_standardize_handles_missing_unknown_and_duplicate_columns(spark):
    bronze_df = spark.sql(
        "SELECT ' 1.5', ' SE ', 'N', ' kept ', DATE '2024-01-05'"
    ).toDF("height", "region", "region", "remark", "parsed_date")
    assert collect_dicts(readings.standardize(bronze_df)) == [
        {"elevation_m": 1.5, "region": "se", "remark": "kept", "date": date(2024, 1, 5)}
    ]


def test_clean_deduplicates_within_but_not_across_files(spark, tmp_path):
    reformatted_row = dict(temperatura="+2e1", region="se", hora=" 12:00")
    bronze_df = create_bronze_df(
        spark, tmp_path, {}, {}, reformatted_row, dict(source_file="b.csv")
    )
    assert collect_sorted_rows(readings.clean(bronze_df).select("source_file")) == [
        ("a.csv",),
        ("b.csv",),
    ]


def test_clean_keeps_valid_rows_and_drops_invalid_rows(spark, tmp_path):
    valid_rows = [
        *(dict(temperatura=value) for value in ("-20", "60")),
        *(dict(umidade=value) for value in ("0", "100")),
        dict(hora="", station_code=" "),
        dict(precipitacao="ERR", vento_velocidade=None, temperatura_min="-9999"),
    ]
    invalid_rows = [
        *(dict(temperatura=value) for value in ("-20.1", "60.1", "23,4")),
        *(dict(umidade=value) for value in ("-0.1", "100.1", None)),
        *({name: None} for name in ("hora", "station_code")),
        *(
            {name: "-0.1"}
            for name in ("precipitacao", "pressao", "radiacao", "vento_velocidade")
        ),
    ]
    tagged_rows = [fields | {"row_index": "keep"} for fields in valid_rows]
    cleaned_df = readings.clean(
        create_bronze_df(spark, tmp_path, *tagged_rows, *invalid_rows)
    )
    assert collect_sorted_rows(cleaned_df.select("observation_id")) == [
        ("keep",)
    ] * len(valid_rows)


def test_incomplete_coordinates_yield_dimension_row_but_null_foreign_key(
    spark, tmp_path
):
    cleaned_df = readings.clean(
        create_bronze_df(spark, tmp_path, dict(latitude=None, longitude="-0.0"))
    )
    (location,) = collect_dicts(model.LOCATION.build(cleaned_df))
    (fact,) = collect_dicts(model.build_fact(cleaned_df))
    assert location["location_key"] == hash_key("S1", "aa", "se", "0.0")
    assert fact["location_key"] is None
    assert fact["fact_key"] == hash_key("1", hash_key("2024-01-05", "12:00"))
