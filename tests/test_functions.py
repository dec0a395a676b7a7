"""Test column expressions on boundary values and against Python's arithmetic and parsers."""

from __future__ import annotations

import csv
import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, transform

from stationlake.functions import clock, exact, geo, labels, text
from tests.builders import to_csv_line


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function, given one list of values per argument."""

    def apply(function, *columns):
        names = [f"value_{index}" for index in range(len(columns))]
        df = spark.createDataFrame(
            pa.table([list(column) for column in columns], names=names)
        )
        return [row[0] for row in df.select(function(*map(col, names))).collect()]

    return apply


@pytest.mark.parametrize(
    ("function", "outcomes"),
    [
        (
            labels.temp_category,
            {9.9: "cold", 10: "normal", 24.9: "normal", 25: "hot", None: "hot"},
        ),
        (
            labels.humidity_category,
            {39.9: "dry", 40: "normal", 70: "humid", None: "humid"},
        ),
        (
            labels.wind_level,
            {2.99: "low", 3: "medium", 7.9: "medium", 8: "high", None: "high"},
        ),
        (
            labels.wind_sector,
            {0: "N", 22.4: "N", 22.5: "NE", 337.4: "NW", 337.5: "N", 360: "N"},
        ),
        (labels.drought_index, {19.99: 0.9, 20: 0.5, 49.99: 0.5, 50: 0.1, None: 0.1}),
        (labels.flood_risk, {50: 0, 50.01: 0.5, 100: 0.5, 100.01: 1, None: 0}),
        (labels.severity, {"normal": "low", "windstorm": "medium", "heatwave": "high"}),
        (labels.severity_score, {"low": 1, "medium": 2, "high": 3, "HIGH": 0, None: 0}),
        (
            clock.season,
            {12: "Winter", 2: "Winter", 3: "Spring", 8: "Summer", 11: "Autumn"},
        ),
        (clock.hour_of_day, {"00:00": 0, "23:00": 23, "24:00": None}),
        (clock.hour_of_day, {"3:00": None, "03:00\n": None, "0300 UTC": None}),
        (
            text.parse_number,
            {".2": 0.2, "4e-1": 0.4, " +10.0\t": 10, "23,4": None, "": None},
        ),
        (
            text.parse_date,
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-1-5": None},
        ),
        (text.fold_case, {" SÃO ": "são", "\tSE": "\tse", "  ": "", None: None}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_boundary_values(evaluate, function, outcomes):
    assert evaluate(function, outcomes) == list(outcomes.values())


def test_alert_precedence_is_temperature_then_humidity_then_wind(evaluate):
    expected_alerts = {
        (40.1, 95.0, 20.0): "heatwave",
        (40.0, 90.1, 20.0): "storm_risk",
        (40.0, 90.0, 15.1): "windstorm",
        (40.0, 90.0, 15.0): "normal",
        (None, None, None): "normal",
    }
    assert evaluate(labels.alert_type, *zip(*expected_alerts, strict=True)) == list(
        expected_alerts.values()
    )


def test_parse_loose_date_accepts_only_unambiguous_dates(evaluate):
    accepted = [
        "2025-03-01",
        "2025-3-1",
        "2025/03/01",
        "2025-03-01T00:00",
        "01/03/2025",
        "1/3/2025",
    ]
    rejected = [
        "01-03-2025",
        "03/13/2025",
        "2025-03-01T09",
        "30/02/2025",
        "25/3/1",
        "Data",
        None,
    ]
    assert set(evaluate(text.parse_loose_date, accepted)) == {date(2025, 3, 1)}
    assert set(evaluate(text.parse_loose_date, rejected)) == {None}


def test_field_splitting_and_counting_match_csv_module(evaluate):
    rng = random.Random(1)
    lines = [
        to_csv_line(
            "".join(rng.choices('a é,"\\', k=rng.randrange(4)))
            for _ in range(num_fields)
        )
        for num_fields in [1, 2, 3, 7] * 100
    ]
    expected = [[field or None for field in fields] for fields in csv.reader(lines)]
    actual = evaluate(
        lambda line: transform(text.split_fields(line), text.unquote), lines
    )
    assert actual == expected
    assert evaluate(text.count_fields, lines) == [len(fields) for fields in expected]


def test_means_match_decimal_half_up_rounding(spark):
    rng = random.Random(2)
    groups = [
        [
            Decimal(rng.randrange(-2000, 6000)) / 100
            for _ in range(rng.choice([2, 4, 10]))
        ]
        for _ in range(2000)
    ]
    rows = [
        (index, float(value)) for index, group in enumerate(groups) for value in group
    ]
    means_df = (
        spark.createDataFrame(rows, "id int, value double")
        .groupBy("id")
        .agg(exact.round_units(F.sum(exact.to_units("value")), 2, count("*")))
    )
    precision = Decimal("0.01")
    expected = [
        (sum(group) / len(group)).quantize(precision, ROUND_HALF_UP) for group in groups
    ]
    assert [mean for _, mean in sorted(means_df.collect())] == list(
        map(float, expected)
    )


def test_totals_beyond_double_precision_are_exact_for_any_partitioning(spark):
    rng = random.Random(3)
    values = [Decimal(rng.randrange(-(10**13), 10**15)) / 10**6 for _ in range(3000)]
    df = spark.createDataFrame(pa.table({"value": list(map(float, values))}))
    total, precision = sum(values), Decimal("0.01")
    expected = [
        float(value.quantize(precision, ROUND_HALF_UP))
        for value in (total, total / 3000)
    ]
    assert total > 1e12
    for num_partitions in (1, 3, 8):
        by_partition = df.repartition(num_partitions).groupBy(spark_partition_id())
        total_df = by_partition.agg(exact.sum_values("value").alias("part")).agg(
            exact.sum_totals("part").alias("total")
        )
        actual_df = total_df.select(
            "total.whole",
            exact.round_total("total", 2),
            exact.round_total("total", 2, 3000),
        )
        assert list(actual_df.first()) == [total * 10**6, *expected]


def test_totals_round_half_away_from_zero_and_handle_edge_cases(spark):
    groups = [
        [14.17, 14.18],
        [-14.17, -14.18],
        [1e200, 1e200],
        [1 / 3, None],
        [math.inf, 1.0],
        [None],
    ]
    rows = [(index, value) for index, group in enumerate(groups) for value in group]
    means_df = (
        spark.createDataFrame(rows, "id int, value double")
        .groupBy("id")
        .agg(exact.round_total(exact.sum_values("value"), 2, count("value")))
    )
    expected = [14.18, -14.18, pytest.approx(1e200), 0.33, math.inf, None]
    assert [mean for _, mean in sorted(means_df.collect())] == expected


def test_rounding_large_values_preserves_magnitude_without_overflow(evaluate):
    rounded = evaluate(
        lambda value: exact.round_units(exact.to_units(value), 2), [1e30, -1e200]
    )
    assert rounded == pytest.approx([1e30, -1e200])


def test_distance_handles_date_line_pole_and_antipodes(evaluate):
    degrees_apart = {
        (0, 179.5, 0, -179.5): 1,
        (89, 0, 89, 180): 2,
        (10, 20, -10, -160): 180,
    }
    distances = evaluate(geo.distance_km, *zip(*degrees_apart, strict=True))
    expected = [
        math.radians(angle) * geo.EARTH_RADIUS_KM for angle in degrees_apart.values()
    ]
    assert distances == pytest.approx(expected)
