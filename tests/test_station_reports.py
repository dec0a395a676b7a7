"""Tests for station reports using synthetic readings and hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from stationlake.registry import QUERIES
from tests.builders import DataSet, hour_at
from tests.compare import collect_dicts, collect_sorted_rows

HEAT = ("heatwave", "high")
STORM = ("storm_risk", "high")


def day(offset: int) -> date:
    return hour_at(24 * offset).date()


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner for one station's (hour offset into 2021, column values) readings."""

    def run_query(query_name, readings):
        dataset = DataSet()
        for i, (offset, columns) in enumerate(readings):
            dataset.observe(
                dataset.place("S1", latitude=-20.0 - i % 2), hour_at(offset), **columns
            )
        return QUERIES[query_name](spark, dataset.write(tmp_path)).drop("station_code")

    return run_query


def make_series(column, values):
    return [(offset, {column: value}) for offset, value in values]


def test_dry_spells_span_year_boundary_and_end_on_rain_or_missing_data(report):
    rain = [
        (-48, 0.0),
        (-24, 0.0),
        (0, 0.0),
        (1, None),
        (24, 0.0),
        (25, 0.2),
        (48, 0.0),
        (72, None),
    ]
    assert set(
        collect_sorted_rows(
            report("dry_spells", make_series("rainfall_hourly", [*rain, (96, 0.0)]))
        )
    ) == {
        (day(-2), day(0), 3, True),
        (day(2), day(2), 1, False),
        (day(4), day(4), 1, False),
    }


def test_warm_spell_threshold_is_90th_percentile_of_daily_highs(report):
    highs = {0: 10, 1: 11, 2: 30, 3: 31, 5: 30, 6: 12, 7: 13, 8: 14, 9: 15, 10: 29}
    readings = [
        (24 * day_offset + shift, high - shift)
        for day_offset, high in highs.items()
        for shift in (0, 5.0)
    ]
    assert set(
        collect_sorted_rows(report("warm_spells", make_series("temperature", readings)))
    ) == {
        (day(2), day(3), 2, 30.0, 31.0),
        (day(5), day(5), 1, 30.0, 30.0),
    }


def test_alert_episodes_span_midnight_overlap_and_end_on_hour_without_alert(report):
    readings = [
        (-1, dict(alert=HEAT, temperature=41.0)),
        (0, dict(alert=HEAT, temperature=43.0, wind_speed=2.0)),
        (0, dict(alert=HEAT, temperature=42.0)),
        (0, dict(alert=STORM, humidity=95.0)),
        (1, {}),
        (1, dict(alert=HEAT, hour_text="0100 UTC")),
        (2, dict(alert=HEAT, temperature=44.0)),
    ]
    assert set(collect_sorted_rows(report("alert_episodes", readings))) == {
        ("heatwave", hour_at(-1), hour_at(0), 2, 43.0, 50.0, 2.0),
        ("storm_risk", hour_at(0), hour_at(0), 1, 20.0, 95.0, None),
        ("heatwave", hour_at(2), hour_at(2), 1, 44.0, 50.0, None),
    }


def test_gap_fill_interpolates_only_gaps_up_to_six_hours(report):
    readings = make_series("temperature", [(0, 9.0), (0, 11.0), (7, 24.0), (15, 0.0)])
    assert set(collect_sorted_rows(report("temperature_gap_fill", readings))) == {
        *((hour_at(hour), 10.0 + 2 * hour, 0 < hour < 7) for hour in range(8)),
        (hour_at(15), 0.0, False),
    }


def test_rolling_rainfall_uses_time_based_windows(report):
    rain = [(0, 50.0), (0, 10.0), (23, 0.005), (24, 100.0), (72, 1.0), (73, None)]
    assert set(
        collect_sorted_rows(
            report("rolling_flood_risk", make_series("rainfall_hourly", rain))
        )
    ) == {
        (hour_at(0), 50.0, 50.0, 50.0, 1, 0.0),
        (hour_at(23), 0.005, 50.01, 50.01, 2, 0.5),
        (hour_at(24), 100.0, 100.01, 150.01, 2, 1.0),
        (hour_at(72), 1.0, 1.0, 101.01, 1, 0.0),
    }


def test_flags_sensor_stuck_for_six_hours_and_spikes_over_seven_degrees(report):
    stuck = [(hour, 5.0) for hour in range(21, 27)]
    nearly_stuck = [(hour, 5.0) for hour in range(28, 33)]
    nearly_spike = [(40, 10.1), (41, 17.1), (42, 10.1)]
    spike = [(50, 10.0), (51, 2.9), (52, 10.0)]
    readings = make_series("temperature", stuck + nearly_stuck + nearly_spike + spike)
    assert set(collect_sorted_rows(report("sensor_fault_flags", readings))) == {
        *((hour_at(hour), 5.0, "stuck") for hour in range(21, 27)),
        (hour_at(51), 2.9, "spike"),
    }


def test_station_records_count_distinct_timestamps_and_ignore_sentinel_values(report):
    readings = [
        (0, dict(temperature=30.0, wind_gust=-9999.0)),
        (0, dict(temperature=30.0, rainfall_hourly=0.0)),
        (5, dict(temperature=-1.0, humidity=20.0)),
        (9, dict(temperature=30.0)),
    ]
    assert set(collect_sorted_rows(report("station_records", readings))) == {
        ("hottest", 30.0, hour_at(0), hour_at(9), 2),
        ("coldest", -1.0, hour_at(5), hour_at(5), 1),
        ("driest", 20.0, hour_at(5), hour_at(5), 1),
        ("wettest", 0.0, hour_at(0), hour_at(0), 1),
    }


def test_outages_cover_only_missing_hours_between_readings(report):
    outages_df = report("station_outages", [(hour, {}) for hour in (0, 1, 1, 3, 100)])
    assert set(collect_sorted_rows(outages_df)) == {
        (hour_at(2), hour_at(2), 1),
        (hour_at(4), hour_at(99), 96),
    }


def test_incomplete_day_counts_toward_rain_and_frost_indices(report):
    complete_day = [
        (hour, dict(temperature=21.0 + hour % 6, rainfall_hourly=0.0))
        for hour in range(24)
    ]
    incomplete_day = [
        (24, dict(temperature=-2.0, rainfall_hourly=100.0)),
        (25, dict(rainfall_hourly=25.4)),
    ]
    assert collect_dicts(
        report("station_climate_indices", complete_day + incomplete_day)
    ) == [
        dict(
            year=2021,
            days=2,
            incomplete_days=1,
            frost_days=1,
            summer_days=1,
            tropical_nights=1,
            avg_daily_range=13.5,
            heating_degree_days=9.0,
            cooling_degree_days=5.5,
            wet_days=1,
            heavy_rain_days=1,
            max_rain_1_day=125.4,
            max_rain_5_days=None,
        )
    ]
