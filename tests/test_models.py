"""Validate statistical fits against direct computation and ML models on the holdout year."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, unix_date, when

from stationlake.definitions import load_sql_definition
from stationlake.models import forecasts, homogenization, radiation, steps
from stationlake.operators.silver.star import Star
from stationlake.operators.spatial.neighbors import with_neighbor_values
from stationlake.registry import QUERIES
from tests.builders import START_TIME, DataSet, hour_at
from tests.compare import (
    to_normalized_table,
    assert_tables_equal,
    run_reference_sql,
    collect_dicts,
    collect_sorted_rows,
    run_sql,
)

STATION_HOURS_SQL = f"""
    WITH hours AS (
        SELECT station_code, observed_at AS issued_at, avg(temperature) AS temperature,
            max(rainfall_hourly) AS rain, avg(solar_radiation) AS radiation,
            bool_or(alert_type <> 'normal') AS alerted
        FROM ({load_sql_definition("timed_observations")}) LEFT JOIN dim_alert USING (alert_key)
        GROUP BY ALL
    ), now AS (FROM hours WHERE year(issued_at) = (SELECT year(max(issued_at)) FROM hours))
"""


def get_labeled_examples(
    data_dir, label_sql, min_lead_hours, max_lead_hours, condition="true"
):
    """Return the latest year's station hours, labeled from subsequent hours (alias `later`)."""
    query = f"""{STATION_HOURS_SQL}
        SELECT station_code, now.issued_at, {label_sql} FROM now JOIN hours later USING (station_code)
        WHERE date_diff('hour', now.issued_at, later.issued_at) BETWEEN {min_lead_hours} AND {max_lead_hours}
            AND {condition}
        GROUP BY ALL"""
    return run_sql(data_dir, query)


def validate_predictions(result_df, expected, low=-math.inf, high=math.inf):
    """Check the examples and the prediction range (last column), and return a pandas DataFrame."""
    table = to_normalized_table(result_df)
    assert_tables_equal(table.select(expected.column_names), expected)
    result_pdf = table.to_pandas()
    predictions = result_pdf.iloc[:, -1]
    assert np.isfinite(predictions).all() and predictions.between(low, high).all()
    return result_pdf


def mean_squared_error(predicted, actual):
    return ((predicted - actual.astype(float)) ** 2).mean()


def test_temperature_forecast_beats_persistence_baseline(spark, data, sample_data):
    label_sql = "now.temperature AS current_temp, later.temperature AS actual_temp"
    result_df = QUERIES["temperature_forecast"](spark, data)
    rows = validate_predictions(result_df, get_labeled_examples(data, label_sql, 3, 3))
    if data == sample_data:
        baseline_mse = mean_squared_error(rows.current_temp, rows.actual_temp)
        assert (
            mean_squared_error(rows.predicted_temp, rows.actual_temp)
            <= 0.8**2 * baseline_mse
        )


def test_rain_forecast_beats_climatology_baseline(spark, data, sample_data):
    expected = get_labeled_examples(
        data, "later.rain > 0 AS rained", 1, 1, "later.rain IS NOT NULL"
    )
    rows = validate_predictions(QUERIES["rain_forecast"](spark, data), expected, 0, 1)
    if data == sample_data:
        baseline_mse = mean_squared_error(rows.rained.mean(), rows.rained)
        assert (
            mean_squared_error(rows.rain_probability, rows.rained) <= 0.8 * baseline_mse
        )


def test_early_warning_ranks_hours_before_an_alert_higher(spark, data, sample_data):
    label_sql = "bool_or(later.alerted) AS alert_followed"
    expected = get_labeled_examples(
        data, label_sql, 1, 6, "NOT now.alerted AND later.alerted IS NOT NULL"
    )
    rows = validate_predictions(
        QUERIES["alert_early_warning"](spark, data), expected, 0, 1
    )
    if data == sample_data:
        scores = rows.warning_score.to_numpy()
        labels = rows.alert_followed.to_numpy()
        assert (scores[labels, None] > scores[~labels]).mean() >= 0.7


def test_radiation_imputation_beats_mean_baseline(spark, data, sample_data):
    columns = "station_code, issued_at AS observed_at, radiation AS measured_radiation"
    expected = run_sql(data, f"{STATION_HOURS_SQL} SELECT {columns} FROM now")
    rows = validate_predictions(
        QUERIES["solar_radiation_imputation"](spark, data), expected, low=0
    )
    if data == sample_data:
        measured = rows.measured_radiation
        assert (
            mean_squared_error(rows.estimated_radiation, measured)
            <= 0.5**2 * measured.var()
        )


def override_fact_values_from(star, start_date, **values):
    """Return the star schema with the given fact columns overridden from `start_date` onward."""
    overrides = {
        name: when(col("date") >= start_date, value).otherwise(col(name))
        for name, value in values.items()
    }
    return star.with_fact(
        star.with_date(star.fact).withColumns(overrides).select(star.fact.columns)
    )


@pytest.mark.parametrize(
    "forecast",
    [forecasts.forecast_temperature, forecasts.forecast_rain, forecasts.warn_of_alerts],
)
def test_forecast_does_not_leak_future_data(spark, sample_data, forecast):
    star = Star.from_dataset(spark, sample_data)
    cutoff = date(2022, 9, 1)
    increased_rain = col("rainfall_hourly") + 9
    perturbed_star = override_fact_values_from(
        star, cutoff, temperature=55.0, humidity=1.0, rainfall_hourly=increased_rain
    )

    def select_before_cutoff(result_df):
        filtered_df = result_df.where(col("issued_at") < cutoff)
        return filtered_df.select("station_code", "issued_at", result_df.columns[-1])

    assert_tables_equal(
        select_before_cutoff(forecast(perturbed_star)),
        select_before_cutoff(forecast(star)),
    )


def test_radiation_imputation_does_not_leak_holdout_values(spark, sample_data):
    star = Star.from_dataset(spark, sample_data)
    masked_star = override_fact_values_from(
        star, date(2022, 1, 1), solar_radiation=None
    )
    estimates = (
        radiation.estimate_radiation(variant) for variant in (masked_star, star)
    )
    assert_tables_equal(
        *(estimate.drop("measured_radiation") for estimate in estimates)
    )


def test_gumbel_fits_solve_the_likelihood_equations(spark, data):
    observations = run_reference_sql(data, "dated_observations").to_pandas()
    maxima = (
        observations.groupby(["station_code", "year", "month"])
        .rainfall_hourly.max()
        .dropna()
    )
    fits = collect_sorted_rows(QUERIES["rainfall_return_levels"](spark, data))
    assert len(fits) == len(maxima.groupby("station_code"))
    for station, month_count, location, scale, return_level in fits:
        assert month_count == len(maxima[station])
        if maxima[station].nunique() < 2:
            assert location is scale is return_level is None
            continue
        z = (maxima[station].to_numpy() - location) / scale
        assert np.exp(-z).mean() == pytest.approx(1, abs=1e-10)
        assert (z * (1 - np.exp(-z))).mean() == pytest.approx(1, abs=1e-10)
        assert math.exp(-math.exp((location - return_level) / scale)) == pytest.approx(
            119 / 120
        )


def test_unusual_observations_match_numpy_mahalanobis_scores(spark, data):
    measures = ["temperature", "humidity", "wind_speed"]
    query = "FROM fact_hourly_observation JOIN dim_location USING (location_key)"
    expected = []
    for code, rows in run_sql(data, query).to_pandas().groupby("station_code"):
        rows = rows.dropna(subset="wind_speed")
        values = rows[measures]
        if (
            len(rows) < 30
            or values.nunique().min() < 2
            or np.linalg.det(values.corr()) < 1e-6
        ):
            continue
        centered = (values - values.mean()).to_numpy()
        scores = (centered @ np.linalg.inv(values.cov()) * centered).sum(axis=1)
        scored = zip(rows.fact_key, scores, strict=True)
        expected += [(code, key, score) for key, score in scored if score > 16.27]

    result_df = QUERIES["unusual_observations"](spark, data)
    actual = sorted(
        collect_sorted_rows(result_df.select("station_code", "fact_key", "score"))
    )
    assert actual == [pytest.approx(row) for row in sorted(expected)]


def test_stations_are_assigned_to_nearest_zone_centroid(spark, data):
    result = to_normalized_table(QUERIES["climate_zones"](spark, data))
    query = """
        SELECT station_code, avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity,
            avg((rainfall_hourly > 0)::INT) AS rain_share
        FROM fact_hourly_observation JOIN dim_location USING (location_key)
        GROUP BY ALL HAVING rain_share IS NOT NULL"""
    assert_tables_equal(result.drop_columns("zone"), run_sql(data, query))

    features = result.to_pandas().set_index("zone").drop(columns="station_code")
    scaled = features / features.std()
    centroids = scaled.groupby("zone").mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(distances.argmin(axis=1) + 1) == list(scaled.index)
    assert (
        distances.min(axis=1).sum()
        <= ((scaled - scaled.mean()) ** 2).to_numpy().sum() / 2
    )


def test_one_zone_per_climate_when_fewer_climates_than_zones(spark, tmp_path):
    dataset = DataSet()
    for station, temperature in {"A": 30.0, "B": 10.0, "C": 30.0, "D": 20.0}.items():
        dataset.observe(
            dataset.place(station),
            START_TIME,
            temperature=temperature,
            rainfall_hourly=0.0,
        )
    zones_df = QUERIES["climate_zones"](spark, dataset.write(tmp_path)).select(
        "station_code", "zone"
    )
    assert dict(zones_df.collect()) == {"B": 1, "D": 2, "A": 3, "C": 3}


def test_homogenization_detects_injected_shifts_without_adjusting_neighbors(
    spark, tmp_path
):
    dataset, rng = DataSet(), np.random.default_rng(5)
    days = np.arange(500)
    regional_signal = (
        8 * np.sin(days / 58) + rng.normal(0, 3, len(days)) + 4 * (days > 200)
    )
    injected = {("S0", 150): 2.0, ("S0", 360): -1.5, ("S3", 260): 1.2}
    for i in range(7):
        station = f"S{i}"
        series = 18 + i + regional_signal + rng.normal(0, 0.3, len(days))
        for (shifted_station, start_day), shift in injected.items():
            series += shift * (days >= start_day) * (shifted_station == station)
        location = dataset.place(station, -20.0, -45 + i / 10)
        for day in days[days % 17 != i + 6]:
            dataset.observe(
                location, hour_at(24 * int(day)), temperature=float(series[day])
            )
    dataset.observe(dataset.place("nowhere", None, None), datetime(2021, 3, 1))

    rows = collect_dicts(
        QUERIES["series_homogenization"](spark, dataset.write(tmp_path))
    )

    assert len(rows) == len(dataset.rows["fact_hourly_observation"])
    by_station_day = {
        (row["station_code"], (row["date"] - START_TIME.date()).days): row
        for row in rows
    }
    detected = {
        key: row["shift"]
        for key, row in by_station_day.items()
        if row["shift"] is not None
    }
    assert detected == pytest.approx(injected, abs=0.2)
    for (station, day), row in by_station_day.items():
        later_shifts = [
            shift
            for (code, start), shift in detected.items()
            if code == station and start > day
        ]
        assert row["adjusted_temperature"] == pytest.approx(
            row["temperature"] + sum(later_shifts)
        )


def test_detects_injected_shift_in_each_sample_station_with_similar_neighbors(
    spark, data_root
):
    star = Star.from_dataset(spark, f"{data_root}/sf0.1")
    daily_df = homogenization.daily_temperatures(star).withColumn(
        "day", unix_date("date")
    )
    anomalies_pdf = (
        with_neighbor_values(star, daily_df, "day", "anomaly")
        .toPandas()
        .sort_values("day")
    )
    checked_count = 0
    for _, station_pdf in anomalies_pdf.groupby("station_code"):
        days = station_pdf.day.to_numpy()
        midpoint = len(station_pdf) // 2
        neighbor_anomalies = np.array(
            station_pdf.neighbor_values.tolist(), dtype=float
        ).T
        differences = station_pdf.anomaly.to_numpy() - neighbor_anomalies
        change_points = steps.detect_change_points(
            days, differences + 3.0 * (days >= days[midpoint]), 4.0, 0.5
        )
        assert all(
            score >= 4.0 and abs(shift) >= 0.5 for _, shift, score in change_points
        )
        # With dissimilar neighbors, noise in the daily differences masks a three-degree shift.
        if np.ma.median(np.ma.masked_invalid(differences).std(axis=1)) < 2:
            tolerance_window = days[midpoint - 10 : midpoint + 11]
            assert any(
                day in tolerance_window and shift > 0 for day, shift, _ in change_points
            )
            checked_count += 1
    assert checked_count >= 30
