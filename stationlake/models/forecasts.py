"""Short-range forecasts per station, trained on earlier years and backtested on the latest year.

Features use only data available at issue time. Wherever possible they are relative to the
station's own recent history, so a single model serves all stations, including new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    greatest,
    lit,
    log1p,
    sin,
    when,
)

from stationlake.functions.aggregates import highest
from stationlake.functions.clock import epoch_hour_to_timestamp
from stationlake.functions.labels import is_alert
from stationlake.models.learning import (
    diurnal_features,
    hour_angle,
    hourly_window,
    rolling_24h_mean,
    predict_latest_year,
    build_station_history,
    value_at_offset,
)
from stationlake.operators.silver.star import Star


def _select_labelled_forecasts(
    predictions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the station, issue time and `columns` of rows with a non-null label."""
    issued_at = epoch_hour_to_timestamp(col("epoch_hour")).alias("issued_at")
    return predictions.filter(col("label").isNotNull()).select(
        "station_code", issued_at, *columns
    )


def forecast_temperature(star: Star, lead_hours: int = 3) -> DataFrame:
    """Forecast the temperature `lead_hours` (1 to 24) ahead by predicting its change from now."""
    if not 1 <= lead_hours <= 24:
        raise ValueError("lead_hours must be from 1 to 24")
    current_temp = col("temperature")
    future_temp = value_at_offset("temperature", lead_hours)
    features = diurnal_features() | {
        "last_change": current_temp - value_at_offset("temperature", -1),
        "above_day_mean": current_temp - rolling_24h_mean("temperature"),
        "change_yesterday": value_at_offset("temperature", lead_hours - 24)
        - value_at_offset("temperature", -24),
        "dampness": col("humidity") / 100,
    }
    passthrough_cols = {"current_temp": current_temp, "actual_temp": future_temp}
    predictions = predict_latest_year(
        build_station_history(star),
        features,
        future_temp - current_temp,
        passthrough_cols,
        lead_hours,
    )
    predicted_temp = col("current_temp") + col("prediction")
    return _select_labelled_forecasts(
        predictions, *passthrough_cols, predicted_temp.alias("predicted_temp")
    )


def forecast_rain(star: Star) -> DataFrame:
    """Forecast the probability of rain in the next hour from recent rain, humidity and pressure."""
    prev_wet = value_at_offset("wet", -1)
    humidity = col("humidity")
    wet = coalesce("wet", prev_wet)
    wet_fraction_6h = avg("wet").over(hourly_window(-5, 0))
    features = diurnal_features() | {
        "raining": wet,
        "intensity": log1p("rain"),
        "rained_before": prev_wet,
        "still_raining": wet * prev_wet,
        "wet_lately": wet_fraction_6h,
        "shower_age": wet * wet_fraction_6h,
        "wet_today": rolling_24h_mean("wet"),
        "dampness": humidity / 10,
        "moistening": (humidity - value_at_offset("humidity", -1)) / 10,
        "above_day_humidity": (humidity - rolling_24h_mean("humidity")) / 10,
        "pressure_tendency": col("pressure") - rolling_24h_mean("pressure"),
    }
    predictions = predict_latest_year(
        build_station_history(star),
        features,
        value_at_offset("wet", 1),
        {},
        lead_hours=1,
        binary=True,
    )
    rained = col("label") > 0
    return _select_labelled_forecasts(
        predictions, rained.alias("rained"), col("prediction").alias("rain_probability")
    )


def warn_of_alerts(star: Star, lead_hours: int = 6) -> DataFrame:
    """Predict the probability of an alert within `lead_hours` for each alert-free station hour."""
    history = build_station_history(
        star.with_fact(star.with_alert(star.fact)),
        alerted=highest(is_alert().cast("double")),
    )
    temperature = col("temperature")
    scaled_humidity = col("humidity") / 10
    features = diurnal_features() | {
        "dampness": scaled_humidity,
        "damp_evening": scaled_humidity * sin(hour_angle()),
        "damp_noon": scaled_humidity * cos(hour_angle()),
        "day_dampness": rolling_24h_mean("humidity") / 10,
        "warmth": temperature / 10,
        "near_heatwave": greatest(temperature - 32, lit(0.0)),
        "windiness": col("wind"),
        "raining": col("wet"),
        "alerts_today": rolling_24h_mean("alerted"),
        "alert_yesterday": F.max("alerted").over(
            hourly_window(-23, min(lead_hours - 24, 0))
        ),
    }
    label = when(
        col("alerted") == 0, F.max("alerted").over(hourly_window(1, lead_hours))
    )
    predictions = predict_latest_year(
        history, features, label, {}, lead_hours, binary=True
    )
    outcome = (col("label") > 0).alias("alert_followed")
    return _select_labelled_forecasts(
        predictions, outcome, col("prediction").alias("warning_score")
    )
