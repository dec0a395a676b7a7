"""Shared ML utilities: station histories, a train/test split by year, and linear models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    exp,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sin,
    struct,
    try_divide,
    year,
)

from stationlake.functions.aggregates import Figure, highest, mean
from stationlake.functions.clock import epoch_hour_to_date
from stationlake.operators.silver.star import Star
from stationlake.operators.spatial.neighbors import compute_station_positions
from stationlake.sources.scratch import materialize

# Features are scaled to a few units; values beyond this indicate a faulty sensor and are clipped.
_FEATURE_LIMIT = 25.0
_RIDGE_PENALTY = 1e-4


def build_station_history(star: Star, **aggregates: Figure) -> DataFrame:
    """Return one row per station hour with the main measures, extra `aggregates` and coordinates.

    Missing coordinates default to the network's centroid, which gives a usable solar time.
    """
    hourly_df = star.station_hours(
        temperature=mean("temperature"),
        humidity=mean("humidity"),
        pressure=mean("pressure"),
        wind=mean("wind_speed"),
        rain=highest("rainfall_hourly"),
        **aggregates,
    )
    positions = compute_station_positions(star.locations)
    axes = ("latitude", "longitude")
    centroid = positions.agg(struct(*(avg(axis).alias(axis) for axis in axes))).scalar()
    return (
        hourly_df.repartition("station_code")
        .join(positions, "station_code", "left")
        .withColumn("center", centroid)
        .withColumns(
            {axis: coalesce(axis, f"center.{axis}", lit(0.0)) for axis in axes}
        )
        .withColumn("wet", (col("rain") > 0).cast("double"))
        .drop("center")
    )


def hourly_window(start: int, end: int) -> WindowSpec:
    """Return a per-station range window from `start` to `end` hours relative to the current row."""
    return (
        Window.partitionBy("station_code")
        .orderBy("epoch_hour")
        .rangeBetween(start, end)
    )


def value_at_offset(col_name: str, offset: int) -> Column:
    """Return a station's value exactly `offset` hours later, or null if that hour is missing."""
    return F.max(col_name).over(hourly_window(offset, offset))


def rolling_24h_mean(col_name: str) -> Column:
    """Return a station's mean over the trailing 24 hours, including the current hour.

    Spark recomputes a sliding frame for every row, so this subtracts running totals instead.
    """
    cumulative_window, lagged_window = (
        hourly_window(Window.unboundedPreceding, end) for end in (0, -24)
    )

    def trailing_total(agg_expr: Column) -> Column:
        return agg_expr.over(cumulative_window) - coalesce(
            agg_expr.over(lagged_window), lit(0)
        )

    return try_divide(trailing_total(F.sum(col_name)), trailing_total(count(col_name)))


def hour_angle() -> Column:
    """Return local solar time as an angle in radians, with 0 at noon."""
    return radians((pmod("epoch_hour", 24) - 12) * 15 + col("longitude"))


def diurnal_features() -> dict[str, Column]:
    """Return Fourier features that let a linear model fit a smooth daily cycle."""
    return {
        f"{trig_fn.__name__}_{harmonic}": trig_fn(hour_angle() * harmonic)
        for trig_fn in (sin, cos)
        for harmonic in (1, 2)
    }


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights by feature name. A `binary` model predicts probabilities."""

    intercept: float
    weights: Mapping[str, float]
    binary: bool

    def predict(self) -> Column:
        """Return the prediction as a native column expression over the features."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        score = sum(terms, lit(self.intercept))
        return 1 / (1 + exp(-score)) if self.binary else score


def fit_linear(train_df: DataFrame, features: list[str], binary: bool) -> LinearModel:
    """Fit a ridge or logistic regression on `label`.

    Each iteration returns only one small matrix per task. With no training rows, the model predicts
    0, or a probability of 0.5 if `binary`.
    """
    if train_df.isEmpty():
        return LinearModel(0.0, {}, binary)
    estimator = GeneralizedLinearRegression(
        family="binomial" if binary else "gaussian", regParam=_RIDGE_PENALTY, tol=0.01
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*features)))
    )
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return LinearModel(model.intercept, weights, binary)


def predict_latest_year(
    history: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    passthrough_cols: Mapping[str, Column],
    lead_hours: int = 0,
    binary: bool = False,
) -> DataFrame:
    """Train on the earlier years and return the latest year's rows with a `prediction`.

    The label may look `lead_hours` ahead, so that many hours before the latest year are excluded
    from training to prevent leakage. Missing features are imputed with 0. The result also includes
    `label` and `passthrough_cols`.
    """

    def impute_and_clip(feature: Column) -> Column:
        imputed = nanvl(coalesce(feature.cast("double"), lit(0.0)), lit(0.0))
        return least(greatest(imputed, lit(-_FEATURE_LIMIT)), lit(_FEATURE_LIMIT))

    columns = {name: impute_and_clip(feature) for name, feature in features.items()}
    columns |= {"label": label.cast("double"), **passthrough_cols}
    aliased_cols = (column.alias(name) for name, column in columns.items())
    examples = materialize(
        history.select("station_code", "epoch_hour", *aliased_cols), "cases"
    )

    def year_at_offset(hours: int) -> Column:
        return year(epoch_hour_to_date(col("epoch_hour") + hours))

    latest_year = lit(examples.agg(F.max(year_at_offset(0))).first()[0])
    is_training_row = (year_at_offset(lead_hours) < latest_year) & (
        F.abs("label") < float("inf")
    )
    model = fit_linear(examples.filter(is_training_row), list(features), binary)
    return examples.filter(year_at_offset(0) == latest_year).withColumn(
        "prediction", model.predict()
    )
