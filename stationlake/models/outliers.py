"""Per-station multivariate outlier detection on temperature, humidity and wind speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    stddev_samp,
    try_divide,
    when,
)

from stationlake.joins import lookup
from stationlake.operators.silver.star import Star
from stationlake.sources.scratch import materialize

_MEASURES = ("temperature", "humidity", "wind_speed")
# Cyclic permutations: each measure followed by the other two.
_ROTATIONS = [_MEASURES[shift:] + _MEASURES[:shift] for shift in range(3)]
_MIN_DETERMINANT = 1e-6


def _fit_station_stats(observations: DataFrame, min_observations: int) -> DataFrame:
    """Compute means, standard deviations and correlations of stations with invertible covariance.

    `without_<measure>` is the correlation between the other two measures.
    """

    def stddev_or_null(name: str) -> Column:
        return when(F.min(name) < F.max(name), stddev_samp(name))

    agg_exprs = [count("*").alias("observations")]
    for name, b, c in _ROTATIONS:
        agg_exprs += [
            avg(name).alias(f"mean_{name}"),
            stddev_or_null(name).alias(f"deviation_{name}"),
            try_divide(covar_samp(b, c), stddev_or_null(b) * stddev_or_null(c)).alias(
                f"without_{name}"
            ),
        ]
    p, q, r = (col(f"without_{name}") for name in _MEASURES)
    return (
        observations.groupBy("station_code")
        .agg(*agg_exprs)
        .withColumn("determinant", 1 + 2 * p * q * r - p * p - q * q - r * r)
        .filter(col("observations") >= min_observations)
        .filter(col("determinant").between(_MIN_DETERMINANT, 2))
    )


def _squared_mahalanobis() -> Column:
    """Return the squared Mahalanobis distance, inverting the 3 x 3 correlation matrix by cofactors."""
    z = {
        name: (col(name) - col(f"mean_{name}")) / col(f"deviation_{name}")
        for name in _MEASURES
    }
    r = {name: col(f"without_{name}") for name in _MEASURES}
    terms = (
        (1 - r[a] * r[a]) * z[a] * z[a] + 2 * (r[b] * r[c] - r[a]) * z[b] * z[c]
        for a, b, c in _ROTATIONS
    )
    return sum(terms) / col("determinant")


def find_outliers(
    star: Star, threshold: float = 16.27, min_observations: int = 30
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance from the station mean exceeds `threshold`.

    The default flags 0.1% of normally distributed readings. Station statistics are joined to the
    location dimension first, so scoring needs only one join against the fact table.
    """
    readings_with_wind = star.fact.filter(col("wind_speed").isNotNull())
    station_stats = _fit_station_stats(
        star.with_location(readings_with_wind), min_observations
    )
    location_stats = materialize(
        star.locations.join(station_stats, "station_code"), "fits"
    )
    return (
        lookup(
            readings_with_wind,
            location_stats,
            "location_key",
            "inner",
            spread_by="fact_key",
        )
        .withColumn("score", _squared_mahalanobis())
        .filter(col("score") > threshold)
        .select("station_code", "fact_key", "source_file", *_MEASURES, "score")
    )
