"""Cluster stations into climate zones by their observed weather."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    lit,
    stddev_pop,
    when,
)

from stationlake.functions.aggregates import mean, fraction_where
from stationlake.operators.silver.star import Star
from stationlake.sources.scratch import materialize

_FEATURES = ("avg_temp", "avg_humidity", "rain_share")
_MAX_ATTEMPTS = 20


def _compute_feature_scales(stations: DataFrame) -> dict[str, float]:
    """Return the standard deviation of each non-constant feature."""
    stddevs = stations.agg(
        *(
            when(F.min(name) < F.max(name), stddev_pop(name)).alias(name)
            for name in _FEATURES
        )
    )
    return {name: stddev for name, stddev in stddevs.first().asDict().items() if stddev}


def _fit_centroids(
    stations: DataFrame, scales: dict[str, float], num_zones: int
) -> list[tuple]:
    """Run k-means to convergence and return the centroids in the features' original units."""
    distinct_df = stations.select(*scales).distinct()
    first_rows = distinct_df.head(num_zones + 1)
    if len(first_rows) <= num_zones:
        return [tuple(row) for row in first_rows]
    points = stations.groupBy(*scales).count()
    scaled = array_to_vector(
        array(*(col(name) / scale for name, scale in scales.items()))
    )
    # A poor initialization can leave a cluster empty, so retry with a different seed.
    for seed in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_zones, weightCol="count", seed=seed, tol=1e-9, maxIter=1000
        )
        model = kmeans.fit(points.withColumn("features", scaled))
        if sum(size > 0 for size in model.summary.clusterSizes) == num_zones:
            scale_factors = list(scales.values())
            return [
                tuple((centroid * scale_factors).tolist())
                for centroid in model.clusterCenters()
            ]
    raise RuntimeError(f"k-means left a zone empty in all {_MAX_ATTEMPTS} attempts")


def assign_zones(star: Star, num_zones: int = 5) -> DataFrame:
    """Return the features and zone of each station with rainfall data. Zone 1 is the coolest."""
    features = star.summarize(
        star.fact,
        ["station_code"],
        avg_temp=mean("temperature"),
        avg_humidity=mean("humidity"),
        rain_share=fraction_where(col("rainfall_hourly") > 0),
    )
    stations = materialize(features.dropna(subset="rain_share"), "climates")
    scales = _compute_feature_scales(stations)
    if not scales:
        return stations.withColumn("zone", lit(1))
    distances = array(
        *(
            sum(
                ((col(name) - value) / scales[name]) ** 2
                for name, value in zip(scales, centroid, strict=True)
            )
            for centroid in sorted(_fit_centroids(stations, scales, num_zones))
        )
    )
    nearest_zone = array_position(distances, array_min(distances))
    return stations.withColumn("zone", nearest_zone.cast("int"))
