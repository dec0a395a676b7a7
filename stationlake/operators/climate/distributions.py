"""Quantiles and pairwise correlations of the weather measures."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    inline,
    lit,
    map_from_arrays,
    nullif,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from stationlake.operators.silver.star import Star
from stationlake.schemas import MISSING_CODE

_QUANTILE_MEASURES = ("temperature", "humidity", "wind_speed", "rainfall_hourly")
_PERCENTS = (1, 5, 50, 95, 99)
# A quantile's rank error is at most the value count divided by this accuracy.
_QUANTILE_ACCURACY = 4000

_CORRELATION_MEASURES = (
    "dew_point",
    "humidity",
    "pressure",
    "rainfall_hourly",
    "solar_radiation",
    "temperature",
    "wind_speed",
)


def estimate_quantiles(star: Star) -> DataFrame:
    """Estimate five quantiles of the main measures per state, using sketches merged across tasks."""
    probabilities = [percent / 100 for percent in _PERCENTS]
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for name in _QUANTILE_MEASURES
    ]
    quantiles_by_percent = map_from_arrays(lit(list(_PERCENTS)), "quantiles")
    return (
        star.with_location(star.fact)
        .groupBy("region", "state")
        .agg(array(*summaries).alias("summaries"))
        .select("region", "state", inline("summaries"))
        .select("*", explode(quantiles_by_percent).alias("percent", "quantile_value"))
        .select(
            "region", "state", "measure", "percent", "value_count", "quantile_value"
        )
    )


def _compute_pairwise_moments(star: Star) -> DataFrame:
    """Compute the moments of every pair of measures, per region and null pattern.

    Within a null pattern all pairs cover the same rows, so each measure's mean, variance and range
    are computed once instead of once per pair.
    """
    cleaned_cols = {
        name: nullif(col(name), lit(MISSING_CODE)) for name in _CORRELATION_MEASURES
    }
    null_bitmask = sum(
        col(name).isNull().cast("int") * 2**bit
        for bit, name in enumerate(_CORRELATION_MEASURES)
    )

    def summarize_measure(name: str) -> Column:
        return struct(
            avg(name).alias("mean"),
            var_pop(name).alias("variance"),
            F.min(name).alias("low"),
            F.max(name).alias("high"),
        )

    pairs = [
        struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            col(a).alias("a"),
            col(b).alias("b"),
            col(f"{a}_{b}").alias("covariance"),
        )
        for a, b in combinations(_CORRELATION_MEASURES, 2)
    ]
    return (
        star.with_location(star.fact.withColumns(cleaned_cols))
        .groupBy("region", null_bitmask)
        .agg(
            count("*").alias("rows"),
            *(summarize_measure(name).alias(name) for name in _CORRELATION_MEASURES),
            *(
                covar_pop(a, b).alias(f"{a}_{b}")
                for a, b in combinations(_CORRELATION_MEASURES, 2)
            ),
        )
        .select("region", "rows", inline(array(*pairs)))
    )


def correlate_measures(star: Star) -> DataFrame:
    """Compute the Pearson correlation per region and measure pair, over rows that have both.

    Moments from each null pattern are combined around the pooled means to avoid losing precision.
    """
    pair_keys = ("region", "measure_a", "measure_b")
    has_both = col("covariance").isNotNull()
    row_count = when(has_both, col("rows"))

    def offset_from_pooled_mean(side: str) -> Column:
        group_mean = col(f"{side}.mean")
        pair_window = Window.partitionBy(*pair_keys)
        return group_mean - F.sum(row_count * group_mean).over(pair_window) / F.sum(
            row_count
        ).over(pair_window)

    def sum_of_squares(side: str) -> Column:
        """Return the sum of squared deviations of one measure, or null if it is constant."""
        low, high = (
            when(has_both, col(f"{side}.{bound}")) for bound in ("low", "high")
        )
        total = F.sum(row_count * (col(f"{side}.variance") + col(f"{side}_off") ** 2))
        return when(F.min(low) < F.max(high), total)

    sum_of_products = F.sum(
        row_count * (col("covariance") + col("a_off") * col("b_off"))
    )
    correlation = try_divide(
        sum_of_products, sqrt(sum_of_squares("a") * sum_of_squares("b"))
    )
    return (
        _compute_pairwise_moments(star)
        .withColumns(
            {
                "a_off": offset_from_pooled_mean("a"),
                "b_off": offset_from_pooled_mean("b"),
            }
        )
        .groupBy(*pair_keys)
        .agg(
            coalesce(F.sum(row_count), lit(0)).alias("pairs"),
            F.round(correlation, 9).alias("correlation"),
        )
    )
