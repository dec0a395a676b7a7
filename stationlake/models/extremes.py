"""Return levels of hourly rainfall from a Gumbel distribution fitted to monthly maxima."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    exp,
    lit,
    log,
    sequence,
    signum,
    sort_array,
    transform,
    when,
)

from stationlake.functions.aggregates import highest
from stationlake.operators.silver.star import Star

# Each bisection step gains one bit, and a double has 53 bits of precision.
_BISECTION_STEPS = 53


def _weight_sums(excesses: Column, scale: Column) -> tuple[Column, Column]:
    """Return sum(w) and sum(w * x) over an array of x, where w = exp(-x / scale)."""
    return (
        aggregate(excesses, lit(0.0), lambda acc, x: acc + exp(-x / scale)),
        aggregate(excesses, lit(0.0), lambda acc, x: acc + exp(-x / scale) * x),
    )


def _solve_mle_scale(excesses: Column, mean: Column) -> Column:
    """Solve the likelihood equation, scale = mean - sum(w * x) / sum(w), by bisection.

    For values expressed as excesses over their minimum, it has one root between 0 and their mean.
    """

    def bisect(scale: Column, step: Column) -> Column:
        weight_sum, weighted_sum = _weight_sums(excesses, scale)
        return scale - signum(scale - mean + weighted_sum / weight_sum) * mean / F.pow(
            2.0, step
        )

    return aggregate(sequence(lit(2), lit(_BISECTION_STEPS)), mean / 2, bisect)


def fit_return_levels(star: Star, years: int = 10) -> DataFrame:
    """Return each station's maximum-likelihood fit and the hourly rainfall expected once in `years`.

    A station has only twelve maxima a year, so they are collected into one array and fitted in a
    single pass.
    """
    monthly_maxima = star.summarize(
        star.with_date(star.fact.dropna(subset="rainfall_hourly")),
        ["station_code", "year", "month"],
        peak=highest("rainfall_hourly"),
    )
    stations = monthly_maxima.groupBy("station_code").agg(
        count("*").alias("months"),
        F.min("peak").alias("floor"),
        sort_array(collect_list("peak")).alias("peaks"),
    )
    excesses = col("excesses")
    mean = col("mean")
    scale = col("gumbel_scale")
    weight_sum, _ = _weight_sums(excesses, scale)
    location = col("floor") - scale * log(weight_sum / col("months"))
    reduced_variate = -math.log(-math.log1p(-1 / (12 * years)))
    return (
        stations.withColumn(
            "excesses", transform("peaks", lambda peak: peak - col("floor"))
        )
        .withColumn(
            "mean",
            aggregate(excesses, lit(0.0), lambda acc, x: acc + x) / col("months"),
        )
        .withColumn("gumbel_scale", when(mean > 0, _solve_mle_scale(excesses, mean)))
        .select("station_code", "months", location.alias("gumbel_location"), scale)
        .withColumn(f"level_{years}y", col("gumbel_location") + reduced_variate * scale)
    )
