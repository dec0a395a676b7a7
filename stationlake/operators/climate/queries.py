"""Climate statistics computed from a dataset's silver star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.climate import distributions, normals
from stationlake.operators.silver.star import Star


def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return climate metrics with all subtotals, from the whole network to state and season."""
    return normals.roll_up_climate(Star.from_dataset(spark, data_dir))


def condition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather conditions by frequency for each state and season."""
    return normals.rank_conditions(Star.from_dataset(spark, data_dir))


def monthly_normal_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly temperature with its normal and the same month a year earlier."""
    return normals.compare_with_normal(Star.from_dataset(spark, data_dir))


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour-of-day weather profile for each state and season."""
    return normals.compute_diurnal_profile(Star.from_dataset(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the seven main measures per region."""
    return distributions.correlate_measures(Star.from_dataset(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the main measures per state, to set thresholds."""
    return distributions.estimate_quantiles(Star.from_dataset(spark, data_dir))
