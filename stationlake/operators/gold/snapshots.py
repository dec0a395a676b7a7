"""The gold snapshots: monthly climate, daily risk and yearly extreme events.

Each is finished from additive totals at its own grain or any finer one. So one pass over the fact
can feed all three, and the totals of a new load can be added to stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from stationlake import schemas
from stationlake.functions import labels
from stationlake.functions.aggregates import Figure, count_rows, count_where, exact_sum
from stationlake.functions.exact import (
    TOTAL_TYPE,
    round_total,
    shortfall,
    sum_totals,
    sum_values,
)
from stationlake.operators.silver.star import Star
from stationlake.schemas import BIGINT

STATE_MONTH_KEY = ("region", "state", "month", "year")
STATE_YEAR_KEY = ("year", "region", "state")
RISK_KEY = ("day", "month", "year", "region", "state", "alert_type")
TOTAL_COLUMNS = dict(
    readings=BIGINT, temp_units=TOTAL_TYPE, rain_units=TOTAL_TYPE, rainy_readings=BIGINT
)


def climate_metrics() -> dict[str, Figure]:
    """How the additive `TOTALS` behind the snapshots are taken from readings."""
    return {
        "readings": count_rows(),
        "temp_units": exact_sum("temperature"),
        "rain_units": exact_sum("rainfall_hourly"),
        "rainy_readings": count_where(col("rainfall_hourly") > 0),
    }


def sum_metric_exprs() -> list[Column]:
    """Aggregates that add up rows of totals."""
    return [
        (sum_totals if kind is TOTAL_TYPE else F.sum)(name).alias(name)
        for name, kind in TOTAL_COLUMNS.items()
    ]


def compute_monthly_totals(star: Star) -> DataFrame:
    """Totals per state and month: all that `monthly_climate` needs."""
    dated = star.with_date(star.fact, "left")
    return star.summarize(dated, STATE_MONTH_KEY, how="left", **climate_metrics())


def compute_daily_totals(star: Star) -> DataFrame:
    """Totals per state, day and alert, from which every snapshot can be finished."""
    labelled = star.with_alert(star.with_date(star.fact, "left"), "left")
    return star.summarize(
        labelled, [*RISK_KEY, "severity"], how="left", **climate_metrics()
    )


def with_climate_columns(months: DataFrame) -> DataFrame:
    """Add the published climate columns to totals that have one row per state and month."""
    # Summing every figure makes the subquery's plan equal the outer one, whose shuffle it reuses.
    overall = months.agg(struct(*sum_metric_exprs())).scalar()
    published = months.withColumns(
        {
            "avg_temp_monthly": round_total("temp_units", 1, col("readings")),
            "total_rainfall_monthly": round_total("rain_units", 1),
            "rainy_days_count": col("rainy_readings"),
            "overall": overall,
        }
    )
    readings = col("overall.readings")
    excess = shortfall(col("overall.temp_units"), col("avg_temp_monthly"), readings)
    return published.withColumn("temp_anomaly", round_total(excess, 3, readings)).drop(
        "overall"
    )


def build_monthly_climate(totals: DataFrame) -> DataFrame:
    """Mean temperature, rain, and the anomaly against the mean of all readings, per state month.

    `rainy_days_count` counts rainy readings; `reports.count_rainy_days` counts calendar days.
    """
    months = totals.groupBy(*STATE_MONTH_KEY).agg(*sum_metric_exprs())
    return schemas.MONTHLY_CLIMATE.conform(with_climate_columns(months))


def build_regional_risk(totals: DataFrame) -> DataFrame:
    """Hours under each alert type per state and day, and those hours weighted by severity."""
    hours = F.sum(when(col("alert_type").isNotNull(), col("readings")).otherwise(0))
    risks = totals.groupBy(*RISK_KEY).agg(
        hours.alias("cumulative_alert_duration"),
        (hours * F.max(labels.severity_score(col("severity")))).alias(
            "risk_index_score"
        ),
    )
    return schemas.REGIONAL_RISK.conform(risks)


def build_extreme_yearly(totals: DataFrame) -> DataFrame:
    """Number, hours and mean severity of the one-hour extreme events per state and year."""
    events = F.sum("readings")
    scores = sum_values(labels.severity_score(col("severity")) * col("readings"))
    return (
        totals.filter(labels.is_alert())
        .groupBy(*STATE_YEAR_KEY)
        .agg(
            events.alias("extreme_event_count"),
            events.alias("total_event_duration"),
            round_total(scores, 2, events).alias("avg_severity"),
        )
    )
