"""Data quality rules for the silver star schema."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from stationlake.functions.labels import KNOWN_LABELS
from stationlake.joins import broadcast_if_small
from stationlake.operators.silver.star import Star
from stationlake.schemas import BIGINT, BOOLEAN, MEASURES, MISSING_CODE, TEXT, TableSpec

# Maps each rule name to a description of what it counts as violations.
RULES = {
    "empty_fact": "1 if the fact has no rows",
    "repeated_fact_key": "fact rows beyond the first of their key",
    "repeated_location_key": "location rows beyond the first of their key",
    "null_location_key": "fact rows without a location",
    "null_wind_speed": "fact rows without a wind speed",
    "orphan_date_time": "fact rows whose time key the dimension lacks",
    "orphan_location": "fact rows whose location key the dimension lacks",
    "orphan_condition": "fact rows whose condition key the dimension lacks",
    "orphan_alert": "fact rows whose alert key the dimension lacks",
    "missing_code": "fact rows that still hold the loggers' missing code in a measure",
    "min_above_max": "fact rows whose minimum temperature is above their maximum",
    "unknown_label": "condition and alert rows with a label that no rule gives",
}
DEFAULT_BLOCKING = ("empty_fact", "unknown_label")

RULE_REPORT = TableSpec(
    "rule_report", dict(rule=TEXT, violations=BIGINT, passed=BOOLEAN, blocking=BOOLEAN)
)


def _count_violations(rows: DataFrame, **count_exprs: Column) -> DataFrame:
    """Compute whole-table aggregates and return one (rule, violations) row for each."""
    totals_df = rows.agg(
        *(
            coalesce(expr.cast("bigint"), lit(0)).alias(rule)
            for rule, expr in count_exprs.items()
        )
    )
    return totals_df.unpivot([], list(count_exprs), "rule", "violations")


def _duplicate_count(key: str) -> Column:
    return count("*") - count_distinct(key)


def _with_dimension_match(
    rows: DataFrame, dim_df: DataFrame, dim_name: str
) -> DataFrame:
    """Add a `known_<dim_name>` flag that is null when the row's key is not in the dimension."""
    join_key = f"{dim_name}_key"
    dim_keys_df = broadcast_if_small(dim_df).select(join_key).distinct()
    return rows.join(
        dim_keys_df.withColumn(f"known_{dim_name}", lit(True)), join_key, "left"
    )


def _is_orphan(dim_name: str) -> Column:
    return col(f"{dim_name}_key").isNotNull() & col(f"known_{dim_name}").isNull()


def _check_row_rules(star: Star) -> DataFrame:
    """Evaluate all row-level fact rules in one pass, pre-aggregating before the location join."""
    small_dims = {
        "date_time": star.date_times,
        "condition": star.conditions,
        "alert": star.alerts,
    }
    fact_df = star.fact
    for name, dim_df in small_dims.items():
        fact_df = _with_dimension_match(fact_df, dim_df, name)
    min_temp = col("temperature_min")
    max_temp = col("temperature_max")
    violations = {
        "null_location_key": col("location_key").isNull(),
        "null_wind_speed": col("wind_speed").isNull(),
        "missing_code": reduce(or_, (col(name) == MISSING_CODE for name in MEASURES)),
        "min_above_max": (min_temp > max_temp)
        & (min_temp != MISSING_CODE)
        & (max_temp != MISSING_CODE),
        **{f"orphan_{name}": _is_orphan(name) for name in small_dims},
    }
    per_location_df = fact_df.groupBy("location_key").agg(
        count("*").alias("rows"),
        *(count_if(expr).alias(rule) for rule, expr in violations.items()),
    )
    return _count_violations(
        _with_dimension_match(per_location_df, star.locations, "location"),
        empty_fact=count("*") == 0,
        orphan_location=F.sum(when(_is_orphan("location"), col("rows"))),
        **{rule: F.sum(rule) for rule in violations},
    )


def _check_known_labels(dim_df: DataFrame) -> DataFrame:
    predicates = (
        col(name).isin(*KNOWN_LABELS[name])
        for name in dim_df.columns
        if name in KNOWN_LABELS
    )
    return dim_df.select(reduce(and_, predicates).eqNullSafe(True).alias("known"))


def check_rules(star: Star, blocking: Collection[str] = DEFAULT_BLOCKING) -> DataFrame:
    """Return one row per rule in `RULES` with its violation count and whether it is blocking."""
    if unknown_rules := sorted(set(blocking) - set(RULES)):
        raise ValueError(f"no such rules: {', '.join(unknown_rules)}")
    labels_df = _check_known_labels(star.conditions).union(
        _check_known_labels(star.alerts)
    )
    result_dfs = [
        _check_row_rules(star),
        _count_violations(star.fact, repeated_fact_key=_duplicate_count("fact_key")),
        _count_violations(
            star.locations, repeated_location_key=_duplicate_count("location_key")
        ),
        _count_violations(labels_df, unknown_label=count_if(~col("known"))),
    ]
    return reduce(DataFrame.union, result_dfs).withColumns(
        {"passed": col("violations") == 0, "blocking": col("rule").isin(list(blocking))}
    )
