"""Decomposable aggregates that give the same result in one-phase and two-phase aggregation.

Spark cannot push an aggregation below a join on its own. Each aggregate here defines how to merge
its partial results, which lets `joins.aggregate_by_location` pre-aggregate before joining.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, struct

from stationlake.functions.exact import from_total, sum_totals, sum_values


class Figure(NamedTuple):
    """Two-phase aggregate: `partial` aggregates rows, `merge` combines, `finish` finalizes."""

    partial: Column
    merge: Callable[[Column], Column]
    finish: Callable[[Column], Column] = lambda merged: merged


def count_rows() -> Figure:
    """Count all rows."""
    return Figure(F.count("*"), F.sum)


def count_non_null(value: Column | str) -> Figure:
    """Count the non-null values."""
    return Figure(F.count(value), F.sum)


def count_where(condition: Column) -> Figure:
    """Count the rows where `condition` is true."""
    return Figure(count_if(condition), F.sum)


def lowest(value: Column | str) -> Figure:
    """Compute the minimum non-null value."""
    return Figure(F.min(value), F.min)


def highest(value: Column | str) -> Figure:
    """Compute the maximum non-null value."""
    return Figure(F.max(value), F.max)


def exact_sum(value: Column | str) -> Figure:
    """Sum the non-null values into a total struct (see `functions.exact`)."""
    return Figure(sum_values(value), sum_totals)


def mean(value: Column | str) -> Figure:
    """Compute the order-independent mean of the non-null values, or null if there are none."""

    def make_buffer(total: Column, count: Column) -> Column:
        return struct(total.alias("units"), count.alias("count"))

    return Figure(
        make_buffer(sum_values(value), F.count(value)),
        lambda partial: make_buffer(
            sum_totals(partial["units"]), F.sum(partial["count"])
        ),
        lambda merged: from_total(merged["units"], merged["count"]),
    )


def fraction_where(condition: Column) -> Figure:
    """Compute the fraction of rows where `condition` is true, ignoring rows where it is null."""
    return mean(condition.cast("double"))
