"""Fixed-point sums and rounding with decimal accuracy at close to double-precision speed.

Readings are decimals such as 14.175, which binary floats can only approximate. A floating-point sum
depends on the order of addition, and a mean that is an exact tie may round either way. This module
first scales values to fixed-point *units* (millionths), because integer addition is exact.

A double can hold values up to nine billion exactly in units, which is enough when a time period
bounds the number of values. Sums that grow with the data use a *total* struct: `whole` holds the
units as a decimal, and `rest` holds a floating-point sum of the values that are too large or have
more than six decimal places. None of these expressions raises an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    rint,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

FIXED_POINT_SCALE = 1_000_000.0

_UNITS_TYPE = DecimalType(38, 0)
TOTAL_TYPE = StructType(
    [StructField("whole", _UNITS_TYPE), StructField("rest", DoubleType())]
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_units(value: Column | str) -> Column:
    """Scale `value` to millionths. Values with at most six decimal places become whole numbers."""
    value = _to_column(value)
    scaled = value * FIXED_POINT_SCALE
    rounded = rint(scaled)
    return when(rounded / FIXED_POINT_SCALE == value, rounded).otherwise(scaled)


def from_units(units: Column, count: Column | int = 1) -> Column:
    """Convert `units` back to the original scale and divide by `count`; null if `count` is 0."""
    return try_divide(units, lit(count) * FIXED_POINT_SCALE)


def round_units(units: Column, decimals: int, count: Column | int = 1) -> Column:
    """Convert as in `from_units`, rounding half away from zero to `decimals` places.

    A single division moves the last retained digit to the ones place, so a tie is exactly n + 0.5.
    """
    scale_factor = 10.0**decimals
    return (
        F.round(try_divide(units, lit(count) * (FIXED_POINT_SCALE / scale_factor)))
        / scale_factor
    )


def _make_total(exact_units: Column, residual: Column) -> Column:
    return struct(exact_units.cast(_UNITS_TYPE).alias("whole"), residual.alias("rest"))


def sum_values(value: Column | str) -> Column:
    """Aggregate the non-null values into a total struct. `rest` is null if there are none.

    Integer and fractional parts are summed separately as primitive types, then combined into a
    decimal once per group.
    """
    value = _to_column(value)
    integer_part = rint(value)
    units = rint(value * FIXED_POINT_SCALE)
    is_exact = (units / FIXED_POINT_SCALE == value) & (F.abs(value) < 9e9)
    fraction_sum = F.sum(
        when(is_exact, units - integer_part * FIXED_POINT_SCALE)
        .otherwise(0.0)
        .cast("long")
    )
    integer_sum = F.sum(when(is_exact, integer_part).otherwise(0.0)).try_cast("long")
    exact_units = (
        integer_sum.cast("decimal(20, 0)") * int(FIXED_POINT_SCALE) + fraction_sum
    )
    return _make_total(
        exact_units, F.sum(when(is_exact, 0.0).otherwise(value * FIXED_POINT_SCALE))
    )


def sum_totals(total: Column | str) -> Column:
    """Aggregate total structs into a single total."""
    total = _to_column(total)
    return _make_total(F.sum(total["whole"]), F.sum(total["rest"]))


def shortfall(total: Column, value: Column, count: Column) -> Column:
    """Return `count * value - total` as a total. `value` must have at most six decimal places."""
    return _make_total(
        to_units(value).try_cast("decimal(17, 0)") * count - total["whole"],
        -total["rest"],
    )


def from_total(total: Column | str, count: Column | int = 1) -> Column:
    """Apply `from_units` to a total struct."""
    total = _to_column(total)
    return from_units(total["whole"] + total["rest"], count)


def round_total(total: Column | str, decimals: int, count: Column | int = 1) -> Column:
    """Round a total struct as in `round_units`, using integer arithmetic when `rest` is zero."""
    total = _to_column(total)
    exact_units = total["whole"]
    residual = total["rest"]
    divisor = lit(count).cast("decimal(20, 0)") * (
        int(FIXED_POINT_SCALE) // 10**decimals
    )
    quotient = call_function("div", 2 * F.abs(exact_units) + divisor, 2 * divisor)
    exact_result = when(exact_units < 0, -quotient).otherwise(quotient) / 10.0**decimals
    return when((residual == 0) & (divisor > 0), exact_result).otherwise(
        round_units(exact_units + residual, decimals, count)
    )
