"""Numeric expressions and aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    sqrt,
    try_divide,
    try_mod,
    when,
)

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return nanvl(value, lit(None).cast("double"))


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(value > 0, value)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to an inclusive range. The value must not be null."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or zero if there are no non-null values."""
    return null_to_zero(F.sum(value))


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    """Floor-divide two non-negative integer-valued decimals; return null if the divisor is zero."""
    return try_divide(dividend - try_mod(dividend, divisor), divisor).cast("double")


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count` for integers, rounded half away from zero to two decimal places.

    Integer arithmetic correctly rounds ties such as 41/40, which a double cannot represent exactly.
    """
    hundredths = call_function("div", 200 * F.abs(total) + count, 2 * count)
    return when(total < 0, -hundredths).otherwise(hundredths) / 100


def rounded_stddev(value: Column) -> Column:
    """Aggregate function: return the sample standard deviation of integers.

    The result is rounded half up to two decimal places. It is derived from exact sums, so the
    partition merge order cannot move a value across a rounding boundary and change a ranking.
    """
    long_value = value.cast("bigint")
    count = F.count(value).cast(_INTEGER_DECIMAL_TYPE)
    total = F.sum(long_value).cast(_INTEGER_DECIMAL_TYPE)
    sum_squares = F.sum((long_value * long_value).cast(_INTEGER_DECIMAL_TYPE))
    scaled_variance = _floor_divide(
        (count * sum_squares - total * total) * 200**2, count * (count - 1)
    )
    half_hundredths = floor(sqrt(scaled_variance))
    return floor((half_hundredths + 1) / 2) / 100
