"""Numeric expressions that return null or false for invalid input instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A *[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
_FIXED_POINT_SCALE = 1e6


def is_missing(number: Column) -> Column:
    """Return whether a number is null or NaN."""
    return number.isNull() | F.isnan(number)


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite. Spark treats NaN as greater than infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    return F.when(is_finite(number), number)


def positive_or_null(number: Column) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    return F.when((number > 0) & is_finite(number), number)


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to the range [low, high], preserving nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign, point and exponent; null for non-numeric text and decimal commas."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", number, F.lit(divisor)) - (number % divisor < 0).cast(
        "int"
    )


def deterministic_sum(number: Column) -> Column:
    """Sum small numbers in fixed point with six decimals. Unlike a sum of doubles, it is independent of row order."""
    return F.sum(F.floor(number * _FIXED_POINT_SCALE + 0.5)) / _FIXED_POINT_SCALE
