"""Count ratios with consistent rounding and division-by-zero handling."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when


def divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null for 0/0 and signed infinity for other divisions by zero."""
    signed_infinity = when(numerator > 0, math.inf).when(numerator < 0, -math.inf)
    return when(denominator == 0, signed_infinity).otherwise(
        try_divide(numerator, denominator)
    )


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimal places by scaling, rounding half to even and scaling back.

    This matches NumPy and pandas bit for bit. Spark's ``bround`` uses the decimal representation
    of a value and occasionally rounds in the other direction.
    """
    scale = 10.0**digits
    return rint(value * scale) / scale if digits else rint(value)


def per_100(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded to two decimals; 0/0 is null."""
    return round_half_even(divide(part, whole) * 100, 2)


def rate_per_100(part: Column, whole: Column) -> Column:
    """Like :func:`per_100`, but return 0 instead of null, such as for 0/0."""
    return coalesce(per_100(part, whole), lit(0.0))


def per_million(count: Column, population: Column) -> Column:
    """Return ``count`` per million people as a whole-valued double; null if population is null."""
    return round_half_even(divide(count, population) * 1_000_000)
