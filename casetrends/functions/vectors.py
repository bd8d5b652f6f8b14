"""Arithmetic on numeric arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, greatest, least, lit, sqrt, zip_with


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two arrays of equal length."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def middle_of(first: Column, second: Column, third: Column) -> Column:
    """Return the median of three non-null values."""
    return greatest(least(first, second), least(greatest(first, second), third))
