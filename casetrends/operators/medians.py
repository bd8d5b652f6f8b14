"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log1p, signum

from casetrends.workspace import broadcast_if_small, materialize

# Each bucket is about 13% wide, so 700 buckets cover all 64-bit values. A task sees only part of
# each group, so much finer buckets would make partial aggregation ineffective.
_BUCKETS_PER_LOG_UNIT = 8

# True if the sorted positions ``below + 1`` to ``below + n`` include a median position of the group.
_CONTAINS_MEDIAN = "below < n_values div 2 + 1 AND below + n >= (n_values + 1) div 2"


def exact_min_median_max(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``n_values``, ``least``, ``median`` and ``greatest`` of ``value_col`` per group.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This
    uses a coarse histogram to find the buckets containing the first, middle and last positions,
    and sorts only the distinct values in those buckets. Group keys and values must not be null.
    """
    values_df = materialize(df.select(*group_cols, col(value_col).alias("value")))
    values_df = values_df.withColumn("band", _log_bucket(col("value")))

    group_window = Window.partitionBy(*group_cols)
    target_buckets_df = materialize(
        values_df.groupBy(*group_cols, "band")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "below": F.sum("n").over(group_window.orderBy("band")) - col("n"),
                "n_values": F.sum("n").over(group_window),
            }
        )
        .filter(f"below = 0 OR ({_CONTAINS_MEDIAN}) OR below + n = n_values")
        .drop("n")
    )

    bucket_window = Window.partitionBy(*group_cols, "band").orderBy("value")
    return (
        values_df.join(broadcast_if_small(target_buckets_df), [*group_cols, "band"])
        .groupBy(*group_cols, "n_values", "band", "below", "value")
        .agg(count("*").alias("n"))
        .withColumn("below", col("below") + F.sum("n").over(bucket_window) - col("n"))
        .groupBy(*group_cols, "n_values")
        .agg(
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            expr(f"avg(value) FILTER (WHERE {_CONTAINS_MEDIAN})").alias("median"),
        )
    )


def _log_bucket(value: Column) -> Column:
    """Return a logarithmic bucket index that is non-decreasing in ``value``."""
    return floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )
