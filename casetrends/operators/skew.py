"""Detect hot keys and mitigate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

SAMPLE_FRACTION = 0.001
# A key with fewer rows than this cannot cause a straggler task, whatever its share of the table.
MIN_HOT_ROWS = 10_000


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate whether any key exceeds both ``MIN_HOT_ROWS`` and half an average shuffle partition.

    Triggers a job that reads only the key columns and counts a sample. Callers use it to choose
    between two equivalent plans, so it never affects results.
    """
    counts = df.sample(SAMPLE_FRACTION, seed=0).groupBy(xxhash64(*keys)).count()
    largest, total = counts.selectExpr("max(count)", "sum(count)").first()
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return total is not None and largest > max(
        MIN_HOT_ROWS * SAMPLE_FRACTION, total / n_tasks / 2
    )


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching rows with a hot key, as defined by :func:`has_hot_key`.

    Triggers a job over a sample of the keys. There are at most twice as many hot keys as tasks.
    """
    key_hash = xxhash64(*keys)
    counts = df.sample(SAMPLE_FRACTION, seed=0).groupBy(key_hash.alias("key")).count()
    return key_hash.isin(_find_hot_keys(counts, MIN_HOT_ROWS * SAMPLE_FRACTION))


def hot_key_condition_from_counts(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> Column:
    """Like :func:`hot_key_condition`, but use the row counts in ``count_col`` to avoid a scan."""
    key_hash = xxhash64(*keys)
    counts = df.groupBy(key_hash.alias("key")).agg(F.sum(count_col).alias("count"))
    return key_hash.isin(_find_hot_keys(counts, MIN_HOT_ROWS))


def join_skewed(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup aggregated by the join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, so the lookup is
    rebalanced. This also gives Spark the lookup's actual size, so a small one is broadcast
    instead.
    """
    return df.join(lookup.hint("rebalance"), join_key)


def ensure_parallelism(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition a scan that has far fewer partitions than there are cores.

    Use before expensive per-row work. Large tables have enough partitions and are left unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *cols) if df.rdd.getNumPartitions() * 2 < cores else df


def _find_hot_keys(counts: DataFrame, min_count: float) -> list[int]:
    """Return keys whose ``count`` exceeds ``min_count`` and half an average shuffle partition."""
    n_tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = counts.select(F.sum("count") / n_tasks / 2).scalar()
    hot_keys = counts.filter(col("count") > greatest(lit(min_count), skew_threshold))
    return [row.key for row in hot_keys.collect()]
