"""Top-k selection and ranking of low-cardinality keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from casetrends.workspace import materialize

LEADERBOARD_SIZE = 15


def top_k(
    df: DataFrame, metric: str, tie_break: str, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the ``k`` rows with the largest non-null ``metric``, with a 1-based ``rank``.

    Each task keeps only its local top ``k``, which avoids a full sort.
    """
    order = [desc(metric), tie_break]
    top_df = df.filter(col(metric).isNotNull()).orderBy(*order).limit(k)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    metric: str,
    tie_break: str,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the :func:`top_k` rows of each group.

    Spark also applies the rank limit before the shuffle, so even a skewed group shuffles at most
    ``k`` rows per input partition.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc(metric), tie_break)
    ranked = df.filter(col(metric).isNotNull()).withColumn(
        "rank", row_number().over(window)
    )
    return ranked.filter(col("rank") <= k)


def with_country_position(df: DataFrame, order: Column) -> DataFrame:
    """Add ``country_position``, the 1-based index of each distinct country sorted by ``order``.

    Only the distinct names are sorted globally. The input is materialized once and joined to them.
    """
    df = materialize(df)
    position = row_number().over(Window.orderBy(order))
    countries = df.select("country").distinct().withColumn("country_position", position)
    return df.join(countries, "country")
