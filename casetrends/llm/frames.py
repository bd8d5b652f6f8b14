"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct, xxhash64

from casetrends.sources.tables import write_table
from casetrends.workspace import scratch_folder

T = TypeVar("T")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared scratch folder, so it survives executor loss."""
    return write_table(df, scratch_folder(df.sparkSession, label))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def document_key() -> Column:
    """Build a sortable key that identifies a document even if ``doc_id`` is null or duplicated.

    Null ids sort last. Rows with the same id and the same text are the same document.
    """
    doc_id = col("doc_id").cast("bigint")
    return struct(
        coalesce(doc_id, lit(2**63 - 1)).alias("id"),
        xxhash64(doc_id, col("text").cast("string")).alias("version"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup that was aggregated by the join key.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle, so the lookup is rebalanced.
    """
    return df.join(lookup.hint("rebalance"), keys, how)


def with_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], key: str, weight: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` in each group, ordered by ``key``.

    ``key`` must be spread over the 64-bit integer range. Its leading bits split each group into
    roughly one block per shuffle partition, and only the block totals go to a single partition.
    """
    bits = get_shuffle_partitions(df).bit_length()
    block_cols = [*group_cols, "_block"]
    blocked = df.withColumn("_block", shiftright(key, 64 - bits))

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    totals = blocked.groupBy(*block_cols).agg(F.sum(weight).alias("before"))
    block_offsets = totals.withColumn(
        "before", sum_preceding(col("before"), group_cols, "_block")
    )
    prefix_sum = col("before") + sum_preceding(weight, block_cols, key)
    return (
        blocked.join(block_offsets, block_cols)
        .withColumn("before", prefix_sum)
        .drop("_block")
    )


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[[Any], T], data: Any
) -> Callable[[], T]:
    """Broadcast ``data`` and return a getter for ``factory(data)``, built once per Python worker.

    ``data`` must be of bounded size and contain only built-in and NumPy types.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create


def batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group batches by an integer ``key`` column. The input must be sorted by that key."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield batch[start:end]

    return groupby(split_batches(), lambda batch: batch[key][0].as_py())
