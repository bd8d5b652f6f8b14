"""A two-level index from URL keys to captures.

The entries, ``KEY JSON`` lines, are sorted across all shards and stored in gzip blocks. Each shard
ends with a sparse index holding the first key and byte range of each of its blocks. A lookup finds
its shards and then its blocks by binary search, and reads only those byte ranges.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode

from casetrends.llm.frames import batches_by_key
from casetrends.llm.warc_records import GzipMemberReader, GzipMemberWriter
from casetrends.sources.folders import Folder

BLOCK_ENTRIES = 1000
_SHARD_SCHEMA = (
    "first_key string, last_key string, file string, offset bigint, length bigint"
)


def write_index(
    entries: DataFrame, folder: str, block_entries: int = BLOCK_ENTRIES
) -> None:
    """Write an index to a new folder from rows of whitespace-free ``key`` and one-line ``value``.

    Shards are range-partitioned by key and value, so a hot key's captures span several shards.
    """
    uri = Folder(entries.sparkSession, folder).uri()

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        block = list(islice(rows, block_entries))
        if not block:
            return
        with GzipMemberWriter(uri, ".cdxj.gz") as writer:
            block_index = []
            while block:
                lines = "".join(f"{row['key']} {row['value']}\n" for row in block)
                block_index.append(
                    [block[0]["key"], *writer.append(lines.encode())[1:]]
                )
                last_key, block = block[-1]["key"], list(islice(rows, block_entries))
            metadata = (
                block_index[0][0],
                last_key,
                *writer.append(json.dumps(block_index).encode()),
            )
        names = ["first_key", "last_key", "file", "offset", "length"]
        yield pa.record_batch([[value] for value in metadata], names)

    sorted_entries = entries.repartitionByRange("key", "value").sortWithinPartitions(
        "key", "value"
    )
    sorted_entries.mapInArrow(write_shard, _SHARD_SCHEMA).write.parquet(
        f"{folder}/shards"
    )


def search_index(ranges: DataFrame, folder: str) -> DataFrame:
    """For each range, return the ``value`` of every entry with ``low <= key <= high``.

    Only the shard metadata is broadcast: one row for each task that wrote the index.
    """
    spark = ranges.sparkSession
    uri = Folder(spark, folder).uri()
    shard_rows = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect()
    shards = spark.sparkContext.broadcast(sorted(map(tuple, shard_rows)))

    def find_overlapping_shards(lows: pa.Array, highs: pa.Array) -> pa.Array:
        shard_ranges = [
            range(
                bisect_left(shards.value, low, key=lambda shard: shard[1]),
                bisect_right(shards.value, high, key=lambda shard: shard[0]),
            )
            for low, high in zip(lows.to_pylist(), highs.to_pylist(), strict=True)
        ]
        return pa.array(map(list, shard_ranges), pa.list_(pa.int32()))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with GzipMemberReader(uri) as reader:
            for shard, shard_batches in batches_by_key(batches, "shard"):
                key_ranges = (
                    (row["low"], row["high"])
                    for batch in shard_batches
                    for row in batch.to_pylist()
                )
                values = search_shard(reader, shards.value[shard][2:], key_ranges)
                while chunk := list(islice(values, BLOCK_ENTRIES)):
                    yield pa.record_batch({"value": chunk})

    shard_ids = arrow_udf(find_overlapping_shards, "array<int>").asNondeterministic()(
        "low", "high"
    )
    return (
        ranges.select("low", "high", shard_ids.alias("shards"))
        .select("low", "high", explode("shards").alias("shard"))
        .repartitionById(max(len(shard_rows), 1), "shard")
        .sortWithinPartitions("shard", "low")
        .mapInArrow(search_partition, "value string")
    )


def search_shard(
    reader: GzipMemberReader,
    index_location: tuple[str, int, int],
    ranges: Iterable[tuple[str, str]],
) -> Iterator[str]:
    """Yield the values in each key range. For sorted, disjoint ranges, no block is read twice."""
    block_index = json.loads(reader.read(*index_location))
    first_keys = [key for key, _, _ in block_index]

    @lru_cache(maxsize=2)
    def read_block(block_id: int) -> tuple[tuple[str, ...], ...]:
        lines = (
            reader.read(index_location[0], *block_index[block_id][1:])
            .decode()
            .split("\n")[:-1]
        )
        return tuple(zip(*(line.split(" ", 1) for line in lines), strict=True))

    for low, high in ranges:
        first_block = max(bisect_left(first_keys, low) - 1, 0)
        for block_id in range(first_block, bisect_right(first_keys, high)):
            keys, values = read_block(block_id)
            yield from values[bisect_left(keys, low) : bisect_right(keys, high)]
