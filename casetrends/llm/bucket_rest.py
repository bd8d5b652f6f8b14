"""Find the edges within MinHash buckets that comparing members with the hub alone misses.

Two members can be similar to each other even if neither is similar to the hub. An upper bound on
the overlap prunes nearly all such pairs: only shingles that occur in another component can count
towards a cross-component edge. The few remaining members are compared exactly, in bounded tiles.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from casetrends.llm.frames import skew_join, batches_by_key, store
from casetrends.workspace import broadcast_if_small

Counts = TypeVar("Counts", Column, np.ndarray)

TILE_SHINGLES = 2**19


def is_similar(overlap: Counts, size_sum: Counts, min_percent: int) -> Counts:
    """Check whether two sets' Jaccard similarity reaches ``min_percent``, using integer math."""
    return 100 * overlap >= min_percent * (size_sum - overlap)


def find_remaining_edges(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return pairs of components with similar members. Exhaustive for members sharing a bucket.

    ``members`` has ``bucket``, ``node`` and ``component``; ``shingle_sets`` has each node's
    ``shingles``.
    """
    unresolved = store(_filter_multi_component_groups(members, "bucket"), "undecided")
    candidates = _find_candidate_nodes(unresolved, shingle_sets, min_percent)
    tiles = _assign_tiles(
        _group_buckets_by_component(unresolved, candidates, min_percent)
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in batches_by_key(batches, "tile"):
            yield _find_tile_edges(pa.concat_batches(list(tile_batches)), min_percent)

    tile_rows = (
        tiles.join(candidates, "node").repartition("tile").sortWithinPartitions("tile")
    )
    return tile_rows.mapInArrow(compare_tiles, "left bigint, right bigint")


def _filter_multi_component_groups(df: DataFrame, key: str) -> DataFrame:
    groups = df.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("is_mixed")
    )
    return skew_join(df, groups.filter("is_mixed").select(key), key, "left_semi")


def _find_candidate_nodes(
    unresolved: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return nodes with enough cross-component shingles for an edge, with those ``shingles``."""
    unresolved_nodes = store(
        unresolved.select("node", "component").distinct(), "undecided-nodes"
    )
    nodes = shingle_sets.join(broadcast_if_small(unresolved_nodes), "node")
    size = F.size("shingles").cast("bigint").alias("size")
    shingles = nodes.select("node", "component", size, "shingles").select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    candidates = (
        _filter_multi_component_groups(shingles, "shingle")
        .groupBy("node", "component", "size")
        .agg(collect_list("shingle").alias("shingles"), count("*").alias("n_shared"))
        .filter(100 * col("n_shared") >= min_percent * col("size"))
    )
    return store(candidates, "contenders")


def _group_buckets_by_component(
    unresolved: DataFrame, candidates: DataFrame, min_percent: int
) -> DataFrame:
    """Group buckets by their largest component (``family``); flag members outside it ``is_probe``.

    Grouping avoids comparing the same cluster of duplicates again in every band.
    """
    members = unresolved.join(candidates.select("node", "size", "n_shared"), "node")
    min_sizes = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    could_match = is_similar(
        col("n_shared"), col("size") + col("smallest"), min_percent
    )
    members = store(
        skew_join(members, min_sizes, "bucket").filter(could_match),
        "contending-members",
    )
    bucket_groups = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max(struct("count", "component")).component, count("*"))
        .toDF("bucket", "family", "n_components")
        .filter("n_components > 1")
    )
    is_probe = (col("component") != col("family")).alias("is_probe")
    grouped = skew_join(members, bucket_groups, "bucket").select(
        "family", "node", "n_shared", is_probe
    )
    return store(grouped.distinct(), "families")


def _assign_tiles(group_members: DataFrame) -> DataFrame:
    """Partition each bucket group so that every probe-member pair falls in exactly one ``tile``."""
    grids = group_members.groupBy("family").agg(
        ceil(F.sum(expr("if(is_probe, n_shared, 0)")) / TILE_SHINGLES).alias("n_rows"),
        ceil(F.sum("n_shared") / TILE_SHINGLES).alias("n_columns"),
    )
    members = skew_join(group_members, grids, "family")

    def replicate(
        df: DataFrame, hashed_axis: str, replicated_axis: str, is_probe: bool
    ) -> DataFrame:
        replicated = df.withColumn(
            hashed_axis, pmod(xxhash64("node"), hashed_axis)
        ).withColumn(
            replicated_axis, explode(sequence(lit(0), col(replicated_axis) - 1))
        )
        tile = xxhash64("family", "n_rows", "n_columns").alias("tile")
        return replicated.select(tile, "node", lit(is_probe).alias("is_probe"))

    probes = replicate(members.filter("is_probe"), "n_rows", "n_columns", True)
    return probes.union(replicate(members, "n_columns", "n_rows", False))


def _find_tile_edges(tile: pa.RecordBatch, min_percent: int) -> pa.RecordBatch:
    """Compare each probe with every row in the tile and return the edges between components."""
    encoded = tile["shingles"].flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tile["shingles"].offsets.to_numpy()
    offsets = offsets - offsets[0]
    sizes = tile["size"].to_numpy()
    components = tile["component"].to_numpy()
    is_probe = tile["is_probe"].to_pylist()

    edges = set()
    probe_mask = np.zeros(len(encoded.dictionary), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets)):
        if is_probe[row]:
            probe_mask[codes[start:end]] = 1
            overlaps = np.add.reduceat(probe_mask.take(codes), offsets[:-1])
            probe_mask[codes[start:end]] = 0
            matched = set(
                components[is_similar(overlaps, sizes + sizes[row], min_percent)]
            )
            edges.update(
                (components[row], other) for other in matched - {components[row]}
            )
    left, right = np.array(list(edges), np.int64).reshape(-1, 2).T
    return pa.record_batch({"left": left, "right": right})
