"""Distributed connected components, without loading the whole graph on any task or machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, posexplode

from casetrends.llm.frames import skew_join, store

LOCAL_LINKS = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Roots are omitted.

    ``edges`` has two non-null integer columns. Each iteration first merges components within each
    partition, then rewires every edge to the smallest neighbours of its endpoints, which roughly
    halves the length of each path. The loop ends when the graph is a star forest.
    """
    while True:
        # Sort so that a retried task merges the same edges as the first attempt.
        sorted_edges = edges.toDF("left", "right").sortWithinPartitions("right", "left")
        local_stars = sorted_edges.mapInArrow(
            _build_local_stars, "node bigint, parent bigint"
        )
        parents = store(local_stars.distinct(), "components")
        if _is_star_forest(parents):
            return parents.toDF("node", "component")

        min_parents = parents.groupBy("node").agg(F.min("parent").alias("least"))
        endpoints = skew_join(
            skew_join(parents, min_parents, "node"),
            min_parents.toDF("parent", "above"),
            "parent",
            "left",
        )
        edges = endpoints.selectExpr(
            "if(parent = least, node, least)", "coalesce(above, parent)"
        )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, using the output of :func:`connected_components`."""
    labelled = df.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-memory edge list's sorted nodes and the smallest node reachable from each."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def _build_local_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
        nodes, roots = local_connected_components(
            *(col.to_numpy().astype(np.int64) for col in edges.columns)
        )
        return pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LOCAL_LINKS:
            yield build_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield build_stars(pa.concat_batches(buffer))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one parent and that every parent is a root."""
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "id")
    )
    roles = endpoints.groupBy("id").agg(
        expr("count_if(is_parent = 0) + max(is_parent) AS n_roles")
    )
    return roles.agg(F.max("n_roles")).first()[0] in (None, 1)
