"""Find near-duplicate vectors by range search on a robust-pruned graph built in overlapping shards.

1. Identical vectors are deduplicated into one node, identified by a 64-bit hash.
2. Nodes are assigned to overlapping shards, and each shard builds its graph. Both steps use
   vectors quantized to one byte per dimension.
3. Each node's adjacency lists are merged.
4. Each node queries its nearby shards. Hits are verified in double precision, and the task emits
   only their counts and a spanning forest.
5. Recall is audited on a sample against brute force. If it is too low, the search is widened.
"""

import math
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    first,
    flatten,
    forall,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from casetrends.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from casetrends.llm.frames import (
    skew_join,
    batches_by_key,
    get_shuffle_partitions,
    store,
)
from casetrends.llm.proximity_graph import (
    BLOCK_ROWS,
    NO_NODE,
    RangeSearch,
    build_graph,
    paired_dot_products,
)
from casetrends.llm.texts import lengths_to_offsets, list_array
from casetrends.llm.vector_shards import (
    HOME,
    VISIT,
    quantize_direction,
    decode_directions,
    route_to_shards,
    scaled_vectors,
    unit_vectors,
)

MAX_ATTEMPTS = 4
# The graph is searched in single precision, with the cosine threshold relaxed by this margin.
_SEARCH_TOLERANCE = 0.01


@dataclass(frozen=True)
class GraphSearchConfig:
    """Search parameters for finding vectors with a cosine similarity of at least ``min_cosine``.

    ``reach`` is the search margin beyond a vector's shard, in standard deviations of the offset
    that a neighbour at the threshold has along any single direction.
    """

    min_cosine: float = 0.95
    shard_size: int = 2048
    degree: int = 24
    width: int = 24
    reach: float = 1.5
    audit_size: int = 1000
    min_recall: float = 0.95


DEFAULT_SEARCH_CONFIG = GraphSearchConfig()


def near_duplicate_vectors(
    vectors: DataFrame, config: GraphSearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` per row.

    ``n_links`` counts the other rows matched directly, ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true if that is the row's own id. ``audited_recall`` is the
    same on all rows.

    An ``embedding`` that is null, empty or zero, or contains a null or non-finite value, matches
    nothing. Vectors of different dimensions never match. Duplicate rows and rows that share an id
    count as separate vectors. A null id is the smallest only if the component has no other id.
    Other columns are ignored.
    """
    embedding = col("embedding")
    node = when(_is_valid_vector(embedding), xxhash64(embedding)).alias("node")
    hashed = vectors.select("vec_id", node, "embedding")
    points = store(
        hashed.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(count("*"), F.min("vec_id"), first("embedding"))
        .toDF("node", "weight", "least_id", "vector")
        .withColumn("code", quantize_direction(col("vector"))),
        "points",
    )
    matches, recall = _search_with_recall_audit(points, config)

    components = connected_components(matches.select("node", "root"))
    counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = points.select("node", "weight", "least_id")
    labelled = with_component(nodes, components).join(counts, "node", "left")
    representatives = labelled.groupBy("component").agg(
        F.min("least_id").alias("leader")
    )
    assignments = skew_join(labelled, representatives, "component")
    return skew_join(hashed.drop("embedding"), assignments, "node", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(weight - 1, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "vec_id <=> coalesce(leader, vec_id) AS kept",
        f"{recall!r}D AS audited_recall",
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _search_with_recall_audit(
    points: DataFrame, config: GraphSearchConfig
) -> tuple[DataFrame, float]:
    exact_counts = store(_count_exact_neighbours(points, config), "audit")
    for _ in range(MAX_ATTEMPTS):
        matches = store(_search(points, config), "vector-links")
        recall = _compute_recall(exact_counts, matches)
        if recall >= config.min_recall:
            return matches, recall
        config = replace(config, reach=2 * config.reach, width=2 * config.width)
    warnings.warn(f"The audit found a recall of only {recall:.3f}", stacklevel=3)
    return matches, recall


def _search(points: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Return partial ``n_links`` counts per ``node``, each with its local component's ``root``."""
    radius = math.sqrt(2 - 2 * config.min_cosine)
    routes = route_to_shards(points, config.shard_size, config.reach * radius)

    def partition_by_shard(df: DataFrame) -> DataFrame:
        # Use a fixed partition count, because the rows are small but expensive to process.
        partitioned = df.repartition(get_shuffle_partitions(df), "shard")
        return partitioned.sortWithinPartitions("shard", col("role") == VISIT, "node")

    def build_shard_graphs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in batches_by_key(batches, "shard"):
            yield _build_adjacency_lists(pa.concat_batches(list(shard_batches)), config)

    def query_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in batches_by_key(batches, "shard"):
            yield from _search_shard(shard_batches, config)

    indexed = routes.filter(col("role") != VISIT).join(
        points.select("node", "code"), "node"
    )
    graph = (
        partition_by_shard(indexed)
        .mapInArrow(build_shard_graphs, "node bigint, neighbours array<int>")
        .groupBy("node")
        .agg(array_distinct(sort_array(flatten(collect_list("neighbours")))))
        .toDF("node", "neighbours")
    )
    routes_by_node = routes.groupBy("node").agg(
        min_by("shard", "role").alias("home"),
        collect_list(struct("shard", "role")).alias("stops"),
    )
    shard_rows = (
        points.join(graph, "node")
        .join(routes_by_node, "node")
        .select("*", inline("stops"))
        .withColumn("neighbours", when(col("role") != VISIT, col("neighbours")))
        .withColumn("stops", when(col("role") == HOME, col("stops.shard")))
        .drop("least_id", "code")
    )
    return partition_by_shard(shard_rows).mapInArrow(
        query_shards, "node bigint, n_links bigint, root bigint"
    )


def _build_adjacency_lists(
    members: pa.RecordBatch, config: GraphSearchConfig
) -> pa.RecordBatch:
    vectors = decode_directions(members["code"]).astype(np.float32)
    graph = build_graph(vectors, config.degree, config.width)
    nodes = members["node"].to_numpy()
    neighbours = list_array(
        _truncate_node_hashes(nodes)[graph[graph != NO_NODE]],
        lengths_to_offsets((graph != NO_NODE).sum(axis=1)),
    )
    return pa.record_batch({"node": nodes, "neighbours": neighbours})


def _truncate_node_hashes(nodes: np.ndarray) -> np.ndarray:
    """Truncate node hashes to 32 bits for adjacency lists. A collision only misdirects an edge."""
    return nodes.astype(np.int32)


def _search_shard(
    batches: Iterator[pa.RecordBatch], config: GraphSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Buffer and index the shard's members, which sort first, then stream all rows as queries."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if batch["role"][-1].as_py() == VISIT:
            break
    first_batch = pa.concat_batches(buffer)
    members = first_batch.filter(pc.not_equal(first_batch["role"], VISIT))
    if len(members):
        index = _ShardIndex(members, config)
        for batch in chain([first_batch], batches):
            for start in range(0, len(batch), BLOCK_ROWS):
                yield index.links(batch[start : start + BLOCK_ROWS])


class _ShardIndex:
    """Search index over a shard's members and their induced subgraph of the merged graph."""

    def __init__(self, members: pa.RecordBatch, config: GraphSearchConfig) -> None:
        self._members, self._search = members, config
        self._vectors = scaled_vectors(members["vector"])
        self._norms = np.linalg.norm(self._vectors, axis=1)
        sources = pc.list_parent_indices(members["neighbours"]).to_numpy()
        short_hashes = pa.array(_truncate_node_hashes(members["node"].to_numpy()))
        targets = _lookup_indices(members["neighbours"].flatten(), short_hashes)
        normalized = (self._vectors / self._norms[:, None]).astype(np.float32)
        self._graph = RangeSearch(
            normalized, sources[targets != NO_NODE], targets[targets != NO_NODE]
        )

    def links(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        vectors = scaled_vectors(queries["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        rows, hits = self._graph.within(
            (vectors / norms[:, None]).astype(np.float32),
            _lookup_indices(queries["node"], self._members["node"]),
            self._search.min_cosine - _SEARCH_TOLERANCE,
            self._search.width,
        )
        is_owned = self._owns(queries, rows, hits)
        rows, hits = rows[is_owned], hits[is_owned]
        dot_products = paired_dot_products(vectors, rows, self._vectors, hits)
        cosines = dot_products / (norms[rows] * self._norms[hits])
        rows, hits = (
            indices[cosines >= self._search.min_cosine] for indices in (rows, hits)
        )

        left = queries["node"].to_numpy()[rows]
        right = self._members["node"].to_numpy()[hits]
        nodes, roots = local_connected_components(left, right)
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(
            n_links,
            np.searchsorted(nodes, left),
            self._members["weight"].to_numpy()[hits],
        )
        np.add.at(
            n_links, np.searchsorted(nodes, right), queries["weight"].to_numpy()[rows]
        )
        return pa.record_batch({"node": nodes, "n_links": n_links, "root": roots})

    def _owns(
        self, queries: pa.RecordBatch, rows: np.ndarray, hits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that this search owns, so that no pair is counted twice.

        This must be the hit's home shard. If the hit also searches the query's home shard, the
        search from the lower node id owns the pair.
        """
        home_shards = queries["home"].dictionary_encode()
        probed_shards = self._members["stops"]
        # The extra last column absorbs probed shards that are not the home shard of any query.
        probe_mask = np.zeros(
            (len(self._members), len(home_shards.dictionary) + 1), bool
        )
        probe_mask[
            pc.list_parent_indices(probed_shards),
            _lookup_indices(probed_shards.flatten(), home_shards.dictionary),
        ] = True
        is_mutual = probe_mask[hits, home_shards.indices.to_numpy()[rows]]
        is_lower = (
            queries["node"].to_numpy()[rows] < self._members["node"].to_numpy()[hits]
        )
        return (self._members["role"].to_numpy()[hits] == HOME) & (
            is_lower | ~is_mutual
        )


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.index_in(values, value_set=value_set), NO_NODE).to_numpy()


def _count_exact_neighbours(points: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Count the neighbours (``n_exact``) of up to ``audit_size`` sampled nodes by brute force."""
    sample_table = (
        points.select("node", "vector")
        .orderBy("node")
        .limit(config.audit_size)
        .toArrow()
    )
    sample_by_dim = {
        dim: (rows["node"].to_numpy(), unit_vectors(rows["vector"]))
        for dim, rows in _group_by_dimension(sample_table)
    }
    sample = points.sparkSession.sparkContext.broadcast(sample_by_dim)

    def count_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, rows in _group_by_dimension(batch):
                if dim not in sample.value:
                    continue
                nodes, queries = sample.value[dim]
                counts = np.zeros(len(nodes), np.int64)
                for block in (
                    rows[i : i + BLOCK_ROWS] for i in range(0, len(rows), BLOCK_ROWS)
                ):
                    is_match = (
                        queries @ unit_vectors(block["vector"]).T >= config.min_cosine
                    )
                    is_match &= nodes[:, None] != block["node"].to_numpy()
                    counts += is_match @ block["weight"].to_numpy()
                yield pa.record_batch({"node": nodes, "n_exact": counts}).filter(
                    counts > 0
                )

    partial_counts = points.drop("least_id", "code").mapInArrow(
        count_neighbours, "node bigint, n_exact bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("n_exact").alias("n_exact"))


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dims = pc.list_value_length(rows["vector"])
    return (
        (dim, rows.filter(pc.equal(dims, dim))) for dim in dims.unique().to_pylist()
    )


def _compute_recall(exact_counts: DataFrame, matches: DataFrame) -> float:
    """Return the lower of the micro-averaged and macro-averaged (per node) recall on the sample."""
    per_node = exact_counts.join(matches, "node", "left").groupBy("node", "n_exact")
    per_node = per_node.agg(coalesce(F.sum("n_links"), lit(0)).alias("n_found"))
    recall_expr = "least(sum(n_found) / sum(n_exact), avg(n_found / n_exact), 1D)"
    return per_node.selectExpr(recall_expr).first()[0]
