"""Partition vectors into overlapping, size-bounded shards using hierarchical k-means."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from casetrends.llm.frames import store
from casetrends.llm.proximity_graph import kmeans, squared_distances
from casetrends.llm.texts import binary_array, lengths_to_offsets, mix64, text_bytes

# A vector is indexed in its single HOME shard and its OVERLAP shards; it only queries VISIT shards.
HOME, OVERLAP, VISIT = 0, 1, 2
MIN_CHILDREN, MAX_CHILDREN = 8, 256
SAMPLE_PER_CHILD = 64
BLOCK_ROWS = 4096
# Noise that lets k-means separate even vectors with identical directions.
_JITTER = 1e-5


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to a matrix of L2-normalized rows."""
    vectors = scaled_vectors(column)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def scaled_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return float64 vectors, each scaled by a power of two to keep its squares in range."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def quantize_direction(vector: Column) -> Column:
    """Quantize the direction of a finite, non-zero vector to one byte per component.

    This is precise enough to select shards and neighbours, so only search shuffles full vectors.
    """

    def encode(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        values = vectors.flatten().to_numpy().astype(np.float64)
        offsets = lengths_to_offsets(dims)
        max_abs = np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), dims)
        return binary_array(np.rint(values / max_abs * 127).astype(np.int8), offsets)

    return arrow_udf(encode, "binary")(vector)


def decode_directions(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode equal-length quantized codes into unit vectors."""
    data, _ = text_bytes(
        codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    )
    vectors = data.view(np.int8).astype(np.float64).reshape(len(codes), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def route_to_shards(
    points: DataFrame, shard_size: int, probe_radius: float
) -> DataFrame:
    """Return ``node``, ``shard`` and ``role`` rows, indexing at most ``shard_size`` per shard.

    ``points`` must have a unique hash ``node`` and a quantized direction ``code``. Vectors of equal
    dimension start in one shard. Oversized shards are split recursively, using centroids fitted on
    ``SAMPLE_PER_CHILD`` vectors per child, so the cost per vector is logarithmic in the vector
    count. Each split moves a vector's ``HOME`` to the nearest centroid and adds an ``OVERLAP`` at
    the second nearest. The vector also probes (``VISIT``) every other child whose boundary is
    within its ``margin``, so all shards of a dense cluster probe each other. The margin starts at
    ``probe_radius / sqrt(dimensions)`` and shrinks with each boundary crossed, which prevents the
    number of probes from multiplying at each level.
    """
    encoded = points.selectExpr(
        "node", "bigint(length(code)) AS shard", f"{HOME} AS role", "code"
    )
    encoded = encoded.withColumn("margin", (probe_radius / sqrt("shard")).cast("float"))
    routes = encoded.drop("code")
    final_routes = []
    while True:
        sizes = routes.groupBy("shard").agg(
            count_if(col("role") != VISIT).alias("n_indexed"),
            ceil(count("*") / BLOCK_ROWS).alias("n_blocks"),
        )
        oversized = store(sizes.filter(col("n_indexed") > shard_size), "crowded-shards")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, final_routes, routes).drop("margin")
        final_routes.append(routes.join(oversized, "shard", "left_anti"))
        routes = store(
            _split_shards(encoded.join(oversized, "shard"), shard_size), "routes"
        )
        encoded = routes.join(points.select("node", "code"), "node")


def _split_shards(routes: DataFrame, shard_size: int) -> DataFrame:
    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("node")
        centroids = kmeans(_jittered_vectors(sample), sample["n_children"][0].as_py())
        shard = sample.select(["shard", "n_blocks"])[:1]
        return shard.append_column("centres", [[centroids.tobytes()]])

    def assign_shards(block: pa.Table, shard_centroids: pa.Table) -> pa.Table:
        if not len(block):
            return block.select(["node", "shard", "role", "margin"])
        return _assign_child_shards(
            block, np.frombuffer(shard_centroids["centres"][0].as_py())
        )

    # Each vector is indexed twice, so this leaves the child shards about half full.
    target_children = ceil(4 * col("n_indexed") / shard_size)
    n_children = least(greatest(target_children, lit(MIN_CHILDREN)), lit(MAX_CHILDREN))
    is_sampled = (
        pmod(xxhash64("node", "shard"), "n_indexed") < SAMPLE_PER_CHILD * n_children
    )
    shard_centroids = (
        routes.filter((col("role") != VISIT) & is_sampled)
        .withColumn("n_children", n_children)
        .groupBy("shard")
        .applyInArrow(fit_centroids, "shard bigint, n_blocks bigint, centres binary")
    )
    block_centroids = store(shard_centroids, "centres").selectExpr(
        "shard", "centres", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    block_id = pmod(xxhash64("shard", "node"), "n_blocks").alias("block")
    return (
        routes.select("node", "shard", "role", "margin", "code", block_id)
        .groupBy("shard", "block")
        .cogroup(block_centroids.groupBy("shard", "block"))
        .applyInArrow(
            assign_shards, "node bigint, shard bigint, role int, margin float"
        )
    )


def _jittered_vectors(table: pa.Table) -> np.ndarray:
    vectors = decode_directions(table["code"])
    seeds = mix64(table["node"].to_numpy())[:, None] + np.arange(
        vectors.shape[1], dtype=np.uint64
    )
    return vectors + _JITTER * (mix64(seeds) / 2.0**64 - 0.5)


def _assign_child_shards(block: pa.Table, centroids: np.ndarray) -> pa.Table:
    vectors = _jittered_vectors(block)
    roles = block["role"].to_numpy()
    centroids = centroids.reshape(-1, vectors.shape[1])
    distances = squared_distances(vectors, centroids)
    nearest, second_nearest = np.argpartition(distances, [0, 1], axis=1)[:, :2].T
    rows = np.arange(len(block))

    centroid_dist = np.sqrt(np.maximum(squared_distances(centroids, centroids), 0))[
        nearest
    ]
    boundary_dist = (distances - distances[rows, nearest, None]) / np.maximum(
        2 * centroid_dist, _JITTER**2
    )
    # In high dimensions, the boundaries at different levels are nearly orthogonal.
    margin_squared = block["margin"].to_numpy()[:, None] ** 2 - boundary_dist**2
    child_roles = np.where(margin_squared >= 0, VISIT, -1).astype(np.int32)
    child_roles[rows[roles == HOME], second_nearest[roles == HOME]] = OVERLAP
    child_roles[rows, nearest] = roles

    rows, children = np.nonzero(child_roles >= 0)
    shards = mix64(mix64(block["shard"].to_numpy()[rows]) + children.astype(np.uint64))
    return pa.table(
        {
            "node": block["node"].take(rows),
            "shard": shards.view(np.int64),
            "role": child_roles[rows, children],
            "margin": np.sqrt(
                np.maximum(margin_squared[rows, children], 0), dtype=np.float32
            ),
        }
    )
