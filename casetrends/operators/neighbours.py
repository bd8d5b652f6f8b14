"""Approximate nearest neighbour search for every point, without comparing all pairs.

The space is partitioned into cells around centroids fitted on a sample, and oversized cells are
split recursively until all are within the size limit. Each point first searches its own cell to get
a search radius, then probes the other cells whose boundary is within a fraction of that radius.
The fraction is tuned at run time: it grows until an exact search on a sample confirms the recall.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetrends.operators.skew import join_skewed
from casetrends.workspace import broadcast_if_small, materialize

# Computing distances is cheaper than shuffling, so cells are large and each point probes only a few.
CELL_SIZE = 8192
RECALL_SAMPLE_SIZE = 1000
INITIAL_RADIUS_FRACTION = 0.35
# Maximum number of subcells per split, and the number of points sampled for each subcell.
_FANOUT = 128
_SAMPLE_PER_CELL = 48
# Approximate number of points per task when routing through or searching one cell.
_BLOCK_ROWS = 20_000
# Maximum number of distances held in memory at a time.
_MAX_MATRIX_ENTRIES = 500_000
# A squared distance below this fraction of the squared norm is mostly rounding error.
_ROUNDING_TOLERANCE = 1e-10


def nearest_neighbours(
    points_df: DataFrame, k: int, recall: float = 0.97, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``id`` as ``rank``, ``other`` and ``distance``.

    ``points_df`` needs a unique ``id`` of any orderable type and a ``vector`` of doubles, and is
    scanned twice. Every point gets ``k`` rows, or one per other point if there are fewer. Distances
    are exact, and the fraction of true neighbours found is about ``recall`` or higher.

    Duplicate vectors share one query, and only ``k + 1`` of them are kept as candidates. That is
    enough to fill any neighbour list, so even a very large group of duplicates adds no search cost.
    """
    points_df = points_df.selectExpr(
        "id", "vector", "unhex(sha2(to_json(vector), 256)) AS digest"
    )
    duplicate_rank = row_number().over(Window.partitionBy("digest").orderBy("id"))
    candidates_df = points_df.withColumn("copy", duplicate_rank).where(
        col("copy") <= k + 1
    )
    neighbours_df = _build_neighbour_lists(
        candidates_df, k + 1, recall, max(cell_size, 10 * (k + 1))
    )
    nearest_others = F.slice(
        F.filter("nearest", lambda entry: entry.other != col("id")), 1, k
    )
    return (
        join_skewed(points_df, neighbours_df, "digest")
        .select("id", posexplode(nearest_others).alias("index", "entry"))
        .selectExpr("id", "index + 1 AS rank", "entry.other", "entry.distance")
    )


def _build_neighbour_lists(
    candidates_df: DataFrame, k: int, recall: float, cell_size: int
) -> DataFrame:
    """Return the ``k`` ``nearest`` candidates for each ``digest``, including self-matches."""
    indexed_df = materialize(candidates_df.selectExpr("*", "0L AS cell"))
    levels = []
    while not (
        oversized_df := _cell_sizes(indexed_df).where(col("count") > cell_size)
    ).isEmpty():
        levels.append(_split_oversized_cells(indexed_df, oversized_df, k, cell_size))
        indexed_df = materialize(_assign_to_subcells(indexed_df, levels[-1]))

    queries_df = indexed_df.where("copy = 1").select("digest", "vector", "cell")
    same_cell_df = _collect_top_k(_search(queries_df, indexed_df, k), k)
    if not levels:
        return same_cell_df

    # A point with fewer than k matches in its own cell probes every cell.
    radius = coalesce(get("nearest", k - 1).distance, lit(np.inf))
    same_cell_df = materialize(same_cell_df)
    root_queries_df = queries_df.join(same_cell_df, "digest").selectExpr(
        "*", "0L AS root"
    )
    exact_radii_df = materialize(_exact_kth_distances(indexed_df, k))
    radius_fraction = INITIAL_RADIUS_FRACTION
    while True:
        probes_df = root_queries_df.select(
            "digest", "vector", "cell", "root", radius * radius_fraction
        )
        probes_df = probes_df.toDF("digest", "vector", "home", "cell", "reach").where(
            "reach > 0"
        )
        cross_cell_df = _search(
            reduce(_probe_neighbour_cells, levels, probes_df), indexed_df, k
        )
        pairs_df = cross_cell_df.unionByName(
            same_cell_df.select("digest", inline("nearest"))
        )
        neighbours_df = materialize(_collect_top_k(pairs_df, k))
        # At the full radius the search is exact: no neighbour lies beyond a more distant boundary.
        if (
            radius_fraction >= 1
            or _estimate_recall(neighbours_df, exact_radii_df, k) >= recall
        ):
            return neighbours_df
        radius_fraction = min(1.5 * radius_fraction, 1)


def _cell_sizes(df: DataFrame) -> DataFrame:
    return materialize(df.groupBy("cell").count())


def _split_oversized_cells(
    indexed_df: DataFrame, oversized_df: DataFrame, k: int, cell_size: int
) -> DataFrame:
    """Fit the subcell ``centres`` used to split each oversized ``cell``."""

    def fit_cell(sample: pa.Table) -> pa.Table:
        vectors = _to_matrix(
            sample.sort_by([("copy", "ascending"), ("digest", "ascending")])
        )
        centres = _fit_centroids(vectors, sample["n_cells"][0].as_py(), k)
        return pa.table({"cell": sample["cell"][:1], "centres": [centres.tobytes()]})

    n_cells = least(ceil(2 * col("count") / cell_size), lit(_FANOUT))
    sample_hash = pmod(xxhash64("cell", "digest", "copy"), "count")
    return materialize(
        indexed_df.join(
            broadcast_if_small(oversized_df.withColumn("n_cells", n_cells)), "cell"
        )
        .where(sample_hash < max(_SAMPLE_PER_CELL, 8 * k) * col("n_cells"))
        .groupBy(xxhash64("cell"))
        .applyInArrow(fit_cell, "cell bigint, centres binary")
    )


def _fit_centroids(vectors: np.ndarray, n_cells: int, k: int) -> np.ndarray:
    """Run a few k-means iterations, dropping clusters smaller than ``k`` if two or more remain."""
    centres = vectors[:n_cells]
    for _ in range(5):
        labels = _nearest_indices(vectors, centres, 1)[:, 0]
        centres = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    sizes = np.bincount(
        _nearest_indices(vectors, centres, 1)[:, 0], minlength=len(centres)
    )
    return centres[sizes >= k] if np.sum(sizes >= k) > 1 else centres


def _assign_to_subcells(df: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each row of a split cell to its nearest subcell, and to any within its ``reach``."""

    def route_block(block: pa.Table, centres_table: pa.Table) -> pa.Table:
        row_idx = np.arange(len(block))
        subcells = np.full(len(block), -1)
        if len(block) and len(centres_table):
            vectors = _to_matrix(block)
            subcell_centres = np.frombuffer(
                centres_table["centres"][0].as_py()
            ).reshape(-1, vectors.shape[1])
            sq_dists = _squared_distances(vectors, subcell_centres)
            subcells = sq_dists.argmin(axis=1)
            if "reach" in block.column_names:
                centre_dists = np.sqrt(
                    _squared_distances(subcell_centres, subcell_centres)
                )[subcells]
                boundary_dists = (
                    sq_dists - sq_dists[row_idx, subcells, None]
                ) / np.maximum(2 * centre_dists, 1e-300)
                row_idx, subcells = np.nonzero(
                    boundary_dists <= block["reach"].to_numpy()[:, None]
                )
        return block.take(row_idx).append_column("part", pa.array(subcells))

    routed_df = _apply_per_block(
        df, centres, route_block, df.selectExpr("*", "0L AS part").schema
    )
    cell_id = expr("if(part < 0, cell, xxhash64(cell, part))")
    return routed_df.withColumn("cell", cell_id).drop("part")


def _probe_neighbour_cells(visitors: DataFrame, centres: DataFrame) -> DataFrame:
    return materialize(_assign_to_subcells(visitors, centres).where("cell != home"))


def _search(visitors: DataFrame, indexed_df: DataFrame, k: int) -> DataFrame:
    """For each query in ``visitors``, find the ``k`` nearest indexed points in the same cell."""

    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_idx, candidate_idx, distances = _nearest_pairs(
            _to_matrix(queries), _to_matrix(candidates), k
        )
        columns = [
            queries["digest"].take(query_idx),
            distances,
            candidates["id"].take(candidate_idx),
        ]
        return pa.table(columns, ["digest", "distance", "other"])

    schema = indexed_df.selectExpr("digest", "0D AS distance", "id AS other").schema
    return _apply_per_block(
        visitors, indexed_df.select("cell", "id", "vector"), search_block, schema
    )


def _apply_per_block(
    df: DataFrame,
    cell_data_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each salted block of ``df``, with its cell's rows from ``cell_data_df``."""
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    block_counts_df = _cell_sizes(df).selectExpr(
        "cell", f"ceil(count / {_BLOCK_ROWS}) AS n_blocks"
    )
    block_counts_df = broadcast_if_small(block_counts_df)

    def process_block(block: pa.Table, cell_data: pa.Table) -> pa.Table:
        return func(block.drop_columns("block"), cell_data).cast(arrow_schema)

    def with_block_id(input_df: DataFrame, block_expr: str) -> DataFrame:
        aliases = (f"{name} AS {name}" for name in input_df.columns)
        return input_df.join(block_counts_df, "cell").selectExpr(
            *aliases, f"{block_expr} AS block"
        )

    return (
        with_block_id(df, "pmod(xxhash64(digest), n_blocks)")
        .groupBy("cell", "block")
        .cogroup(
            with_block_id(cell_data_df, "explode(sequence(0, n_blocks - 1))").groupBy(
                "cell", "block"
            )
        )
        .applyInArrow(process_block, schema)
    )


def _collect_top_k(pairs_df: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("digest").orderBy("distance", "other")
    return (
        pairs_df.withColumn("place", row_number().over(distance_window))
        .where(col("place") <= k)
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("distance", "other"))).alias("nearest"))
    )


def _exact_kth_distances(candidates_df: DataFrame, k: int) -> DataFrame:
    """Compute the exact distance from each sampled point to its ``k``-th nearest candidate."""
    # Digests are effectively random, so taking the smallest gives a uniform sample.
    sample_df = (
        candidates_df.where("copy = 1").orderBy("digest").limit(RECALL_SAMPLE_SIZE)
    )
    sample_table = sample_df.select("digest", "vector").toArrow()
    digests = sample_table["digest"].combine_chunks()
    vectors = _to_matrix(sample_table)

    def exact_search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_idx, candidate_idx, distances = _nearest_pairs(
                vectors, _to_matrix(batch), k
            )
            columns = {
                "digest": digests.take(query_idx),
                "distance": distances,
                "other": candidate_idx,
            }
            yield pa.record_batch(columns)

    schema = "digest binary, distance double, other bigint"
    neighbours_df = _collect_top_k(
        candidates_df.select("vector").mapInArrow(exact_search, schema), k
    )
    return neighbours_df.select("digest", array_max("nearest.distance").alias("radius"))


def _estimate_recall(
    neighbours_df: DataFrame, exact_radii_df: DataFrame, k: int
) -> float:
    n_hits = size(
        F.filter("nearest.distance", lambda distance: distance <= col("radius"))
    )
    # Exclude the self-match: a point's nearest candidate is itself, which would inflate recall.
    return (
        neighbours_df.join(broadcast(exact_radii_df), "digest")
        .agg(avg(n_hits - 1) / (k - 1))
        .first()[0]
    )


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column to a matrix with one row per vector."""
    values = pa.chunked_array(table["vector"]).combine_chunks().flatten().to_numpy()
    return values.reshape(table.num_rows, -1 if table.num_rows else 0)


def _squared_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by matrix product, recomputing those lost to rounding."""
    sq_norms = np.einsum("ij,ij->i", queries, queries)[:, None]
    sq_dists = (-2 * queries) @ candidates.T
    sq_dists += sq_norms
    sq_dists += np.einsum("ij,ij->i", candidates, candidates)
    query_idx, candidate_idx = np.nonzero(sq_dists < _ROUNDING_TOLERANCE * sq_norms)
    sq_dists[query_idx, candidate_idx] = (
        (queries[query_idx] - candidates[candidate_idx]) ** 2
    ).sum(axis=1)
    return sq_dists


def _nearest_indices(queries: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest candidates, sorted by distance."""
    chunks = []
    chunk_size = max(1, _MAX_MATRIX_ENTRIES // len(candidates))
    for start in range(0, len(queries), chunk_size):
        sq_dists = _squared_distances(queries[start : start + chunk_size], candidates)
        top_k = np.argpartition(sq_dists, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(sq_dists, top_k, axis=1).argsort(axis=1)
        chunks.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(chunks)


def _nearest_pairs(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and exact distances, up to ``k`` pairs per query."""
    if len(queries) == 0 or len(candidates) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    top_k = _nearest_indices(queries, candidates, min(k, len(candidates)))
    query_idx = np.repeat(np.arange(len(queries)), top_k.shape[1])
    candidate_idx = top_k.ravel()
    return (
        query_idx,
        candidate_idx,
        np.linalg.norm(queries[query_idx] - candidates[candidate_idx], axis=1),
    )
