"""A Vamana-style proximity graph over one shard of unit vectors (Subramanya et al., 2019).

Search and pruning are vectorized over batches of points. A graph is stored as a matrix with one row
of neighbours per node, padded with ``NO_NODE``.
"""

import numpy as np

NO_NODE = -1
N_MEDOIDS = 16
# The first pass prunes every edge occluded by a shorter one; the second allows longer edges.
PRUNE_FACTORS = (1.0, 1.2)
BLOCK_ROWS = 512
_KMEANS_STEPS = 8
# Gather vectors in chunks of this many values so that they fit in the CPU cache.
_MAX_GATHER_VALUES = 2**16
# A beam search candidate. Viewed as a 64-bit integer, it sorts by distance and then by point.
_CANDIDATE_DTYPE = np.dtype([("point", "<i4"), ("distance", "<f4")])


def kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Return up to ``k`` centroids, initialized from the first points. The input should be shuffled."""
    centroids = points[:k].copy()
    for _ in range(_KMEANS_STEPS):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        order = np.argsort(assignments, kind="stable")
        cluster_ids, starts, counts = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centroids[cluster_ids] = (
            np.add.reduceat(points[order], starts) / counts[:, None]
        )
    return centroids


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the dot product of ``left[left_rows[i]]`` and ``right[right_rows[i]]`` for each ``i``."""
    products = np.empty(len(left_rows), left.dtype)
    for chunk in _chunk_slices(len(products), left.shape[1]):
        operands = left.take(left_rows[chunk], axis=0), right.take(
            right_rows[chunk], axis=0
        )
        products[chunk] = np.einsum("ij,ij->i", *operands)
    return products


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the nodes nearest the k-means centroids, used as entry points for every search."""
    return np.unique(
        squared_distances(kmeans(vectors, N_MEDOIDS), vectors).argmin(axis=1)
    )


def build_graph(vectors: np.ndarray, max_degree: int, beam_width: int) -> np.ndarray:
    """Refine a random graph by searching for each node, pruning candidates and adding reverse edges."""
    graph = np.random.default_rng(0).integers(
        len(vectors), size=(len(vectors), max_degree)
    )
    medoids = find_medoids(vectors)
    for alpha in PRUNE_FACTORS:
        for nodes in _split_into_blocks(np.arange(len(vectors))):
            entry_points = np.hstack([np.tile(medoids, (len(nodes), 1)), graph[nodes]])
            nearest, _ = greedy_search(
                vectors, graph, vectors[nodes], entry_points, beam_width
            )
            candidates = np.hstack([nearest, entry_points])
            graph[nodes] = robust_prune(vectors, nodes, candidates, alpha, max_degree)

            sources, slots = np.nonzero(graph[nodes] != NO_NODE)
            incoming = neighbour_matrix(
                graph[nodes[sources], slots], nodes[sources], len(graph)
            )
            for targets in _split_into_blocks(
                np.flatnonzero(incoming[:, 0] != NO_NODE)
            ):
                candidates = np.hstack([graph[targets], incoming[targets, :max_degree]])
                graph[targets] = robust_prune(
                    vectors, targets, candidates, alpha, max_degree
                )
    return graph


def neighbour_matrix(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Convert an edge list to a neighbour matrix padded with ``NO_NODE``."""
    order = np.argsort(sources, kind="stable")
    slots = np.arange(len(order)) - np.searchsorted(sources[order], sources[order])
    graph = np.full((n_nodes, slots.max(initial=0) + 1), NO_NODE)
    graph[sources[order], slots] = targets[order]
    return graph


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    alpha: float,
    max_degree: int,
) -> np.ndarray:
    """Select up to ``max_degree`` neighbours for each node.

    Repeatedly select the nearest candidate, then prune the candidates that are at least ``alpha``
    times closer to it than to the node.
    """
    rows = np.arange(len(nodes))
    ranked = _merge_by_distance(
        _compute_candidate_distances(vectors, vectors[nodes], candidates)
    )
    candidates = ranked["point"]
    is_eligible = (candidates != NO_NODE) & (candidates != nodes[:, None])
    is_eligible[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]

    max_cosines = 1 - ranked["distance"] / alpha**2
    keep_masks = np.empty((*candidates.shape, candidates.shape[1]), bool)
    for chunk in _chunk_slices(len(nodes), candidates.shape[1] * vectors.shape[1]):
        candidate_vectors = vectors.take(candidates[chunk], axis=0)
        keep_masks[chunk] = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
            < max_cosines[chunk, None]
        )

    neighbours = np.full((len(nodes), max_degree), NO_NODE)
    for slot in range(max_degree):
        nearest = is_eligible.argmax(axis=1)
        neighbours[:, slot] = np.where(
            is_eligible[rows, nearest], candidates[rows, nearest], NO_NODE
        )
        is_eligible &= keep_masks[rows, nearest]
        is_eligible[rows, nearest] = False
    return neighbours


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search best-first and return each query's top ``beam_width`` nodes and cosine similarities."""
    # One flag per (query, node) pair. The extra first column is a sentinel for NO_NODE.
    is_seen = np.zeros((len(queries), len(vectors) + 1), bool)
    is_seen[:, 0] = True
    is_expanded = is_seen.copy()
    row_offsets = np.arange(len(queries))[:, None] * is_seen.shape[1] + 1
    results = np.full(
        (len(queries), beam_width),
        np.array((NO_NODE, np.inf), _CANDIDATE_DTYPE).view("<i8"),
    )

    rows = np.arange(len(queries))
    candidates = entry_points
    while len(rows):
        flat_indices = row_offsets[rows] + candidates
        unseen = _compute_candidate_distances(
            vectors,
            queries[rows],
            np.where(is_seen.take(flat_indices), NO_NODE, candidates),
        )
        is_seen.put(flat_indices, True)
        beam = _merge_by_distance(results[rows], unseen)[:, :beam_width]
        results[rows] = beam.view("<i8")

        is_open = ~is_expanded.take(row_offsets[rows] + beam["point"])
        active = np.flatnonzero(is_open.any(axis=1))
        rows = rows[active]
        next_nodes = beam["point"][active, is_open.argmax(axis=1)[active]]
        is_expanded[rows, next_nodes + 1] = True
        candidates = graph.take(next_nodes, axis=0)
    return (
        results.view(_CANDIDATE_DTYPE)["point"],
        1 - results.view(_CANDIDATE_DTYPE)["distance"],
    )


class RangeSearch:
    """Approximate graph search by cosine similarity threshold, with no limit on the result count."""

    def __init__(
        self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        self._vectors = vectors
        self._medoids = find_medoids(vectors)
        self._graph = neighbour_matrix(sources, targets, len(vectors))
        adjacency = np.zeros((len(vectors), len(vectors)), bool)
        adjacency[sources, targets] = adjacency[targets, sources] = True
        self._adjacent = np.packbits(adjacency, axis=1)

    def within(
        self,
        queries: np.ndarray,
        query_nodes: np.ndarray,
        min_cosine: float,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of pairs with a similarity of at least ``min_cosine``.

        ``query_nodes`` holds each query's own node index, or ``NO_NODE`` if it is not in the graph.
        A greedy search from the medoids finds the initial matches. The search then follows the
        edges of every match, in both directions, until it finds no new matches.
        """
        entry_points = np.column_stack(
            [np.tile(self._medoids, (len(queries), 1)), query_nodes]
        )
        beam, cosines = greedy_search(
            self._vectors, self._graph, queries, entry_points, beam_width
        )
        rows = np.nonzero(cosines >= min_cosine)[0]
        nodes = beam[cosines >= min_cosine]

        is_match = np.zeros((len(queries), len(self._vectors)), bool)
        is_seen = is_match.copy()
        while len(rows):
            is_match[rows, nodes] = is_seen[rows, nodes] = True
            active, starts = np.unique(rows, return_index=True)
            neighbour_bits = np.bitwise_or.reduceat(self._adjacent[nodes], starts)
            is_neighbour = np.unpackbits(
                neighbour_bits, axis=1, count=is_match.shape[1]
            ).view(bool)
            rows, nodes = np.nonzero(is_neighbour & ~is_seen[active])
            is_seen[active] |= is_neighbour
            in_range = (
                paired_dot_products(queries, active[rows], self._vectors, nodes)
                >= min_cosine
            )
            rows = active[rows[in_range]]
            nodes = nodes[in_range]
        return np.nonzero(is_match)


def _compute_candidate_distances(
    vectors: np.ndarray, queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Pair each candidate with its cosine distance to the query. ``NO_NODE`` is skipped and gets infinity."""
    scored = np.empty(candidates.size, _CANDIDATE_DTYPE)
    scored["point"], scored["distance"] = candidates.ravel(), np.inf
    valid = np.flatnonzero(candidates != NO_NODE)
    cosines = paired_dot_products(
        queries, valid // candidates.shape[1], vectors, candidates.take(valid)
    )
    scored["distance"][valid] = np.maximum(1 - cosines, 0)
    return scored.reshape(candidates.shape)


def _merge_by_distance(*candidate_arrays: np.ndarray) -> np.ndarray:
    """Concatenate candidate arrays horizontally and sort each row by distance."""
    return np.sort(np.hstack([array.view("<i8") for array in candidate_arrays])).view(
        _CANDIDATE_DTYPE
    )


def _chunk_slices(n_rows: int, values_per_row: int) -> list[slice]:
    chunk_size = max(_MAX_GATHER_VALUES // values_per_row, 1)
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]


def _split_into_blocks(nodes: np.ndarray) -> list[np.ndarray]:
    return [
        nodes[start : start + BLOCK_ROWS] for start in range(0, len(nodes), BLOCK_ROWS)
    ]
