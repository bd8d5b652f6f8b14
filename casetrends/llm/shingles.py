"""Word shingle sets and their one-permutation MinHash sketches."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from casetrends.llm.texts import (
    HASH_BASE,
    lengths_to_offsets,
    list_array,
    map_texts,
    mix64,
    split_words,
)


def shingle_set(text: Column, n_words: int) -> Column:
    """Return the 64-bit hashes of a text's distinct shingles, after ASCII lowercasing.

    A text shorter than ``n_words`` yields one shingle, and a text with no words yields none.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_shingle_sets(texts, n_words)
        return list_array(hashes.view(np.int64), offsets)

    return map_texts(text, compute_shingles, "array<bigint>")


def sketch(text: Column, n_words: int, n_bands: int, band_size: int) -> Column:
    """Return the ``size``, ``digest`` and LSH ``buckets`` (one per band) of :func:`shingle_set`."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_shingle_sets(texts, n_words)
        bands = signatures(hashes, offsets, n_bands * band_size).reshape(
            -1, band_size, n_bands
        )
        buckets = mix64(np.arange(n_bands))
        for row in range(band_size):
            buckets = buckets * HASH_BASE + bands[:, row]
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        ]
        lists = list_array(
            buckets.ravel().view(np.int64), np.arange(len(offsets)) * n_bands
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), pa.array(digests, pa.binary()), lists],
            ["size", "digest", "buckets"],
        )

    return map_texts(
        text, compute_sketches, "size bigint, digest binary, buckets array<bigint>"
    )


def signatures(hashes: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each sorted hash set's MinHash signature: its minimum in ``n_bins`` equal-width bins.

    An empty bin copies the first non-empty bin in its own random probe sequence, which is the same
    for all sets. This is the optimal densification of Shrivastava (2017).
    """
    sizes = np.diff(offsets)
    bins = ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
    cells = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + bins
    min_indices = np.flatnonzero(np.diff(cells, prepend=-1))
    values = np.zeros(len(sizes) * n_bins, np.uint64)
    filled = np.zeros(len(sizes) * n_bins, bool)
    values[cells[min_indices]], filled[cells[min_indices]] = hashes[min_indices], True

    empty_cells = np.flatnonzero(~filled & np.repeat(sizes > 0, n_bins))
    for probe_bins in (
        mix64(np.arange(n_bins**2)).reshape(n_bins, n_bins).argsort(axis=0)
    ):
        probe_cells = (
            empty_cells + (probe_bins - np.arange(n_bins))[empty_cells % n_bins]
        )
        is_hit = filled[probe_cells]
        values[empty_cells[is_hit]] = values[probe_cells[is_hit]]
        empty_cells = empty_cells[~is_hit]
    return values.reshape(-1, n_bins)


def _hash_shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's single shingle does not extend into the next text.
    padding = n_words - 1
    padded = np.zeros(len(words.codes) + (len(texts) + 1) * padding, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * padding] = words.hashes()
    rolling_hashes = padded
    for step in range(1, n_words):
        rolling_hashes = rolling_hashes[:-1] * HASH_BASE + padded[step:]

    counts = np.maximum(words.counts - padding, words.counts > 0)
    offsets = lengths_to_offsets(counts)
    shifts = words.bounds[:-1] + np.arange(len(texts)) * padding - offsets[:-1]
    hashes = mix64(rolling_hashes[np.arange(offsets[-1]) + np.repeat(shifts, counts)])
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()

    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
