"""Plan sequence packing from a histogram of chunk lengths (Krell et al., 2021).

Runtime and plan size depend on the context window, not on the number of chunks.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The least-squares problem has one row per length class (a bucket of adjacent lengths).
MAX_CLASSES = 256


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, each with ``lengths[n]`` chunks of ``n`` tokens."""

    lengths: Counter
    repeats: int


def plan_patterns(histogram: np.ndarray, depth: int) -> list[PackingPattern]:
    """Return patterns that use each of the ``histogram[n]`` chunks of length ``n`` exactly once.

    The context window is the histogram's last index. Non-negative least squares finds a repeat
    count for each combination of up to ``depth`` length classes that fills the window. The counts
    are rounded and capped by the available chunks. Remaining chunks are packed greedily by exact
    length, with no depth limit.
    """
    window = len(histogram) - 1
    class_width = -(-window // MAX_CLASSES)
    n_classes = window // class_width
    class_counts = (
        histogram[1 : n_classes * class_width + 1]
        .reshape(n_classes, class_width)
        .sum(axis=1)
    )
    combinations = np.array(list(_combinations(n_classes, depth, n_classes)))
    repeats = solve_nnls(combinations, np.append(0.0, class_counts))

    available, patterns = histogram.copy(), []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        length_ranges = [
            range(size * class_width, (size - 1) * class_width, -1)
            for size in combinations[index]
            if size
        ]
        patterns += _allocate_from_length_ranges(
            available, length_ranges, round(repeats[index])
        )
    return [*patterns, *_pack_greedily(available)]


def solve_nnls(combinations: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return non-negative repeat counts per combination that best fit the ``target`` class counts.

    Each row of ``combinations`` lists class indices, padded with 0. Uses the Lawson-Hanson
    active-set method, whose sparse solutions keep the rounding error small.
    """
    repeats = np.zeros(0)
    active = np.zeros(0, np.int64)
    usage = np.zeros((0, len(target)))
    tolerance = 1e-9 * max(target.max(), 1.0)
    for _ in range(3 * len(combinations)):
        gains = (target - repeats @ usage)[combinations].sum(axis=1)
        best = gains.argmax()
        if gains[best] <= tolerance:
            break
        usage_row = np.bincount(combinations[best], combinations[best] > 0, len(target))
        repeats = np.append(repeats, 0)
        active = np.append(active, best)
        usage = np.vstack([usage, usage_row])
        while (
            unconstrained := np.linalg.solve(usage @ usage.T, usage @ target)
        ).min() < 0:
            # Step towards the unconstrained solution until the first repeat count reaches zero.
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - unconstrained[infeasible]
            )
            repeats = np.maximum(
                repeats + step_sizes.min() * (unconstrained - repeats), 0
            )
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            repeats = repeats[keep_mask]
            active = active[keep_mask]
            usage = usage[keep_mask]
        repeats = unconstrained
    return np.bincount(active, repeats, len(combinations))


def _combinations(
    total: int, n_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of ``n_parts`` integers in [0, ``max_value``] summing to ``total``."""
    if n_parts == 1:
        yield (total,)
        return
    for first in range(-(-total // n_parts), min(total, max_value) + 1):
        for rest in _combinations(total - first, n_parts - 1, first):
            yield (first, *rest)


def _allocate_pattern(
    available: np.ndarray, lengths: Counter, max_repeats: int
) -> PackingPattern:
    repeats = int(
        min(
            max_repeats,
            *(available[length] // count for length, count in lengths.items()),
        )
    )
    for length, count in lengths.items():
        available[length] -= count * repeats
    return PackingPattern(lengths, repeats)


def _allocate_from_length_ranges(
    available: np.ndarray, length_ranges: list[range], n_sequences: int
) -> Iterator[PackingPattern]:
    """Allocate up to ``n_sequences`` sequences from ``available``, each with one chunk per range."""
    while n_sequences:
        lengths = Counter()
        for length_range in length_ranges:
            length = next(
                (
                    length
                    for length in length_range
                    if available[length] > lengths[length]
                ),
                None,
            )
            if length is None:
                return
            lengths[length] += 1
        pattern = _allocate_pattern(available, lengths, n_sequences)
        n_sequences -= pattern.repeats
        yield pattern


def _pack_greedily(available: np.ndarray) -> Iterator[PackingPattern]:
    """Build patterns from the longest chunks that fit, repeating each as often as ``available`` allows."""
    while available.any():
        lengths = Counter()
        remaining_capacity = max_length = len(available) - 1
        while len(candidate_lengths := np.flatnonzero(available[: max_length + 1])):
            length = int(candidate_lengths[-1])
            lengths[length] = int(min(available[length], remaining_capacity // length))
            remaining_capacity -= length * lengths[length]
            max_length = min(remaining_capacity, length - 1)
        yield _allocate_pattern(available, lengths, available.sum())
