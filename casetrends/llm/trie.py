"""A double-array trie with vectorised prefix search from every position in a text."""

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """Key matches: the bytes in ``[start, end)`` equal the key that maps to ``value``."""

    start: np.ndarray
    end: np.ndarray
    value: np.ndarray


class DoubleArrayTrie(NamedTuple):
    """A trie where byte ``b`` transitions from ``s`` to ``t = base[s] + b`` if ``check[t] == s``.

    The root is node 0. ``value`` is -1 at non-terminal nodes.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    def find_all(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Matches:
        """Find all keys that begin at one of ``starts`` and end at or before that start's limit."""
        matches = [(starts[:0], starts[:0], self.value[:0])]
        nodes = np.zeros(len(starts), np.int32)
        ends = starts
        while len(starts):
            children = self.base[nodes] + data[ends]
            has_child = self.check[children] == nodes
            ends, values = ends + 1, self.value[children]
            hits = np.flatnonzero(has_child & (values >= 0))
            matches.append((starts[hits], ends[hits], values[hits]))
            active = np.flatnonzero(has_child & (ends < limits))
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
            nodes = children[active]
        return Matches(*map(np.concatenate, zip(*matches, strict=True)))


def build_trie(values: Mapping[bytes, int]) -> DoubleArrayTrie:
    """Build a trie from non-empty keys, using first-fit allocation for each node's children."""
    base, check, value = {}, {}, {}
    used = bytearray(b"\x01" + bytes(512))
    stack = [(0, 0, sorted(values))]
    while stack:
        node, depth, keys = stack.pop()
        if keys and len(keys[0]) == depth:
            value[node] = values[keys.pop(0)]
        if not keys:
            continue
        children = {
            byte: list(group)
            for byte, group in groupby(keys, lambda key, i=depth: key[i])
        }
        base[node] = _find_free_base(used, list(children))
        used.extend(bytes(max(0, base[node] + 768 - len(used))))
        for byte, child_keys in children.items():
            child = base[node] + byte
            used[child], check[child] = 1, node
            stack.append((child, depth + 1, child_keys))

    def to_array(entries: dict[int, int], default: int) -> np.ndarray:
        dense = np.full(len(used), default, np.int32)
        dense[list(entries)] = list(entries.values())
        return dense

    return DoubleArrayTrie(to_array(base, 0), to_array(check, -1), to_array(value, -1))


def _find_free_base(used: bytearray, labels: list[int]) -> int:
    slot = used.find(0, labels[0])
    while any(used[slot - labels[0] + label] for label in labels):
        slot = used.find(0, slot + 1)
    return slot - labels[0]
