"""Double-array trie for byte strings (Aoe, 1989)."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

_ROOT = 0
_NO_VALUE = -1


class DoubleArray(NamedTuple):
    """Trie where ``node`` transitions to ``child = base[node] + byte`` if ``check[child] == node``.

    ``value[node]`` holds the value of the key ending at that node. ``child`` is always in bounds.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> DoubleArray:
        """Build the trie breadth-first, using first-fit allocation for each node's children."""
        occupied = bytearray(b"\1") + bytes(256)
        base, check, value = {}, {}, {}
        first_free = 1
        queue = deque([(_ROOT, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = values[keys.pop(0)]
            branches = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            first_free = occupied.index(0, max(first_free, 256))
            base[node] = _find_free_base(occupied, list(branches), first_free)
            for byte, child_keys in branches.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, child_keys))
        slots = range(len(occupied))
        return cls(
            np.array([base.get(slot, 0) for slot in slots]),
            np.array([check.get(slot, -1) for slot in slots]),
            np.array([value.get(slot, _NO_VALUE) for slot in slots]),
        )

    def occurrences(
        self, data: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and value of each match in ``data``, vectorized over start offsets.

        Matches never cross a position set in ``is_boundary``, which must mark the end of the data.
        """
        ends = np.arange(len(data))
        nodes = np.full(len(data), _ROOT)
        match_ends, match_values = [ends[:0]], [nodes[:0]]
        while len(ends):
            children = self.base[nodes] + data[ends]
            valid_idx = np.flatnonzero(self.check[children] == nodes)
            ends = ends[valid_idx] + 1
            nodes = children[valid_idx]
            values = self.value[nodes]
            match_idx = np.flatnonzero(values != _NO_VALUE)
            match_ends.append(ends[match_idx])
            match_values.append(values[match_idx])
            active_idx = np.flatnonzero(~is_boundary[ends])
            ends, nodes = ends[active_idx], nodes[active_idx]
        return np.concatenate(match_ends), np.concatenate(match_values)


def _find_free_base(occupied: bytearray, labels: list[int], slot: int) -> int:
    """Find the first base that fits all ``labels``, placing the smallest at or after ``slot``."""
    while True:
        occupied.extend(bytes(max(slot + 257 - len(occupied), 0)))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            return base
        slot = occupied.index(0, slot + 1)
