"""Assign integer vectors to their nearest codebook entries in a single trie traversal.

Vectors with a common prefix share a path in the trie, so that prefix's partial distance to each
codebook entry is computed only once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Number of adjacent nodes processed at a time, so that NumPy can vectorise the arithmetic.
BLOCK_NODES = 2048


class Assignment(NamedTuple):
    """The nearest ``entry`` and squared ``distance`` for each leaf, with per-entry totals.

    ``weights`` and ``sums`` hold the total weight and weighted sum of each entry's assigned leaves.
    """

    entry: np.ndarray
    distance: np.ndarray
    weights: np.ndarray
    sums: np.ndarray


class PartTrie:
    """A trie of a matrix's distinct rows in lexicographic order, with one level per column.

    ``values[level]`` holds the vector component of each node at that level. The children of node
    ``n`` span ``children[level][n]`` to ``children[level][n + 1]`` (exclusive) in the next level.
    """

    def __init__(self, vectors: np.ndarray, weights: np.ndarray | None = None):
        order = np.lexsort(vectors.T[::-1])
        vectors = vectors[order]
        is_new_node = np.ones(vectors.shape, bool)
        is_new_node[1:] = np.logical_or.accumulate(vectors[1:] != vectors[:-1], axis=1)
        first_rows = [np.flatnonzero(level) for level in is_new_node.T]

        self.values = [vectors[rows, level] for level, rows in enumerate(first_rows)]
        self.children = [
            np.append(np.searchsorted(child_rows, rows), len(child_rows))
            for rows, child_rows in zip(first_rows, first_rows[1:])
        ]
        self.leaves = vectors[first_rows[-1]]
        self.leaf_of_row = np.empty(len(vectors), np.int64)
        self.leaf_of_row[order] = np.cumsum(is_new_node[:, -1]) - 1
        self.leaf_weights = np.zeros(len(self.leaves), np.int64)
        np.add.at(
            self.leaf_weights, self.leaf_of_row, 1 if weights is None else weights
        )

    def assign(
        self, codebook: np.ndarray, block_nodes: int = BLOCK_NODES
    ) -> Assignment:
        """Assign each leaf to its nearest ``codebook`` row, breaking ties by lowest index.

        Traversal is depth-first: each block of nodes is processed down to its leaves before the
        next block at that level, so only one block of distances per level is held in memory.
        """
        entry, distance = (np.empty(len(self.leaves), np.int64) for _ in range(2))
        weights = np.zeros(len(codebook), np.int64)
        sums = np.zeros_like(codebook)
        stack = []

        def push_blocks(
            level: int, bounds: np.ndarray, parent_distances: np.ndarray
        ) -> None:
            """Push the nodes within ``bounds`` onto the stack, with their parents' distances."""
            parents = np.repeat(np.arange(len(parent_distances)), np.diff(bounds))
            for offset in reversed(range(0, len(parents), block_nodes)):
                stack.append(
                    (
                        level,
                        bounds[0] + offset,
                        parents[offset : offset + block_nodes],
                        parent_distances,
                    )
                )

        push_blocks(
            0,
            np.array([0, len(self.values[0])]),
            np.zeros((1, len(codebook)), np.int64),
        )
        while stack:
            level, start, parents, parent_distances = stack.pop()
            end = start + len(parents)
            deltas = self.values[level][start:end, None] - codebook[:, level]
            distances = parent_distances[parents] + deltas * deltas
            if level < len(self.children):
                push_blocks(level + 1, self.children[level][start : end + 1], distances)
                continue
            entry[start:end] = nearest = distances.argmin(axis=1)
            distance[start:end] = distances[np.arange(len(nearest)), nearest]
            np.add.at(weights, nearest, self.leaf_weights[start:end])
            np.add.at(
                sums,
                nearest,
                self.leaves[start:end] * self.leaf_weights[start:end, None],
            )
        return Assignment(entry, distance, weights, sums)
