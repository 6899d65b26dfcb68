"""A BK-tree over distinct 64-bit fingerprints, stored in flat arrays so it can be serialized as a single row.

Based on Burkhard and Keller, "Some Approaches to Best-Match File Searching" (CACM 1973).
"""

from typing import NamedTuple

import numpy as np

from statustide.llm.texts import expand_ranges, lengths_to_offsets

_NUM_DISTANCES = 65


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKTree(NamedTuple):
    """BK-tree in breadth-first order. Edge ``i`` points to node ``i + 1`` and is ``65 * parent + Hamming distance``."""

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build the tree level by level. The first fingerprint assigned to each new edge becomes its child node."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = _NUM_DISTANCES * parents + _hamming_distance(
                pending, nodes[parents]
            )
            new_edges, first_indices, child_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + child_indices, first_indices)
            nodes = np.append(nodes, pending[first_indices])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_indices)
        return cls(nodes, edges)

    def within(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Return all (query, node) fingerprint pairs within Hamming distance ``radius`` as a ``(2, n)`` array.

        By the triangle inequality, only edges within ``radius`` of the query's distance to a node can lead to a match.
        """
        edge_offsets = lengths_to_offsets(
            np.bincount(self.edges, minlength=_NUM_DISTANCES * len(self.nodes))
        )
        node_indices = np.zeros(len(queries), np.int64)
        matches = [np.empty((2, 0), np.int64)]
        while len(queries):
            distances = _hamming_distance(queries, self.nodes[node_indices])
            is_match = distances <= radius
            matches.append(
                np.vstack([queries[is_match], self.nodes[node_indices[is_match]]])
            )
            starts = edge_offsets[
                _NUM_DISTANCES * node_indices + np.maximum(distances - radius, 0)
            ]
            ends = edge_offsets[
                _NUM_DISTANCES * node_indices
                + np.minimum(distances + radius + 1, _NUM_DISTANCES)
            ]
            query_indices, edge_indices = expand_ranges(starts, ends)
            queries = queries[query_indices]
            node_indices = edge_indices + 1
        return np.hstack(matches)
