"""BK-trees of 64-bit fingerprints (Burkhard and Keller, 1973), with construction and search vectorised per level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_NUM_DISTANCES = 65
_PROBES_PER_SEARCH = 256


def build_tree(nodes: np.ndarray) -> np.ndarray:
    """Insert distinct fingerprints in order and return each node's parent index. The root is its own parent."""
    parents = np.zeros(len(nodes), np.int32)
    pending = np.arange(1, len(nodes))
    while len(pending):
        parent_idx = parents[pending].astype(np.int64)
        edges = parent_idx * _NUM_DISTANCES + np.bitwise_count(
            nodes[pending] ^ nodes[parent_idx]
        )
        _, first_idx, edge_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        child_idx = pending[first_idx][edge_idx]
        should_descend = child_idx != pending
        pending = pending[should_descend]
        parents[pending] = child_idx[should_descend]
    return parents


def search(
    nodes: np.ndarray, parents: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield all (probe index, node index) pairs within Hamming distance ``radius``, as two-row arrays.

    Each edge is labelled with the distance between child and parent. By the triangle inequality, only the
    edges within ``radius`` of the probe's own distance to the parent can lead to a match.
    """
    width = _NUM_DISTANCES + 2 * radius
    children = np.zeros(len(nodes) * width, np.int32)
    children[
        parents.astype(np.int64) * width
        + radius
        + np.bitwise_count(nodes ^ nodes[parents])
    ] = range(len(nodes))
    for start in range(0, len(probes), _PROBES_PER_SEARCH):
        probe_idx = np.arange(start, min(start + _PROBES_PER_SEARCH, len(probes)))
        node_idx = np.zeros(len(probe_idx), np.int64)
        matches = []
        while len(probe_idx):
            distance = np.bitwise_count(probes[probe_idx] ^ nodes[node_idx])
            matches.append(
                [probe_idx[distance <= radius], node_idx[distance <= radius]]
            )
            candidates = children[
                (node_idx * width + distance)[:, None] + np.arange(2 * radius + 1)
            ]
            row_idx, edge_idx = np.nonzero(candidates)
            probe_idx = probe_idx[row_idx]
            node_idx = candidates[row_idx, edge_idx].astype(np.int64)
        yield np.concatenate(matches, axis=1)
