"""BK-trees (Burkhard and Keller, 1973) of 64-bit fingerprints, stored as a forest in shared arrays.

A node has at most one child for each Hamming distance. If a probe is d bits from a node, then by
the triangle inequality only subtrees at edge distances d - radius to d + radius can contain matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyward.llm.arrays import concat_ranges

# An edge key is parent * _NUM_DISTANCES + distance, where the distance is from 0 to 64.
_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class BKForest:
    """A forest with one BK-tree per distinct key. ``keys`` must be sorted; a root is its own parent."""

    keys: np.ndarray
    fingerprints: np.ndarray
    parents: np.ndarray

    @classmethod
    def grow(cls, keys: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build all trees level by level; the first fingerprint on each edge becomes its child node."""
        parents = np.searchsorted(keys, keys)
        pending = np.flatnonzero(parents != np.arange(len(keys)))
        while len(pending):
            edges = _edge_keys(fingerprints, parents, pending)
            _, first, inverse = np.unique(edges, return_index=True, return_inverse=True)
            children = pending[first][inverse]
            collided = children != pending
            pending = pending[collided]
            parents[pending] = children[collided]
        return cls(keys, fingerprints, parents)

    def search(
        self, keys: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[np.ndarray]:
        """Yield batches of (probe, node) pairs within ``radius``, searching the tree for each probe's key."""
        children = np.flatnonzero(self.parents != np.arange(len(self.parents)))
        edges = _edge_keys(self.fingerprints, self.parents, children)
        children = children[np.argsort(edges)]
        edge_offsets = np.bincount(
            edges + 1, minlength=len(self.parents) * _NUM_DISTANCES + 1
        ).cumsum()

        roots = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        active_probes = np.flatnonzero(self.keys[roots] == keys)
        frontier = [np.stack([active_probes, roots[active_probes]])]
        while frontier:
            visits = frontier.pop()
            if visits.shape[1] > _VISIT_BATCH_SIZE:
                frontier += np.array_split(visits, 2, axis=1)
                continue
            probe, node = visits
            distance = hamming(probes[probe], self.fingerprints[node])
            yield visits[:, distance <= radius]
            low = edge_offsets[node * _NUM_DISTANCES + np.maximum(distance - radius, 0)]
            counts = (
                edge_offsets[
                    node * _NUM_DISTANCES
                    + np.minimum(distance + radius + 1, _NUM_DISTANCES)
                ]
                - low
            )
            if counts.any():
                frontier.append(
                    np.stack(
                        [np.repeat(probe, counts), children[concat_ranges(low, counts)]]
                    )
                )


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_keys(
    fingerprints: np.ndarray, parents: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return parents[nodes] * _NUM_DISTANCES + hamming(
        fingerprints[nodes], fingerprints[parents[nodes]]
    )
