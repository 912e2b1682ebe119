"""Set similarity join within one tile, using an R-tree over count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The
overlap of two sets is at most the sum of their element-wise minima, and a bounding box's upper
corner bounds that sum for every point inside it. See Zhang et al., "A Transformation-Based
Framework for KNN Set Similarity Search".
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

FANOUT = 16
MIN_GROUPS, MAX_GROUPS = 16, 1024


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Check whether the overlap and sizes meet the Jaccard threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a count vector per set. At about one token per bucket, few differences cancel out."""
    n_buckets = min(max(sum(map(len, sets)) // len(sets), MIN_GROUPS), MAX_GROUPS)
    bucket_ids = ((tokens % np.uint64(n_buckets)).astype(np.intp) for tokens in sets)
    return np.array(
        [np.bincount(ids, minlength=n_buckets) for ids in bucket_ids], np.int32
    )


class CountTree:
    """A bulk-loaded R-tree. Nodes store their bounding box's upper corner and minimum set size."""

    def __init__(self, points: np.ndarray):
        self._order = _bulk_load_order(points, np.arange(len(points)))
        corners = points[self._order]
        self._levels = [(corners, corners.sum(axis=1))]
        while len(self._levels[0][0]) > FANOUT:
            corners, sizes = self._levels[0]
            offsets = np.arange(0, len(corners), FANOUT)
            parents = np.maximum.reduceat(corners, offsets), np.minimum.reduceat(
                sizes, offsets
            )
            self._levels.insert(0, parents)

    def search(self, point: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the indices of points whose overlap bound with ``point`` meets the threshold."""
        nodes, size = np.zeros(1, np.intp), point.sum()
        for corners, sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            overlap = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[
                is_similar(overlap, size, np.maximum(sizes[nodes], overlap), threshold)
            ]
        return self._order[nodes]


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    components: Sequence[int],
    build_side: Sequence[bool],
    probe_side: Sequence[bool],
    threshold: Fraction,
) -> set[tuple[int, int]]:
    """Link each component to the smallest component ID reachable through probe/build matches.

    Already connected sets are not compared, so n near-duplicates produce n - 1 edges.
    """
    build_side = np.flatnonzero(build_side)
    probe_side = np.flatnonzero(probe_side)
    if not len(build_side) or not len(probe_side):
        return set()
    roots = np.array(components)
    points = count_vectors(sets)
    tree = CountTree(points[build_side])
    for probe in probe_side:
        candidates = build_side[tree.search(points[probe], threshold)]
        while len(candidates := candidates[roots[candidates] != roots[probe]]):
            batch, candidates = candidates[:FANOUT], candidates[FANOUT:]
            matches = batch[
                _verify_candidates(sets[probe], [sets[i] for i in batch], threshold)
            ]
            for root in set(roots[matches].tolist()):
                roots[roots == max(root, roots[probe])] = min(root, roots[probe])
    return {(src, dst) for src, dst in zip(components, roots.tolist()) if src != dst}


def _verify_candidates(
    tokens: np.ndarray, candidates: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a mask of candidates that meet the Jaccard threshold against the sorted ``tokens``."""
    sizes = np.array([len(candidate) for candidate in candidates])
    flattened = np.concatenate(candidates)
    is_shared = tokens.take(tokens.searchsorted(flattened), mode="clip") == flattened
    overlaps = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
    return is_similar(overlaps, len(tokens), sizes, threshold)


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively bisecting the widest dimension at a subtree boundary."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    halves = np.split(indices, [-(-len(indices) // subtree_size) // 2 * subtree_size])
    return np.concatenate([_bulk_load_order(points, half) for half in halves])
